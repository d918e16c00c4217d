"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with ``doc_id`` and ``text``. Other columns may have any name and are passed through,
unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
