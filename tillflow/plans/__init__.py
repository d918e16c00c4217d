"""Predefined queries. Each takes ``(spark, data_dir)``, runs one job end to end and returns its result.

Queries that persist data write to a new warehouse under ``spark.checkpoint.dir``. Each domain's package also
contains ``.sql`` files with equivalent queries in plain DuckDB SQL; the tests compare the results.
"""
