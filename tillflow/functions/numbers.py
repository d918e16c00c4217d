"""Amount, quantity and percentage expressions. Money is decimal, so sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def money(text: Column) -> Column:
    """Parse a decimal amount, ignoring surrounding whitespace and returning null for invalid input."""
    return text.try_cast(MONEY_TYPE)


def whole_number(text: Column) -> Column:
    """Parse an integer quantity, ignoring surrounding whitespace and returning null for invalid input."""
    return text.try_cast("int")


def to_money_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for report totals, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return to_money_total(F.sum(amount))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-up to one decimal, or 0 for an empty total.

    Integer arithmetic rounds ties correctly: 23 of 80 is 28.8, whereas floating point gives 28.7.
    """
    tenths = call_function("div", 2000 * part.cast("long") + total, 2 * total)
    return when(total > 0, tenths / 10).otherwise(0.0)
