"""Expressions for exact monetary amounts and the ratios derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0 without widening the column's type."""
    return F.coalesce(column, F.lit(0).cast("tinyint"))


def total(column: Column | str) -> Column:
    """Sum the column, treating nulls as 0. The result is null only if there are no rows."""
    return F.sum(zero_if_null(column))


def amount(units: Column | str, unit_value: Column | str) -> Column:
    """Multiply units by a unit price or cost as an exact decimal, treating nulls as 0."""
    return (zero_if_null(units) * zero_if_null(unit_value)).cast(MONEY_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal precision loss. Return null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
