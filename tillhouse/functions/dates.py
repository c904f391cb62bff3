"""Date period expressions that do not require the calendar dimension."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month.

    Date formatting is slow, so group by this and format the label after aggregating.
    """
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format the date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")
