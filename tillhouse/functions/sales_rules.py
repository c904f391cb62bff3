"""Validation rules for sale lines. Every predicate returns true or false, never null.

The two policies validate numbers differently. The lenient policy flags negatives and accepts
zero; the strict policy treats zero as an empty field and accepts negatives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.entities import MAX_RECEIPT_LENGTH
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.text import is_blank, is_longer_than

# Issue log messages, in order of precedence. Downstream consumers match on these strings.
INVALID_STORE = "Invalid idStore"
INVALID_PRODUCT = "Invalid idProduct"
INVALID_RECEIPT = "Invalid receipt"
INVALID_UNITS = "Possible return or invalid unitsSold"

# Rules that determine which lines of a batch are loaded into the fact table.
ALL_LINES = "all"
USABLE_LINES = "usable"
VALID_LINES = "sound"


def _is_null_or_negative(col_name: str) -> Column:
    return F.col(col_name).isNull() | (F.col(col_name) < 0)


def issue_conditions() -> dict[str, Column]:
    """Map each issue message to the condition that detects it, in order of precedence."""
    return {
        INVALID_STORE: _is_null_or_negative("store_id"),
        INVALID_PRODUCT: _is_null_or_negative("product_id"),
        INVALID_RECEIPT: is_blank("receipt"),
        INVALID_UNITS: _is_null_or_negative("units_sold"),
    }


def first_issue() -> Column:
    """Return the message for a line's first issue, or null if the line is valid."""
    return F.coalesce(
        *(F.when(condition, issue) for issue, condition in issue_conditions().items())
    )


def has_issue() -> Column:
    """Return true if the lenient policy flags the line."""
    return first_issue().isNotNull()


def has_empty_field() -> Column:
    """Return true if the line has an empty field that makes the strict policy reject its batch."""
    return (
        is_blank("receipt")
        | (zero_if_null("store_id") == 0)
        | (zero_if_null("product_id") == 0)
        | (zero_if_null("units_sold") == 0)
    )


def has_long_receipt() -> Column:
    """Return true if the receipt is too long for the fact table, regardless of policy."""
    return is_longer_than("receipt", MAX_RECEIPT_LENGTH)


def is_admitted(rule_name: str) -> Column:
    """Return true if the named rule allows the line into the fact table. Assumes it has a key."""
    rules = {
        ALL_LINES: F.lit(True),
        USABLE_LINES: ~has_long_receipt(),
        VALID_LINES: ~has_issue(),
    }
    return rules[rule_name]
