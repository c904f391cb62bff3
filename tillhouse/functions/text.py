"""String comparison and conversion. Only U+0020 counts as a space; tabs and newlines do not."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Stricter than Spark's cast, which also accepts tabs and newlines around the digits.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and strip trailing spaces so that names can be compared."""
    return F.lower(F.rtrim(text))


def text_equals(text: Column | str, value: str) -> Column:
    """Test equality, ignoring case and trailing spaces but not accents or leading spaces."""
    return normalize_text(text) == normalize_text(F.lit(value))


def group_label(text: Column | str) -> Column:
    """Return the normalized name that reports group by, or 'n/a' for null."""
    return F.coalesce(normalize_text(text), F.lit(NOT_AVAILABLE))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or all spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def is_longer_than(text: Column | str, max_length: int) -> Column:
    """Return true if the text exceeds ``max_length`` code points, and false for null."""
    return F.coalesce(F.length(text), F.lit(0)) > max_length


def to_smallint(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a smallint, or null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), F.trim(text).try_cast("smallint"))
