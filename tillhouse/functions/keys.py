"""Range and hash bucketing of keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_RANGE_BITS = 17
_RANGES_PER_DOUBLING_BITS = 6


def key_range_start(key: Column) -> Column:
    """Return the lower bound of the range containing ``key``, to summarize the key distribution.

    Ranges widen with key magnitude, 64 per power of two, so there are at most about 5,200.
    """
    numeric_key = key.cast("bigint")
    magnitude = F.floor(F.log2(F.abs(numeric_key.cast("double")))).cast("int")
    range_bits = F.greatest(
        magnitude - _RANGES_PER_DOUBLING_BITS, F.lit(_MIN_RANGE_BITS)
    )
    return numeric_key.bitwiseAND(
        F.call_function("shiftleft", F.lit(-1).cast("bigint"), range_bits)
    )


def hash_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Return a zero-based hash bucket. Unlike a random salt, it is stable across task retries."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))
