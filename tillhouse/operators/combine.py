"""Union and join helpers for DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import checkpointed

# 16 MB of bigint values, and a few times that as a hash table.
MAX_BROADCAST_NUMBERS = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a DataFrame of bigint columns before joining it to a much larger one.

    Spark cannot estimate the selectivity of a filter on an aggregate, so it would shuffle the large
    table regardless. Count the rows first, then broadcast if small or use a sort-merge join if not.
    """
    df = checkpointed(df)
    is_small = df.count() * len(df.columns) <= MAX_BROADCAST_NUMBERS
    return F.broadcast(df) if is_small else df.hint("merge")
