"""Intermediate tables in the cluster's shared storage, where they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import new_scratch_dir
from tillhouse.sources.files import Folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back.

    This truncates the lineage, so Spark is set to clean up the upstream shuffle files immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a new directory, which is deleted on exit.

    Checkpoint any result that is needed after the context exits.
    """
    folder = Folder(spark, new_scratch_dir(spark))
    table_ids = count()
    try:
        yield lambda df: materialize(df, f"{folder.path}/{next(table_ids)}")
    finally:
        folder.discard("")
