"""Embed driver-side values, such as batch times, id offsets and model parameters, as literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def literal_array(values: list, element_type: DataType) -> Column:
    """Build one array literal from ``values``, avoiding the per-element JVM calls of ``lit``."""
    values_json = json.dumps(values, default=str)
    return F.from_json(
        F.lit(values_json), ArrayType(element_type), {"mode": "FAILFAST"}
    )


def literal_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from ``rows`` without the Python workers ``createDataFrame`` starts."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(records, struct_type))
    )
