"""Select the sale lines used for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Return the sale lines with positive ``units_sold``, with no upper limit on quantity."""
    return sales.where(F.col("units_sold") > 0)
