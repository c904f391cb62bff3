"""Distinguish likely returns from invalid quantities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import INVENTORY_KEY
from tillhouse.functions.keys import hash_bucket
from tillhouse.operators.combine import broadcast_if_small
from tillhouse.session import checkpointed, get_shuffle_partitions

# Returns that share the first four columns match the same sale. The salt splits skewed keys.
_RETURN_MATCH_COLUMNS = [*INVENTORY_KEY, "return_date", "returned_units", "salt"]


def match_returns(sales: DataFrame, within_days: int = 30) -> DataFrame:
    """Match each negative-quantity line to the latest eligible sale, if there is one.

    An eligible sale has the same store and product and at least as many units, and is at most
    ``within_days`` older. Ties on date go to the highest sale id.

    To avoid a pairwise join, each return key is exploded over its lookback days and unioned with
    the sales. A running maximum in descending quantity order then gives each day's best match.
    Sales are pre-aggregated to one row per store, product, day and distinct quantity.
    """
    returns = sales.where(F.col("units_sold") < 0).select(
        F.col("sale_id").alias("return_sale_id"),
        *INVENTORY_KEY,
        F.col("sale_date").alias("return_date"),
        (-F.col("units_sold").cast("int")).alias("returned_units"),
        hash_bucket("sale_id", get_shuffle_partitions(sales.sparkSession)).alias(
            "salt"
        ),
    )
    return_keys = checkpointed(
        returns.select(_RETURN_MATCH_COLUMNS).dropna().distinct()
    )
    lookback_dates = F.sequence(F.date_sub("return_date", within_days), "return_date")
    probes = return_keys.select(
        "*",
        F.explode(lookback_dates).alias("sale_date"),
        F.col("returned_units").alias("units_sold"),
    )
    # Most sales cannot match a return, so prefilter on a hash of store, product and date bucket.
    date_bucket = F.floor(F.unix_date("sale_date") / (within_days + 1))
    bucket_hash = F.xxhash64(*INVENTORY_KEY, date_bucket).alias("vicinity")
    candidate_sales = (
        sales.where(F.col("units_sold") > 0)
        .select("*", bucket_hash)
        .join(
            broadcast_if_small(probes.select(bucket_hash).distinct()),
            "vicinity",
            "left_semi",
        )
        .groupBy(*INVENTORY_KEY, "sale_date", "units_sold")
        .agg(F.max("sale_id").alias("sale_id"))
    )
    units_desc_window = Window.partitionBy(*INVENTORY_KEY, "sale_date").orderBy(
        F.desc("units_sold")
    )
    matches = (
        probes.unionByName(candidate_sales, allowMissingColumns=True)
        .withColumn("best_of_day", F.max("sale_id").over(units_desc_window))
        .dropna(subset=["return_date", "best_of_day"])
        .groupBy(_RETURN_MATCH_COLUMNS)
        .agg(
            F.max_by("best_of_day", "sale_date").alias("matched_sale_id"),
            F.datediff("return_date", F.max("sale_date")).alias("days_between"),
        )
    )
    return returns.join(matches, _RETURN_MATCH_COLUMNS, "left").select(
        "return_sale_id", "returned_units", "matched_sale_id", "days_between"
    )
