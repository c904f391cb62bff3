"""Store segmentation by k-means clustering on category mixes."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillhouse.functions.literals import literal_array
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.text import group_label
from tillhouse.learning.demand import filter_purchases
from tillhouse.reports.joins import in_listed_stores
from tillhouse.session import checkpointed

_SEEDS = (11, 23)
_MAX_PASSES = 1_000
_TOLERANCE = 1e-12

Centres = list[list[float]]


def compute_category_mixes(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each store's total ``units`` and ``mix``: its category shares, in category order."""
    categories = products.select(
        "product_id", group_label("category").alias("category")
    )
    category_units = checkpointed(
        filter_purchases(sales)
        .join(categories, "product_id")
        .groupBy("store_id", "category")
        .agg(F.sum("units_sold").alias("units"))
        .transform(in_listed_stores, stores)
    )
    shares = F.transform(
        "categories",
        lambda name: zero_if_null(F.try_element_at("by_category", name))
        / F.col("units"),
    )
    return (
        category_units.groupBy("store_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category", "units"))).alias(
                "by_category"
            ),
            F.sum("units").alias("units"),
        )
        .withColumn(
            "categories",
            category_units.agg(F.sort_array(F.collect_set("category"))).scalar(),
        )
        .select("store_id", "units", shares.alias("mix"))
    )


def _assign_segments(mixes: DataFrame, centres: Centres) -> DataFrame:
    """Add the ``segment`` of the nearest cluster centre and the ``distance`` to it."""

    def build_candidate(segment: int, centre: list[float]) -> Column:
        means = literal_array(centre, DoubleType())
        squared_diffs = F.zip_with(
            "mix", means, lambda x, mean: (x - mean) * (x - mean)
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    nearest = F.array_min(
        F.array(*(build_candidate(*entry) for entry in enumerate(centres)))
    )
    return mixes.withColumn("best", nearest).select(
        *mixes.columns, "best.segment", "best.distance"
    )


def _refine_centres(mixes: DataFrame, centres: Centres, segments: int) -> Centres:
    """Run Lloyd's algorithm to convergence, with up to ``segments`` centres as the data allows.

    MLlib stops short of convergence and may leave a cluster empty, in which case the mix farthest
    from its centre seeds a new one.
    """
    aggregates = Summarizer.mean(array_to_vector(F.col("mix"))), F.max(
        F.struct("distance", "mix")
    )
    for _ in range(_MAX_PASSES):
        stats = (
            _assign_segments(mixes, centres)
            .groupBy("segment")
            .agg(*aggregates)
            .collect()
        )
        previous = centres
        centres = sorted(mean.toArray().tolist() for _, mean, _ in stats)
        distance, mix = max(farthest for _, _, farthest in stats)
        if len(centres) < segments and distance > _TOLERANCE:
            centres.append(mix)
        elif len(centres) == len(previous) and np.allclose(
            centres, previous, 0, _TOLERANCE
        ):
            return centres
    raise RuntimeError(f"The segments' centres still move after {_MAX_PASSES} passes.")


def segment_stores(mixes: DataFrame, segments: int) -> DataFrame:
    """Return each store's ``segment`` and its Euclidean ``distance`` to the cluster centre."""
    mixes = checkpointed(mixes)
    centres = [[0.0]]
    if not mixes.isEmpty():
        features = mixes.select(array_to_vector(F.col("mix")).alias("features"))
        models = [KMeans(k=segments, seed=seed).fit(features) for seed in _SEEDS]
        best = min(models, key=lambda model: model.summary.trainingCost)
        centres = _refine_centres(
            mixes, sorted(c.tolist() for c in best.clusterCenters()), segments
        )
    return _assign_segments(mixes, centres).drop("mix")
