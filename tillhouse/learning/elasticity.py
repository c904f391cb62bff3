"""Price elasticity of demand per category.

The model is a Poisson regression with a fixed effect for each product (Hausman, Hall and
Griliches, 1984)::

    expected units = product effect * category traffic while the price applied * price^elasticity

Only within-product price variation is used, and traffic acts as an exposure term that controls
for seasonality. Prices with zero sales are included, which a regression on log units would drop.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.text import group_label
from tillhouse.operators.combine import union_all
from tillhouse.operators.versions import first_per_key
from tillhouse.reports.products import with_effective_prices
from tillhouse.session import checkpointed

# The initial grid search covers elasticities from -10 to 10 in steps of 0.25.
_GRID_STEP = 0.25
_GRID_STEPS_EACH_WAY = 40


def aggregate_price_levels(
    purchases: DataFrame, changes: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate ``units`` sold and category ``traffic`` per product and price.

    Only products with multiple prices and some sales are kept; the rest are uninformative.
    """
    categories = products.select(
        "product_id", group_label("category").alias("category")
    )
    daily_sales = checkpointed(
        purchases.dropna(subset="sale_date")
        .groupBy("product_id", F.col("sale_date").alias("day"))
        .agg(F.sum("units_sold").alias("units"))
        .join(categories, "product_id")
    )
    prices = checkpointed(changes.join(categories, "product_id"))
    remaining_days_window = Window.partitionBy("category").orderBy(F.desc("day"))
    remaining_traffic = (
        daily_sales.unionByName(prices, allowMissingColumns=True)
        .groupBy("category", "day")
        .agg(F.sum("units").alias("units"))
        .select(
            F.struct("category", "day").alias("point"),
            zero_if_null(F.sum("units").over(remaining_days_window)).alias("ahead"),
        )
    )
    traffic_after_change = F.lead("ahead").over(
        Window.partitionBy("product_id").orderBy("day")
    )
    exposure = prices.join(
        remaining_traffic, F.struct("category", "day") == F.col("point")
    ).select(
        "category",
        "product_id",
        F.col("unit_price").alias("price_then"),
        (F.col("ahead") - zero_if_null(traffic_after_change)).alias("traffic"),
    )
    by_product = Window.partitionBy("product_id")
    is_informative = (F.count("*").over(by_product) > 1) & (
        F.sum("units").over(by_product) > 0
    )
    return (
        exposure.unionByName(
            with_effective_prices(daily_sales, prices), allowMissingColumns=True
        )
        .groupBy("category", "product_id", F.col("price_then").alias("price"))
        .agg(
            zero_if_null(F.sum("units")).alias("units"),
            F.sum("traffic").alias("traffic"),
        )
        .where((F.col("price") > 0) & (F.col("traffic") > 0))
        .withColumn("informative", is_informative)
        .where("informative")
        .drop("informative")
    )


def _compute_likelihood_derivatives(levels: DataFrame) -> DataFrame:
    """Compute the likelihood's ``score`` and ``information`` per category and ``trial`` elasticity.

    The ``centre`` and ``step`` columns define the grid of trials. Product fixed effects are
    profiled out exactly, so each product contributes independently to the sums.
    """
    offsets = F.sequence(F.lit(-_GRID_STEPS_EACH_WAY), F.lit(_GRID_STEPS_EACH_WAY))
    grid = F.transform(offsets, lambda offset: F.col("centre") + offset * F.col("step"))
    # Normalise by the price that maximises price^trial, so the weights cannot overflow.
    reference_price = F.when(F.col("trial") < 0, F.col("lowest")).otherwise(
        F.col("highest")
    )
    log_price = F.log("price") - F.log(reference_price)
    weight = F.col("traffic") * F.exp(F.col("trial") * log_price)
    mean = F.sum(weight * log_price) / F.sum(weight)
    variance = F.sum(weight * log_price * log_price) / F.sum(weight) - mean * mean
    has_sales = F.col("units") > 0
    return (
        levels.withColumn("trial", F.explode(grid))
        .groupBy("category", "step", "trial", "product_id")
        .agg(
            F.count("*").alias("price_levels"),
            F.sum("units").alias("units_seen"),
            (F.sum(F.col("units") * log_price) - F.sum("units") * mean).alias(
                "own_score"
            ),
            (F.sum("units") * variance).alias("information"),
            F.bool_or(has_sales & (F.log("price") > F.log("lowest"))).alias(
                "sold_dear"
            ),
            F.bool_or(has_sales & (F.log("price") < F.log("highest"))).alias(
                "sold_cheap"
            ),
        )
        .groupBy("category", "step", "trial")
        .agg(
            F.count("*").alias("products"),
            F.sum("price_levels").alias("price_levels"),
            F.sum("units_seen").cast("bigint").alias("units"),
            F.sum("own_score").alias("score"),
            F.sum(F.col("own_score") ** 2).alias("scatter"),
            F.sum("information").alias("information"),
            (F.bool_or("sold_dear") & F.bool_or("sold_cheap")).alias("has_peak"),
        )
    )


def _find_nearest_trials(levels: DataFrame) -> DataFrame:
    """Return each category's trial nearest the maximum, with a ``next_step`` if not converged."""
    score, step = F.col("score"), F.col("step")
    window = Window.partitionBy("category").orderBy("trial")
    rises_before = F.lag(score).over(window) > 0
    falls_after = F.lead(score).over(window) <= 0
    # Null at a grid boundary when the maximum lies beyond it.
    is_bracketed = F.when(score > 0, falls_after).otherwise(rises_before)
    derivatives = _compute_likelihood_derivatives(levels).withColumn(
        "bracketed", is_bracketed
    )
    order_by = [F.col("bracketed").eqNullSafe(False), F.abs(score), "trial"]
    next_step = (
        F.when(~F.col("has_peak"), None)
        .when(F.col("bracketed").isNull(), step * _GRID_STEPS_EACH_WAY)
        .when(step > _GRID_STEP, step / _GRID_STEPS_EACH_WAY)
    )
    nearest_trials = first_per_key(derivatives, ["category"], order_by)
    return checkpointed(nearest_trials.withColumn("next_step", next_step))


def estimate_elasticities(levels: DataFrame) -> DataFrame:
    """Estimate each category's price elasticity and its standard error.

    The likelihood is unimodal, so a grid search is followed by one Newton step from the point
    nearest the maximum. The grid is widened, then narrowed again, only if the maximum lies outside
    it. The standard error is robust to overdispersion. Both values are null if there is no finite
    maximum, which happens when all sales were at the lowest prices or all at the highest.
    """
    by_product = Window.partitionBy("product_id")
    bounds = {
        "lowest": F.min("price").over(by_product),
        "highest": F.max("price").over(by_product),
    }
    levels = levels.withColumns(bounds)
    initial_grid = {"centre": F.lit(0.0), "step": F.lit(_GRID_STEP)}
    iterations = [_find_nearest_trials(levels.withColumns(initial_grid))]
    while not (unconverged := iterations[-1].dropna(subset="next_step")).isEmpty():
        grids = unconverged.selectExpr(
            "category", "trial AS centre", "next_step AS step"
        )
        iterations.append(_find_nearest_trials(levels.join(grids, "category")))
    information = F.col("information")
    estimate = F.col("trial") + F.try_divide("score", information)
    standard_error = F.when(
        F.col("products") > 1, F.try_divide(F.sqrt("scatter"), information)
    )
    return (
        union_all(iterations)
        .where(F.col("next_step").isNull())
        .select(
            "category",
            "products",
            "price_levels",
            "units",
            F.when(F.col("has_peak"), estimate).alias("elasticity"),
            F.when(F.col("has_peak"), standard_error).alias("standard_error"),
        )
    )
