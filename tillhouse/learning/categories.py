"""Predict missing product categories with naive Bayes on names and basket co-occurrence."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.baskets.contents import get_basket_lines
from tillhouse.functions.text import NOT_AVAILABLE, normalize_text
from tillhouse.operators.versions import first_per_key
from tillhouse.session import checkpointed

_HASHED_FEATURES = 2**16
_SMOOTHING = 0.05


def _top_cooccurring_label(sales: DataFrame, product_labels: DataFrame) -> DataFrame:
    """Return the training label that co-occurs with each product in the most baskets.

    Only labels on other products count. They are aggregated per basket first to avoid generating
    product pairs.
    """
    basket_items = checkpointed(
        get_basket_lines(sales)
        .distinct()
        .join(product_labels.select("product_id", "training_label"), "product_id")
    )
    label_counts = (
        basket_items.dropna(subset="training_label")
        .groupBy("basket", F.col("training_label").alias("company"))
        .count()
    )
    other_item_count = F.col("count") - F.col("company").eqNullSafe(
        F.col("training_label")
    ).cast("int")
    cooccurrences = (
        basket_items.join(label_counts, "basket")
        .where(other_item_count > 0)
        .groupBy("product_id", "company")
        .agg(F.count("*").alias("baskets"))
    )
    return first_per_key(
        cooccurrences, ["product_id"], [F.desc("baskets"), "company"]
    ).drop("baskets")


def _feature_tokens() -> Column:
    """Tokenize the product name and append the top co-occurring label as an extra token."""
    name_tokens = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"([\p{L}\p{M}\p{N}]+)")
    )
    cooccurrence_token = F.concat(F.lit("sold with "), "company")
    return F.array_compact(
        F.array_append(F.coalesce(name_tokens, F.array()), cooccurrence_token)
    )


def predict_categories(
    products: DataFrame, sales: DataFrame, is_held_out: Column
) -> DataFrame:
    """Return a ``predicted_category`` for unlabelled products and those matching ``is_held_out``.

    Held-out labels are masked before feature extraction and training, so they can be used to
    evaluate the model without leakage. Predictions are null if there are no training labels.
    """
    label = F.when(
        ~normalize_text("category").isin("", NOT_AVAILABLE), normalize_text("category")
    )
    product_labels = products.select(
        "product_id",
        "product_name",
        label.alias("known_category"),
        F.when(~is_held_out, label).alias("training_label"),
    )
    product_features = checkpointed(
        product_labels.join(
            _top_cooccurring_label(sales, product_labels), "product_id", "left"
        ).withColumn("clues", _feature_tokens())
    )
    training_data = product_features.where(F.col("training_label").isNotNull())
    inference_data = product_features.where(F.col("training_label").isNull()).drop(
        "training_label"
    )
    if training_data.isEmpty():
        predictions = inference_data.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    else:
        model = Pipeline(
            stages=[
                StringIndexer(inputCol="training_label", outputCol="label"),
                HashingTF(
                    inputCol="clues", outputCol="features", numFeatures=_HASHED_FEATURES
                ),
                NaiveBayes(smoothing=_SMOOTHING),
            ]
        ).fit(training_data)
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=model.stages[0].labels,
        )
        predictions = label_decoder.transform(model.transform(inference_data))
    return predictions.select("product_id", "known_category", "predicted_category")
