"""SQL views over the star schema for ad hoc queries."""

from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES
from tillhouse.sources.copies import StarSchema

_NAME_COLUMNS = {
    "month_name",
    "product_name",
    "category",
    "store_name",
    "city",
    "store_location",
}
_NAME_COLLATION = "UTF8_LCASE_RTRIM"


def create_views(star: StarSchema) -> None:
    """Register ``fact_sales``, ``dim_product`` and the other tables as temporary views.

    Views are keyed by source id. Name columns are collated to compare and group as in the reports,
    so ``month_name = 'april'`` matches April. Receipts are matched exactly. Tables that were never
    loaded are skipped.
    """
    for entity in filter(star.has, ENTITIES):
        name_cols = _NAME_COLUMNS.intersection(entity.attribute_names)
        collated = {name: F.collate(name, _NAME_COLLATION) for name in name_cols}
        star.rows(entity).withColumns(collated).createOrReplaceTempView(
            entity.published_table
        )
