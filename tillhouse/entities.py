"""Definitions of the five entities loaded into the retail warehouse.

Source schemas, staging, validation rules, defaults and stored schemas are all derived from these
definitions, so adding a column or limit only requires changing this file.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

ROW_KEY = "row_key"
ROW_ID = "row_id"
MAX_RECEIPT_LENGTH = 200

# Join key between the sales and inventory fact tables.
INVENTORY_KEY = ["store_id", "product_id"]


@dataclass(frozen=True)
class Attribute:
    """A column loaded from the source.

    ``widened_to`` is the warehouse type, if wider than the source type. ``number_label`` marks a
    column that is a string in the source and in staging, and is cast to smallint on publishing.
    ``max_length`` is measured in code points, and ``default`` replaces null on publishing.
    """

    name: str
    source_type: str
    widened_to: str | None = None
    number_label: bool = False
    required: bool = False
    max_length: int | None = None
    default: int | str | None = None

    @property
    def staged_type(self) -> str:
        return self.widened_to or self.source_type

    @property
    def published_type(self) -> str:
        return "smallint" if self.number_label else self.staged_type


@dataclass(frozen=True)
class Entity:
    """A source table and its target warehouse table.

    A ``numbered`` entity stores its source key as the string ``row_key`` and assigns each row a
    surrogate key, ``row_id``. Other entities keep their source key unchanged.
    """

    name: str
    first_table: str
    batch_table: str
    published_table: str
    source_key: str
    attributes: tuple[Attribute, ...]
    numbered: bool = True

    @property
    def key(self) -> str:
        """The join key between staged and published rows."""
        return ROW_KEY if self.numbered else self.source_key

    @property
    def key_type(self) -> str:
        return "string" if self.numbered else "bigint"

    @property
    def attribute_names(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def source_schema(self) -> str:
        columns = ", ".join(f"{a.name} {a.source_type}" for a in self.attributes)
        return f"{self.source_key} bigint, {columns}"

    @property
    def batch_schema(self) -> str:
        return f"row_no bigint, batch_id bigint, copied_at timestamp_ntz, {self.source_schema}"

    @property
    def staged_schema(self) -> str:
        columns = ", ".join(f"{a.name} {a.staged_type}" for a in self.attributes)
        return f"{self.key} {self.key_type}, {columns}, row_batch bigint, row_created timestamp_ntz"

    @property
    def published_schema(self) -> str:
        key_columns = f"{self.key} {self.key_type}" + (
            f", {ROW_ID} bigint" if self.numbered else ""
        )
        columns = ", ".join(f"{a.name} {a.published_type}" for a in self.attributes)
        audit_columns = (
            "row_batch bigint, row_created timestamp_ntz, row_modified timestamp_ntz"
        )
        return f"{key_columns}, {columns}, {audit_columns}"


@dataclass(frozen=True, order=True)
class Batch:
    """A single load of one entity. ``started_at`` is a timezone-naive UTC timestamp."""

    batch_id: int
    started_at: datetime

    @classmethod
    def starting_now(cls, batch_id: int) -> "Batch":
        return cls(batch_id, datetime.now(UTC).replace(tzinfo=None))


# The initial full snapshots are not in the batch registry, so their timestamp is defined here.
FIRST_BATCH = Batch(0, datetime(2023, 1, 1))

CALENDAR = Entity(
    name="calendar",
    first_table="calendar_days",
    batch_table="calendar_batches",
    published_table="dim_calendar",
    source_key="datekey",
    attributes=(
        Attribute("cal_date", "date"),
        Attribute("cal_year", "string", number_label=True),
        Attribute("month_no", "string", number_label=True),
        Attribute("month_name", "string", max_length=10),
        Attribute("yyyy_mm", "string", max_length=7),
        Attribute("week_no", "string", number_label=True),
        Attribute("yyyy_ww", "string", max_length=7),
    ),
    numbered=False,
)

PRODUCTS = Entity(
    name="products",
    first_table="products",
    batch_table="product_batches",
    published_table="dim_product",
    source_key="product_id",
    attributes=(
        Attribute("product_name", "string", max_length=50),
        Attribute("category", "string", max_length=50, default="n/a"),
        Attribute("unit_cost", "decimal(18,2)", widened_to="decimal(19,2)", default=0),
        Attribute("unit_price", "decimal(18,2)", widened_to="decimal(19,2)", default=0),
    ),
)

STORES = Entity(
    name="stores",
    first_table="stores",
    batch_table="store_batches",
    published_table="dim_store",
    source_key="store_id",
    attributes=(
        Attribute("store_name", "string", required=True, max_length=50),
        Attribute("city", "string", required=True, max_length=50),
        Attribute("store_location", "string", required=True, max_length=50),
    ),
)

SALES = Entity(
    name="sales",
    first_table="receipt_lines",
    batch_table="receipt_line_batches",
    published_table="fact_sales",
    source_key="sale_id",
    attributes=(
        Attribute("sale_date", "date"),
        Attribute("store_id", "bigint", default=0),
        Attribute("product_id", "bigint", default=0),
        Attribute("units_sold", "smallint", default=0),
        Attribute("receipt", "string", max_length=MAX_RECEIPT_LENGTH, default="0"),
    ),
)

INVENTORY = Entity(
    name="inventory",
    first_table="inventory",
    batch_table="inventory_batches",
    published_table="fact_inventory",
    source_key="inventory_id",
    attributes=(
        Attribute("store_id", "bigint"),
        Attribute("product_id", "bigint"),
        Attribute("in_stock", "smallint", widened_to="int"),
    ),
)

ENTITIES = (CALENDAR, PRODUCTS, STORES, SALES, INVENTORY)
