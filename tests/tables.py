"""Helpers for writing test rows as Parquet source tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.entities import ENTITIES

_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

SCHEMAS = {
    **{entity.first_table: entity.source_schema for entity in ENTITIES},
    **{entity.batch_table: entity.batch_schema for entity in ENTITIES},
    "load_batches": "batch_id bigint, entity string, started_at timestamp_ntz",
}


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    fields = [column.split(" ") for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _TYPES[data_type]) for name, data_type in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(source_dir: Path, **tables: list[tuple] | None) -> str:
    """Write a source directory and return its path. Tables default to empty; None skips a table."""
    for table_name in SCHEMAS:
        if (rows := tables.get(table_name, [])) is not None:
            write_rows(source_dir / f"{table_name}.parquet", table_name, rows)
    return str(source_dir)
