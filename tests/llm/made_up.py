"""Synthetic texts and edge-case rows for testing the corpus operators."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ko ri tu mé zan lo vi shu ña pe dor qui fen ü".split()

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept root count first stop row spans words lines label item passage ids partition "
    "signature text_hash n_words failed_bits phrases path said pattern labels _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "nul\0byte and no\N{NO-BREAK SPACE}break, ÉCOLE école İß \N{TEDDY BEAR} e\N{COMBINING TILDE}",
    "x" * 70_000,
    "same " * 3_000,
    "line one\n\nline one\r\nline one\n \n \nline one",
]


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else w for i, w in enumerate(text.split(" "))
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def grams(sequence: list[str], size: int) -> list[tuple]:
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("theirs")))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs, with all conflicting columns."""
    return add_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    )


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table()
