"""Check each job's output columns against the documentation."""

import re
from pathlib import Path

from pyspark.sql import DataFrame

ROOT = Path(__file__).parents[1]

_DOCUMENTED_COLUMNS = dict(
    re.findall(r"(?m)^\| `(\w+)` \| (.*) \|$", (ROOT / "docs/results.md").read_text())
)


def assert_has_documented_columns(job_name: str, df: DataFrame) -> None:
    assert df.columns == re.findall(r"\w+", _DOCUMENTED_COLUMNS[job_name])
