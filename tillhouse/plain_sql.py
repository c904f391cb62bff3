"""Reference implementations of the jobs in single-node SQL (DuckDB) over the source tables.

Each query lives in the ``sql`` folder next to its job. It is the shortest exact definition of
the result, written without regard for scale, and the tests compare the job's output against it.
"""

from pathlib import Path


def plain_sql() -> dict[str, str]:
    """Return all reference queries, keyed by the name of the result they compute."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text() for path in files}
