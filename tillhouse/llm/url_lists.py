"""Point-in-time URL filtering against the blocklist and allowlist entries active at fetch time.

Timestamped additions and removals are converted to validity intervals, and an as-of join matches
each capture's host and path patterns to them. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import text_or_empty
from tillhouse.llm.joins import SALT_COLUMN, salt_skewed_keys
from tillhouse.session import checkpointed

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_REGEX = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)
_CAPTURE_COLUMNS = ["page_id", "url", "fetched_at"]


def _parse_url(url_col: str) -> dict[str, Column]:
    """Parse a URL column into lower-cased host ``labels`` and percent-decoded path ``segments``."""
    host, path = (
        F.regexp_extract(text_or_empty(url_col), _URL_REGEX, group) for group in (1, 2)
    )
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return {
        "labels": F.array_remove(F.split(F.lower(host), r"\."), ""),
        "segments": F.array_remove(F.split(F.rtrim(decoded), "/"), ""),
    }


def _build_pattern(labels: Column | str, segments: Column | str) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals per pattern and list; a null end is open-ended.

    An entry has ``list_name``, ``effect`` ('block' or 'allow'), ``pattern`` (a host, including its
    subdomains, and optional leading path segments), ``change`` ('add' or 'remove') and
    ``changed_at``. Adding a listed pattern or removing an unlisted one is a no-op, so duplicate
    rows are safe. A removal takes precedence over an addition with the same timestamp. Entries
    without a host, a timestamp, or a valid effect and change are ignored. A null list name is
    treated as its own list.
    """
    entry_keys = ["pattern", "n_labels", "n_segments", "list_name", "effect"]
    history_window = Window.partitionBy(*entry_keys).orderBy("valid_from")
    return (
        entries.where(F.col("effect").isin("block", "allow"))
        .where(F.col("change").isin("add", "remove"))
        .select(
            "list_name",
            "effect",
            (F.col("change") == "add").alias("listed"),
            F.col("changed_at").cast("timestamp").alias("valid_from"),
            *(part.alias(name) for name, part in _parse_url("pattern").items()),
        )
        .where(F.col("valid_from").isNotNull() & (F.size("labels") > 0))
        .withColumn("pattern", _build_pattern("labels", "segments"))
        .withColumns({"n_labels": F.size("labels"), "n_segments": F.size("segments")})
        .groupBy(*entry_keys, "valid_from")
        .agg(F.bool_and("listed").alias("listed"))
        .withColumn("was_listed", F.lag("listed", 1, False).over(history_window))
        .where("listed != was_listed")
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
        .where("listed")
        .select(*entry_keys, "valid_from", "valid_to")
    )


def _expand_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode captures into one row per covering ``pattern``, up to the longest listed lengths."""
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()

    def explode_lengths(
        array_col: str, min_length: int, max_length: int | None
    ) -> Column:
        upper_bound = F.least(F.size(array_col), F.lit(max_length or 0))
        return F.explode(
            F.sequence(F.least(F.lit(min_length), upper_bound), upper_bound)
        )

    host = F.slice(
        "labels", F.size("labels") - F.col("host_size") + 1, F.col("host_size")
    )
    return (
        captures.withColumns(_parse_url("url"))
        .withColumn("host_size", explode_lengths("labels", 1, max_labels))
        .withColumn("path_size", explode_lengths("segments", 0, max_segments))
        .select(
            *_CAPTURE_COLUMNS,
            _build_pattern(host, F.slice("segments", 1, "path_size")).alias("pattern"),
        )
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return a ``match`` for every entry active for one of a capture's patterns at fetch time.

    Captures and intervals are unioned and sorted by time per list entry, and the latest interval
    is forward-filled. The cost therefore scales with captures plus intervals, regardless of how
    often a pattern was added and removed.
    """
    hashed = candidates.withColumn("spread", F.xxhash64(*_CAPTURE_COLUMNS))
    salted, replicated = salt_skewed_keys(hashed, intervals, ["pattern"], "spread")
    entry_keys = ["pattern", SALT_COLUMN, "list_name", "effect"]
    rank = F.struct(
        -F.col("n_segments"), -F.col("n_labels"), F.col("effect") == "allow"
    )
    entry = F.struct("list_name", "effect", "pattern", "valid_from", "valid_to")
    interval_starts = replicated.select(
        *entry_keys,
        F.col("valid_from").alias("time"),
        F.struct(rank.alias("rank"), entry.alias("entry")).alias("interval"),
    )
    fetches = salted.join(
        replicated.select(entry_keys).distinct(), ["pattern", SALT_COLUMN]
    )
    as_of_window = (
        Window.partitionBy(entry_keys)
        .orderBy(F.asc_nulls_last("time"), F.isnull("interval"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    valid_to = F.col("match.entry.valid_to")
    return (
        fetches.withColumn("time", F.col("fetched_at"))
        .unionByName(interval_starts, allowMissingColumns=True)
        .withColumn("match", F.last("interval", ignorenulls=True).over(as_of_window))
        .where("interval IS NULL AND match IS NOT NULL")
        .where(valid_to.isNull() | (F.col("fetched_at") < valid_to))
        .select(*_CAPTURE_COLUMNS, "match")
    )


def screen_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per distinct ``page_id``, ``url`` and ``fetched_at`` with a ``blocked`` flag.

    Of the ``n_active`` entries matching the URL at fetch time, the most specific takes precedence:
    longest path, then longest host, then block over allow, then list name ascending. The result
    includes its ``list_name``, ``effect``, ``pattern``, ``valid_from`` and ``valid_to``, all null
    if no entry matches. A null or hostless URL matches nothing. A capture without a timestamp is
    checked against open-ended entries. Null ids pass through, and other columns are ignored.
    """
    intervals = checkpointed(build_validity_intervals(entries))
    captures = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp"))
    return (
        _as_of_join(_expand_candidate_patterns(captures, intervals), intervals)
        .unionByName(captures, allowMissingColumns=True)
        .groupBy(_CAPTURE_COLUMNS)
        .agg(F.count("match").alias("n_active"), F.min("match")["entry"].alias("entry"))
        .withColumn("blocked", F.col("entry.effect").eqNullSafe("block"))
        .select(*_CAPTURE_COLUMNS, "blocked", "n_active", "entry.*")
    )
