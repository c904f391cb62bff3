"""Near-duplicate search for passages that share min-hashes with a first occurrence but differ.

This is an exact similarity join: none of its filters produces false negatives.

1. Deduplicate identical text segments into one variant, assigned to the lowest document id.
2. Find each shingle's origin, the first variant containing it. A late origin implies rarity.
3. Apply prefix filtering: two similar passages share one of the rarest shingles of each, and so
   its origin. Each variant is indexed by these origins and probes them where it still has
   removable words.
4. Compare each probe with every earlier variant indexed by the same origin, one tile at a time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import origins
from tillhouse.llm.arrays import RaggedArray, find_indices, merge_ranges, concat_ranges
from tillhouse.llm.batches import rows_to_columns, map_batches, map_groups
from tillhouse.llm.compact_windows import CompactWindows
from tillhouse.llm.joins import salted_join
from tillhouse.llm.scratch import Materializer, scratch_tables
from tillhouse.session import get_shuffle_partitions

SEGMENT_STRIDE = 128
TILE_SIDE = 512
TOKEN_TYPE = np.dtype("<u4")

_MEMBER_SCHEMA = (
    "origin long, probing boolean, doc_id long, variant long, tokens binary, uncut binary, "
    "fewest int"
)


def split_into_segments(
    method: CompactWindows, tokens: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, int, bytes]]:
    """Yield overlapping (first word, end word, tokens) segments of the passages at ``starts``."""
    for start, stop in zip(*merge_ranges(starts, starts + 1), strict=True):
        for offset in range(start, max(stop - method.width, start + 1), SEGMENT_STRIDE):
            last = min(offset + SEGMENT_STRIDE + method.width, stop) - 1
            yield offset, last + method.passage_words, tokens[
                offset : last + method.width
            ].tobytes()


def _window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the set flags in each sliding window of ``width`` along the first axis."""
    prefix_sums = np.zeros((len(flags) + 1, *flags.shape[1:]), np.int32)
    np.cumsum(flags, axis=0, dtype=np.int32, out=prefix_sums[1:])
    return prefix_sums[width:] - prefix_sums[:-width]


def _sorted_token_sets(
    method: CompactWindows, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's tokens in ascending order and their running distinct count."""
    sorted_tokens = np.sort(sliding_window_view(tokens, method.width), axis=1)
    is_new = np.ones(sorted_tokens.shape, bool)
    is_new[:, 1:] = sorted_tokens[:, 1:] != sorted_tokens[:, :-1]
    return sorted_tokens, np.cumsum(is_new, axis=1)


def _removable_word_mask(
    method: CompactWindows,
    matches: np.ndarray,
    set_sizes: np.ndarray,
    min_sizes: np.ndarray | int = 0,
) -> np.ndarray:
    """Return a word-by-source mask of the words that may be removable, based on token overlap.

    ``matches`` has a row per token and a column per source. ``set_sizes`` holds each passage's
    distinct token count, and ``min_sizes`` the minimum such count in each source.
    """
    overlap = _window_sums(matches, method.width)
    threshold = method.similarity_percent
    union_sizes = set_sizes[:, None].astype(np.int32) + np.maximum(
        min_sizes - overlap, 0
    )
    meets_threshold = 100 * overlap >= threshold * union_sizes
    positions = np.arange(len(matches) + method.shingle_words - 1)[:, None]
    start = meets_threshold.argmax(axis=0)
    stop = len(matches) - meets_threshold[::-1].argmax(axis=0)
    matches = (
        matches
        & (positions[: len(matches)] >= start)
        & (positions[: len(matches)] < stop)
    )
    start = matches.argmax(axis=0)
    stop = len(positions) - matches[::-1].argmax(axis=0)
    is_candidate = meets_threshold.any(axis=0) & (stop - start >= method.passage_words)
    return is_candidate & (positions >= start) & (positions < stop)


def _request_token_origins(buckets: int, variants: pa.Table) -> Iterator[list]:
    tokens = RaggedArray.from_binary(variants["tokens"], TOKEN_TYPE)
    locations = (
        np.repeat(variants[name].to_numpy(), tokens.sizes)
        for name in ("doc_id", "place")
    )
    windows = np.column_stack([tokens.values, *locations])
    yield next(
        origins.build_origin_requests(variants["chunk"][0].as_py(), windows, buckets)
    )


def _find_mostly_shared_rows(
    method: CompactWindows, tokens: RaggedArray, is_shared: np.ndarray
) -> np.ndarray:
    """Return rows where a passage has few enough tokens unique to its document to allow a match."""
    unshared = np.flatnonzero(~is_shared)
    is_novel = np.zeros(len(is_shared), bool)
    is_novel[
        unshared[
            np.unique((tokens.rows << 32 | tokens.values)[unshared], return_index=True)[
                1
            ]
        ]
    ] = True
    starts = concat_ranges(tokens.bounds[:-1], tokens.sizes - method.width + 1)
    unshared_counts = _window_sums(is_novel, method.width)[starts]
    is_mostly_shared = (
        100 * unshared_counts <= (100 - method.similarity_percent) * method.width
    )
    return np.unique(tokens.row_at(starts[is_mostly_shared]))


def _index_by_origin(method: CompactWindows, received: pa.Table) -> Iterator[list]:
    variants = received.filter(pc.is_null(received["kind"]))
    tokens = RaggedArray.from_binary(variants["tokens"], TOKEN_TYPE)
    responses = origins.decode_packets(received, "answered", 5)[:, [0, 4, 3]]
    if not len(responses):
        return
    # Every chunk uses the same ranking: tokens without an origin first, then by origin descending.
    known_tokens, positions, source_ids = responses[np.lexsort(responses.T)[::-1]].T
    indices = find_indices(tokens.values.astype(np.int64), known_tokens)
    ranks = tokens.with_values(
        np.where(indices >= 0, indices, ~tokens.values.astype(np.int64))
    )
    keys = source_ids << 20 ^ positions
    rows = _find_mostly_shared_rows(method, tokens, indices >= 0)
    records = (
        variants.select(["doc_id", "variant", "tokens", "cut"]).take(rows).to_pylist()
    )
    members = []
    for row, record in zip(rows, records, strict=True):
        sorted_ranks, counts = _sorted_token_sets(method, ranks[row])
        max_mismatches = (100 - method.similarity_percent) * counts[:, -1:] // 100
        in_prefix = (counts <= max_mismatches + 1) & (sorted_ranks >= 0)
        uncut = np.ones(len(sorted_ranks) + method.passage_words - 1, bool)
        for start, stop in record["cut"]:
            uncut[start:stop] = False
        seen_earlier = (ranks[row] >= 0) & (
            source_ids.take(ranks[row], mode="clip") < record["doc_id"]
        )
        uncut &= _removable_word_mask(method, seen_earlier[:, None], counts[:, -1])[
            :, 0
        ]
        probe_ranks = sorted_ranks[
            in_prefix & (_window_sums(uncut, method.passage_words) > 0)[:, None]
        ]
        probe_keys = set(
            keys[probe_ranks[source_ids[probe_ranks] < record["doc_id"]]].tolist()
        )
        member = (
            record["doc_id"],
            record["variant"],
            record["tokens"],
            uncut.tobytes(),
            counts[:, -1].min(),
        )
        members += [
            (key, key in probe_keys, *member)
            for key in set(keys[sorted_ranks[in_prefix]].tolist())
        ]
    yield rows_to_columns(members, 7)


def _build_origin_index(
    variants: DataFrame, method: CompactWindows, store: Materializer
) -> DataFrame:
    """Index variants by each ``origin`` of their rarest shingles, with a ``probing`` flag."""
    spark = variants.sparkSession
    token_bytes = variants.agg(F.zeroifnull(F.sum(F.octet_length("tokens")))).first()[0]
    num_chunks = max(
        token_bytes // TOKEN_TYPE.itemsize // origins.CHUNK_WINDOWS,
        get_shuffle_partitions(spark),
    )
    chunked = variants.withColumn("chunk", F.pmod("variant", F.lit(num_chunks)))
    requests = map_groups(
        chunked,
        "chunk",
        partial(_request_token_origins, num_chunks),
        origins.PACKETS_SCHEMA,
    )
    with scratch_tables(spark) as temp_store:
        responses = temp_store(
            map_groups(requests, "bucket", origins.answer, origins.PACKETS_SCHEMA)
        )
        received = responses.unionByName(chunked, allowMissingColumns=True)
        return store(
            map_groups(
                received, "chunk", partial(_index_by_origin, method), _MEMBER_SCHEMA
            )
        )


def _covers_uncut_word(
    method: CompactWindows, matches: np.ndarray, uncut: np.ndarray
) -> np.ndarray:
    """Check, per source, whether an uncut word lies between its first and last matching token."""
    prefix_sums = np.append(0, np.cumsum(uncut))
    return (
        prefix_sums[len(uncut) - matches[::-1].argmax(axis=0)]
        > prefix_sums[matches.argmax(axis=0)]
    )


def _find_duplicates_in_tile(
    tile: pa.StructArray, method: CompactWindows
) -> Iterator[tuple]:
    """Yield the duplicate spans of the tile's probes, skipping sources that cover no new words."""
    doc_ids, variants, is_probe = (
        np.array(tile.field(n)) for n in ("doc_id", "variant", "probing")
    )
    tokens = RaggedArray.from_binary(tile.field("tokens"), TOKEN_TYPE)
    uncut_masks = RaggedArray.from_binary(tile.field("uncut"), bool)
    min_sizes = np.array(tile.field("fewest"))
    build_rows = np.lexsort((variants, doc_ids))
    build_rows = build_rows[~is_probe[build_rows]]
    token_ids = tokens.with_values(np.unique(tokens.values, return_inverse=True)[1])
    build_tokens = token_ids.take(build_rows)
    inverted_index = RaggedArray.of_sizes(
        build_tokens.rows[np.argsort(build_tokens.values)],
        np.bincount(build_tokens.values, minlength=len(token_ids.values)),
    )
    for probe in np.flatnonzero(is_probe):
        postings = inverted_index.take(token_ids[probe])
        uncut = uncut_masks[probe].copy()
        matches = np.zeros((len(postings), len(build_rows)), bool)
        matches[postings.rows, postings.values] = True
        is_candidate = (doc_ids[build_rows] < doc_ids[probe]) & _covers_uncut_word(
            method, matches, uncut
        )
        if not is_candidate.any():
            continue
        sources = build_rows[is_candidate]
        set_sizes = _sorted_token_sets(method, tokens[probe])[1][:, -1]
        removable = _removable_word_mask(
            method, matches[:, is_candidate], set_sizes, min_sizes[sources]
        )
        pending = np.flatnonzero(removable[uncut].any(axis=0))
        while len(pending):
            source, pending = sources[pending[0]], pending[1:]
            for start, stop in method.copied(tokens[probe], tokens[source])[1].tolist():
                if uncut[start:stop].any():
                    uncut[start:stop] = False
                    pending = pending[removable[uncut][:, pending].any(axis=0)]
                    yield doc_ids[probe], variants[probe], start, stop, doc_ids[source]


def _compare_tiles(method: CompactWindows, batch: pa.RecordBatch) -> list:
    return rows_to_columns(
        [
            span
            for tile in batch["tile"]
            for span in _find_duplicates_in_tile(tile.values, method)
        ],
        5,
    )


def _assign_tiles() -> Column:
    """Assign a member to its tile column as build side and, if probing, its tile row as probe."""
    num_rows, num_columns = (
        F.ceil(F.col(name) / TILE_SIDE) for name in ("probes", "count")
    )
    member_row, member_column = (
        F.pmod("variant", count) for count in (num_rows, num_columns)
    )

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("probing")
        )

    build_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1), lambda i: make_tile(i, member_column, False)
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), num_columns - 1), lambda i: make_tile(member_row, i, True)
    )
    return F.when(F.col("probing"), F.concat(build_tiles, probe_tiles)).otherwise(
        build_tiles
    )


def _with_cut_ranges(segments: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the segment-relative ``cut`` word ranges and a ``variant`` hash to ``segments``."""
    start = F.col("first_word")
    stop = F.col("stop_word")
    join_keys = ["doc_id", "text_hash"]
    spans_by_doc = spans.groupBy(*join_keys).agg(
        F.collect_list(F.array(start, stop)).alias("cut")
    )
    overlapping = F.filter("cut", lambda span: (span[0] < stop) & (span[1] > start))
    relative_ranges = F.transform(
        overlapping,
        lambda s: F.array(F.greatest(s[0], start) - start, F.least(s[1], stop) - start),
    )
    return (
        segments.join(spans_by_doc, join_keys, "left")
        .withColumn("cut", F.coalesce(F.sort_array(relative_ranges), F.array()))
        .withColumn("variant", F.xxhash64("tokens", "cut"))
    )


def find_near_duplicates(
    segments: DataFrame, spans: DataFrame, method: CompactWindows, store: Materializer
) -> DataFrame:
    """Find near duplicates of lower-id ``segments`` that cover words not already in ``spans``.

    Both inputs and the result have ``doc_id``, ``text_hash``, ``first_word`` and ``stop_word``.
    ``segments`` also has ``tokens``, and the result has ``source_id``. ``spans`` must cover every
    exact duplicate.
    """
    segments = _with_cut_ranges(segments, spans)
    first_seen = F.min(F.struct("doc_id", F.col("first_word").alias("place"))).alias(
        "first"
    )
    variants = (
        segments.groupBy("variant", "tokens", "cut")
        .agg(first_seen)
        .select("*", "first.*")
    )
    members = _build_origin_index(store(variants.drop("first")), method, store)
    origin_counts = store(
        members.groupBy("origin")
        .agg(F.count("*").alias("count"), F.count_if("probing").alias("probes"))
        .where("probes > 0 AND count > 1")
    )
    member_cols = ["doc_id", "variant", "tokens", "uncut", "fewest"]
    tile_keys = ["origin", "row", "column"]
    tiles = (
        salted_join(members, origin_counts, ["origin"], "variant", counts=origin_counts)
        .select("origin", *member_cols, F.inline(_assign_tiles()))
        .repartition(get_shuffle_partitions(segments.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list(F.struct(*member_cols, "probing")).alias("tile"))
    )
    schema = "doc_id long, variant long, first int, stop int, source_id long"
    duplicates = store(
        map_batches(tiles, partial(_compare_tiles, method), schema)
        .groupBy("doc_id", "variant", "first", "stop")
        .agg(F.min("source_id").alias("source_id"))
    )
    word_bounds = (
        (F.col("first_word") + F.col(bound)).alias(f"{bound}_word")
        for bound in ("first", "stop")
    )
    matched_segments = segments.join(duplicates, ["doc_id", "variant"])
    return store(
        matched_segments.select("doc_id", "text_hash", *word_bounds, "source_id")
    )
