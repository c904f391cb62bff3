"""Substring deduplication: remove passages that already occur in a document with a lower id.

1. Compact windows group each document's passages by min-hash, under several hash functions.
2. A window whose min-hash several documents share is joined to the first window with that hash,
   its origin. A passage in a million documents thus yields a million rows rather than all pairs.
3. In a large corpus most single shingles have occurred before, so a passage's windows may all have
   different origins. Where two such windows overlap, the origin of their composite key is resolved.
4. An interval join finds the ranges where enough hashes point to the same position in the same
   source. These candidates are verified against the source's shingles.
5. A passage that is nearly covered by shared windows, but equals none of its sources, is
   deduplicated by its exact fingerprint.
6. Passages that share two min-hashes with an origin, but do not match it exactly, are variants.
   They are compared with the variants of all earlier documents.

As a result, every exact duplicate is found, and a passage is compared with every earlier one with
which it shares ``least_hashes`` min-hashes, regardless of which document contained them first.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import origins
from tillhouse.llm.arrays import RaggedArray, is_run_start, overlapping_pairs
from tillhouse.llm.batches import (
    rows_to_columns,
    select_id_and_text,
    map_batches,
    map_partitions,
    text_or_empty,
)
from tillhouse.llm.compact_windows import CompactWindows
from tillhouse.llm.intervals import (
    find_covered_ranges,
    compute_island_ids,
    assign_island_ids,
)
from tillhouse.llm.joins import (
    broadcast_if_small,
    semi_join_documents,
    salted_join,
    join_annotations,
)
from tillhouse.llm.scratch import Materializer, scratch_tables
from tillhouse.llm.variants import TOKEN_TYPE, find_near_duplicates, split_into_segments
from tillhouse.llm.words import Words, hash_shingles, split_words
from tillhouse.session import checkpointed, get_shuffle_partitions

BLOCK_TOKENS = 64
TEXT_BYTES_PER_BUCKET = 8 << 20

_MATCH_RANGES_SCHEMA = "doc_id long, first int, stop int, source_id long, source_first int, source_stop int"
_SPANS_SCHEMA = (
    "doc_id long, text_hash long, first_word int, stop_word int, first_byte int, stop_byte int, "
    "source_id long"
)
_TEXT_KEY = ["doc_id", "text_hash"]


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack spans into ``first`` (high 32 bits) and ``stop`` (low 32 bits)."""
    return spans >> 32, spans & 0xFFFFFFFF


def _windows(method: CompactWindows, batch: pa.RecordBatch) -> np.ndarray:
    tokens = hash_shingles(split_words(batch["text"]).hashes, method.shingle_words)
    keys, rows, starts, stops = method.windows(tokens)
    return np.column_stack(
        [keys, batch["doc_id"].to_numpy()[rows], starts << 32 | stops]
    )


def _request_single_origins(
    method: CompactWindows,
    chunk_windows: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    window_batches = (_windows(method, batch) for batch in batches)
    for chunk, windows in origins.chunks_of(window_batches, chunk_windows):
        yield from origins.build_origin_requests(chunk, windows, buckets)


def _overlap_windows(single_windows: np.ndarray) -> np.ndarray:
    """Return the pairwise window overlaps per document, except where the origins also overlap."""
    keys, doc_ids, spans, source_ids, source_spans = single_windows.T
    (starts, stops), (source_starts, source_stops) = _unpack_spans(
        spans
    ), _unpack_spans(source_spans)
    rows = np.cumsum(is_run_start(doc_ids))
    pairs = overlapping_pairs(rows << 32 | starts, rows << 32 | stops)
    is_disjoint = source_starts[pairs].max(axis=0) >= source_stops[pairs].min(axis=0)
    left, right = pairs[:, is_disjoint | (source_ids[pairs[0]] != source_ids[pairs[1]])]
    overlaps = starts[right] << 32 | np.minimum(stops[left], stops[right])
    return np.column_stack([keys[left] ^ keys[right], doc_ids[left], overlaps])


def _request_overlap_origins(buckets: int, received: pa.Table) -> Iterator[list]:
    chunk = received["chunk"][0].as_py()
    windows = origins.resolve_origins(received)
    keys, doc_ids, spans = windows.T[:3]
    windows = windows[np.lexsort((keys, spans, doc_ids))]
    windows = windows[is_run_start(*windows.T[:3])]
    yield origins.encode_packets("singles", windows, chunk)
    yield from origins.build_origin_requests(chunk, _overlap_windows(windows), buckets)


def _source_aligned_ranges(
    method: CompactWindows, matches: np.ndarray, hash_counts: np.ndarray
) -> list:
    """Return the ranges where enough hashes point to the same position in the same source."""
    order = np.lexsort((matches[:, 3], matches[:, 1]))
    _, doc_ids, spans, source_ids, source_spans = matches[order].T
    (starts, stops), (source_starts, source_stops) = _unpack_spans(
        spans
    ), _unpack_spans(source_spans)
    # Windows can represent the same pair of passages only if they allow the same alignment offset.
    offset_ranges = source_starts - stops, source_stops - starts
    island_ids = compute_island_ids(
        np.cumsum(is_run_start(doc_ids, source_ids)), *offset_ranges
    )
    *endpoints, members = find_covered_ranges(
        island_ids, starts, stops, hash_counts[order], method.least_hashes
    )
    group_starts = members.bounds[:-1]
    return [
        *(
            doc_ids[members.values[group_starts]],
            *endpoints,
            source_ids[members.values[group_starts]],
        ),
        np.minimum.reduceat(source_starts[members.values], group_starts),
        np.maximum.reduceat(source_stops[members.values], group_starts),
    ]


def _dense_match_ranges(method: CompactWindows, matches: np.ndarray) -> list:
    """Return the ranges where nearly every hash has an origin, regardless of source."""
    doc_ids, rows = np.unique(matches[:, 1], return_inverse=True)
    min_coverage = method.hashes - method.least_hashes + 1
    *endpoints, members = find_covered_ranges(
        rows, *_unpack_spans(matches[:, 2]), np.ones_like(rows), min_coverage
    )
    null_source_columns = [pa.nulls(len(members), pa.int64())] * 3
    return [
        doc_ids[rows[members.values[members.bounds[:-1]]]],
        *endpoints,
        *null_source_columns,
    ]


def _variant_only_ranges(matches: np.ndarray) -> list:
    """Convert windows to variant-only ranges: ``source_first`` is set but ``source_id`` is null."""
    nulls = pa.nulls(len(matches), pa.int64())
    return [
        matches[:, 1],
        *_unpack_spans(matches[:, 2]),
        nulls,
        _unpack_spans(matches[:, 4])[0],
        nulls,
    ]


def _chunk_candidate_ranges(
    method: CompactWindows, received: pa.Table
) -> Iterator[list]:
    single_windows = origins.decode_packets(received, "singles", 5)
    overlaps = origins.resolve_origins(received)
    windows = np.vstack([single_windows, overlaps])
    hash_counts = np.repeat([1, 2], [len(single_windows), len(overlaps)])
    has_earlier_doc = windows[:, 3] < windows[:, 1]
    yield _source_aligned_ranges(
        method, windows[has_earlier_doc], hash_counts[has_earlier_doc]
    )
    is_repeat = (windows[:, 1:3] != windows[:, 3:]).any(axis=1)
    yield _dense_match_ranges(method, single_windows[is_repeat[: len(single_windows)]])
    # Origins give no source within a document, or for more hashes than a composite key represents.
    yield _variant_only_ranges(
        windows[is_repeat & (~has_earlier_doc | (method.least_hashes > 2))]
    )


def _find_candidate_ranges(
    texts: DataFrame, method: CompactWindows, materialize: Materializer
) -> DataFrame:
    """Find ranges of passage starts to verify against a source, by fingerprint or as variants."""
    spark = texts.sparkSession
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    buckets = max(text_bytes // TEXT_BYTES_PER_BUCKET, get_shuffle_partitions(spark))
    request_singles = partial(
        _request_single_origins, method, origins.CHUNK_WINDOWS, buckets
    )
    with scratch_tables(spark) as materialize_temp:
        single_packets = materialize_temp(
            map_partitions(texts, request_singles, origins.PACKETS_SCHEMA)
        )
        request_overlaps = partial(_request_overlap_origins, buckets)
        overlap_packets = origins.exchange_packets(
            single_packets, request_overlaps, origins.PACKETS_SCHEMA, materialize_temp
        )
        return origins.exchange_packets(
            overlap_packets,
            partial(_chunk_candidate_ranges, method),
            _MATCH_RANGES_SCHEMA,
            materialize,
        )


def _shingle_tokens_32bit(words: Words, method: CompactWindows) -> RaggedArray:
    """Return shingle hashes truncated to 32 bits, which is enough to compare two passages."""
    tokens = hash_shingles(words.hashes, method.shingle_words)
    return tokens.with_values(tokens.values.astype(TOKEN_TYPE))


def _blocks(method: CompactWindows, batch: pa.RecordBatch) -> list:
    tokens = _shingle_tokens_32bit(split_words(batch["text"]), method)
    block_ids = RaggedArray.from_lists(batch["blocks"])
    positions = zip(block_ids.rows, block_ids.values * BLOCK_TOKENS, strict=True)
    blocks = [
        tokens[row][offset : offset + BLOCK_TOKENS].tobytes()
        for row, offset in positions
    ]
    return [
        *batch.select(["doc_id", "text_hash"]).take(block_ids.rows).columns,
        block_ids.values,
        blocks,
    ]


def _with_source_tokens(
    candidates: DataFrame,
    texts: DataFrame,
    method: CompactWindows,
    materialize: Materializer,
) -> DataFrame:
    """Collect ``checks`` per document: each candidate range with each source token block it needs.

    Each source is split into words only once, no matter how many documents copy from it.
    """
    last_token = F.col("source_stop") + method.width - 2
    block_bounds = (
        F.floor(token / BLOCK_TOKENS) for token in (F.col("source_first"), last_token)
    )
    requests = candidates.withColumn(
        "block", F.explode_outer(F.sequence(*block_bounds))
    )
    request_counts = materialize(
        requests.where("source_id IS NOT NULL").groupBy("source_id", "block").count()
    )
    requested_blocks = request_counts.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_list("block").alias("blocks")
    )
    blocks = map_batches(
        texts.join(
            broadcast_if_small(requested_blocks, request_counts.count()), "doc_id"
        ),
        partial(_blocks, method),
        "source_id long, source_hash long, block long, tokens binary",
    )
    check = F.struct(
        "source_id", "source_hash", "source_first", "first", "stop", "block", "tokens"
    )
    return (
        salted_join(
            requests, blocks, ["source_id", "block"], "doc_id", counts=request_counts
        )
        .unionByName(requests.where("source_id IS NULL"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(check)).alias("checks"))
    )


def _find_document_matches(
    method: CompactWindows, tokens: np.ndarray, checks: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document's matches and the start positions of its variant passages.

    A match has a ``first`` and ``stop`` word, a flag marking it as a verified copy, and a
    reference: the source id for a verified span, otherwise the passage's fingerprint.
    """
    verified = []
    needs_fingerprint, has_origin, is_exact_match = np.zeros(
        (3, max(len(tokens) - method.width + 1, 0)), bool
    )
    range_key = itemgetter("source_id", "first", "stop", "source_hash", "source_first")
    for (source_id, start, stop, _, source_start), blocks in groupby(checks, range_key):
        (needs_fingerprint if source_start is None else has_origin)[start:stop] = True
        if source_id is None:
            continue
        source_tokens = np.frombuffer(
            b"".join(block["tokens"] for block in blocks), tokens.dtype
        )
        exact_offsets, spans = method.copied(
            tokens[start : stop + method.width - 1], source_tokens
        )
        is_exact_match[start + exact_offsets] = True
        verified += [(*span, True, source_id) for span in (start + spans).tolist()]
    matches = np.array(verified, np.int64).reshape(-1, 4)
    variant_starts = np.flatnonzero(has_origin & ~is_exact_match)
    if not (starts := np.flatnonzero(needs_fingerprint & ~is_exact_match)).size:
        return matches, variant_starts
    endpoints = starts, starts + method.passage_words
    fingerprinted = np.column_stack(
        [*endpoints, np.zeros_like(starts), method.fingerprints(tokens)[starts]]
    )
    return np.concatenate([matches, fingerprinted]), variant_starts


def _build_span_columns(
    batch: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> list:
    """Build the ``_SPANS_SCHEMA`` columns except ``source_id`` for word ranges in ``rows``."""
    row_offsets = words.hashes.bounds[rows]
    return [
        *batch.select(_TEXT_KEY).take(rows).columns,
        *(
            starts,
            stops,
            words.starts[row_offsets + starts],
            words.stops[row_offsets + stops - 1],
        ),
    ]


def _verify_candidates(
    method: CompactWindows, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield verified spans with a source, passages with a fingerprint, and variants with tokens."""
    for batch in batches:
        words = split_words(batch["text"])
        tokens = _shingle_tokens_32bit(words, method)
        matches_by_doc, segments = [], []
        for row, doc in enumerate(batch.select([*_TEXT_KEY, "checks"]).to_pylist()):
            matches, variant_starts = _find_document_matches(
                method, tokens[row], doc["checks"]
            )
            matches_by_doc.append(matches)
            segments += [
                (doc["doc_id"], doc["text_hash"], start, stop, *[None] * 4, segment)
                for start, stop, segment in split_into_segments(
                    method, tokens[row], variant_starts
                )
            ]
        rows = np.repeat(
            np.arange(len(matches_by_doc)), [len(matches) for matches in matches_by_doc]
        )
        starts, stops, is_verified, references = np.concatenate(matches_by_doc).T
        yield [
            *_build_span_columns(batch, words, rows, starts, stops),
            *(
                pa.array(references, mask=is_verified == null_when)
                for null_when in (False, True)
            ),
            pa.nulls(len(rows), pa.binary()),
        ]
        yield rows_to_columns(segments, 9)


def _locate_spans(batch: pa.RecordBatch) -> list:
    spans = batch["spans"].flatten()
    rows = batch["spans"].value_parent_indices().to_numpy()
    starts, stops, source_ids = (column.to_numpy() for column in spans.flatten())
    return [
        *_build_span_columns(batch, split_words(batch["text"]), rows, starts, stops),
        source_ids,
    ]


def _with_byte_offsets(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each word span's byte offsets within its text."""
    span = F.struct("first_word", "stop_word", "source_id")
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(F.collect_list(span).alias("spans"))
    return map_batches(
        semi_join_documents(texts, spans).join(spans_by_text, _TEXT_KEY),
        _locate_spans,
        _SPANS_SCHEMA,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans in each text, keeping the lowest ``source_id``."""
    return (
        assign_island_ids(
            spans, _TEXT_KEY, F.col("first_word"), F.col("stop_word"), "island"
        )
        .groupBy(*_TEXT_KEY, "island")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("stop_word").alias("stop_word"),
            F.min("first_byte").alias("first_byte"),
            F.max("stop_byte").alias("stop_byte"),
            F.min("source_id").alias("source_id"),
        )
        .drop("island")
    )


def _find_exact_duplicates(passages: DataFrame, materialize: Materializer) -> DataFrame:
    """Find passages sharing a fingerprint with a lower ``doc_id``; the lowest is ``source_id``."""
    first_occurrences = materialize(
        passages.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("source_id"), F.count("*").alias("count"))
        .where("count > 1")
    )
    joined = salted_join(
        passages,
        first_occurrences.drop("count"),
        ["fingerprint"],
        "doc_id",
        counts=first_occurrences,
    )
    return joined.where("source_id < doc_id")


def find_repeated_spans(
    docs: DataFrame, method: CompactWindows = CompactWindows()
) -> DataFrame:
    """Find spans that are exact or near duplicates of text in a document with a lower id.

    Each row has ``doc_id``, the ``text_hash`` of its text, the half-open ranges ``first_word`` to
    ``stop_word`` and ``first_byte`` to ``stop_byte``, and the lowest ``source_id`` found for it.
    Spans never overlap or touch. Words are split on ASCII whitespace and compared verbatim.

    Repetition within a single document is not reported. Null texts, texts shorter than a passage
    and rows with a null id produce no spans and are never sources. Rows that share an id count as
    one document, with separate spans for each distinct text. Only ``doc_id`` and ``text`` are read.
    """
    texts = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    hashed_texts = texts.withColumn("text_hash", F.xxhash64("text"))
    with scratch_tables(docs.sparkSession) as materialize:
        candidates = _find_candidate_ranges(texts, method, materialize)
        checks = _with_source_tokens(candidates, hashed_texts, method, materialize)
        matches = materialize(
            map_partitions(
                semi_join_documents(hashed_texts, candidates).join(checks, "doc_id"),
                partial(_verify_candidates, method),
                f"{_SPANS_SCHEMA}, fingerprint long, tokens binary",
            )
        )
        segments = matches.where("tokens IS NOT NULL").drop("source_id")
        matches = matches.drop("tokens")
        exact_duplicates = _find_exact_duplicates(
            matches.where("fingerprint IS NOT NULL").drop("source_id"), materialize
        )
        spans = materialize(
            _merge_spans(
                matches.where("source_id IS NOT NULL").unionByName(exact_duplicates)
            )
        )
        near_duplicates = _with_byte_offsets(
            find_near_duplicates(segments, spans, method, materialize), hashed_texts
        )
        return checkpointed(_merge_spans(spans.unionByName(near_duplicates)))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from each row of ``docs``, returning ``doc_id``, the remaining ``text``, the
    removed ``spans`` and the full input ``row`` as a struct.

    Whitespace around a span is preserved. Texts without spans, including nulls, are unchanged.
    """
    span = F.struct("first_word", "stop_word", "first_byte", "stop_byte", "source_id")
    annotations = (
        spans.groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        .groupBy("doc_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("text_hash", "spans"))).alias(
                "by_text"
            )
        )
    )
    text = text_or_empty("row.text")
    text_spans = F.coalesce(F.try_element_at("by_text", F.xxhash64(text)), F.array())
    text_bytes = text.cast("binary")
    fragments = F.zip_with(
        F.concat(F.array(F.lit(0)), F.col("spans.stop_byte")),
        F.concat(F.col("spans.first_byte"), F.array(F.octet_length(text))),
        lambda start, stop: F.substring(text_bytes, start + 1, stop - start).cast(
            "string"
        ),
    )
    remaining_text = F.when(F.size("spans") > 0, F.array_join(fragments, "")).otherwise(
        F.col("row.text")
    )
    return (
        join_annotations(
            docs.select("doc_id", F.struct("*").alias("row")), checkpointed(annotations)
        )
        .withColumn("spans", text_spans)
        .select("doc_id", remaining_text.alias("text"), "spans", "row")
    )


def drop_repeated_passages(
    docs: DataFrame, method: CompactWindows = CompactWindows()
) -> DataFrame:
    """Remove duplicate spans from ``docs`` and drop rows this leaves blank, keeping all columns."""
    return (
        remove_spans(docs, find_repeated_spans(docs, method))
        .where((F.size("spans") == 0) | F.col("text").rlike(r"\S"))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )
