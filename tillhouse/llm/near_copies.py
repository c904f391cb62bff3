"""Near-duplicate detection using MinHash LSH, verified edges and connected components.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Each signature band hashes to a bucket, whose members are compared with its representative.
3. The connected components of these edges resolve nearly every bucket in linear time.
4. If a bucket still spans several components, members outside the largest are compared with all
   others in tiles, so no matching pair that shares a bucket is missed. Sets are shuffled to the
   tiles as their symmetric difference from the bucket's representative, which is small for near
   duplicates, and each tile returns only the edges that merge components.

Candidate pairs are filtered by signature and then verified on their full shingle sets.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.batches import (
    rows_to_columns,
    select_id_and_text,
    map_batches,
    text_or_empty,
)
from tillhouse.llm.components import find_component_roots
from tillhouse.llm.joins import semi_join_documents, salted_join, anti_join_documents
from tillhouse.llm.minhash import SIGNATURE_TYPE, MinHash
from tillhouse.llm.scratch import Materializer, scratch_tables
from tillhouse.session import checkpointed

TILE_SIDE = 512


def _sketch_batch(method: MinHash, with_sets: bool, batch: pa.RecordBatch) -> list:
    sets = method.shingle_sets(batch["text"])
    digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
    full_sets = sets.to_binary() if with_sets else pa.nulls(len(sets))
    return [
        batch["doc_id"],
        sets.sizes,
        digests,
        method.signatures(sets).to_binary(),
        full_sets,
    ]


def _compute_sketches(texts: DataFrame, method: MinHash, with_sets: bool) -> DataFrame:
    schema = (
        "doc_id long, n_shingles long, digest binary, signature binary, shingles binary"
    )
    return map_batches(texts, partial(_sketch_batch, method, with_sets), schema)


def _get_bucket_members(
    sets: DataFrame, method: MinHash, store: Materializer
) -> DataFrame:
    """Pair each LSH ``bucket``'s representative (``first``) with every other ``doc_id`` in it."""
    band_bytes = method.hashes_per_band * SIGNATURE_TYPE.itemsize
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(method.bands)
    ]
    bands = sets.select("doc_id", F.explode(F.array(*buckets)).alias("bucket"))
    shared_buckets = store(
        bands.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("count"))
        .where("count > 1")
    )
    members = salted_join(
        bands, shared_buckets.drop("count"), ["bucket"], "doc_id", counts=shared_buckets
    )
    return store(members.where("doc_id > first"))


def _compare_pairs(method: MinHash, batch: pa.RecordBatch) -> list:
    signatures = (
        method.signature_rows(batch[name]) for name in ("signature", "first_signature")
    )
    sets, first_sets = (
        RaggedArray.from_binary(batch[n], np.uint64) for n in ("shingles", "first_set")
    )
    deltas = [
        np.setxor1d(sets[n], first_sets[n], assume_unique=True)
        for n in range(len(sets))
    ]
    is_similar = method.are_similar(
        sets.sizes + first_sets.sizes, np.array([*map(len, deltas)])
    )
    linked = method.signatures_agree(*signatures) & is_similar
    pair_keys = batch["doc_id"], batch["first"], batch["reference"]
    return [
        *pair_keys,
        linked,
        batch["signature"],
        sets.sizes,
        [delta.tobytes() for delta in deltas],
    ]


def _compare_to_representatives(
    pairs: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    """Compare each ``doc_id`` with ``first``, returning ``linked`` and the ``delta`` of their sets.

    ``reference`` distinguishes the shingle sets of a representative that has multiple texts.
    """
    members = candidates.select("doc_id", "signature", "shingles")
    representatives = candidates.select(*members.columns, F.xxhash64("digest")).toDF(
        "first", "first_signature", "first_set", "reference"
    )
    counts = pairs.groupBy("first").count()
    return map_batches(
        salted_join(
            pairs.join(members, "doc_id"),
            representatives,
            ["first"],
            "doc_id",
            counts=counts,
        ),
        partial(_compare_pairs, method),
        "doc_id long, first long, reference long, linked boolean, signature binary, size long, "
        "delta binary",
    )


def _find_component_links(
    tile: pa.StructArray, method: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield pairs of component roots connected within the tile, skipping redundant edges."""
    roots, sizes, is_probe = (
        np.array(tile.field(name)) for name in ("root", "size", "probing")
    )
    signatures = method.signature_rows(tile.field("signature"))
    deltas = RaggedArray.from_binary(tile.field("delta"), np.uint64)
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(~is_probe & (roots != roots[probe]))
        candidates = candidates[
            method.signatures_agree(signatures[candidates], signatures[probe])
        ]
        if not len(candidates):
            continue
        # The symmetric difference of two sets equals that of their deltas from a third set.
        candidate_deltas = deltas.take(candidates)
        overlap_sizes = candidate_deltas.where(
            np.isin(candidate_deltas.values, deltas[probe])
        ).sizes
        diff_sizes = candidate_deltas.sizes + len(deltas[probe]) - 2 * overlap_sizes
        matches = candidates[
            method.are_similar(sizes[candidates] + sizes[probe], diff_sizes)
        ]
        matched_roots = np.unique(roots[matches])
        yield from ((roots[probe], root) for root in matched_roots)
        roots[np.isin(roots, matched_roots)] = roots[probe]


def _compare_tiles(method: MinHash, batch: pa.RecordBatch) -> list:
    return rows_to_columns(
        [
            edge
            for tile in batch["tile"]
            for edge in _find_component_links(tile.values, method)
        ],
        2,
    )


def _assign_tiles(exhaustive: bool, seed: int) -> Column:
    """Assign all members to tiles as targets, and those outside the largest component as probes.

    Probes are compared with every block if ``exhaustive``, otherwise only with their own.
    """
    num_rows, num_columns = (
        F.ceil(F.col(name) / TILE_SIDE) for name in ("strays", "count")
    )
    own_row, own_column = (
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), n) for n in (num_rows, num_columns)
    )

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("probing")
        )

    if exhaustive:
        targets = F.transform(
            F.sequence(F.lit(0), num_rows - 1),
            lambda i: make_tile(i, own_column, False),
        )
        probes = F.transform(
            F.sequence(F.lit(0), num_columns - 1), lambda i: make_tile(own_row, i, True)
        )
    else:
        targets, probes = (
            F.array(make_tile(own_column, own_column, is_probe))
            for is_probe in (False, True)
        )
    return F.when(F.col("root") == F.col("main_root"), targets).otherwise(
        F.concat(targets, probes)
    )


def _find_split_buckets(member_roots: DataFrame) -> DataFrame:
    """Find buckets spanning multiple components. ``strays`` counts members outside the largest."""
    return (
        member_roots.groupBy("bucket", "root")
        .agg(F.count("*").alias("members"))
        .groupBy("bucket")
        .agg(
            F.sum("members").alias("count"),
            (F.sum("members") - F.max("members")).alias("strays"),
            F.max(F.struct("members", "root"))["root"].alias("main_root"),
        )
        .where("strays > 0")
    )


def _merge_bucket_components(
    roots: DataFrame,
    members: DataFrame,
    comparisons: DataFrame,
    method: MinHash,
    store: Materializer,
) -> DataFrame:
    """Return ``roots`` updated with the edges among each bucket's non-representative members.

    The exhaustive pass costs O(probes * members). While any bucket has more probes than fit in a
    tile, linear passes over random blocks run first, as long as each halves the probe count.
    """
    member = F.struct("root", "size", "probing", "signature", "delta")
    root = F.coalesce("root", "doc_id")
    prev_probe_count = math.inf
    for seed in count():
        member_roots = store(
            members.join(roots, "doc_id", "left").withColumn("root", root)
        )
        split_buckets = store(_find_split_buckets(member_roots))
        probe_count = (
            split_buckets.where(F.col("strays") > TILE_SIDE)
            .agg(F.sum("strays"))
            .first()[0]
        )
        exhaustive = probe_count is None or 2 * probe_count > prev_probe_count
        tiles = (
            salted_join(
                member_roots, split_buckets, ["bucket"], "doc_id", counts=split_buckets
            )
            .join(comparisons, ["doc_id", "first"])
            .select("*", F.inline(_assign_tiles(exhaustive, seed)))
            .groupBy("bucket", "reference", "row", "column")
            .agg(F.collect_list(member).alias("tile"))
        )
        new_edges = store(
            map_batches(tiles, partial(_compare_tiles, method), "one long, other long")
        )
        if not new_edges.isEmpty():
            roots = find_component_roots(roots.union(new_edges), store)
        if exhaustive:
            return roots
        prev_probe_count = probe_count


def _find_duplicate_roots(
    texts: DataFrame, sketches: DataFrame, method: MinHash, store: Materializer
) -> DataFrame:
    sets = store(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("count"))
    )
    representatives = sets.where("count > 1").select(
        "digest", F.col("doc_id").alias("other_id")
    )
    exact_edges = salted_join(
        sketches.select("digest", "doc_id"),
        representatives,
        ["digest"],
        "doc_id",
        counts=sets,
    ).drop("digest")

    members = _get_bucket_members(sets, method, store)
    pairs = store(members.select("doc_id", "first").distinct())
    candidate_ids = store(
        pairs.select(F.explode(F.array(*pairs.columns)).alias("doc_id")).distinct()
    )
    candidates = store(
        _compute_sketches(
            semi_join_documents(texts, candidate_ids), method, with_sets=True
        ).distinct()
    )
    comparisons = store(_compare_to_representatives(pairs, candidates, method))
    roots = find_component_roots(
        exact_edges.union(comparisons.where("linked").select(pairs.columns)), store
    )
    return _merge_bucket_components(roots, members, comparisons, method, store)


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each ``doc_id``.

    ``component_id`` is the smallest id in the document's connected component, and only that id is
    ``kept``. Null, empty or blank text has no shingles and matches nothing. Rows that share an id
    count as one document, which matches on any of its texts and reports the largest shingle count.
    Rows with a null id are excluded. Only ``doc_id`` and ``text`` are read.
    """
    texts = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, method, with_sets=False))
        component = F.coalesce("root", "doc_id")
        return checkpointed(
            sketches.groupBy("doc_id")
            .agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows"))
            .join(
                _find_duplicate_roots(texts, sketches, method, store), "doc_id", "left"
            )
            .withColumns(
                {"component_id": component, "kept": component == F.col("doc_id")}
            )
            .select("doc_id", "n_shingles", "component_id", "kept", "n_rows")
        )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs`` to the smallest ``doc_id`` in each group, preserving all columns.

    If rows share a retained id, one with the maximum text is kept. Rows with null ids are all kept.
    """
    groups = find_near_duplicate_groups(docs, method)
    unique_docs = anti_join_documents(docs, groups.where("NOT kept OR n_rows > 1"))
    duplicate_id_docs = semi_join_documents(docs, groups.where("kept AND n_rows > 1"))
    max_text_row = F.max_by(F.struct("*"), text_or_empty("text")).alias("row")
    return unique_docs.union(
        duplicate_id_docs.groupBy("doc_id").agg(max_text_row).select("row.*")
    )
