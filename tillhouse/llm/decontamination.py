"""Detect verbatim, edited or paraphrased benchmark items in training documents.

1. One pass over the corpus counts occurrences of the benchmark's words.
2. An item's seeds are its n-grams that are unlikely to occur by chance, given these counts. Rarity
   is based on word counts rather than n-gram counts, so a widely leaked item keeps its seeds.
3. A second pass extracts the passages around seeds, which are joined to the items on the seed.
4. Smith-Waterman alignment scores each passage against each item that it shares a seed with.

Only Bloom filters of bounded size are broadcast, so the benchmark may be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.alignment import MATCH, local_alignment
from tillhouse.llm.arrays import RaggedArray, find_indices, merge_ranges, rolling_hashes
from tillhouse.llm.batches import rows_to_columns, select_id_and_text, map_batches
from tillhouse.llm.bloom import build_bloom_filter, probe_bloom_filter
from tillhouse.llm.joins import salted_join, anti_join_documents
from tillhouse.llm.scratch import Materializer, scratch_tables
from tillhouse.llm.words import ASCII_NON_ALPHANUMERIC, hash_shingles, split_words
from tillhouse.session import checkpointed


@dataclass(frozen=True)
class SeededAlignment:
    """Seed selection and alignment thresholds for leak detection.

    An n-gram of ``seed_words`` words is a seed if it is expected by chance less than once in
    ``2 ** seed_bits`` words, or if it is in the rarer half of its item's n-grams. Similarity is the
    alignment score divided by the item's self-alignment score, so 0.5 means half the item verbatim,
    or all of it with every third word changed. The denominator is capped at ``ample_words`` words.
    A leak must score at least as much as ``least_words`` matching words. A shorter item must match
    in full: its whole word sequence is its only seed, provided that it is expected by chance less
    than once in ``2 ** seed_bits`` words.
    """

    seed_words: int = 3
    seed_bits: float = 23.0
    min_similarity: float = 0.5
    least_words: int = 8
    ample_words: int = 100


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash lowercased alphanumeric runs so that matching ignores case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return split_words(normalized, ASCII_NON_ALPHANUMERIC).hashes


def _to_signed_lists(hashes: RaggedArray) -> pa.Array:
    return hashes.with_values(hashes.values.view(np.int64)).to_lists()


def _tokenize_items(method: SeededAlignment, batch: pa.RecordBatch) -> list:
    words = _hash_normalized_words(batch["text"])
    ngrams = hash_shingles(words, method.seed_words)
    seeds = [
        (
            rolling_hashes(words[row], size)
            if 0 < size < method.least_words
            else ngrams[row]
        )
        for row, size in enumerate(words.sizes)
    ]
    return [
        batch["item"],
        _to_signed_lists(words),
        [hashes.view(np.int64) for hashes in seeds],
    ]


def _count_words(wanted: Broadcast, batch: pa.RecordBatch) -> list:
    """Count each word that passes the Bloom filter, totalling all others under a null word."""
    words = _hash_normalized_words(batch["text"]).values
    matched = words[probe_bloom_filter(wanted.value, words)].view(np.int64)
    distinct, counts = np.unique(matched, return_counts=True)
    return [[*distinct.tolist(), None], np.append(counts, len(words) - len(matched))]


def _select_rare_seeds(
    items: DataFrame,
    texts: DataFrame,
    method: SeededAlignment,
    materialize: Materializer,
) -> DataFrame:
    """Return distinct ``(seed, item)`` pairs for each item's rare n-grams."""
    words = items.select("item", F.posexplode(F.arrays_zip("words", "grams"))).select(
        "item",
        "pos",
        F.col("col.words").alias("word"),
        F.col("col.grams").alias("seed"),
    )
    count_batch = partial(_count_words, build_bloom_filter(words, "word"))
    word_counts = materialize(
        map_batches(texts, count_batch, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    total_words = word_counts.agg(F.sum("uses")).first()[0] or 0
    surprisal = F.log2((total_words + 1) / (F.zeroifnull("uses") + 1))
    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("pos").rowsBetween(0, method.seed_words - 1)
    item_bits, ngram_bits = (
        F.sum(surprisal).over(window) for window in (item_window, ngram_window)
    )
    return materialize(
        salted_join(words, word_counts, ["word"], "item", "left")
        .withColumn("short", F.count("*").over(item_window) < method.least_words)
        .withColumn("bits", F.when(F.col("short"), item_bits).otherwise(ngram_bits))
        .where(F.col("seed").isNotNull())
        .withColumn("rank", F.percent_rank().over(item_window.orderBy(F.desc("bits"))))
        .where(
            (F.col("bits") >= method.seed_bits)
            | (~F.col("short") & (F.col("rank") <= 0.5))
        )
        .select("seed", "item")
        .distinct()
    )


def _extension_radius(item_words: int) -> int:
    """Return how many words to search on each side of a seed, allowing for insertions."""
    return 2 * item_words


def _passages_around_hits(
    words: np.ndarray, seeds: np.ndarray, hits: np.ndarray, reach: int
) -> Iterator[tuple]:
    for start, stop in zip(
        *merge_ranges(np.maximum(hits - reach, 0), hits + reach), strict=True
    ):
        hit_slice = slice(*np.searchsorted(hits, [start, stop]))
        yield start, words[start:stop].tobytes(), hits[hit_slice] - start, seeds[
            hit_slice
        ]


def _find_seed_hits(
    words: RaggedArray, ngram_size: int, seeds: Broadcast
) -> np.ndarray:
    """Return rows ``text``, ``word`` and ``seed`` for the n-grams that pass the Bloom filter."""
    ngrams = hash_shingles(words, ngram_size)
    indices = probe_bloom_filter(seeds.value, ngrams.values)
    rows = ngrams.row_at(indices)
    return np.stack(
        [rows, indices - ngrams.bounds[rows], ngrams.values[indices].view(np.int64)]
    )


def _extract_passages(
    sizes: set[int], seeds: Broadcast, reach: int, batch: pa.RecordBatch
) -> list:
    words = _hash_normalized_words(batch["text"])
    all_hits = np.hstack(
        [_find_seed_hits(words, size, seeds) for size in sorted(sizes)]
    )
    rows, word_offsets, seed_hashes = all_hits[
        :, np.lexsort((all_hits[1], all_hits[0]))
    ]
    hits = RaggedArray.of_sizes(word_offsets, np.bincount(rows, minlength=len(words)))
    ngrams = hits.with_values(seed_hashes)
    doc_ids = batch["doc_id"].to_pylist()
    passages = [
        (doc_ids[row], *passage)
        for row in np.flatnonzero(hits.sizes)
        for passage in _passages_around_hits(words[row], ngrams[row], hits[row], reach)
    ]
    return rows_to_columns(passages, 5)


def _align(method: SeededAlignment, batch: pa.RecordBatch) -> list:
    items = RaggedArray.from_lists(batch["words"])
    passages = RaggedArray.from_binary(batch["text"], np.int64)
    pairs = batch.select(
        ["doc_id", "item", "offset", "first_hit", "last_hit"]
    ).to_pylist()
    leaks = []
    for row, pair in enumerate(pairs):
        item = items[row]
        radius = _extension_radius(len(items[row]))
        search_start = max(pair["first_hit"] - radius, 0)
        passage = passages[row][search_start : pair["last_hit"] + radius]
        full_score = MATCH * min(len(item), method.ample_words)
        min_score = max(
            method.min_similarity * full_score,
            MATCH * min(method.least_words, len(item)),
        )
        if MATCH * np.count_nonzero(find_indices(item, passage) >= 0) < min_score:
            continue
        score, start, stop = local_alignment(item, passage)
        if score >= min_score:
            offset = pair["offset"] + search_start
            similarity = min(score / full_score, 1)
            leaks.append(
                (
                    pair["doc_id"],
                    pair["item"],
                    similarity,
                    offset + start,
                    offset + stop,
                )
            )
    return rows_to_columns(leaks, 5)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, method: SeededAlignment = SeededAlignment()
) -> DataFrame:
    """Return one row per leaked ``(doc_id, item_id)`` pair, matching on the ``text`` columns.

    ``similarity``, ``first_word`` and ``stop_word`` describe the best alignment, with ties broken
    by earliest position. Null and empty texts never match. Documents with a null id are skipped,
    but items with a null id are still searched for. For duplicate ids, only the best match is kept.
    """
    texts = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    hashed_items = select_id_and_text(benchmark, "item_id").withColumn(
        "item", F.xxhash64("text")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        items = materialize(
            map_batches(
                hashed_items.select("item", "text").distinct(),
                partial(_tokenize_items, method),
                "item long, words array<long>, grams array<long>",
            ).where(F.size("words") > 0)
        )
        seeds = _select_rare_seeds(items, texts, method, materialize)
        size = F.size("words")
        short_sizes_agg = F.collect_set(F.when(size < method.least_words, size))
        max_size, short_sizes = items.agg(F.max(size), short_sizes_agg).first()
        ngram_sizes = {method.seed_words, *short_sizes}
        radius = _extension_radius(max_size or 0)
        passages = materialize(
            map_batches(
                texts,
                partial(
                    _extract_passages,
                    ngram_sizes,
                    build_bloom_filter(seeds, "seed"),
                    radius,
                ),
                "doc_id long, offset long, text binary, hit array<long>, seed array<long>",
            ).withColumn("passage", F.monotonically_increasing_id())
        )
        hits = passages.select("passage", F.inline(F.arrays_zip("hit", "seed")))
        pairs = materialize(
            salted_join(hits, seeds, ["seed"], "passage")
            .groupBy("passage", "item")
            .agg(F.min("hit").alias("first_hit"), F.max("hit").alias("last_hit"))
        )
        pairs_with_text = pairs.join(passages.drop("hit", "seed"), "passage")
        item_counts = pairs.groupBy("item").count()
        leaks = map_batches(
            salted_join(
                pairs_with_text,
                items.drop("grams"),
                ["item"],
                "passage",
                counts=item_counts,
            ),
            partial(_align, method),
            "doc_id long, item long, similarity double, first_word long, stop_word long",
        )
        alignment = F.struct("similarity", "first_word", "stop_word")
        best = F.min_by(
            alignment, F.struct(-F.col("similarity"), "first_word", "stop_word")
        )
        item_ids = hashed_items.select("item", "item_id").distinct()
        return checkpointed(
            salted_join(materialize(leaks), item_ids, ["item"], "doc_id")
            .groupBy("doc_id", "item_id")
            .agg(best.alias("best"))
            .select("doc_id", "item_id", "best.*")
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, method: SeededAlignment = SeededAlignment()
) -> DataFrame:
    """Drop documents that leak a benchmark item. All columns and rows with a null id are kept."""
    return anti_join_documents(docs, find_leaks(docs, benchmark, method))
