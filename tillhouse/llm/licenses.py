"""License detection by exact phrase matching and template containment over blocks of text.

Words are runs of lowercased ASCII alphanumerics and non-ASCII characters. Blocks and templates are
tokenized into word bigrams, so word order matters but a changed word affects only two tokens.
The block stride is 1.25 times the longest template and each block spans two strides, so a notice
always falls entirely within some block, regardless of line wrapping.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.literals import literal_array
from tillhouse.llm.arrays import RaggedArray, find_indices
from tillhouse.llm.batches import select_id_and_text, map_batches
from tillhouse.llm.license_texts import PHRASES, TEMPLATES
from tillhouse.llm.scratch import scratch_tables
from tillhouse.llm.set_join import containment_join
from tillhouse.llm.words import ASCII_NON_ALPHANUMERIC, hash_shingles, split_words
from tillhouse.session import checkpointed


def _hash_words(texts: pa.Array) -> RaggedArray:
    return split_words(pc.ascii_lower(texts), ASCII_NON_ALPHANUMERIC).hashes


def _group_structs_by_row(
    rows: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs into ``num_rows`` lists by row index. ``rows`` must be sorted."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)), structs
    )


@dataclass(frozen=True)
class _LicenseScanner:
    phrases: RaggedArray
    vocabulary: np.ndarray
    stride: int

    def _places(self, words: RaggedArray) -> pa.Array:
        matches = [np.zeros((2, 0), np.int64)]
        for phrase_id in np.flatnonzero(self.phrases.sizes):
            phrase = self.phrases[phrase_id]
            starts = np.flatnonzero(words.values == phrase[0])
            starts = starts[
                starts + len(phrase) <= words.bounds[words.row_at(starts) + 1]
            ]
            candidates = words.values[starts[:, None] + np.arange(len(phrase))]
            starts = starts[(candidates == phrase).all(axis=1)]
            matches.append([starts, np.full(len(starts), phrase_id)])
        starts, phrase_ids = np.unique(np.concatenate(matches, axis=1), axis=1)
        rows = words.row_at(starts)
        return _group_structs_by_row(
            rows, len(words), word=starts - words.bounds[rows], phrase=phrase_ids
        )

    def _blocks(self, words: RaggedArray) -> pa.Array:
        bigrams = hash_shingles(words, 2)
        tokens = find_indices(bigrams.values, self.vocabulary)
        positions = np.flatnonzero(tokens >= 0)
        rows = bigrams.row_at(positions)
        strides = (positions - bigrams.bounds[rows]) // self.stride
        block_assignments = [
            [rows, np.maximum(strides - shift, 0), tokens[positions]]
            for shift in (0, 1)
        ]
        entries = np.unique(np.concatenate(block_assignments, axis=1), axis=1)
        (rows, blocks), sizes = np.unique(entries[:2], axis=1, return_counts=True)
        block_tokens = RaggedArray.of_sizes(entries[2].copy(), sizes).to_lists()
        return _group_structs_by_row(
            rows, len(words), word=blocks * self.stride, tokens=block_tokens
        )

    def scan(self, batch: pa.RecordBatch) -> list:
        words = _hash_words(batch["text"])
        return [batch["doc_id"], words.sizes, self._places(words), self._blocks(words)]


def _lookup_label(labels: Sequence[str], index: Column) -> Column:
    return literal_array(list(labels), StringType())[index].alias("label")


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = 80,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``phrases`` and ``notices`` for each row.

    ``phrases`` lists the zero-based ``word`` offset and ``label`` of every phrase match.
    ``notices`` lists the ``word`` offset of every block containing at least ``percent`` of a
    template's tokens, with the template's ``label`` and ``containment``. Both are sorted by offset.

    Null text yields zero words and two empty lists. Null and duplicate ids pass through, and other
    columns are ignored. Phrases with no words and templates with fewer than two never match.
    """
    template_words = _hash_words(pa.array([text for _, text in templates], pa.string()))
    template_sets = hash_shingles(template_words, 2).distinct()
    vocabulary, token_ids = np.unique(template_sets.values, return_inverse=True)
    template_tokens = [
        template_sets.with_values(token_ids)[i].tolist() for i in range(len(templates))
    ]
    stride = 5 * int(template_words.sizes.max(initial=1)) // 4
    scanner = _LicenseScanner(
        _hash_words(pa.array(list(phrases), pa.string())), vocabulary, stride
    )
    with scratch_tables(docs.sparkSession) as store:
        scanned = store(
            map_batches(
                select_id_and_text(docs),
                scanner.scan,
                "doc_id long, n_words long, places array<struct<word: long, phrase: int>>, "
                "blocks array<struct<word: long, tokens: array<int>>>",
            ).withColumn("row", F.monotonically_increasing_id())
        )
        label = _lookup_label([label for label, _ in templates], F.col("template"))
        notice = F.struct("word", label, "containment")
        notices = (
            containment_join(
                scanned.select("row", F.inline("blocks")), template_tokens, percent
            )
            .groupBy("row")
            .agg(F.sort_array(F.collect_list(notice)).alias("found"))
        )
        labeled_phrases = F.transform(
            "places",
            lambda hit: F.struct(
                hit["word"].alias("word"),
                _lookup_label(phrases.values(), hit["phrase"]),
            ),
        )
        return checkpointed(
            scanned.join(notices, "row", "left").select(
                "doc_id",
                "n_words",
                labeled_phrases.alias("phrases"),
                F.coalesce("found", F.array()).alias("notices"),
            )
        )
