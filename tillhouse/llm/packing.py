"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

Uses the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011):
among the pieces that fit the open sequence, pick the one whose demand vector has the largest
weighted dot product with the remaining capacity. Each partition packs its own examples from a
bounded pool, so no tokens are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import accumulate, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.batches import rows_to_columns, select_id_and_text, map_partitions
from tillhouse.llm.tokenizing import TOKEN_TYPE, SharedTokenizer

POOL_PIECES = 4096

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, loss_tokens long, ids binary, "
    "loss_mask binary, sequence_id long, offset long"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 32
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


class Example(NamedTuple):
    partition: int
    doc_id: int | None
    ids: np.ndarray
    loss_mask: np.ndarray


class Piece(NamedTuple):
    partition: int
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    loss_tokens: int
    ids: bytes
    loss_mask: bytes


def _split_example(example: Example, limits: SequenceLimits) -> Iterator[Piece]:
    """Split an example into the longest pieces within ``limits``, or yield it whole if it fits."""
    partition, doc_id, ids, mask = example
    start = 0
    while start < len(ids):
        loss_indices = np.flatnonzero(mask[start : start + limits.tokens])
        over_loss_limit = len(loss_indices) > limits.loss_tokens
        length = (
            loss_indices[limits.loss_tokens]
            if over_loss_limit
            else min(limits.tokens, len(ids) - start)
        )
        content = (part[start : start + length].tobytes() for part in (ids, mask))
        loss_tokens = min(len(loss_indices), limits.loss_tokens)
        yield Piece(partition, doc_id, start, length, len(ids), loss_tokens, *content)
        start += length


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> list[list[int]]:
    """Pack the columns of ``demands`` (one row per resource) into bins of indices, in fill order.

    Resources are weighted by mean demand relative to capacity, so the scarcest dominates.
    """
    normalized = demands / capacity[:, None]
    weighted_demands = normalized * (normalized.mean(axis=1) / capacity)[:, None]
    unassigned = np.ones(demands.shape[1], bool)
    bins = []
    while unassigned.any():
        free_capacity = capacity.copy()
        fits = unassigned
        bin_items = []
        while fits.any():
            bin_items.append(int(np.argmax((free_capacity @ weighted_demands) * fits)))
            free_capacity -= demands[:, bin_items[-1]]
            unassigned[bin_items[-1]] = False
            fits = unassigned & (demands <= free_capacity[:, None]).all(axis=0)
        bins.append(bin_items)
    return bins


def _build_sequences(
    pieces: Iterator[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Pack one pool at a time, carrying its last sequence (rarely full) over to the next pool."""
    pool = list(islice(pieces, POOL_PIECES))
    while pool:
        demands = np.array(
            [(piece.length, 1, piece.loss_tokens) for piece in pool], np.int32
        )
        bins = pack_bins_by_dot_product(
            demands.T.copy(), np.array(astuple(limits), np.int32)
        )
        sequences = [[pool[i] for i in bin_items] for bin_items in bins]
        if pool := list(islice(pieces, POOL_PIECES)):
            pool += sequences.pop()
        yield from sequences


def _pack_partition(
    read: Callable[[pa.RecordBatch], Iterable[Example]],
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    examples = (example for batch in batches for example in read(batch))
    pieces = (
        piece for example in examples for piece in _split_example(example, limits)
    )
    rows = (
        (*piece[1:], piece.partition << 33 | sequence_index, stop - piece.length)
        for sequence_index, sequence in zip(count(), _build_sequences(pieces, limits))
        for piece, stop in zip(
            sequence, accumulate(p.length for p in sequence), strict=True
        )
    )
    while output_rows := list(islice(rows, 256)):
        yield rows_to_columns(output_rows, len(output_rows[0]))


def _sort_and_pack(
    rows: DataFrame,
    read: Callable[[pa.RecordBatch], Iterable[Example]],
    limits: SequenceLimits,
) -> DataFrame:
    """Pack each partition, sorting it first so that task retries are deterministic."""
    sorted_rows = rows.sortWithinPartitions(*rows.columns)
    with_partition_id = sorted_rows.withColumn("partition", F.spark_partition_id())
    return map_partitions(
        with_partition_id, partial(_pack_partition, read, limits), PIECES_SCHEMA
    )


def _enumerate_row_keys(
    batch: pa.RecordBatch,
) -> Iterable[tuple[int, tuple[int, int | None]]]:
    return enumerate(
        zip(batch["partition"].to_pylist(), batch["doc_id"].to_pylist(), strict=True)
    )


def pack_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack tokenized examples, given as ``doc_id``, ``input_ids`` and a boolean ``loss_mask``.

    Returns one ``PIECES_SCHEMA`` row per piece: ``start`` is its position in the example,
    ``offset`` its position in the sequence, ``ids`` its tokens as little-endian 32-bit integers and
    ``loss_mask`` one byte per token. Sequence ids are unique but not consecutive, and depend on the
    input partitioning. An example is split only if it cannot fit in a single sequence.

    Empty examples produce no pieces. Null tokens are skipped, and tokens without a mask value are
    excluded from the loss. Rows with null or duplicate ids are still packed.
    """

    def read(batch: pa.RecordBatch) -> Iterable[Example]:
        ids = RaggedArray.from_lists(batch["ids"])
        masks = RaggedArray.from_lists(batch["mask"])
        for row, row_key in _enumerate_row_keys(batch):
            yield Example(
                *row_key, ids[row].astype(TOKEN_TYPE), masks[row].astype(bool)
            )

    tokens = F.zip_with(
        F.coalesce("input_ids", F.array()),
        F.coalesce("loss_mask", F.array()),
        lambda token, loss: F.struct(
            token.alias("id"), loss.eqNullSafe(True).alias("loss")
        ),
    )
    non_null_tokens = F.filter(tokens, lambda token: token["id"].isNotNull())
    rows = examples.select(
        F.col("doc_id").cast("long"), non_null_tokens.alias("tokens")
    ).select(
        "doc_id",
        F.col("tokens.id").alias("ids"),
        F.col("tokens.loss").cast("array<byte>"),
    )
    return _sort_and_pack(rows.toDF("doc_id", "ids", "mask"), read, limits)


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack as in :func:`pack_examples`.

    All tokens count toward the loss except a document's first, which has no preceding context. Null
    or empty text yields only ``end_id``. Only ``doc_id`` and ``text`` are read.
    """

    def read(batch: pa.RecordBatch) -> Iterable[Example]:
        ids = tokenizer.encode(batch["text"])
        for row, row_key in _enumerate_row_keys(batch):
            terminated_ids = np.append(ids[row], TOKEN_TYPE.type(end_id))
            yield Example(*row_key, terminated_ids, np.arange(len(terminated_ids)) > 0)

    return _sort_and_pack(select_id_and_text(docs), read, limits)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence with ``doc_ids``, ``segment_lengths``, ``ids`` and ``loss_mask``.

    A sequence is padded to the token limit, unless its length is a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids", "loss_mask"))
    )
    num_tokens = F.sum("length").cast("int")
    size = F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(limits.tokens)

    def concat_and_pad(column: str, pad_bytes: bytes):
        concatenated = F.reduce(
            f"parts.{column}", F.lit(b""), lambda left, right: F.concat(left, right)
        )
        return F.rpad(
            concatenated, F.col("size") * len(pad_bytes), F.lit(pad_bytes)
        ).alias(column)

    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), size.alias("size"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("segment_lengths"),
            concat_and_pad("ids", TOKEN_TYPE.type(pad_id).tobytes()),
            concat_and_pad("loss_mask", b"\0"),
        )
    )
