"""Test that packing keeps each token exactly once, respects all limits and needs little padding."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_dataframe,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm import packing
from tillhouse.llm.corpus import read_table, build_training_pieces
from tillhouse.llm.packing import (
    SequenceLimits,
    pack_documents,
    pack_examples,
    build_padded_sequences,
)
from tillhouse.llm.tokenizing import SharedTokenizer, resolve_tokenizer_path

EXAMPLES_SCHEMA = "doc_id long, input_ids array<int>, loss_mask array<boolean>"


def get_token_ids(pieces: list[Row]) -> list[int]:
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


def group_contiguous_pieces(
    pieces: list[Row], group_col: str, offset_col: str
) -> dict[int, list[Row]]:
    """Group pieces by ``group_col`` and assert that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[group_col]].append(piece)
    for group in groups.values():
        assert [p[offset_col] for p in group] == [
            0,
            *accumulate(p.length for p in group),
        ][:-1]
    return groups


def test_sample_and_edge_case_texts_pack_losslessly_with_little_padding(
    spark, sample_dir
):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    rows += [*enumerate(EDGE_CASE_TEXTS, 5_000), (None, generate_text(20_000, 1))]
    pieces = build_training_pieces(create_documents_df(spark, rows)).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert get_token_ids(by_document[doc_id]) == expected
        assert {piece.doc_tokens for piece in by_document[doc_id]} == {len(expected)}
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    lengths = [
        len(get_token_ids(sequence))
        for sequence in group_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).values()
    ]
    assert max(lengths) == 2048
    assert np.mean(lengths) > 0.99 * 2048


def test_instruction_examples_respect_limits_and_split_only_when_required(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_PIECES", 200)
    rng = random.Random(1)
    limits = SequenceLimits(tokens=128, segments=5, loss_tokens=48)
    lengths = [(rng.randint(1, 40), rng.randint(0, 25)) for _ in range(600)] + [
        (300, 5),
        (2, 100),
    ]
    masks = [
        [False] * prompt_len + [True] * response_len
        for prompt_len, response_len in lengths
    ]
    rows = [
        (i, rng.choices(range(70_000), k=len(mask)), mask)
        for i, mask in enumerate(masks)
    ]
    examples_df = add_conflicting_columns(
        create_dataframe(spark, rows, EXAMPLES_SCHEMA)
    ).repartition(2, "doc_id")
    pieces = pack_examples(examples_df, limits).coalesce(1).collect()

    by_example = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, ids, mask in rows:
        assert get_token_ids(by_example[doc_id]) == ids
        assert b"".join(piece.loss_mask for piece in by_example[doc_id]) == bytes(mask)
        assert len(by_example[doc_id]) == (1 if doc_id < 600 else 3)
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    usage = np.array(
        [
            (len(get_token_ids(s)), len(s), sum(sum(p.loss_mask) for p in s))
            for s in sequences
        ]
    )
    assert usage.max(axis=0).tolist() == [128, 5, 48]
    assert len(usage) <= 1.15 * (usage.sum(axis=0) / [128, 5, 48]).max()
    reordered_df = examples_df.sortWithinPartitions("input_ids")
    assert sorted(pack_examples(reordered_df, limits).collect()) == sorted(pieces)


def test_packing_handles_null_tokens_null_masks_and_duplicate_rows(spark):
    rows = [
        (1, None, None),
        (2, [], [True]),
        (3, [7, None, 8], [None, True, True, True]),
    ]
    pieces_df = pack_examples(
        create_dataframe(spark, rows + [(None, [9], None)] * 2, EXAMPLES_SCHEMA)
    )
    assert collect_sorted_rows(pieces_df, "doc_id", "length", "loss_mask") == [
        (None, 1, b"\0"),
        (None, 1, b"\0"),
        (3, 2, b"\0\1"),
    ]
    assert pack_examples(create_dataframe(spark, [], EXAMPLES_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    limits = SequenceLimits(8, 2, 8)
    rows = [(1, [1] * 5, [True] * 5), (2, [2, 2], []), (3, [3] * 4, [])]
    pieces_df = pack_examples(
        create_dataframe(spark, rows, EXAMPLES_SCHEMA).coalesce(1), limits
    )
    assert sorted(
        (row.doc_ids, get_token_ids([row]), list(row.loss_mask))
        for row in build_padded_sequences(pieces_df, 99, limits).collect()
    ) == [([1, 2], [1] * 5 + [2, 2, 99], [1] * 5 + [0] * 3), ([3], [3] * 4, [0] * 4)]


def test_whitespace_preserving_tokenizer_round_trips(spark):
    text = "Two  spaces,\n\ttab é " * 40
    tokenizer = SharedTokenizer(spark, "byte_bpe_50k.json")
    pieces_df = pack_documents(
        create_documents_df(spark, [(1, text)]),
        tokenizer,
        50_256,
        SequenceLimits(64, 4, 64),
    )
    *ids, eos_id = get_token_ids(
        group_contiguous_pieces(pieces_df.collect(), "doc_id", "start")[1]
    )
    assert (tokenizer.tokenizer.decode(ids), eos_id) == (text, 50_256)
