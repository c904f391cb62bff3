"""Test near-duplicate detection against brute force when min-hashes first occur in other passages."""

import random

import pytest

from tests.llm.made_up import create_documents_df, grams, split
from tillhouse.llm import joins, variants
from tillhouse.llm.passages import find_repeated_spans


def make_boilerplate(values: list[int], prefix: str = "word") -> str:
    """Generate a synthetic 60-word text with three variable one-word fields."""
    fields = dict(zip((15, 30, 45), values, strict=True))
    return " ".join(f"{prefix}{pos}.{fields.get(pos, '')}" for pos in range(60))


def find_near_duplicate_words(texts: list[str]) -> set[tuple[int, int]]:
    """Brute-force the word positions of passages with Jaccard >= 0.8 to one in an earlier text."""
    seen, repeated = set(), set()
    for doc_id, text in enumerate(texts):
        passages = [
            frozenset(map(hash, shingles))
            for shingles in grams(grams(split(text), 5), 46)
        ]
        for start, shingles in enumerate(passages):
            if any(
                9 * len(shingles & other) >= 4 * (len(shingles) + len(other))
                for other in seen
            ):
                repeated.update((doc_id, start + offset) for offset in range(50))
        seen.update(passages)
    return repeated


@pytest.mark.parametrize("count, values, tile_side", [(300, 60, 512), (100, 8, 5)])
def test_boilerplate_variant_spans_match_brute_force(
    spark, monkeypatch, count, values, tile_side
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(variants, "TILE_SIDE", tile_side)
    rng = random.Random(1)
    texts = [make_boilerplate(rng.choices(range(values), k=3)) for _ in range(count)]
    spans = find_repeated_spans(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect()
    expected = find_near_duplicate_words(texts)
    assert len({s.doc_id for s in spans}) == len({doc_id for doc_id, _ in expected}) > 0
    assert {
        (s.doc_id, pos) for s in spans for pos in range(s.first_word, s.stop_word)
    } == expected
    for s in spans:
        text = texts[s.doc_id]
        assert (
            split(text[s.first_byte : s.stop_byte])
            == split(text)[s.first_word : s.stop_word]
        )
        assert s.source_id < s.doc_id


def test_second_variant_in_earliest_document_is_also_a_source(spark):
    prefixes = [f"form{form_id}." for form_id in range(12)]
    gaps = {
        prefix: " ".join(f"{prefix}gap{i}" for i in range(200)) for prefix in prefixes
    }
    source_texts = [
        f"{make_boilerplate([0, 0, 0], p)} {gaps[p]} {make_boilerplate([1, 1, 1], p)}"
        for p in prefixes
    ]
    near_duplicates = [make_boilerplate([1, 2, 1], prefix) for prefix in prefixes]
    spans = find_repeated_spans(
        create_documents_df(spark, list(enumerate(source_texts + near_duplicates)))
    ).collect()
    actual = sorted((s.doc_id, s.first_word, s.stop_word, s.source_id) for s in spans)
    assert actual == [(len(prefixes) + i, 0, 60, i) for i in range(len(prefixes))]
