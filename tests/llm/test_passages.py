"""Test that substring deduplication removes exact and near duplicates and preserves other text."""

import random

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    grams,
    generate_text,
    split,
)
from tillhouse.llm import joins, origins
from tillhouse.llm.compact_windows import CompactWindows
from tillhouse.llm.passages import drop_repeated_passages, find_repeated_spans


def find_repeated_words(texts: list[str], ngram_size: int) -> set[tuple[int, int]]:
    """Brute-force the (doc_id, position) of every word in an n-gram seen in an earlier text."""
    seen, repeated = set(), set()
    for doc_id, text in enumerate(texts):
        passages = grams(split(text), ngram_size)
        starts = [start for start, passage in enumerate(passages) if passage in seen]
        repeated.update(
            (doc_id, start + offset) for start in starts for offset in range(ngram_size)
        )
        seen.update(passages)
    return repeated


def test_exact_duplicates_match_brute_force_on_shared_fragments(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(origins, "CHUNK_WINDOWS", 50)
    rng = random.Random(4)
    fragments = [generate_text(rng.randint(6, 28), seed) for seed in range(7)] + [
        "la " * 30,
        "do re " * 20,
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(120)]
    exact_only = CompactWindows(similarity_percent=101)
    spans = find_repeated_spans(
        create_documents_df(spark, list(enumerate(texts))), exact_only
    ).collect()
    actual = [
        (s.doc_id, pos) for s in spans for pos in range(s.first_word, s.stop_word)
    ]
    assert sorted(actual) == sorted(find_repeated_words(texts, 50)) != []
    assert all(span.source_id < span.doc_id for span in spans)


def test_removes_later_duplicates_and_preserves_other_text(spark):
    passage = generate_text(120, 1)
    long_text = generate_text(25_000, 2)
    min_length_text, short_text = (
        " ".join(split(generate_text(60, seed))[:size])
        for seed, size in ((3, 50), (4, 49))
    )
    unique_texts = iter(generate_text(70, seed) for seed in range(100, 200))

    def add_context(text: str, expected_text: str) -> tuple[str, str]:
        prefix = next(unique_texts)
        suffix = next(unique_texts)
        return f"{prefix}\n{text}\t{suffix}", f"{prefix}\n{expected_text}\t{suffix}"

    unchanged = [
        *EDGE_CASE_TEXTS,
        f"{passage} {min_length_text} x {short_text}",
        long_text,
        f"{generate_text(80, 5)} " * 3,
    ]
    cases = [
        *((text, text) for text in unchanged),
        add_context(passage, ""),
        add_context(passage.replace(" ", " \n"), ""),
        add_context(replace_words(passage, 60), ""),
        add_context(
            passage.replace(" ".join(split(passage)[59:61]), split(passage)[59]), ""
        ),
        add_context(
            f"{min_length_text} between them {min_length_text}", " between them "
        ),
        add_context(short_text, short_text),
        add_context(*[replace_words(passage, *range(0, 120, 12))] * 2),
        add_context(" ".join(split(long_text)[-80:]), ""),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    rows += [(50, *add_context(passage, ""))] * 2 + [(50, *add_context("new", "new"))]
    rows += [(None, passage, passage), rows[len(EDGE_CASE_TEXTS)]]
    docs_df = create_documents_df(
        spark, [row[:2] for row in rows] + [(60, f" {long_text} "), (61, "same " * 60)]
    )
    result_df = drop_repeated_passages(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected_df = create_documents_df(
        spark, [(doc_id, expected_text) for doc_id, _, expected_text in rows]
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_finds_near_duplicates_when_every_shingle_first_occurs_elsewhere(spark):
    passages = [
        " ".join(f"word{passage_id}.{pos}" for pos in range(120))
        for passage_id in range(12)
    ]
    repeated_shingles = [
        " ".join(shingle * 12) for text in passages for shingle in grams(split(text), 5)
    ]
    # The replacements leave no 50-word run intact, so exact matching cannot find these.
    near_duplicates = [replace_words(text, 30, 80) for text in passages]
    rows = list(enumerate([*repeated_shingles, *passages, *near_duplicates]))
    spans = collect_sorted_rows(
        find_repeated_spans(create_documents_df(spark, rows)),
        "doc_id",
        "first_word",
        "stop_word",
    )
    assert [span[0] for span in spans] == [
        doc_id for doc_id, _ in rows[-len(near_duplicates) :]
    ]
    assert all(stop - start >= 110 for _, start, stop in spans)


def test_finds_near_duplicate_when_source_repeats_its_first_line(spark):
    first_line, body = (
        " ".join(f"{prefix}{pos}" for pos in range(size))
        for prefix, size in (("a", 10), ("b", 45))
    )
    rows = [
        (0, f"{first_line} {first_line} {body}"),
        (1, replace_words(f"{first_line} {body}", 27)),
    ]
    spans_df = find_repeated_spans(create_documents_df(spark, rows))
    assert collect_sorted_rows(
        spans_df, "doc_id", "first_word", "stop_word", "source_id"
    ) == [(1, 0, 55, 0)]


def test_keeps_only_first_occurrence_of_frequent_passage_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    passage = generate_text(60, 1)
    rows = [(doc_id, f"start{doc_id} {passage} end{doc_id}") for doc_id in range(3_000)]
    result_df = drop_repeated_passages(
        create_documents_df(spark, [*rows, (3_000, None)])
    )
    deduplicated_rows = [
        (doc_id, text.replace(passage, "")) for doc_id, text in rows[1:]
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        *deduplicated_rows,
        (3_000, None),
    ]
