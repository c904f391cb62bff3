"""Test benchmark leak detection on injected copies, and seeded against exhaustive alignment."""

import re

import numpy as np

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    replace_words,
    create_dataframe,
    generate_text,
    split,
)
from tillhouse.llm.alignment import MATCH, local_alignment
from tillhouse.llm.decontamination import drop_contaminated, find_leaks
from tillhouse.llm.jobs import benchmark_contamination

# Synthetic benchmark items.
ITEM = generate_text(40, 1)
LONG_ITEM = generate_text(3_000, 2)
ITEMS = [(1, ITEM), (1, ITEM), (2, LONG_ITEM), (None, generate_text(9, 3))]
SHORT_ITEMS = [(3, None), (4, ""), (5, "two words")]


def test_finds_exact_and_edited_leaks_with_offsets(spark):
    words = split(ITEM)
    variants = [
        ITEM,
        "\N{LEFT DOUBLE QUOTATION MARK}" + ITEM.upper().replace(" ", ",\n"),
        replace_words(ITEM, *range(4, 36, 4)),
        " ".join([*words[:10], "put", "in", *words[10:20], *words[23:]]),
        " ".join(split(LONG_ITEM)[2_000:2_060]),
        generate_text(9, 3),
        " ".join(words[:15]),
        " ".join(reversed(words)),
    ]
    rows = [
        (n, f"{generate_text(50, 10 + n)} {t} {generate_text(50, 30 + n)}")
        for n, t in enumerate(variants)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[0],
        (None, ITEM),
        (50, f"{generate_text(30_000, 4)} {ITEM}"),
    ]
    benchmark = create_dataframe(
        spark, ITEMS + SHORT_ITEMS, "item_id long, text string"
    )
    assert collect_sorted_rows(
        find_leaks(create_documents_df(spark, rows), benchmark)
    ) == [
        (0, 1, 1.0, 50, 90),
        (1, 1, 1.0, 50, 90),
        (2, 1, (2 * 32 - 8) / 80, 50, 90),
        (3, 1, (2 * 37 - 5) / 80, 50, 89),
        (4, 2, 0.6, 50, 110),
        (5, None, 1.0, 50, 59),
        (50, 1, 1.0, 30_000, 30_040),
        (100 + EDGE_CASE_TEXTS.index("Two WORDS"), 5, 1.0, 0, 2),
    ]


def test_short_items_require_full_match_and_ignore_chance_matches(spark):
    # One synthetic item of each length from two to seven words.
    items_by_size = {
        size: " ".join(f"q{size}w{i}" for i in range(size)) for size in range(2, 8)
    }
    rows = [
        (size, f"{generate_text(50, size)} {text.upper()}?")
        for size, text in items_by_size.items()
    ]
    rows += [
        (10, replace_words(items_by_size[7], 6)),
        (11, items_by_size[7].replace("w3", "w3 and")),
    ]
    rows += [
        (12, "it is so " * 3_000),
        (13, f"{items_by_size[5]} {ITEM} {items_by_size[2]}"),
    ]
    items = [*items_by_size.items(), (1, ITEM), (8, "it is so"), (9, "so")]
    leaks = find_leaks(
        create_documents_df(spark, rows),
        create_dataframe(spark, items, "item_id long, text string"),
    )
    assert sorted(collect_sorted_rows(leaks)) == [
        *((size, size, 1.0, 50, 50 + size) for size in items_by_size),
        (13, 1, 1.0, 5, 45),
        (13, 2, 1.0, 45, 47),
        (13, 5, 1.0, 0, 5),
    ]


def test_detects_item_present_in_most_documents(spark):
    docs = create_documents_df(
        spark, [*((i, ITEM) for i in range(2_000)), (2_000, "clean"), (None, ITEM)]
    )
    clean_df = drop_contaminated(
        docs, create_dataframe(spark, ITEMS[:1], "item_id long, text string")
    )
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_df, "doc_id") == [(None,), (2_000,)]


def test_sample_corpus_contamination_matches_brute_force_alignment(spark, data_root):
    data_dir = str(data_root / "sf0.001")

    def load_word_hashes(table: str, id_column: str) -> dict[int, np.ndarray]:
        rows = run_corpus_sql(f"FROM {table}", data_dir).to_pylist()
        words = {
            row[id_column]: re.findall(r"[^\W_]+", row["text"].lower()) for row in rows
        }
        return {
            row_id: np.array([hash(word) for word in text])
            for row_id, text in words.items()
        }

    items = load_word_hashes("benchmark", "item_id").values()
    docs = load_word_hashes("documents", "doc_id")
    expected = [
        (
            doc_id,
            sum(
                2 * local_alignment(item, text)[0] >= MATCH * len(item)
                for item in items
            ),
        )
        for doc_id, text in sorted(docs.items())
    ]
    assert any(leak_count for _, leak_count in expected)
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, data_dir), "doc_id", "n_items"
        )
        == expected
    )
