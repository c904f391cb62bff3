"""Test near-duplicate grouping against brute force on chains, skewed LSH buckets and edge cases."""

import random
from itertools import combinations
from pathlib import Path

import pytest

from tests.comparing import assert_table_equal, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    replace_words,
    create_dataframe,
    grams,
    generate_text,
    split,
)
from tillhouse.llm import joins, near_copies
from tillhouse.llm.components import find_component_roots
from tillhouse.llm.jobs import near_copy_components
from tillhouse.llm.near_copies import drop_near_duplicates, find_near_duplicate_groups
from tillhouse.llm.plain_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from tillhouse.llm.scratch import scratch_tables


def reference_component_roots(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def shingle_set(text: str | None) -> set:
    words = split((text or "").encode().lower().decode())
    return set(grams(words, 5) or [tuple(words)] * bool(words))


def build_edge_case_corpus() -> list[str | None]:
    chain_base = generate_text(200, 1)
    bucket_base = generate_text(150, 2)
    chain = [
        replace_words(chain_base, *range(10, 10 + 20 * step, 10)) for step in range(9)
    ]
    at_threshold = generate_text(104, 3)
    below_threshold = generate_text(104, 4)
    # These share LSH buckets, but each is a near-duplicate only of its own edited copy.
    variants = [
        replace_words(bucket_base, 20 + pair, 70 + pair, 120, mark=f"pair{pair}-")
        for pair in range(20)
    ]
    return [
        *chain,
        *(at_threshold, " ".join(split(at_threshold)[:84])),
        *(below_threshold, " ".join(split(below_threshold)[:83])),
        *variants,
        *(replace_words(variant, 50, 100) for variant in variants),
        *[
            generate_text(30, 5),
            generate_text(30, 5).replace("a", "A").replace(" ", "\n"),
        ]
        * 20,
        *EDGE_CASE_TEXTS * 2,
        *(
            generate_text(25_000, 6),
            replace_words(generate_text(25_000, 6), *range(0, 3_000, 10)),
        ),
        generate_text(5_000, 6) + " " + generate_text(20_000, 7),
    ]


def test_groups_match_brute_force_with_small_tiles_and_many_salts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_SIDE", 4)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    texts = build_edge_case_corpus()
    rows = list(
        zip(random.Random(3).sample(range(-50, 500), len(texts)), texts, strict=True)
    )
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in rows}
    edges = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2)
        if set_a
        and 100 * len(set_a & set_b)
        >= 80 * (len(set_a) + len(set_b) - len(set_a & set_b))
    ]
    roots = reference_component_roots(shingle_sets, edges)
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    ) == [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id, 1)
        for doc_id in sorted(shingle_sets)
    ]


def test_duplicates_are_grouped_when_their_only_bucket_starts_with_non_duplicate(
    spark, monkeypatch
):
    monkeypatch.setattr(near_copies, "TILE_SIDE", 2)
    minhash = near_copies.MinHash(bands=1, hashes_per_band=1)
    prefix = generate_text(300, 8)
    variants = [f"{prefix} {generate_text(100, seed)}" for seed in range(10, 16)]
    rows = list(
        enumerate([prefix, *variants, *(f"{variant} more" for variant in variants)])
    )
    actual = collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows), minhash),
        "doc_id",
        "component_id",
    )
    assert [root for _, root in actual] == [0, *range(1, 7), *range(1, 7)]


def test_dedup_keeps_one_row_per_group_and_preserves_columns_and_null_ids(spark):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    rows = [
        (1, text),
        (1, text),
        (2, replace_words(text, 50)),
        (3, "a"),
        (3, other_text),
        (4, other_text),
    ]
    docs = create_documents_df(
        spark, [*rows, (5, None), (6, None), (None, text), (None, text)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == [
        (*row, "theirs")
        for row in [
            (None, text),
            (None, text),
            (1, text),
            (3, other_text),
            (5, None),
            (6, None),
        ]
    ]


def test_sample_corpus_components_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(NEAR_DUPLICATE_COMPONENTS_SQL, sample_dir)
    assert_table_equal(near_copy_components(spark, sample_dir), expected)


def test_finds_components_of_chain_and_star_graphs_and_cleans_up_scratch_files(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *grams(chain, 2),
        *((900, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 100),
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    with scratch_tables(spark) as store:
        roots_df = find_component_roots(
            create_dataframe(spark, [*edges, (None, 5)], "a long, b long"), store
        )
        files = [Path(file.removeprefix("file://")) for file in roots_df.inputFiles()]
        assert all(file.exists() for file in files)
        assert collect_sorted_rows(roots_df) == sorted(
            pair for pair in roots.items() if pair[0] != pair[1]
        )
    assert files and not files[0].parents[1].exists()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_skewed_key(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 90, 1)) AS key"
    )
    lookup_df = spark.range(80).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "id", how)
    actual = joined_df.selectExpr(
        "key", "id", "value", "spark_partition_id()"
    ).collect()
    assert {row[:3] for row in actual} == set(
        map(tuple, skewed_df.join(lookup_df, "key", how).collect())
    )
    assert len(actual) == len({row.id for row in actual})
    assert len({row[3] for row in actual if row.key == 7}) > 3
