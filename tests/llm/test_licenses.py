"""Test license phrase matching against SQL, and the containment join against brute force."""

import random

import pytest

from tests.comparing import assert_table_equal, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    replace_words,
    create_dataframe,
    generate_text,
)
from tillhouse.llm.jobs import license_labels
from tillhouse.llm.license_texts import TEMPLATES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.plain_sql import LICENSE_PHRASES_SQL
from tillhouse.llm.set_join import containment_join

MIT_GRANT = dict(TEMPLATES)["mit"]


def test_phrases_match_reference_sql_on_sample_and_edge_case_texts(
    spark, sample_dir, tmp_path
):
    near_misses = [
        "all rights",
        "reserved",
        "écc by",
        "cc by\N{NO-BREAK SPACE}x",
        "cc cc_BY by cc",
    ]
    multi_license_text = "ALL\nrights--reserved; CC-BY, cc by. General Public License"
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *near_misses,
                multi_license_text,
                f"{generate_text(4_000, 1)} cc by",
            ]
        )
    )
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        expected = run_corpus_sql(LICENSE_PHRASES_SQL, data_dir)
        assert_table_equal(
            license_labels(spark, data_dir).select(expected.column_names), expected
        )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    templates, token_sets = (
        [
            set(rng.choices(range(30), range(1, 31), k=rng.randint(0, max_size)))
            for _ in range(count)
        ]
        for max_size, count in ((14, 25), (40, 200))
    )
    templates = [tokens for tokens in templates if len(tokens) > 3] + [set()]
    expected = [
        (row_id, template_id, len(tokens & template) / len(template))
        for row_id, tokens in enumerate(token_sets)
        for template_id, template in enumerate(templates)
        if template and 100 * len(tokens & template) >= percent * len(template)
    ]
    df = create_dataframe(
        spark, [*enumerate(map(list, token_sets))], "row long, tokens array<int>"
    )
    assert (
        collect_sorted_rows(containment_join(df, templates, percent)) == expected != []
    )


def test_detects_edited_notice_at_any_offset_but_not_reordered_words(spark):
    notice = replace_words(MIT_GRANT, 7, 20).replace(" to ", "\n * to ")
    rows = [
        (start, f"{generate_text(start, 1)} {notice} {generate_text(90, 2)}")
        for start in [*range(80), 30_000]
    ]
    edge_case_rows = [
        (None, notice),
        rows[0],
        (-1, " ".join(sorted(MIT_GRANT.split()))),
    ]
    results = scan_licenses(
        create_documents_df(
            spark, rows + edge_case_rows + list(enumerate(EDGE_CASE_TEXTS, 100))
        )
    ).collect()
    actual = [
        (row.doc_id, {n.label for n in row.notices}) for row in results if row.notices
    ]
    assert len(results) == len(rows + edge_case_rows + EDGE_CASE_TEXTS)
    assert sorted(actual, key=str) == sorted(
        [(doc_id, {"mit"}) for doc_id, _ in rows + edge_case_rows[:2]], key=str
    )


def test_empty_input_or_empty_patterns_yield_no_matches(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        scan_licenses(create_documents_df(spark, [(1, "cc by")]), {}, [])
    ) == [(1, 2, [], [])]
