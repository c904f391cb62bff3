"""Test quality metrics against reference SQL, and policies and ablations by recomputing them."""

import random
import re
from dataclasses import replace

from tests.comparing import assert_table_equal, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    create_dataframe,
    generate_text,
    generate_words,
)
from tillhouse.llm.jobs import quality_verdicts
from tillhouse.llm.plain_sql import BASE_MEASUREMENTS_SQL
from tillhouse.llm.quality_rules import (
    POLICIES,
    RULES,
    Policy,
    apply_policy,
    compute_quality_metrics,
    rule_ablations,
)


def test_metrics_match_reference_sql_on_sample_and_edge_case_texts(
    spark, sample_dir, tmp_path
):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "c\t"], k=size)) for size in range(40)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                "ab c d a bc d",
                generate_text(3_000, 1) * 2,
            ]
        )
    )
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for corpus_dir in (sample_dir, str(tmp_path)):
        expected = run_corpus_sql(BASE_MEASUREMENTS_SQL, corpus_dir)
        actual_df = quality_verdicts(spark, corpus_dir)
        assert_table_equal(actual_df.select(expected.column_names), expected)
        assert actual_df.where("base_failed AND kept").isEmpty()


def test_each_rule_flags_its_violation_without_udfs_or_shuffle(spark):
    clean_words = generate_words(80, 1)
    lines = [generate_text(10, seed) for seed in range(8)]
    text_by_failed_rule = {
        "": " ".join(clean_words),
        "too_few_words": None,
        "repeated_phrases": " ".join(clean_words * 2),
        "many_symbols": "# ".join(clean_words),
        "shouting": " ".join(clean_words).upper(),
        "repeated_lines": "\n".join([" ".join(clean_words), *["z" * 120] * 4]),
        "odd_word_length": "wordwordword ".join(clean_words),
        "many_digits": "12345 ".join(clean_words),
        "broken_encoding": "\N{REPLACEMENT CHARACTER} ".join(clean_words),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "trailing_off": "...\r\n".join(lines),
        "short_lines": "\n".join(clean_words),
        "too_many_words": generate_text(100_001, 2),
    }
    metrics_df = compute_quality_metrics(
        create_documents_df(
            spark, [(None, text) for text in text_by_failed_rule.values()]
        )
    )
    assert not re.search(
        "Python|Arrow|Exchange", metrics_df._jdf.queryExecution().simpleString()
    )
    actual = dict(collect_sorted_rows(apply_policy(metrics_df), "failed_rules", "kept"))
    assert actual == {rule: rule not in POLICIES[1].hard for rule in ["", *RULES]}


def test_ablations_match_reapplying_each_modified_policy(spark):
    rng = random.Random(2)
    failures = [{rule for rule in RULES if rng.random() < 0.12} for _ in range(400)]
    bitmasks = [
        sum(1 << list(RULES).index(rule) for rule in failed) for failed in failures
    ]

    def count_kept(policy: Policy, ignored_rule: str = "") -> int:
        remaining_failures = [failed - {ignored_rule} for failed in failures]
        hard_rules = set(policy.hard)
        soft_rules = set(policy.soft)
        return sum(
            not failed_rules & hard_rules
            and len(failed_rules & soft_rules) <= policy.tolerated
            for failed_rules in remaining_failures
        )

    metrics_df = create_dataframe(
        spark, [(bitmask, 10) for bitmask in bitmasks], "failed_bits long, n_words long"
    )
    ablations = rule_ablations(metrics_df).collect()
    assert len(ablations) == len(POLICIES) * len(RULES)
    for row in ablations:
        policy = POLICIES[row.policy_version - 1]
        assert row.kept_docs == count_kept(policy)
        assert row.failing_docs == sum(row.rule in failed for failed in failures)
        assert (
            row.regained_words / 10
            == row.regained_docs
            == count_kept(policy, row.rule) - count_kept(policy)
        )
        assert row.lost_docs == count_kept(policy) - count_kept(
            replace(policy, hard=(*policy.hard, row.rule))
        )
        assert row.always_with == 1 << row.bit < row.sometimes_with


def test_empty_input_produces_no_metrics_or_ablations(spark):
    metrics_df = compute_quality_metrics(create_documents_df(spark, []))
    assert apply_policy(metrics_df).isEmpty() and rule_ablations(metrics_df).isEmpty()
