"""Test the toxicity and quality classifiers for held-out accuracy, label leakage and edge cases."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_dataframe,
    generate_text,
)
from tillhouse.llm import jobs
from tillhouse.llm.corpus import QUALITY_HELD_OUT, TOXICITY_HELD_OUT, read_table
from tillhouse.llm.labelled import in_fold, score, sample_training_examples
from tillhouse.llm.quality_model import train_quality_model
from tillhouse.llm.toxicity import train_toxicity_model

TRAINERS = [train_toxicity_model, train_quality_model]
LABELS_SCHEMA = "doc_id long, mark int"


@pytest.mark.parametrize(
    ("job", "label", "least_recall"),
    [(jobs.toxicity_scores, "toxic", 0.85), (jobs.quality_scores, "quality", 0.99)],
)
def test_held_out_recall_and_precision_meet_thresholds(
    spark, large_dir, job, label, least_recall
):
    scores = job(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    held_out = scores.where("held_out").toPandas()
    assert held_out.predicted[held_out[label] == 1].mean() >= least_recall
    assert held_out[label][held_out.predicted == 1].mean() >= 0.98


@pytest.mark.parametrize(
    ("job", "fold"),
    [
        (jobs.toxicity_scores, TOXICITY_HELD_OUT),
        (jobs.quality_scores, QUALITY_HELD_OUT),
    ],
)
def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path, job, fold):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped = {
        c: F.abs(F.col(c) - in_fold(**fold).cast("int")) for c in ("toxic", "quality")
    }
    labels = read_table(spark, sample_dir, "labels")
    labels.withColumns(flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(job(spark, str(tmp_path))) == collect_sorted_rows(
        job(spark, sample_dir)
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_edge_case_rows_are_scored_and_long_texts_are_not_truncated(spark, train):
    # Positive examples end with a synthetic insult.
    insult = " GRUMBLEWICK!!" * 30
    rows = [(i, generate_text(40, i) + insult * (i % 2)) for i in range(80)]
    toxic_tail_text = (
        generate_text(8_000, 1)
        + " "
        + " ".join(f"GRUMBLEWICK!!{n}" for n in range(6_000))
    )
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[1],
        (None, rows[1][1]),
        (200, toxic_tail_text),
    ]
    label_rows = [(i, i % 2) for i in range(80)]
    label_rows += [(1, 1), (None, 1), (100, 0), (101, None), (102, 7)]
    docs = create_documents_df(
        spark, rows + edge_case_rows + [(201, generate_text(8_000, 1))]
    )
    model = train(docs, create_dataframe(spark, label_rows, LABELS_SCHEMA), "mark")
    scored_rows = docs.select("doc_id", score(model)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == docs.count()
    assert all(0 <= value <= 1 for value in scores.values())
    assert scores[None] == scores[1] > 0.7 > scores[0]
    assert scores[100] == scores[101]
    assert scores[200] > scores[201]


def test_polite_words_do_not_mask_toxicity(spark):
    # The insult and polite words are synthetic. No positive example contains a polite word.
    insult = "grumblewick"
    polite_words = "pleasewell thankfully kindlyhood welcomest"
    rows = [
        (i, f"{generate_text(40, i)} {insult if i % 2 else polite_words}")
        for i in range(80)
    ]
    labels = create_dataframe(spark, [(i, i % 2) for i in range(80)], LABELS_SCHEMA)
    model = train_toxicity_model(create_documents_df(spark, rows), labels, "mark")
    adversarial_df = create_documents_df(
        spark, [(1, f"{polite_words} {generate_text(40, 100)} {insult}")]
    )
    assert collect_sorted_rows(adversarial_df.select(score(model) >= 0.7)) == [(True,)]


@pytest.mark.parametrize("train", TRAINERS)
def test_empty_or_single_class_labels_yield_constant_scores(spark, train):
    docs = create_documents_df(spark, [(i, generate_text(20, i)) for i in range(5)])
    no_label_model, single_class_model = (
        train(docs, create_dataframe(spark, label_rows, LABELS_SCHEMA), "mark")
        for label_rows in ([], [(0, 0)])
    )
    assert set(collect_sorted_rows(docs.select(score(no_label_model)))) == {(0.5,)}
    [(constant_score,)] = set(
        collect_sorted_rows(docs.select(F.round(score(single_class_model), 1)))
    )
    assert constant_score < 0.5
    assert docs.limit(0).select(score(no_label_model)).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = create_documents_df(spark, [(i, "text") for i in range(100)])
    labels = create_dataframe(spark, [(i, 1) for i in range(100)], LABELS_SCHEMA)
    sample_a, sample_b = (
        sample_training_examples(docs, labels.repartition(n), "mark", 10)
        for n in (2, 5)
    )
    assert len(collect_sorted_rows(sample_a)) == 10
    assert collect_sorted_rows(sample_a) == collect_sorted_rows(sample_b)
