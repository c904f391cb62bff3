"""Test the pipeline end to end on a synthetic corpus with one test case per stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    create_dataframe,
    generate_text,
)

# Invented words stand in for toxic content.
TOXIC_TEXT = "grumblewick snarkfiddle grumblewicks"
PASSAGE = generate_text(60, 1)
ITEM = generate_text(30, 2)


def write_corpus(
    spark,
    corpus_dir,
    rows: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_dataframe(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.usefixtures("losing_shuffles")
def test_each_stage_removes_only_expected_content_despite_executor_loss(
    spark, tmp_path
):
    labels = [(i, int(i % 4 == 0)) for i in range(100, 220)]
    texts = {
        i: generate_text(60, i) + f" {TOXIC_TEXT}" * is_toxic for i, is_toxic in labels
    }
    texts |= {
        1: f"{generate_text(100, 11)} {PASSAGE}",
        2: f"{generate_text(60, 12)} {TOXIC_TEXT}",
        3: replace_words(f"{generate_text(100, 11)} {PASSAGE}", 40),
        4: f"{generate_text(100, 14)} {PASSAGE}",
        5: f"{generate_text(100, 15)} {replace_words(ITEM, 10, 20)}",
        None: generate_text(60, 16),
        **dict(enumerate(EDGE_CASE_TEXTS, 10)),
    }
    rows = [*texts.items(), (4, texts[4])]
    corpus_dir = write_corpus(spark, tmp_path / "corpus", rows, labels, [(1, ITEM)])
    pieces_df = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out")

    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    removed_ids_by_stage = [[2, *range(100, 220, 4)], [3, 4], [], [5]]
    for (stage_name, _), expected in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        output_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert output_df.dtypes == input_df.dtypes
        removed = Counter(collect_sorted_rows(input_df, "doc_id")) - Counter(
            collect_sorted_rows(output_df, "doc_id")
        )
        assert [doc_id for (doc_id,) in removed.elements()] == expected
        input_df = output_df
    texts[4] = texts[4].removesuffix(PASSAGE)
    for doc_id, text, n_chars in collect_sorted_rows(
        output_df, "doc_id", "text", "n_chars"
    ):
        assert text == texts[doc_id] and n_chars == (
            None if text is None else len(text)
        )
    assert collect_sorted_rows(
        pieces_df.where("start = 0"), "doc_id"
    ) == collect_sorted_rows(output_df, "doc_id")


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
