"""Test that reading a corpus repartitions it only when the scan has too little parallelism."""

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df
from tillhouse.llm.corpus import read_documents


@pytest.mark.parametrize("files", [1, 8])
def test_documents_are_repartitioned_only_when_scan_parallelism_is_low(
    spark, tmp_path, monkeypatch, files
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    source_df = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS * 10), (None, "no id"), (1, "")]
    )
    source_df.repartition(files).write.parquet(f"{tmp_path}/documents.parquet")
    docs = read_documents(spark, str(tmp_path))
    assert collect_sorted_rows(docs) == collect_sorted_rows(source_df)
    assert ("Exchange" in docs._jdf.queryExecution().simpleString()) == (files == 1)
    assert docs.select(F.spark_partition_id()).distinct().count() > 1
