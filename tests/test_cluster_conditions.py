"""Results stay correct under cluster conditions: executor loss and tables above size thresholds."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.test_against_sql import assert_equals_its_sql
from tillhouse.operators import combine, numbering
from tillhouse.session import CHECKPOINT_SETTING, new_scratch_dir, get_checkpoint_dir


@pytest.mark.usefixtures("losing_shuffles")
def test_jobs_tolerate_executor_loss_with_many_partitions_and_no_broadcasts(
    spark, sample_dir, side_by_side, configure, monkeypatch
):
    monkeypatch.setattr(numbering, "MIN_ROWS_PER_PART", 700)
    monkeypatch.setattr(combine, "MAX_BROADCAST_NUMBERS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    side_by_side(
        lambda job: assert_equals_its_sql(spark, job, sample_dir, has_rows=True),
        [
            "load_sales_lenient",
            "assign_surrogate_ids",
            "double_posted_lines",
            "stock_transfers",
            "frequent_product_sets",
            "stream_sales_upsert",
        ],
    )


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    """Mock a session, since a running one's master and checkpoint directory cannot be changed."""
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_scratch_dirs_and_checkpoints_use_shared_dir():
    session = make_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    first = new_scratch_dir(session)
    second = new_scratch_dir(session)
    assert first.startswith("hdfs:///shared/")
    assert first != second
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_checkpoint_dir(make_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_mock_session("yarn", {}))
