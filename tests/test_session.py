from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.execution import SimulatedJobFailure, stop
from txrisk import session
from txrisk.session import (
    CHECKPOINT_SETTING,
    checkpoint,
    run_concurrently,
    run_pipelined,
    new_scratch_path,
    get_scratch_root,
)


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir) and new_scratch_path(
        spark, "x"
    ) != new_scratch_path(spark, "x")


def test_cluster_does_not_fall_back_to_local_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(cluster_session)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(spark, spark.range(5).count, stop)


def test_run_pipelined_runs_in_order_and_propagates_errors(spark):
    counts = []
    run_pipelined(
        spark,
        lambda num_rows: counts.append(spark.range(num_rows).count()),
        [100_000, 1],
    )
    assert counts == [100_000, 1]
    with pytest.raises(SimulatedJobFailure):
        run_pipelined(spark, stop, [1])


def test_partition_estimate_uses_input_file_size_not_join_size(
    spark, tmp_path, monkeypatch
):
    spark.range(10_000).coalesce(1).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    file_size = next(tmp_path.rglob("*.parquet")).stat().st_size
    assert session.estimate_num_partitions(df) == session.shuffle_partitions(spark)
    monkeypatch.setattr(session, "_FILE_BYTES_PER_TASK", file_size // 30)
    assert session.estimate_num_partitions(df.join(checkpoint(df), "id")) == 30
