"""Tests for shared scratch storage and for replaying tables through it in batches."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from hitloom import workspace
from hitloom.session import run_concurrently, session_options
from hitloom.sources.replay import Replay
from tests.builders import values


@pytest.fixture
def shared(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_options(spark, allow_core_confs), session_options(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        yield tmp_path


def test_materialize_writes_to_configured_checkpoint_dir(spark, shared):
    assert values(workspace.materialize(spark.range(3)), "id") == [0, 1, 2]
    assert list(shared.rglob("*.parquet"))


def test_temporary_folder_cleanup_preserves_other_files(spark, shared):
    (shared / "other").write_text("kept")
    with pytest.raises(KeyError), workspace.temporary_folder(spark, "trial") as folder:
        assert Path(folder).is_dir()
        raise KeyError
    assert [path.name for path in shared.iterdir()] == ["other"]


def test_scratch_space_removes_materialized_tables_on_exit(spark, shared):
    with workspace.scratch_space(spark):
        assert workspace.materialize(spark.range(3)).count() == 3
    assert list(shared.iterdir()) == []


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(spark, "trial")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_replay_delivers_every_row_once_and_in_order(spark, tmp_path):
    replay = Replay(
        spark.range(900).selectExpr("id div 3 AS arrival"),
        col("arrival"),
        str(tmp_path),
    )
    reader = spark.read.option("recursiveFileLookup", "true")
    snapshots = [
        values(reader.parquet(replay.inbox), "arrival") for _ in replay.deliveries()
    ]
    expected = sorted(list(range(300)) * 3)
    assert [len(rows) for rows in snapshots] == pytest.approx([300, 600, 900], abs=30)
    assert all(
        rows == expected[: len(rows)] and len(rows) % 3 == 0 for rows in snapshots
    )
    assert snapshots[-1] == expected


def test_replay_produces_all_batches_when_ordering_key_is_skewed(spark, tmp_path):
    skewed_df = spark.range(1000).selectExpr(
        "CASE id WHEN 0 THEN 1 WHEN 999 THEN 3 ELSE 2 END AS arrival"
    )
    replay = Replay(skewed_df, col("arrival"), str(tmp_path))
    reader = spark.read.option("recursiveFileLookup", "true")
    assert [reader.parquet(replay.inbox).count() for _ in replay.deliveries()] == [
        1,
        999,
        1000,
    ]
