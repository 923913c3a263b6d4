from pathlib import Path
from unittest.mock import MagicMock

import pytest

from holdfast import scratch


def session(master: str, checkpoint_dir: str | None) -> MagicMock:
    spark = MagicMock()
    spark.conf.get.side_effect = {"spark.checkpoint.dir": checkpoint_dir}.get
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    assert (
        scratch.shared_folder(session("yarn", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session(master, None))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(scratch.shared_folder(session("local[8]", None))).parent == tmp_path


def test_checkpoints_are_written_to_shared_dir(spark):
    assert (
        "ReliableCheckpointRDD"
        in scratch.checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )
    assert scratch.scratch_folder(spark).startswith(scratch.shared_folder(spark))


def test_checkpoints_are_registered_for_cleanup_on_exit(spark, monkeypatch):
    scratch.shared_folder(spark)
    cleanup_paths = []
    monkeypatch.setattr(
        scratch.files,
        "remove_on_exit",
        lambda _, path: cleanup_paths.append(path.removeprefix("file:")),
    )
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert (
        len(cleanup_paths) == 1
        and len(list(Path(cleanup_paths[0]).glob("part-*")))
        == checkpointed_df.rdd.getNumPartitions()
    )
