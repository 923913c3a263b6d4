"""Checkpoints and scratch storage for intermediate results that survive executor loss.

All data is written to the shared folder configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdfast import files

_RUN_ID = uuid.uuid4().hex


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="holdfast-")
        files.remove_on_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, name: str | None = None) -> str:
    """Create a temporary folder that is deleted on application exit. Reusing a ``name`` returns the same folder."""
    run_folder = files.join(shared_folder(spark), f"holdfast-{_RUN_ID}")
    folder = files.join(run_folder, name or uuid.uuid4().hex)
    files.make_dirs(spark, folder)
    files.remove_on_exit(spark, run_folder)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder and truncate its lineage. The files are deleted on application exit."""
    shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    files.remove_on_exit(frame.sparkSession, _get_checkpoint_path(checkpointed_df))
    return checkpointed_df


@contextmanager
def brief_checkpoint(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`checkpoint`, but delete the files when the ``with`` block exits. Use the result only inside it."""
    checkpointed_df = checkpoint(frame)
    try:
        yield checkpointed_df
    finally:
        files.remove(frame.sparkSession, _get_checkpoint_path(checkpointed_df))


def _get_checkpoint_path(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
