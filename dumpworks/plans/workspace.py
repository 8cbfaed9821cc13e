"""Where jobs put intermediate tables: the cluster's shared checkpoint folder.

Jobs read ``spark.checkpoint.dir`` from the session; on a cluster that setting
names a shared, durable folder, so intermediate tables there survive the loss of
any executor. Only in a local session, where driver and executors are one
process, is a fresh folder made when the setting is missing; on a cluster that is
an error, since executors would write to disks that the others can't read.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
TASK_ROWS = 250_000


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings of the session that hold inside."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a new local folder."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors of {master} share")
        path = tempfile.mkdtemp(prefix="dumpworks-")
        spark.conf.set(CHECKPOINT_KEY, path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return the table as read back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame, name: str) -> DataFrame:
    """As :func:`stored`, and free the disk space of the shuffles that led to the table.

    Spark deletes a shuffle's files once nothing in the driver refers to it any more, which it learns from the
    garbage collector; left alone, that may run only after the files of all steps have piled up.
    """
    table = stored(df, name)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return table


def parts_for(rows: int) -> int:
    """How many partitions keep the rows of each few enough to sort in memory.

    Repeated values compress so well that the size of stored or shuffled rows says little about the memory they need.
    """
    return rows // TASK_ROWS + 1


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    The rows are persisted (memory, spilling to disk) while the checkpoint is
    written, so the plan runs once instead of once for the eager count and again
    for the checkpoint files; the persisted copy is released afterwards, as the
    returned frame reads the checkpoint files.
    """
    from pyspark import StorageLevel

    shared_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
