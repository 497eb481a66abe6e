"""Session-level helpers: where jobs put intermediate and output folders.

Jobs that cut lineage or write stage outputs use the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only a local session without
it (a laptop or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folders of intermediate copies made inside the current ``releasing_scratch`` block.
_SCRATCH: ContextVar[list[str] | None] = ContextVar("scratch", default=None)
# Per application and checkpoint root, the folder of copies that last as long as the application.
_LASTING: dict[tuple[str, str], str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, making sure Spark uses it.

    On a cluster the folder must be configured; a local session without one gets a fresh
    temporary folder so that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage before running this job"
            )
        root = tempfile.mkdtemp(prefix="crashlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/crashlens/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for an intermediate copy, deleted when an enclosing ``releasing_scratch`` ends.
    Without one, a lazily returned result may still read it, so it is deleted when the application ends."""
    made = _SCRATCH.get()
    if made is None:
        return f"{_lasting_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    folder = fresh_folder(spark, purpose)
    made.append(folder)
    return folder


def _lasting_folder(spark: SparkSession) -> str:
    """The application's own folder, which the file system deletes when the driver's JVM exits."""
    key = (spark.sparkContext.applicationId, checkpoint_root(spark))
    if key not in _LASTING:
        folder = fresh_folder(spark, "application")
        target, system = _file_status(spark, folder)
        system.mkdirs(target)
        system.deleteOnExit(target)
        _LASTING[key] = folder
    return _LASTING[key]


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the intermediate copies made inside it. Results that
    depend on them must be written before."""
    made: list[str] = []
    token = _SCRATCH.set(made)
    try:
        yield
    finally:
        _SCRATCH.reset(token)
        for folder in made:
            target, system = _file_status(spark, folder)
            system.delete(target, True)


def _file_status(spark: SparkSession, path: str):
    """The path and its file system, asked through Hadoop so that any store works."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def is_folder(spark: SparkSession, path: str) -> bool:
    target, system = _file_status(spark, path)
    return bool(system.getFileStatus(target).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    target, system = _file_status(spark, path)
    return bool(system.exists(target))


def path_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size in bytes and time of the last change of a file or folder."""
    target, system = _file_status(spark, path)
    return system.getContentSummary(target).getLength(), system.getFileStatus(target).getModificationTime()


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps don't depend on its making."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
