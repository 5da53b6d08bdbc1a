"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.files import FolderAllocator, escape_glob
from tallyhouse.runtime.metrics import observe_metrics


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


class Workspace:
    """Manages intermediate tables in the shared directory. As a context manager, it deletes them on exit.

    Unlike a cache, a materialised table survives executor loss and gives downstream joins accurate size statistics.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._space = FolderAllocator(spark, f"{get_shared_folder(spark)}/tallyhouse")
        self._names: list[str] = []
        self._nested: list[Workspace] = []

    @classmethod
    def until_exit(cls, spark: SparkSession) -> Workspace:
        """Create a workspace that is cleared at process exit, for tables that a lazy DataFrame still depends on."""
        workspace = cls(spark)
        atexit.register(workspace.clear)
        return workspace

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()

    def nested(self) -> Workspace:
        """Create a child workspace that can be cleared independently and is also cleared with its parent."""
        self._nested.append(Workspace(self._spark))
        return self._nested[-1]

    def folder(self, label: str) -> str:
        """Allocate a unique path in this workspace."""
        name = self._space.new_subfolder(label)
        self._names.append(name)
        return f"{self._space.uri}/{name}"

    def store(
        self, rows: DataFrame, label: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialise ``rows`` to truncate its lineage. ``options`` are passed to the Parquet writer."""
        path = self.folder(label)
        rows.write.options(**(options or {})).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))

    def store_counted(
        self, rows: DataFrame, label: str, where: str = "true"
    ) -> tuple[DataFrame, int]:
        """Like ``store``, but also return the number of rows matching ``where``, counted during the write."""
        observed_df, observation = observe_metrics(
            rows, {"row_count": f"count_if({where})"}
        )
        return self.store(observed_df, label), observation.get["row_count"]

    def clear(self) -> None:
        """Delete the workspace's data. Cleanup errors, e.g. after Spark has stopped, must not fail the job."""
        for child in self._nested:
            child.clear()
        while self._names:
            with suppress(Py4JError, OSError):
                self._space.remove(self._names.pop())


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """Allocate a unique scratch path that is deleted at process exit."""
    return Workspace.until_exit(spark).folder(label)


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` with ``Workspace.store``, keeping the files until process exit."""
    return Workspace.until_exit(rows.sparkSession).store(rows, label)


def materialise_with_count(
    rows: DataFrame, label: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Materialise and count ``rows`` with ``Workspace.store_counted``, keeping the files until process exit."""
    return Workspace.until_exit(rows.sparkSession).store_counted(rows, label, where)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialise ``rows`` for the duration of the context, for long-running jobs that must free scratch storage."""
    with Workspace(rows.sparkSession) as workspace:
        yield workspace.store(rows, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` in memory, spilling to disk, for the duration of the context. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
