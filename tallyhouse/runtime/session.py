"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from math import ceil
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.lineage import get_input_bytes, count_parquet_rows

MAX_CONCURRENT_ACTIONS = 8

# Let AQE split skewed join partitions even if it adds a shuffle. There is no overhead unless a partition is skewed.
SPLIT_SKEWED_JOINS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SHUFFLE_TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Spark sizes tasks by compressed bytes (by default 128 MB for scans and 64 MB for shuffles). Retail rows are narrow
# and expand about 20x in a task's sort buffers and hash tables.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "16m", SHUFFLE_TASK_BYTES: "16m"}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
INPUT_BYTES_PER_PARTITION = 8 << 20
MAX_INITIAL_PARTITIONS = 10_000

# Caps a partition at about a million rows, regardless of the compression ratio.
MIN_BYTES_PER_ROW = 8

# A task that runs a sort-merge join followed by a distinct count buffers each row several times. A scan task buffers
# it only once, while sorting for the shuffle write.
ROWS_PER_TASK = 500_000
ROWS_PER_SCAN = 2_000_000

SESSION_DEFAULTS = {
    # Use a shuffled hash join, avoiding the sort, when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}

# These must be set before the session starts.
LAUNCH_SETTINGS = {
    # Above 2,000 shuffle partitions Spark keeps only average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Every batch reuses the same few hundred generated classes, exceeding the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_CONF_OVERRIDE_LOCK = RLock()


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session tuned for skewed joins. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**LAUNCH_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, {**get_job_defaults(spark), **SESSION_DEFAULTS})
    return spark


def get_job_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep tasks small and split skewed partitions once they exceed the advisory size.

    Spark's default skew thresholds are 256 MB and five times the median partition, regardless of the advisory size.
    """
    task_bytes = (
        spark.conf.get(SHUFFLE_TASK_BYTES, None) or SMALL_TASKS[SHUFFLE_TASK_BYTES]
    )
    return {
        **SPLIT_SKEWED_JOINS,
        **SMALL_TASKS,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any ``settings`` not already set on the session, and return the keys applied."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size, never decreasing it.

    AQE coalesces small partitions, but cannot split the partitions of an aggregation.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    target_partitions = max(
        shuffle_partitions,
        min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_INITIAL_PARTITIONS),
    )
    if target_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS, None) or shuffle_partitions
    ):
        spark.conf.set(INITIAL_PARTITIONS, target_partitions)


def configure_task_sizes(*tables: DataFrame) -> None:
    """Apply the ``get_job_defaults`` settings and call ``scale_shuffle_partitions`` for each table's input size.

    The row count is skipped for inputs that fit in a single partition.
    """
    for table in tables:
        spark = table.sparkSession
        input_bytes = get_input_bytes(table)
        apply_defaults(spark, get_job_defaults(spark))
        if input_bytes > INPUT_BYTES_PER_PARTITION:
            scale_shuffle_partitions(
                spark, max(input_bytes, count_parquet_rows(table) * MIN_BYTES_PER_ROW)
            )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like ``apply_defaults``, but unset the applied keys on exit."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings``. A lock ensures that concurrent callers each restore the original values."""
    with _CONF_OVERRIDE_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def size_tasks_by_rows(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes tasks by the input Parquet files' row count. No-op for small inputs.

    By default Spark sizes tasks by compressed bytes, up to the configured limit. This uses one shuffle partition per
    ``ROWS_PER_TASK`` rows instead, and sizes scan splits and skewed partition splits accordingly.
    """
    spark = rows.sparkSession
    input_bytes = get_input_bytes(rows)
    row_count = (
        count_parquet_rows(rows) if input_bytes > INPUT_BYTES_PER_PARTITION else 0
    )
    if row_count <= ROWS_PER_TASK:
        return nullcontext()
    num_partitions = max(
        ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.shuffle.partitions": min(
            num_partitions, max(MAX_INITIAL_PARTITIONS, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": ceil(
            input_bytes * ROWS_PER_SCAN / row_count
        ),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": ROWS_PER_TASK
        * MIN_BYTES_PER_ROW,
        SHUFFLE_TASK_BYTES: ROWS_PER_TASK * MIN_BYTES_PER_ROW,
    }
    return _override_conf(spark, settings)


@contextmanager
def concurrently(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)`` to run jobs concurrently, so straggler tasks do not leave the cluster idle.

    Jobs inherit the caller's job group and scheduler pool. On exit, wait for all jobs to finish and then re-raise
    the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_in_parallel[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order."""
    with concurrently(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]
