"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.dataset import SCHEMAS, table_path

DUCKDB_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Dates, timestamps and decimals may be given as strings."""
    arrow_schema, rows = to_arrow_schema(StructType.fromDDL(schema)), list(rows)
    columns = [
        pa.array([row[index] for row in rows]).cast(field.type)
        for index, field in enumerate(arrow_schema)
    ]
    return pa.Table.from_arrays(columns, schema=arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the given rows as a Parquet dataset and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result. Only doubles are compared with a tolerance."""
    duckdb_schema = [
        (name, dtype.lower())
        for name, dtype, *_ in query_duckdb(data_dir, f"DESCRIBE {sql}")
    ]
    assert result_df.dtypes == [
        (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in duckdb_schema
    ]

    def non_float_key(row: Sequence) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def extract_floats(rows: Sequence[Sequence]) -> list[float]:
        return [
            value
            for row in sorted(rows, key=non_float_key)
            for value in row
            if isinstance(value, float)
        ]

    actual = result_df.collect()
    expected = query_duckdb(data_dir, sql)
    actual_counts = Counter(map(non_float_key, actual))
    expected_counts = Counter(map(non_float_key, expected))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        pytest.fail(
            f"{unexpected.total()} surplus {list(unexpected)[:3]}, {missing.total()} missing {list(missing)[:3]}"
        )
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-12
    )


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Run ``check`` concurrently on the parameters of the module's selected tests that use the calling fixture.

    Spark planning dominates query time on small tables, so this runs a long list of queries several times faster.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_tests
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {tuple(case.values()): pool.submit(check, **case) for case in cases}
        pool.shutdown(cancel_futures=True)


def simulate_large_tables(spark: SparkSession) -> SparkSession:
    """Lower the session's size thresholds so that small tables are planned like large tables on a cluster."""
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        spark.conf.set(f"spark.sql.adaptive.{name}", "8k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return spark


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_records_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run an action and return the number of records its tasks read from files."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in collect_task_metrics(spark, log_dir, action)
    )


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run an action and return per-task metrics from an event log written to ``log_dir``, which must not exist yet."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
