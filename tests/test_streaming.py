"""Streaming jobs must produce the same result regardless of micro-batch boundaries or failure points."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.quality.sql import VALIDATED_ORDER_ITEMS
from tallyhouse.sources.dataset import SCHEMAS, read_shop_tables, table_path
from tallyhouse.sources.feeds import CsvFeed
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming import ingest, reports, sql, upserts
from tallyhouse.streaming.memory import BucketedStateStore
from tallyhouse.streaming.runner import MicroBatch, LandingZone, run_stream
from tests.shop import FIRST_BATCH, SECOND_BATCH, deliver
from tests.support import (
    simulate_large_tables,
    query_duckdb,
    assert_matches_sql,
    to_multiset,
    get_executed_plan,
    count_records_read,
    run_ahead,
)

NUM_CHUNKS = 3


def load_lines(spark, inbox, data_dir, output):
    orders = ingest.ingest_landing_lines(spark, inbox, output).tables[ORDERS].read()
    return orders.select("line_id", *ORDERS.columns, "source_file", "batch_id")


def quarantine(spark, inbox, data_dir, output):
    tables = ingest.quarantine_invalid(spark, inbox, ORDER_ITEMS, output)
    return union_all((table.read() for table in tables), fill_missing=True)


def dedupe(spark, inbox, data_dir, output):
    return ingest.ingest_deduplicated(spark, inbox, ORDERS, output).read()


def upsert(spark, inbox, data_dir, output):
    return upserts.upsert_customer_changes(
        spark, inbox, read_shop_tables(spark, data_dir)[CUSTOMERS], output
    ).read()


def sum_sales(spark, inbox, data_dir, output):
    return reports.maintain_monthly_category(
        spark, inbox, read_shop_tables(spark, data_dir), output
    ).read()


def count_statuses(spark, inbox, data_dir, output):
    return reports.maintain_daily_order_status(spark, inbox, output).read()


def match(spark, inbox, data_dir, output):
    return reports.match_items_to_orders(spark, inbox, output).read()


def all_layers(spark, inbox, data_dir, output):
    layer_dirs = (f"{output}/{layer}" for layer in ("bronze", "silver", "gold"))
    return upserts.run_medallion_stream(spark, inbox, *layer_dirs).monthly.read()


# Maps each job to its reference SQL and the table whose commit is forced to fail after another table has been written.
JOBS = {
    load_lines: (sql.LANDED_ORDERS, "customers"),
    quarantine: (VALIDATED_ORDER_ITEMS, "quarantine"),
    dedupe: (sql.ORDER_VERSIONS, "set_aside"),
    upsert: (sql.CURRENT_CUSTOMERS, "customers"),
    sum_sales: (sql.MONTHLY_CATEGORY, "counted"),
    count_statuses: (sql.DAILY_ORDER_STATUS, "current_orders"),
    match: (sql.MATCHED_ITEMS, "waiting"),
    all_layers: (sql.GOLD_MONTHLY_CATEGORY, "silver/order_items"),
}
NULL_KEY_SQL = {
    dedupe: "FROM raw_orders WHERE order_id IS NULL",
    upsert: "FROM customer_changes WHERE customer_id IS NULL",
}


def deliver_chunk(data_dir, inbox, chunk_index):
    """Write a random third of each table to the landing zone, ignoring batches, timestamps and foreign keys."""
    for name in SCHEMAS:
        table = pq.read_table(table_path(data_dir, name))
        shuffled_indices = Random(name).sample(range(len(table)), len(table))
        pq.write_table(
            table.take(shuffled_indices[chunk_index::NUM_CHUNKS]),
            Path(inbox.path) / f"{name}.{chunk_index}.parquet",
        )


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, datasets, tmp_path_factory):
    data_dir = datasets["tangled"]
    original_commit = VersionedTable.commit
    paths_to_fail = set()

    def commit_or_fail(self, *args):
        if self.path in paths_to_fail:
            paths_to_fail.remove(self.path)
            raise ConnectionError("the job was killed")
        return original_commit(self, *args)

    def check_recovery(job):
        reference_sql, failing_table = JOBS[job]
        inbox = LandingZone(str(tmp_path_factory.mktemp("inbox")))
        output = str(tmp_path_factory.mktemp("output"))
        for chunk_index in range(NUM_CHUNKS):
            deliver_chunk(data_dir, inbox, chunk_index)
            if chunk_index == 1:
                paths_to_fail.add(f"{output}/{failing_table}")
                with pytest.raises(StreamingQueryException, match="the job was killed"):
                    job(spark.newSession(), inbox, data_dir, output)
            else:
                result = job(spark.newSession(), inbox, data_dir, output)
        assert_matches_sql(result, data_dir, reference_sql)
        if job in NULL_KEY_SQL:
            assert_matches_sql(
                VersionedTable(spark, f"{output}/set_aside").read(),
                data_dir,
                NULL_KEY_SQL[job],
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "commit", commit_or_fail)
        with run_ahead(request, check_recovery) as futures:
            yield futures


@pytest.mark.parametrize("job", JOBS)
def test_stream_processes_rows_exactly_once_after_restart(interrupted_runs, job):
    interrupted_runs[job,].result()


@pytest.mark.parametrize("job", [sum_sales, match])
def test_incremental_run_reads_small_fraction_of_history(
    spark, datasets, tmp_path, job
):
    data_dir = datasets["sf0.1"]
    inbox = LandingZone(str(tmp_path))
    output = str(tmp_path / "output")
    items = pq.read_table(table_path(data_dir, "shop_order_items"))
    (tmp_path / "shop_orders.parquet").symlink_to(table_path(data_dir, "shop_orders"))
    pq.write_table(items[:-10], tmp_path / "shop_order_items.1.parquet")
    job(spark, inbox, data_dir, output)
    pq.write_table(items[-10:], tmp_path / "shop_order_items.2.parquet")
    assert count_records_read(
        spark, tmp_path / "log", lambda: job(spark, inbox, data_dir, output)
    ) < 0.1 * len(items)
    assert job(spark, inbox, data_dir, output).count() == len(
        query_duckdb(data_dir, JOBS[job][0])
    )


def test_state_store_bounds_directory_count_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.versioned.MAX_FOLDERS", 3)
    state_store = BucketedStateStore(spark, str(tmp_path), "id", buckets=2)
    for batch_id in range(12):
        state_store.remember(
            spark.range(10 * batch_id, 10 * batch_id + 10),
            MicroBatch("stream", batch_id),
        )
        assert len(state_store.table.latest.parts) <= 2 * 4
    assert to_multiset(state_store.matching(spark.range(5, 500, 7))) == to_multiset(
        zip(range(5, 120, 7))
    )


def test_csv_files_are_ingested_once_regardless_of_age_with_directory_as_batch_id(
    spark, tmp_path
):
    inbox = LandingZone(str(tmp_path / "inbox"), max_files=1)
    bronze_dir = str(tmp_path / "bronze")
    deliver(tmp_path / "inbox/may", FIRST_BATCH)
    ingest.ingest_csv_files(spark, inbox, bronze_dir)
    deliver(tmp_path / "inbox/june + july", SECOND_BATCH)
    deliver(tmp_path / "inbox/august/orders.csv", {ORDERS: SECOND_BATCH[ORDERS]})
    os.utime(tmp_path / "inbox/june + july/orders.csv", times=(0, 0))
    bronze = ingest.ingest_csv_files(spark, inbox, bronze_dir)
    for entity in ENTITIES:
        assert to_multiset(
            bronze.tables[entity].read().drop("ingested_at")
        ) == to_multiset(CsvFeed(spark, inbox.path).read(entity))


def test_stream_with_trigger_interval_polls_for_files_until_stopped(
    own_session, tmp_path
):
    inbox = LandingZone(str(tmp_path / "inbox"), "1 second")
    orders = VersionedTable(own_session, tmp_path / "bronze/orders")
    deliver(tmp_path / "upload/may", FIRST_BATCH)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.ingest_csv_files, own_session, inbox, str(tmp_path / "bronze")
        )
        while not own_session.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = own_session.streams.active
        try:
            query.processAllAvailable()
            assert not orders.exists()
            (tmp_path / "upload").rename(inbox.path)
            deadline = time.monotonic() + 60
            while not orders.exists() and time.monotonic() < deadline:
                query.processAllAvailable()
        finally:
            query.stop()
    future.result()
    assert orders.read().count() == len(FIRST_BATCH[ORDERS])


def test_micro_batch_join_splits_skewed_partition(own_session, tmp_path):
    items = simulate_large_tables(own_session).range(60_000, numPartitions=12)
    items = items.selectExpr(
        "id AS order_item_id", "IF(id % 3 = 0, 0, id % 997) AS order_id"
    )
    items.write.parquet(table_path(str(tmp_path), "shop_order_items"))
    inbox, plans = LandingZone(str(tmp_path)), []

    def process_batch(batch_df, micro_batch):
        plans.append(
            get_executed_plan(
                join_lookup(
                    batch_df, own_session.range(997).toDF("order_id"), "order_id"
                )
            )
        )

    run_stream(
        inbox,
        inbox.read(own_session, "shop_order_items"),
        str(tmp_path / "checkpoint"),
        process_batch,
    )
    assert "skew=true" in plans[0]
