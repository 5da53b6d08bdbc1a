"""Tests for the bronze, silver and gold layers, using batches small enough to verify by hand."""

import shutil
from contextlib import contextmanager
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, EntityTables
from tallyhouse.errors import VerificationError, VersionUnavailableError
from tallyhouse.plans.correction import apply_corrections
from tallyhouse.plans.erasure import erase_inactive_customers
from tallyhouse.plans.medallion import Medallion
from tallyhouse.plans.reconcile import run_reconciliation_checks, reconcile_layers
from tallyhouse.plans.silver import SilverLayer, reconcile_row_counts
from tallyhouse.plans.silver_history import load_batches, with_provenance
from tallyhouse.sources.dataset import read_raw_tables
from tallyhouse.sources.feeds import CsvFeed, HistoryFeed
from tallyhouse.sources.versioned import VersionedTable
from tests.shop import (
    FIRST_BATCH,
    SALES_AFTER_FIRST,
    SALES_AFTER_SECOND,
    SECOND_BATCH,
    deliver,
    collect_sales,
)
from tests.support import to_multiset, write_dataset

REJECTS_AFTER_SECOND = [
    ("customers", "invalid_email", 1, 1),
    ("orders", "invalid_order_date", 1, 1),
    ("orders", "missing_sales_channel", 1, 1),
    ("order_items", "non_positive_quantity", 1, 1),
    ("order_items", "unknown_order_id", 1, 1),
]


class LakehouseHarness:
    """A test directory of input batches and layers. Each ``open`` loads persisted state, as a new process would."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.layers = [str(folder / layer) for layer in ("bronze", "silver", "gold")]

    def open(self, incremental=False):
        return Medallion(self.spark, *self.layers, incremental)

    def deliver(self, batch_id, batch):
        deliver(self.folder / "deliveries" / batch_id, batch)
        return CsvFeed(self.spark, str(self.folder / "deliveries"))


@contextmanager
def killed_before_commit_of(table):
    original_commit = VersionedTable.commit

    def commit_or_fail(self, *args):
        if self.path.endswith(table):
            raise ConnectionError("the job was killed")
        return original_commit(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "commit", commit_or_fail)
        yield


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    lake = LakehouseHarness(spark, tmp_path_factory.mktemp("lake"))
    lake.open().catch_up(lake.deliver("1", FIRST_BATCH))
    return lake


@pytest.fixture
def lake(spark, first_load, tmp_path):
    """Return a copy of the lakehouse with the first batch loaded."""
    return LakehouseHarness(
        spark, shutil.copytree(first_load.folder, tmp_path / "lake")
    )


def test_initial_load_reconciles_row_counts(first_load):
    medallion = first_load.open()
    assert collect_sales(medallion.gold.detail.read()) == SALES_AFTER_FIRST
    assert to_multiset(
        reconcile_row_counts(medallion.bronze, medallion.silver)
    ) == to_multiset(
        [
            ("customers", 4, 1, 1, 0, 2),
            ("products", 2, 0, 0, 0, 2),
            ("orders", 5, 1, 0, 1, 3),
            ("order_items", 8, 1, 0, 3, 4),
        ]
    )
    totals = map(Decimal, ["69.97", "5.7013", "64.2687", "32.2687"])
    assert medallion.runs.read().collect() == [(1, "1", 2, 2, 3, 4, 3, *totals)]


def test_raw_date_string_is_kept_in_rejects_but_not_in_silver(first_load):
    silver = first_load.open().silver
    assert silver.tables[ORDERS].read().columns == ORDERS.stored_columns
    assert to_multiset(
        silver.rejects[ORDERS]
        .read()
        .select("order_id", "order_date_raw", "reject_reason")
    ) == to_multiset(
        [
            (13, "2026-02-05", "unknown_customer_id"),
            (14, "2026-99-01", "invalid_order_date"),
        ]
    )


def test_incremental_run_releases_quarantined_rows_and_skips_unaffected_partitions(
    lake,
):
    medallion = lake.open(incremental=True)
    tables = medallion.gold.detail, medallion.gold.monthly
    january_files = [
        table.read(partitions=["2026-01"]).inputFiles() for table in tables
    ]
    medallion.catch_up(lake.deliver("2", SECOND_BATCH))

    assert collect_sales(medallion.gold.detail.read()) == SALES_AFTER_SECOND
    assert all(january_files) and january_files == [
        table.read(partitions=["2026-01"]).inputFiles() for table in tables
    ]
    assert to_multiset(reconcile_layers(lake.spark, *lake.layers).select("status")) == {
        ("PASS",): 39,
        ("INFO",): 4,
    }


def test_replay_appends_to_bronze_without_changing_sales(lake):
    medallion = lake.open()
    medallion.catch_up(lake.deliver("1", FIRST_BATCH), replay_last=True)
    first_run, replay_run = medallion.runs.read().orderBy("run_no").collect()
    assert first_run[1:] == replay_run[1:]
    assert (
        medallion.bronze.tables[ORDERS]
        .read()
        .groupBy("ingested_at")
        .count()
        .select("count")
        .collect()
        == [(5,)] * 2
    )


@pytest.mark.parametrize(
    ("table", "incremental"),
    [
        ("bronze/orders", False),
        ("silver/orders", False),
        ("silver/rejects/order_items", True),
        ("gold/gold_sales_detail", False),
        ("gold/gold_monthly_category", True),
        ("gold/runs", False),
    ],
)
def test_next_run_recovers_from_failure_before_commit(lake, table, incremental):
    feed = lake.deliver("2", SECOND_BATCH)
    with killed_before_commit_of(table):
        lake.open(incremental).catch_up(feed)
    assert collect_sales(lake.open().gold.detail.read()) in (
        SALES_AFTER_FIRST,
        SALES_AFTER_SECOND,
    )

    resumed = lake.open(incremental)
    resumed.catch_up(feed)
    assert collect_sales(resumed.gold.detail.read()) == SALES_AFTER_SECOND
    assert resumed.gold.monthly.read().agg(F.sum("net_sales")).first()[0] == 73
    assert to_multiset(resumed.silver.reject_counts()) == to_multiset(
        REJECTS_AFTER_SECOND
    )
    assert to_multiset(resumed.runs.read().select("run_no", "batch_id")) == to_multiset(
        [(1, "1"), (2, "2")]
    )
    for entity in ENTITIES:
        assert resumed.bronze.tables[entity].read().count() == len(
            FIRST_BATCH[entity]
        ) + len(SECOND_BATCH[entity])


def test_totals_are_recorded_per_run_after_failure_with_bronze_one_batch_ahead(lake):
    lake.deliver("2", SECOND_BATCH)
    feed = lake.deliver("3", {ORDER_ITEMS: ["109,15,1,1,10.00,0.00"]})
    with killed_before_commit_of("gold/runs"):
        lake.open().catch_up(feed)
    resumed = lake.open()
    assert "3" in resumed.bronze.tables[ORDER_ITEMS].latest.partitions

    resumed.catch_up(feed)
    assert to_multiset(
        resumed.runs.read().select("batch_id", "gold_rows")
    ) == to_multiset([("1", 3), ("2", 4), ("3", 5)])


def test_run_without_new_data_writes_nothing(lake):
    feed = lake.deliver("1", FIRST_BATCH)
    paths_before = set(lake.folder.rglob("*"))
    medallion = lake.open()
    medallion.catch_up(feed)
    medallion.bronze.ingest(feed, "1")
    medallion.silver.refresh(medallion.bronze)
    assert set(lake.folder.rglob("*")) == paths_before


def test_batch_with_missing_entity_is_marked_as_loaded(lake):
    bronze = lake.open().bronze
    feed = lake.deliver("2", {ORDERS: SECOND_BATCH[ORDERS]})
    for _ in range(2):
        bronze.ingest(feed, "2")
    assert {table.latest.number for table in bronze.tables.values()} == {1}


@pytest.mark.parametrize(
    ("withdraw", "items_left"), [(False, [100, 101, 102, 103]), (True, [102, 103])]
)
def test_orphaned_order_is_kept_or_withdrawn_with_its_items(lake, withdraw, items_left):
    bronze = lake.open().bronze
    silver = SilverLayer(lake.spark, lake.layers[1], withdraw)
    bronze.ingest(lake.deliver("2", {ORDERS: ["10,999,2026-01-10,Completed,Web"]}), "2")
    silver.refresh(bronze)
    assert to_multiset(
        silver.tables[ORDER_ITEMS].read().select("order_item_id")
    ) == to_multiset(zip(items_left))
    assert to_multiset(silver.held(ORDER_ITEMS).select("order_item_id")) == to_multiset(
        zip([100, 101, 104, 105, 107])
    )


def test_order_withdrawal_cascades_to_items_after_failed_refresh(lake):
    bronze = lake.open().bronze
    silver = SilverLayer(lake.spark, lake.layers[1], withdraw=True)
    bronze.ingest(lake.deliver("2", {ORDERS: ["10,999,2026-01-10,Completed,Web"]}), "2")
    with killed_before_commit_of("silver/order_items"):
        silver.refresh(bronze)
    bronze.ingest(lake.deliver("3", {ORDERS: ["15,1,2026-03-01,Pending,Web"]}), "3")
    silver.refresh(bronze)
    assert to_multiset(
        silver.tables[ORDER_ITEMS].read().select("order_item_id")
    ) == to_multiset(zip([102, 103]))


def test_corrected_batch_replaces_original_load_and_downstream_rows(lake):
    medallion = lake.open(incremental=True)
    feed = lake.deliver(
        "1",
        {
            **FIRST_BATCH,
            CUSTOMERS: [FIRST_BATCH[CUSTOMERS][0], *SECOND_BATCH[CUSTOMERS]],
        },
    )
    medallion.bronze.replace(feed, "1")
    medallion.catch_up(feed)

    assert medallion.bronze.tables[CUSTOMERS].read().count() == 2
    assert medallion.silver.rejects[CUSTOMERS].read().isEmpty()
    assert to_multiset(
        medallion.silver.tables[ORDERS].read().select("order_id")
    ) == to_multiset(zip([10, 13]))
    reconcile_layers(lake.spark, *lake.layers, strict=True)


def test_parent_rebuild_cascades_to_child_tables_after_failed_refresh(lake):
    bronze = lake.open().bronze
    silver = lake.open().silver
    customers = bronze.tables[CUSTOMERS]
    customers.append(
        customers.read().where("customer_id != 1"), replace_partitions=["1"]
    )
    with killed_before_commit_of("silver/rejects/orders"):
        silver.refresh(bronze)
    silver.refresh(bronze)
    assert to_multiset(
        silver.tables[ORDER_ITEMS].read().select("order_item_id")
    ) == to_multiset(zip([102, 103]))


def test_compaction_and_version_expiry_do_not_force_rebuild(lake):
    medallion = lake.open(incremental=True)
    orders = medallion.silver.tables[ORDERS]
    for table in (
        medallion.bronze.tables[ORDERS],
        orders,
        medallion.silver.rejects[ORDERS],
        medallion.gold.detail,
    ):
        table.compact()
        for uri in table.expire(keep=1):
            shutil.rmtree(uri.removeprefix("file:"))
    medallion.catch_up(lake.deliver("2", SECOND_BATCH))

    assert orders.latest.operation == medallion.gold.detail.latest.operation == "MERGE"
    assert collect_sales(medallion.gold.detail.read()) == SALES_AFTER_SECOND
    assert to_multiset(medallion.silver.reject_counts()) == to_multiset(
        REJECTS_AFTER_SECOND
    )


def collect_silver_rows(silver, entities=ENTITIES):
    return [
        to_multiset(tables[entity].read())
        for entity in entities
        for tables in (silver.tables, silver.rejects)
    ]


def test_batch_reload_is_idempotent_and_expired_versions_raise(
    spark, datasets, tmp_path
):
    silver = SilverLayer(spark, tmp_path)
    entities = (CUSTOMERS, ORDERS)
    history = read_raw_tables(spark, datasets["tangled"])
    load_batches(silver, history, entities)
    rows_before = collect_silver_rows(silver, entities)
    silver.absorb(HistoryFeed(history).split_last()[1], entities=entities)
    assert collect_silver_rows(silver, entities) == rows_before

    silver.tables[ORDERS].expire(keep=1)
    with pytest.raises(VersionUnavailableError, match="expired"):
        with_provenance(silver, ORDERS)


def test_correction_merge_is_idempotent_and_propagates_to_gold(lake):
    corrected_rows = [
        (
            2,
            "Jo",
            "jo@example.com",
            None,
            None,
            "2025-02-01",
            None,
            "2030-01-01",
            "customers.csv",
            "1",
        )
    ]
    corrections_dir = write_dataset(
        lake.folder, {"corrected_customers": corrected_rows}
    )
    medallion = lake.open()
    outcomes_df = apply_corrections(
        lake.spark, corrections_dir, *lake.layers[:2]
    ).where("outcome IN ('removed', 'updated')")
    expected = [(2, "updated"), *((key, "removed") for key in (1, 10, 100, 101))]
    assert to_multiset(outcomes_df.select("business_key", "outcome")) == to_multiset(
        expected
    )

    rows_before = collect_silver_rows(medallion.silver)
    apply_corrections(lake.spark, corrections_dir, *lake.layers[:2])
    assert collect_silver_rows(medallion.silver) == rows_before
    changes_df = medallion.gold.refresh(medallion.silver).select(
        "order_item_id", "change_type"
    )
    assert to_multiset(changes_df) == to_multiset(
        [(100, "delete"), (101, "delete"), (102, "update")]
    )


def test_no_erased_customer_data_remains_after_deleting_obsolete_files(lake):
    erasure = erase_inactive_customers(
        lake.spark, *lake.layers, cutoff=date(2026, 2, 1)
    )
    assert list(erasure.erased_rows.values()) == [3, 1, 1, 2]
    for uri in erasure.leftovers:
        shutil.rmtree(uri.removeprefix("file:"))
    contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in lake.folder.rglob("*.parquet")
        ]
    ).lower()
    assert "lee, jo" in contents and not any(
        value in contents for value in ("ana ruiz", "ana@", "kim berg")
    )

    second_erasure = erase_inactive_customers(
        lake.spark, *lake.layers, cutoff=date(2026, 2, 1)
    )
    assert not any(second_erasure.erased_rows.values()) and not second_erasure.leftovers
    medallion = lake.open(incremental=True)
    medallion.catch_up(lake.deliver("2", SECOND_BATCH))
    assert collect_sales(medallion.gold.detail.read()) == SALES_AFTER_SECOND
    assert to_multiset(medallion.silver.reject_counts()) == to_multiset(
        REJECTS_AFTER_SECOND
    )


def test_reconciliation_detects_each_type_of_corruption(first_load):
    medallion = first_load.open()
    silver = medallion.silver.read()
    detail_df = medallion.gold.detail.read()
    null_name_df = (
        silver[CUSTOMERS]
        .where("customer_id = 1")
        .withColumn("customer_name", F.lit(None).cast("string"))
    )
    report_df = run_reconciliation_checks(
        medallion.bronze.read(),
        silver.replacing(CUSTOMERS, null_name_df.union(null_name_df)),
        EntityTables(lambda entity: medallion.silver.rejects[entity].read()),
        detail_df.withColumns(
            {"order_status": F.lit("Cancelled"), "profit": F.expr("profit + 0.0001")}
        ),
        medallion.gold.monthly.read(),
    )
    assert to_multiset(
        report_df.where("status = 'FAIL'").drop("status")
    ) == to_multiset(
        [
            ("customers", "key_accounting", "2", "3"),
            ("customers", "duplicate_keys", "1", "0"),
            ("customers", "null_customer_name", "2", "0"),
            ("orders", "without_customer", "2", "0"),
            ("gold_sales_detail", "cancelled_rows", "3", "0"),
            ("gold_sales_detail", "total_profit", "32.2690", "32.2687"),
            ("gold_monthly_category", "total_profit", "32.2687", "32.2690"),
        ]
    )


def test_strict_reconciliation_raises_after_writing_report(lake):
    detail_table = lake.open().gold.detail
    detail_table.overwrite(detail_table.read().where("order_item_id != 100"))
    with pytest.raises(VerificationError):
        reconcile_layers(lake.spark, *lake.layers, strict=True)
    (report_path,) = (lake.folder / "gold/reconciliation").glob("*.csv")
    assert (
        "gold_sales_detail,row_parity,2,3,FAIL" in report_path.read_text().splitlines()
    )
