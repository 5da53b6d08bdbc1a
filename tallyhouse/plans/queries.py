"""End-to-end job entry points that run on a dataset directory and write their output to scratch directories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.sales import monthly_category
from tallyhouse.analytics.star import sales_lines
from tallyhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, Entity
from tallyhouse.operators.joins import union_all
from tallyhouse.plans import customer_table, layout, silver_history, table_care
from tallyhouse.plans.bronze import BronzeLayer, ingest_bronze
from tallyhouse.plans.correction import apply_corrections
from tallyhouse.plans.curate import curate_extracts
from tallyhouse.plans.customer_table import CustomerTable
from tallyhouse.plans.drift import load_by_header
from tallyhouse.plans.erasure import erase_inactive_customers
from tallyhouse.plans.gold import GoldLayer, build_gold, compute_restatement
from tallyhouse.plans.medallion import Medallion, run_medallion
from tallyhouse.plans.publish import publish_price_waterfall
from tallyhouse.plans.reconcile import get_failed_checks, reconcile_layers
from tallyhouse.plans.silver import SilverLayer, build_silver
from tallyhouse.quality.screening import ValidationPipeline
from tallyhouse.runtime.scratch import allocate_scratch_folder
from tallyhouse.runtime.session import run_in_parallel
from tallyhouse.sources.dataset import read_raw_tables, read_table, table_path
from tallyhouse.sources.feeds import HistoryFeed
from tallyhouse.sources.sinks import publish_parquet
from tallyhouse.sources.versioned import VersionedTable


def _create_layer_dirs(spark: SparkSession) -> list[str]:
    return [
        allocate_scratch_folder(spark, layer) for layer in ("bronze", "silver", "gold")
    ]


def _register_raw_tables(
    spark: SparkSession, data_dir: str, bronze_dir: str
) -> BronzeLayer:
    """Register the raw tables in place as a bronze layer."""
    bronze = BronzeLayer(spark, bronze_dir)
    raw_tables = read_raw_tables(spark, data_dir)

    def register_table(entity: Entity) -> None:
        bronze.tables[entity].adopt(
            table_path(data_dir, f"raw_{entity.name}"), raw_tables[entity].schema
        )

    run_in_parallel(spark, register_table, ENTITIES)
    return bronze


def _write_bronze_and_silver(
    spark: SparkSession, data_dir: str, bronze_dir: str, silver_dir: str
) -> None:
    """Copy the raw tables into bronze and build silver, for jobs that later modify bronze."""
    bronze = BronzeLayer(spark, bronze_dir)
    bronze.store_history(read_raw_tables(spark, data_dir))
    SilverLayer(spark, silver_dir).refresh(bronze)


def _read_customer_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "shop_customers"), read_table(
        spark, data_dir, "customer_changes"
    )


def _merge_customers_by_batch(spark: SparkSession, data_dir: str) -> CustomerTable:
    customers, changes = _read_customer_feed(spark, data_dir)
    table = CustomerTable(spark, allocate_scratch_folder(spark, "customers"))
    table.seed(customers)
    table.apply_batches(changes)
    return table


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed batches into bronze and return a summary per batch and file type."""
    return ingest_bronze(
        spark,
        table_path(data_dir, "landing_lines"),
        allocate_scratch_folder(spark, "bronze"),
    )


def bronze_batch_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's first load, overwrite reloaded batches with their latest load, and return bronze orders."""
    bronze = BronzeLayer(spark, allocate_scratch_folder(spark, "bronze"))
    bronze.settle_loads(ORDERS, read_table(spark, data_dir, "raw_orders"))
    return bronze.tables[ORDERS].read()


def csv_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into bronze by header name and report what a positional load would misread."""
    return load_by_header(
        spark,
        table_path(data_dir, "landing_lines"),
        allocate_scratch_folder(spark, "bronze"),
    )


def silver_batch_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace faulty batches with their corrections and return the row-level changes to silver and its rejects."""
    bronze_dir, silver_dir, _ = _create_layer_dirs(spark)
    _write_bronze_and_silver(spark, data_dir, bronze_dir, silver_dir)
    return apply_corrections(spark, data_dir, bronze_dir, silver_dir)


def dormant_customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Return the names and emails in all layers after erasing those of customers inactive since ``cutoff``."""
    bronze_dir, silver_dir, gold_dir = _create_layer_dirs(spark)
    _write_bronze_and_silver(spark, data_dir, bronze_dir, silver_dir)
    build_gold(spark, silver_dir, gold_dir)
    return erase_inactive_customers(
        spark, bronze_dir, silver_dir, gold_dir, cutoff
    ).identities()


def sales_price_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table with all source columns and return the waterfall from list price to profit."""
    return publish_price_waterfall(
        spark, data_dir, allocate_scratch_folder(spark, "price-waterfall")
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and its rejects from the raw tables and return the row count reconciliation."""
    bronze_dir, silver_dir, _ = _create_layer_dirs(spark)
    _register_raw_tables(spark, data_dir, bronze_dir)
    return build_silver(spark, bronze_dir, silver_dir)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and both gold tables from the raw tables and return the monthly summary."""
    bronze_dir, silver_dir, gold_dir = _create_layer_dirs(spark)
    SilverLayer(spark, silver_dir).refresh(
        _register_raw_tables(spark, data_dir, bronze_dir)
    )
    return build_gold(spark, silver_dir, gold_dir)


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the raw tables and return the reconciliation report."""
    bronze_dir, silver_dir, gold_dir = _create_layer_dirs(spark)
    SilverLayer(spark, silver_dir).refresh(
        _register_raw_tables(spark, data_dir, bronze_dir)
    )
    build_gold(spark, silver_dir, gold_dir)
    return reconcile_layers(spark, bronze_dir, silver_dir, gold_dir)


def reconciliation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks that fail when silver includes the last batch but gold has not been refreshed."""
    bronze_dir, silver_dir, gold_dir = _create_layer_dirs(spark)
    prior_batches, _ = HistoryFeed(read_raw_tables(spark, data_dir)).split_last()
    steps = [
        lambda: SilverLayer(spark, silver_dir).refresh(
            _register_raw_tables(spark, data_dir, bronze_dir)
        ),
        lambda: GoldLayer(spark, gold_dir).publish(
            ValidationPipeline(prior_batches).star()
        ),
    ]
    run_in_parallel(spark, lambda step: step(), steps)
    return get_failed_checks(reconcile_layers(spark, bronze_dir, silver_dir, gold_dir))


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landed batches through all layers, replay the last batch, and return the control totals per run."""
    return run_medallion(
        spark,
        table_path(data_dir, "landing_lines"),
        *_create_layer_dirs(spark),
        replay_last=True,
    )


def medallion_restart(
    spark: SparkSession, data_dir: str, stop_after: Entity = ORDERS
) -> DataFrame:
    """Interrupt a load during its last batch, resume from persisted state only, and return the gold detail table."""
    feed = HistoryFeed(read_raw_tables(spark, data_dir))
    layer_dirs = _create_layer_dirs(spark)
    Medallion(spark, *layer_dirs).catch_up(feed, stop_after=stop_after)
    resumed = Medallion(spark, *layer_dirs)
    resumed.catch_up(feed)
    return resumed.gold.detail.read()


def silver_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver orders batch by batch and return each with the batch that first inserted it and a stale flag."""
    silver = SilverLayer(spark, allocate_scratch_folder(spark, "silver"))
    silver_history.load_batches(
        silver, read_raw_tables(spark, data_dir), (CUSTOMERS, ORDERS)
    )
    return silver_history.with_provenance(silver, ORDERS)


def late_parent_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items that were held for a missing parent, with the batch that released each into silver."""
    silver = SilverLayer(spark, allocate_scratch_folder(spark, "silver"), withdraw=True)
    silver_history.load_batches(silver, read_raw_tables(spark, data_dir))
    return silver_history.find_first_holds(silver, ORDER_ITEMS)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold without the last batch, apply that batch incrementally, and return the changed sales lines."""
    prior_batches, last_batch = HistoryFeed(
        read_raw_tables(spark, data_dir)
    ).split_last()
    _, silver_dir, gold_dir = _create_layer_dirs(spark)
    silver = SilverLayer(spark, silver_dir, withdraw=True)
    gold = GoldLayer(spark, gold_dir)
    silver.absorb(prior_batches)
    gold.rebuild(silver)
    silver.absorb(last_batch)
    return gold.refresh(silver)


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previously published monthly category metrics that the last batch restates."""
    history = read_raw_tables(spark, data_dir)
    prior_batches, _ = HistoryFeed(history).split_last()
    return compute_restatement(
        *(
            monthly_category(sales_lines(ValidationPipeline(tables).star()))
            for tables in (prior_batches, history)
        )
    )


def curate_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all landed files in a single load and return the data quality summary."""
    return curate_extracts(
        spark,
        table_path(data_dir, "landing_lines"),
        allocate_scratch_folder(spark, "curated"),
    )


def order_items_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the order items into evenly sized files, compact them, and return the row count per file."""
    return layout.rebalance(
        read_table(spark, data_dir, "shop_order_items"),
        allocate_scratch_folder(spark, "layouts"),
    )


def customer_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of a table that rejects the wider customer feed, evolves its schema, and merges it twice."""
    customers, changes = _read_customer_feed(spark, data_dir)
    table = VersionedTable(spark, allocate_scratch_folder(spark, "customers"))
    return customer_table.bootstrap_customer_table(
        table, customers, customer_table.get_latest_images(changes)
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the customer table and return the result."""
    return customer_table.upsert_customers(
        spark,
        *_read_customer_feed(spark, data_dir),
        allocate_scratch_folder(spark, "customers"),
    )


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table's merge metrics for each batch of the change feed."""
    return _merge_customers_by_batch(spark, data_dir).batch_metrics()


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted or updated by each batch, for consumers that replicate the customer table."""
    return _merge_customers_by_batch(spark, data_dir).change_feed()


def time_travel(
    spark: SparkSession, data_dir: str, versions: Sequence[int] | None = None
) -> DataFrame:
    """Merge all batches, then read the given versions of the customer table (by default, the first two)."""
    table = _merge_customers_by_batch(spark, data_dir)
    return union_all(
        table.read(version).selectExpr(
            f"{version} AS version", *customer_table.IMAGE_COLUMNS
        )
        for version in versions or range(min(2, table.latest.number + 1))
    )


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new email, city and segment of each customer modified by the change feed."""
    customers, changes = _read_customer_feed(spark, data_dir)
    table = CustomerTable(spark, allocate_scratch_folder(spark, "customers"))
    table.seed(customers)
    table.apply_changes(changes)
    return customer_table.diff_customer_versions(table)


def version_retention(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Expire all but the latest ``keep`` versions of the customer table and report which are still readable."""
    table = _merge_customers_by_batch(spark, data_dir)
    table.expire(keep)
    return table_care.build_retention_report(table)


def customer_table_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the last batch's merge, if any, and return the customer table."""
    table = _merge_customers_by_batch(spark, data_dir)
    table.restore(max(table.latest.number - 1, 0))
    return table.read().select(customer_table.IMAGE_COLUMNS)


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``source_system`` to the schema, insert the new customers with a plain append, and return the table."""
    customers, changes = _read_customer_feed(spark, data_dir)
    new_customers = customer_table.find_new_customers(changes, customers)
    table = VersionedTable(spark, allocate_scratch_folder(spark, "customers"))
    table.create(customers)
    table_care.add_columns(table, new_customers)
    table_care.verify_append_rejected(table, changes)
    table.append(new_customers)
    return table.read()


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's email, city and segment."""
    periods = customer_table.build_customer_periods(
        *_read_customer_feed(spark, data_dir)
    )
    return publish_parquet(
        periods, output_dir or allocate_scratch_folder(spark, "customer-history")
    ).rows
