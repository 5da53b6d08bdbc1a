"""Run the streaming jobs over all files in a dataset folder. Each function returns the job's final stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import ORDER_ITEMS, ORDERS, REJECT_REASON
from tallyhouse.operators.joins import union_all
from tallyhouse.runtime.scratch import allocate_scratch_folder
from tallyhouse.sources.dataset import read_table, read_shop_tables
from tallyhouse.streaming import ingest, reports, upserts
from tallyhouse.streaming.runner import LandingZone


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed CSV lines into the four bronze tables and return the orders."""
    bronze = ingest.ingest_landing_lines(
        spark, LandingZone(data_dir), allocate_scratch_folder(spark, "bronze")
    )
    return (
        bronze.tables[ORDERS]
        .read()
        .select("line_id", *ORDERS.columns, "source_file", "batch_id")
    )


def stream_item_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw order items as they arrive, and count the stored rows per batch and outcome."""
    output_tables = ingest.quarantine_invalid(
        spark,
        LandingZone(data_dir),
        ORDER_ITEMS,
        allocate_scratch_folder(spark, "item-quarantine"),
    )
    outcome_col = F.expr(f"nvl({REJECT_REASON}, 'valid') AS outcome")
    items_df = union_all((table.read() for table in output_tables), fill_missing=True)
    return items_df.groupBy("batch_id", outcome_col).agg(
        F.expr("count(*) AS row_count")
    )


def stream_order_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw order stream and return each distinct order version."""
    return ingest.ingest_deduplicated(
        spark,
        LandingZone(data_dir),
        ORDERS,
        allocate_scratch_folder(spark, "order-versions"),
    ).read()


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer change stream and return the table, with the last change applied to each row."""
    customers_df = read_table(spark, data_dir, "shop_customers")
    return upserts.upsert_customer_changes(
        spark,
        LandingZone(data_dir),
        customers_df,
        allocate_scratch_folder(spark, "customers"),
    ).read()


def stream_monthly_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate sales by month and category from the order item stream."""
    output_dir = allocate_scratch_folder(spark, "monthly-category")
    return reports.maintain_monthly_category(
        spark, LandingZone(data_dir), read_shop_tables(spark, data_dir), output_dir
    ).read()


def stream_order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order item stream to the order stream."""
    return reports.match_items_to_orders(
        spark, LandingZone(data_dir), allocate_scratch_folder(spark, "matches")
    ).read()


def stream_daily_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count orders by day and current status from the stream of raw orders and updates."""
    return reports.maintain_daily_order_status(
        spark, LandingZone(data_dir), allocate_scratch_folder(spark, "order-status")
    ).read()


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four raw tables through all medallion layers and return the gold monthly summary."""
    layer_dirs = (
        allocate_scratch_folder(spark, layer) for layer in ("bronze", "silver", "gold")
    )
    return upserts.run_medallion_stream(
        spark, LandingZone(data_dir), *layer_dirs
    ).monthly.read()
