"""CLI commands for streaming jobs. Each job resumes from a checkpoint stored alongside its output."""

from typing import Annotated

from pyspark.sql import SparkSession

from tallyhouse.cli.options import (
    BronzePath,
    DatasetPath,
    GoldPath,
    OutputPath,
    SilverPath,
)
from tallyhouse.entities import CUSTOMERS, get_entity
from tallyhouse.sources.dataset import read_shop_tables
from tallyhouse.streaming import ingest, reports, upserts
from tallyhouse.streaming.runner import LandingZone

InboxPath = Annotated[str, "the folder in which files arrive"]
TriggerInterval = Annotated[
    str | None,
    'keep running with this interval, such as "5 minutes"; by default stop when done',
]
EntityName = Annotated[str, "customers, products, orders or order_items"]


def stream_csv(
    spark: SparkSession,
    inbox: InboxPath,
    bronze: BronzePath,
    every: TriggerInterval = None,
) -> None:
    """Ingest CSV files into bronze as they arrive in their batch directories."""
    ingest.ingest_csv_files(spark, LandingZone(inbox, every), bronze)


def stream_lines(
    spark: SparkSession,
    inbox: InboxPath,
    bronze: BronzePath,
    every: TriggerInterval = None,
) -> None:
    """Ingest CSV lines from the landing_lines stream into bronze."""
    ingest.ingest_landing_lines(spark, LandingZone(inbox, every), bronze)


def stream_quarantine(
    spark: SparkSession,
    inbox: InboxPath,
    entity: EntityName,
    output: OutputPath,
    every: TriggerInterval = None,
) -> None:
    """Validate an entity's raw stream, passing valid rows downstream and quarantining invalid rows."""
    ingest.quarantine_invalid(
        spark, LandingZone(inbox, every), get_entity(entity), output
    )


def stream_dedupe(
    spark: SparkSession,
    inbox: InboxPath,
    entity: EntityName,
    output: OutputPath,
    every: TriggerInterval = None,
) -> None:
    """Deduplicate an entity's raw stream, emitting each distinct record version once."""
    ingest.ingest_deduplicated(
        spark, LandingZone(inbox, every), get_entity(entity), output
    )


def stream_customers(
    spark: SparkSession,
    inbox: InboxPath,
    data: DatasetPath,
    output: OutputPath,
    every: TriggerInterval = None,
) -> None:
    """Upsert the customer_changes stream into a customer table."""
    upserts.upsert_customer_changes(
        spark,
        LandingZone(inbox, every),
        read_shop_tables(spark, data)[CUSTOMERS],
        output,
    )


def stream_sales(
    spark: SparkSession,
    inbox: InboxPath,
    data: DatasetPath,
    output: OutputPath,
    every: TriggerInterval = None,
) -> None:
    """Update monthly sales by category from the shop_order_items stream."""
    reports.maintain_monthly_category(
        spark, LandingZone(inbox, every), read_shop_tables(spark, data), output
    )


def stream_order_status(
    spark: SparkSession,
    inbox: InboxPath,
    output: OutputPath,
    every: TriggerInterval = None,
) -> None:
    """Update daily order counts by status from the raw_orders stream."""
    reports.maintain_daily_order_status(spark, LandingZone(inbox, every), output)


def stream_matches(
    spark: SparkSession,
    inbox: InboxPath,
    output: OutputPath,
    every: TriggerInterval = None,
) -> None:
    """Join the shop_order_items and shop_orders streams, regardless of arrival order."""
    reports.match_items_to_orders(spark, LandingZone(inbox, every), output)


def stream_medallion(
    spark: SparkSession,
    inbox: InboxPath,
    bronze: BronzePath,
    silver: SilverPath,
    gold: GoldPath,
    every: TriggerInterval = None,
) -> None:
    """Stream the four raw tables through the bronze, silver and gold layers."""
    upserts.run_medallion_stream(spark, LandingZone(inbox, every), bronze, silver, gold)
