"""Streaming upserts into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import ENTITIES
from tallyhouse.plans.bronze import BronzeLayer
from tallyhouse.plans.customer_table import CustomerTable, filter_null_key_changes
from tallyhouse.plans.gold import GoldLayer
from tallyhouse.plans.silver import SilverLayer
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.ingest import load_bronze
from tallyhouse.streaming.runner import (
    MicroBatch,
    LandingZone,
    union_streams,
    run_stream,
)


def upsert_customer_changes(
    spark: SparkSession,
    landing_zone: LandingZone,
    customers: DataFrame,
    output_dir: str,
) -> CustomerTable:
    """Upsert incoming changes into ``customers``, quarantining those with a null customer key in ``set_aside``."""
    table = CustomerTable(spark, f"{output_dir}/customers")
    quarantine = VersionedTable(spark, f"{output_dir}/set_aside")
    table.seed(customers)

    def process_batch(changes_df: DataFrame, batch: MicroBatch) -> None:
        batch.append(quarantine, filter_null_key_changes(changes_df))
        if batch.is_due(table):
            table.tidy()
            table.apply_changes(changes_df, batch.mark)

    run_stream(
        landing_zone,
        landing_zone.read(spark, "customer_changes"),
        f"{output_dir}/checkpoint",
        process_batch,
    )
    return table


def run_medallion_stream(
    spark: SparkSession,
    landing_zone: LandingZone,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
) -> GoldLayer:
    """Process the four raw streams through the bronze, silver and gold layers.

    Child rows stay pending until their parents arrive and are retracted if orphaned, so the result depends only on
    which rows have arrived, not on their order. Silver and gold each refresh incrementally from the upstream layer.
    """
    bronze = BronzeLayer(spark, bronze_dir)
    gold = GoldLayer(spark, gold_dir)
    silver = SilverLayer(spark, silver_dir, withdraw=True)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        load_bronze(bronze, batch_df, batch)
        silver.refresh(bronze)
        gold.refresh(silver)

    stream = union_streams(
        {entity: landing_zone.read(spark, f"raw_{entity.name}") for entity in ENTITIES}
    )
    run_stream(landing_zone, stream, f"{bronze_dir}/checkpoint", process_batch)
    return gold
