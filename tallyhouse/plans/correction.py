"""Batch corrections: overwrite faulty batches in bronze and propagate the changes to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, REJECT_REASON, Entity
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.plans.bronze import BronzeLayer
from tallyhouse.plans.silver import SilverLayer
from tallyhouse.quality.screening import union_entity_reports
from tallyhouse.runtime.session import run_in_parallel
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.feeds import list_batch_ids
from tallyhouse.sources.versioned import VersionedTable


def apply_corrections(
    spark: SparkSession, corrections_dir: str, bronze_dir: str, silver_dir: str
) -> DataFrame:
    """Overwrite bronze batches from the ``corrected_<entity>`` tables and merge the resulting changes into silver.

    Keys may be deleted or revert to older rows, and parent changes cascade to child rows in any batch. Returns one
    row per reject and per current or former silver row, with its ``outcome``. Applying a correction is idempotent.
    """
    bronze = BronzeLayer(spark, bronze_dir)
    silver = SilverLayer(spark, silver_dir)
    previous_silver = {entity: silver.tables[entity].read() for entity in ENTITIES}

    def correct_entity(entity: Entity) -> None:
        _replace_batches(
            bronze.tables[entity],
            read_table(spark, corrections_dir, f"corrected_{entity.name}"),
        )

    run_in_parallel(spark, correct_entity, ENTITIES)
    silver.refresh(bronze)
    return union_entity_reports(
        lambda entity: _get_record_outcomes(silver, entity, previous_silver[entity])
    )


def _replace_batches(table: VersionedTable, corrections: DataFrame) -> None:
    """Overwrite batches, preserving each one's latest ``ingested_at`` so that later batches still take precedence."""
    if batch_ids := list_batch_ids([corrections]):
        load_times = (
            table.read(partitions=batch_ids)
            .groupBy("batch_id")
            .agg(F.max("ingested_at").alias("_last_load"))
        )
        joined = join_lookup(corrections, load_times, "batch_id", "left")
        df = joined.withColumn(
            "ingested_at", F.coalesce("_last_load", "ingested_at")
        ).drop("_last_load")
        table.append(df, replace_partitions=batch_ids)


def _get_record_outcomes(
    silver: SilverLayer, entity: Entity, previous_df: DataFrame
) -> DataFrame:
    row_struct = f"struct(struct({', '.join(entity.columns)}) AS business, batch_id)"
    old, new = (
        df.selectExpr(f"{entity.key} AS business_key", f"{row_struct} AS {side}")
        for side, df in {
            "old": previous_df,
            "new": silver.tables[entity].read(),
        }.items()
    )
    outcome_expr = """
        CASE
            WHEN new IS NULL THEN 'removed'
            WHEN old IS NULL THEN 'inserted'
            WHEN old.business <=> new.business THEN 'unchanged'
            ELSE 'updated'
        END AS outcome"""
    joined = old.join(new, "business_key", "full")
    silver_outcomes = joined.selectExpr(
        "business_key", outcome_expr, "nvl(new, old).batch_id AS batch_id"
    )
    reject_outcomes = (
        silver.rejects[entity]
        .read()
        .selectExpr(
            f"{entity.key} AS business_key",
            "'rejected' AS outcome",
            "batch_id",
            REJECT_REASON,
        )
    )
    return union_all([silver_outcomes, reject_outcomes], fill_missing=True)
