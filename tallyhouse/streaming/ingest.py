"""Streaming ingestion jobs: load CSV data, quarantine invalid rows and deduplicate redelivered records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, Entity, EntityTables
from tallyhouse.operators.cleaning import split_valid, validate
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze import BronzeLayer, with_ingestion_time
from tallyhouse.runtime.scratch import cached
from tallyhouse.runtime.session import default_settings, run_in_parallel
from tallyhouse.sources.csv import parse_lines
from tallyhouse.sources.feeds import filter_data_lines
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.runner import (
    MicroBatch,
    LandingZone,
    union_streams,
    run_stream,
    unbundle,
)

# Unbounded state outgrows the heap, so keep it on disk in RocksDB and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ingest_csv_files(
    spark: SparkSession, inbox: LandingZone, bronze_dir: str
) -> BronzeLayer:
    """Append each incoming CSV file to its entity's bronze table, using its folder name as the batch ID."""
    stream_df = union_streams(
        {entity: inbox.read_csv(spark, entity) for entity in ENTITIES}
    )
    return _ingest(inbox, stream_df, unbundle, bronze_dir)


def ingest_landing_lines(
    spark: SparkSession, inbox: LandingZone, bronze_dir: str
) -> BronzeLayer:
    """Parse each incoming CSV line and append it to its entity's bronze table, keeping the source ``line_id``."""

    def parse_by_entity(lines_df: DataFrame) -> EntityTables:
        lineage_columns = ["line_id", "source_file", "batch_id"]
        return EntityTables(
            lambda entity: parse_lines(
                filter_data_lines(lines_df, entity), entity.raw_types, lineage_columns
            )
        )

    return _ingest(
        inbox, inbox.read(spark, "landing_lines"), parse_by_entity, bronze_dir
    )


def _ingest(
    inbox: LandingZone,
    stream_df: DataFrame,
    split_by_entity: Callable[[DataFrame], EntityTables],
    bronze_dir: str,
) -> BronzeLayer:
    bronze = BronzeLayer(stream_df.sparkSession, bronze_dir)
    run_stream(
        inbox,
        stream_df,
        f"{bronze_dir}/checkpoint",
        lambda batch_df, micro_batch: load_bronze(
            bronze, batch_df, micro_batch, split_by_entity
        ),
    )
    return bronze


def load_bronze(
    bronze: BronzeLayer,
    batch_df: DataFrame,
    micro_batch: MicroBatch,
    split_by_entity: Callable[[DataFrame], EntityTables] = unbundle,
) -> None:
    """Read a micro-batch once and append it to the four bronze tables.

    Rows without ``ingested_at`` all get the same timestamp.
    """
    entity_dfs = split_by_entity(batch_df)
    ingested_at = datetime.now(UTC)

    def load_entity(entity: Entity) -> None:
        entity_df = with_ingestion_time(entity_dfs[entity], entity, ingested_at)
        micro_batch.append(bronze.tables[entity], entity_df, partition_by="batch_id")

    with cached(batch_df):
        run_in_parallel(bronze.spark, load_entity, ENTITIES)


def quarantine_invalid(
    spark: SparkSession, inbox: LandingZone, entity: Entity, output_dir: str
) -> list[VersionedTable]:
    """Route each incoming row to ``valid``, or to ``quarantine`` with its reject reason. Return both tables."""
    output_tables = [
        VersionedTable(spark, f"{output_dir}/{name}")
        for name in ("valid", "quarantine")
    ]

    def process_batch(validated_df: DataFrame, micro_batch: MicroBatch) -> None:
        run_in_parallel(
            spark,
            lambda table_and_df: micro_batch.append(*table_and_df),
            zip(output_tables, split_valid(validated_df, entity)),
        )

    run_stream(
        inbox,
        validate(inbox.read(spark, f"raw_{entity.name}"), entity),
        f"{output_dir}/checkpoint",
        process_batch,
    )
    return output_tables


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task, whereas partial aggregation combines
    them before the shuffle. Micro-batches are identified by their timestamp, which Spark checkpoints for replay.
    """
    grouped = stream_df.withColumn("_seen_at", F.current_timestamp()).groupBy(
        stream_df.columns
    )
    return (
        grouped.agg(F.expr("min(_seen_at) = max(_seen_at) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def ingest_deduplicated(
    spark: SparkSession, inbox: LandingZone, entity: Entity, output_dir: str
) -> VersionedTable:
    """Append each distinct record version to ``versions`` when first seen, dropping duplicates however late they are.

    Rows with a null key go to ``set_aside``. There is no watermark, so the state retains every version.
    """
    versions_table, null_key_table = (
        VersionedTable(spark, f"{output_dir}/{name}")
        for name in ("versions", "set_aside")
    )
    has_key = F.col(entity.key).isNotNull()

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        with cached(batch_df):
            # State is committed as rows are computed, so evaluate the whole batch even if both tables are up to date.
            batch_df.count()
            micro_batch.append(
                versions_table, batch_df.where(has_key).select(entity.columns)
            )
            micro_batch.append(null_key_table, batch_df.where(~has_key))

    raw_df = inbox.read(spark, f"raw_{entity.name}")
    deduplicated_df = deduplicate_stream(raw_df.where(has_key).select(entity.columns))
    stream_df = union_all([raw_df.where(~has_key), deduplicated_df], fill_missing=True)
    with default_settings(spark, LARGE_STATE_SETTINGS):
        run_stream(inbox, stream_df, f"{output_dir}/checkpoint", process_batch)
    return versions_table
