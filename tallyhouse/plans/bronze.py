"""The bronze layer: raw source rows with their ingestion time, source file and batch ID."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, Entity, EntityTables
from tallyhouse.operators.joins import union_all
from tallyhouse.runtime.scratch import materialise
from tallyhouse.runtime.session import run_in_parallel
from tallyhouse.sources.feeds import (
    NO_BATCH,
    Feed,
    list_batch_ids,
    for_batches,
    open_feed,
)
from tallyhouse.sources.versioned import VersionedTable


def with_ingestion_time(
    df: DataFrame, entity: Entity, ingested_at: datetime
) -> DataFrame:
    """Add ``ingested_at`` if missing and apply the bronze column order.

    The timestamp is a literal, so it stays the same across actions and retries.
    """
    if "ingested_at" not in df.columns:
        df = df.selectExpr(
            "*", f"TIMESTAMP_NTZ '{ingested_at:%Y-%m-%d %H:%M:%S.%f}' AS ingested_at"
        )
    return df.selectExpr(*dict.fromkeys([*entity.stored_columns, *df.columns]))


class BronzeLayer:
    """One table per entity, partitioned by batch so that each batch can be read or replaced independently."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.tables = {
            entity: VersionedTable(spark, f"{path}/{entity.name}")
            for entity in ENTITIES
        }

    def read(self) -> EntityTables:
        return EntityTables(lambda entity: self.tables[entity].read())

    def has_batch(self, batch_id: str) -> bool:
        return all(self._has_batch(entity, batch_id) for entity in ENTITIES)

    def store_history(self, history: EntityTables) -> None:
        """Backfill historical loads unchanged, appending all batches at once."""
        run_in_parallel(
            self.spark,
            lambda entity: self.tables[entity].append(history[entity], "batch_id"),
            ENTITIES,
        )

    def ingest(self, feed: Feed, batch_id: str, force: bool = False) -> None:
        """Append a batch to the four tables with a shared ``ingested_at`` later than that of any previous load.

        Tables that already contain the batch are skipped, so an interrupted load can be safely retried.
        With ``force``, the batch is appended regardless.
        """
        self._load(
            feed,
            batch_id,
            [
                entity
                for entity in ENTITIES
                if force or not self._has_batch(entity, batch_id)
            ],
        )

    def replace(self, feed: Feed, batch_id: str) -> None:
        """Overwrite a batch's partition with corrected data. Files of other batches are untouched."""
        self._load(feed, batch_id, ENTITIES, replacing=[batch_id])

    def settle_loads(self, entity: Entity, history: DataFrame) -> None:
        """Append the first load of each batch in ``history``, then overwrite reloaded batches with their last load."""
        join_keys = ["batch_id", "ingested_at"]
        table = self.tables[entity]
        times = history.groupBy("batch_id").agg(
            F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")
        )
        times = materialise(times, "load-times")

        def filter_history(loads: DataFrame) -> DataFrame:
            return history.join(loads.toDF(*join_keys), join_keys, "left_semi").select(
                history.columns
            )

        reloads = times.where("last > first").select("batch_id", "last")
        table.append(
            filter_history(times.select("batch_id", "first")), partition_by="batch_id"
        )
        table.append(
            filter_history(reloads), replace_partitions=list_batch_ids([reloads])
        )

    def load_summary(self) -> DataFrame:
        """Count rows, distinct keys, null keys and null fields per batch and source file."""

        def summarise_entity(entity: Entity) -> DataFrame:
            null_count_expr = " + ".join(
                f"int({name} IS NULL)" for name in entity.columns
            )
            df = self.tables[entity].read()
            return df.groupBy("batch_id", "source_file").agg(
                F.expr("count(*) AS row_count"),
                F.expr(f"count(DISTINCT {entity.key}) AS distinct_keys"),
                F.expr(f"count_if({entity.key} IS NULL) AS null_keys"),
                F.expr(f"sum({null_count_expr}) AS null_fields"),
            )

        return union_all(map(summarise_entity, ENTITIES))

    def _has_batch(self, entity: Entity, batch_id: str) -> bool:
        snapshot = self.tables[entity].latest
        return (
            batch_id in snapshot.partitions
            or f"no rows in {batch_id}" in snapshot.properties
        )

    def _load(
        self,
        feed: Feed,
        batch_id: str,
        entities: Sequence[Entity],
        replacing: Sequence[str] = (),
    ) -> None:
        ingested_at = self._next_load_time()

        def load_entity(entity: Entity) -> None:
            table = self.tables[entity]
            df = with_ingestion_time(feed.read(entity, batch_id), entity, ingested_at)
            staged = table.stage_append(df, "batch_id", replacing)
            empty_batch_marker = (
                {} if staged.metrics["insert"] else {f"no rows in {batch_id}": None}
            )
            table.commit(
                staged, {"ingested_at": ingested_at.isoformat(), **empty_batch_marker}
            )

        run_in_parallel(self.spark, load_entity, entities)

    def _next_load_time(self) -> datetime:
        timestamps = (
            table.latest.properties.get("ingested_at") for table in self.tables.values()
        )
        lower_bounds = (
            datetime.fromisoformat(ts) + timedelta(microseconds=1)
            for ts in timestamps
            if ts
        )
        return max([datetime.now(UTC), *lower_bounds])


def ingest_bronze(
    spark: SparkSession,
    source: str | Feed,
    bronze_dir: str,
    batch_id: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load one batch into bronze, or all batches in order. Returns the layer's load summary.

    Batches already in bronze are skipped unless ``replace`` is set, which overwrites their previous loads.
    """
    feed = open_feed(spark, source)
    bronze = BronzeLayer(spark, bronze_dir)
    batches = feed.batches() if batch_id is None else [batch_id]
    pending_batches = [
        batch
        for batch in batches or [NO_BATCH]
        if replace or not bronze.has_batch(batch)
    ]
    load_batch = bronze.replace if replace else bronze.ingest
    with for_batches(spark, feed, pending_batches) as batch_feed:
        for batch in pending_batches:
            load_batch(batch_feed, batch)
    return bronze.load_summary()
