"""Stream files from a landing zone, applying each micro-batch to each table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.entities import Entity, EntityTables
from tallyhouse.functions.text import decode_uri_component
from tallyhouse.operators.joins import union_all
from tallyhouse.runtime.lineage import estimate_size_bytes
from tallyhouse.runtime.session import (
    default_settings,
    get_job_defaults,
    scale_shuffle_partitions,
)
from tallyhouse.sources.csv import DIALECT, apply_types, build_string_schema
from tallyhouse.sources.dataset import SCHEMAS
from tallyhouse.sources.feeds import SOURCE_FILE
from tallyhouse.sources.versioned import VersionedTable


@dataclass(frozen=True)
class LandingZone:
    """A folder of incoming files. Each file must appear atomically, fully written.

    Without ``interval``, a job processes the available files and stops; with one, such as ``"5 minutes"``, it keeps
    running. ``max_files`` limits the files per table and micro-batch; the rest are deferred to later micro-batches.
    """

    path: str
    interval: str | None = None
    max_files: int = 10_000

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read one of the tables defined in ``sources.dataset`` as a stream.

        New data can be a file such as ``raw_orders.2026-05.parquet`` or a new file in the folder
        ``raw_orders.parquet``, so an existing dataset can be streamed in place.
        """
        return self._reader(spark, SCHEMAS[table_name]).parquet(
            f"{self.path}/{table_name}.*parquet"
        )

    def read_csv(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Stream an entity's CSV files from batch folders, with the layout and parsing of ``sources.feeds.CsvFeed``."""
        reader = self._reader(spark, build_string_schema(entity.raw_types)).options(
            header=True, **DIALECT
        )
        folder_expr = rf"regexp_extract(_metadata.file_path, r'/([^/]++)/{entity.name}[^/]*\.csv[^/]*(?:/[^/]+)?$')"
        raw_df = reader.csv(f"{self.path}/*/{entity.file_pattern}")
        return apply_types(
            raw_df.selectExpr(
                "*", SOURCE_FILE, f"{decode_uri_component(folder_expr)} AS batch_id"
            ),
            entity.raw_types,
        )

    def _reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        """Build a file stream reader.

        ``maxFileAge`` is raised because by default Spark ignores files over a week older than the newest one seen.
        """
        return spark.readStream.schema(schema).options(
            maxFilesPerTrigger=self.max_files, maxFileAge="36500d"
        )


def union_streams(streams: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the streams into one, with a struct column per entity, so they share a single checkpoint."""
    return union_all(
        (
            df.selectExpr(f"struct(*) AS {entity.name}")
            for entity, df in streams.items()
        ),
        fill_missing=True,
    )


def unbundle(batch: DataFrame) -> EntityTables:
    """Split a micro-batch from ``union_streams`` into one DataFrame per entity."""
    return EntityTables(
        lambda entity: batch.where(f"{entity.name} IS NOT NULL").select(
            f"{entity.name}.*"
        )
    )


@dataclass(frozen=True)
class MicroBatch:
    """Identifies one micro-batch of a stream and makes its writes idempotent.

    After a failure, Spark replays the same rows under the same batch number. Each write therefore records ``mark``
    in the table properties and is skipped if the table has already committed that batch.
    """

    stream_id: str
    number: int

    @property
    def mark(self) -> dict[str, int]:
        return {self.stream_id: self.number}

    def is_due(self, table: VersionedTable) -> bool:
        return table.latest.properties.get(self.stream_id, -1) < self.number

    def append(
        self, table: VersionedTable, df: DataFrame, partition_by: str | None = None
    ) -> None:
        if self.is_due(table):
            table.tidy()
            table.append(df, partition_by, properties=self.mark)

    def overwrite(self, table: VersionedTable, df: DataFrame) -> None:
        if self.is_due(table):
            table.overwrite(df, properties=self.mark)


def run_stream(
    inbox: LandingZone,
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
) -> None:
    """Run the stream in update mode, passing each micro-batch to ``process_batch`` until the query terminates.

    For an aggregation, the micro-batch holds only the changed groups. ``process_batch`` receives a batch DataFrame,
    so its joins get adaptive query execution and skew handling, which Spark's stateful streaming operators lack.
    Each action rereads the input files. The DataFrame belongs to a clone of the caller's session; shuffle partitions
    are scaled in both sessions to keep tasks small, as ``process_batch`` may use either.
    """

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        for session in (batch_df.sparkSession, stream_df.sparkSession):
            scale_shuffle_partitions(session, estimate_size_bytes(batch_df))
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, MicroBatch(f"stream-{query_id}", batch_number))

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with default_settings(
        stream_df.sparkSession, get_job_defaults(stream_df.sparkSession)
    ):
        query = writer.trigger(**inbox.trigger).foreachBatch(on_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
