"""Batch feeds that supply source data for the four entities."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.entities import ENTITIES, Entity, EntityTables, to_ddl
from tallyhouse.functions.csv_text import is_blank
from tallyhouse.functions.text import decode_uri_component, literal
from tallyhouse.operators.joins import union_all
from tallyhouse.runtime.files import Folder, escape_glob
from tallyhouse.runtime.scratch import Workspace
from tallyhouse.runtime.session import apply_defaults, get_job_defaults
from tallyhouse.sources.csv import parse_lines, read_csv, read_extract
from tallyhouse.sources.schemas import create_empty_df
from tallyhouse.sources.text_lines import number_lines, read_lines

# Sentinel batch ID for an empty feed: loading it creates the tables without adding rows.
NO_BATCH = ""

SOURCE_FILE = f"{decode_uri_component('_metadata.file_name')} AS source_file"


class Feed(Protocol):
    def batches(self) -> list[str]:
        """Return the IDs of all available batches in load order."""

    def read(self, entity: Entity, batch_id: str | None = None) -> DataFrame:
        """Read an entity's raw columns, plus ``source_file`` and ``batch_id``, for one batch or all batches."""


def list_batch_ids(tables: Iterable[DataFrame]) -> list[str]:
    """Return the tables' distinct batch IDs in ascending order. Only one row per batch is collected."""
    batch_ids_df = union_all(table.select("batch_id") for table in tables).distinct()
    return sorted(row.batch_id for row in batch_ids_df.collect())


def filter_by_batch(df: DataFrame, batch_id: str | None) -> DataFrame:
    return df if batch_id is None else df.where(F.col("batch_id") == batch_id)


def filter_data_lines(lines_df: DataFrame, *entities: Entity) -> DataFrame:
    """Filter landing lines to the given entities, excluding headers and blank lines."""
    file_names_sql = ", ".join(literal(entity.file_name) for entity in entities)
    return lines_df.where(
        f"source_file IN ({file_names_sql}) AND line_no != 1 AND NOT {is_blank('line_text')}"
    )


def partition_by_batch_and_entity(
    lines_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Stage lines in a single pass, partitioned by batch and source file, so later reads can prune partitions."""
    path = workspace.folder("landed-lines")
    lines_df.write.partitionBy("batch_id", "source_file").parquet(path)
    return (
        lines_df.sparkSession.read.schema(lines_df.schema)
        .parquet(escape_glob(path))
        .fillna(NO_BATCH, "batch_id")
    )


class CsvFeed:
    """One folder per batch, with files or folders named like ``orders.csv`` or ``orders_north.csv``.

    A location that holds such files itself is a single batch. A batch need not deliver every entity.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._root = Folder(spark, location)
        if not self._root.exists():
            raise FileNotFoundError(f"there is no folder {location}")

    def batches(self) -> list[str]:
        if self._is_batch(""):
            return [self._root.uri.rpartition("/")[2]]
        return [name for name in self._root.names() if self._is_batch(name)]

    def read(self, entity: Entity, batch_id: str | None = None) -> DataFrame:
        batches = self.batches() if batch_id is None else [batch_id]
        paths = [path for batch in batches for path in self._paths(entity, batch)]
        if not paths:
            schema_ddl = (
                f"{to_ddl(entity.raw_types)}, source_file string, batch_id string"
            )
            return create_empty_df(self._spark, StructType.fromDDL(schema_ddl))
        dir_expr = decode_uri_component(
            f"split(_metadata.file_path, '/+')[{len(re.split('/+', self._root.uri.rstrip('/')))}]"
        )
        batch_expr = literal(batches[0]) if len(batches) == 1 else dir_expr
        return read_csv(self._spark, paths, entity.raw_types).selectExpr(
            "*", SOURCE_FILE, f"{batch_expr} AS batch_id"
        )

    def lines(self) -> DataFrame:
        """Read all raw lines as a landing table, so headers and malformed lines can be checked before loading."""
        sources = [
            (batch, entity, self._paths(entity, batch))
            for batch in self.batches()
            for entity in ENTITIES
        ]
        if not sources:
            raise FileNotFoundError(f"no CSV deliveries in {self._root.uri}")
        lines_df = union_all(
            read_lines(self._spark, paths).withColumns(
                {"batch_id": F.lit(batch), "source_file": F.lit(entity.file_name)}
            )
            for batch, entity, paths in sources
            if paths
        )
        return number_lines(lines_df).select(
            "line_id", "file_id", "batch_id", "source_file", "line_no", "line_text"
        )

    def _paths(self, entity: Entity, batch_id: str) -> list[str]:
        batch_dir = "" if self._is_batch("") else batch_id
        if batch_id != NO_BATCH and not self._is_batch(batch_dir):
            raise FileNotFoundError(
                f"no CSV deliveries in {self._root.uri}/{batch_dir}"
            )
        return [
            escape_glob(f"{self._root.uri}/{batch_dir}/{name}")
            for name in self._deliveries(batch_dir, [entity])
        ]

    def _is_batch(self, directory: str) -> bool:
        return bool(self._deliveries(directory, ENTITIES))

    def _deliveries(self, directory: str, entities: Sequence[Entity]) -> list[str]:
        names = self._root.names(directory)
        return [
            name
            for name in names
            if any(fnmatchcase(name, entity.file_pattern) for entity in entities)
        ]


class LandingFeed:
    """A feed over a landing table with one row per CSV line, including ``batch_id``, ``source_file`` and ``line_no``."""

    def __init__(self, lines_df: DataFrame) -> None:
        self._lines = lines_df

    def batches(self) -> list[str]:
        return list_batch_ids([self._lines])

    def read(self, entity: Entity, batch_id: str | None = None) -> DataFrame:
        lines_df = filter_data_lines(filter_by_batch(self._lines, batch_id), entity)
        return parse_lines(lines_df, entity.raw_types, keep=["source_file", "batch_id"])

    def split(self, batches: Sequence[str], workspace: Workspace) -> LandingFeed:
        """Return a feed limited to ``batches``, partitioned by batch and entity to avoid a full scan per read."""
        lines_df = filter_data_lines(self._lines, *ENTITIES).where(
            F.col("batch_id").isin(*batches)
        )
        return LandingFeed(
            partition_by_batch_and_entity(
                lines_df.select("line_no", "line_text", "batch_id", "source_file"),
                workspace,
            )
        )


class HistoryFeed:
    """A feed that replays a load history batch by batch, preserving each row's original ``ingested_at``."""

    def __init__(self, history: EntityTables) -> None:
        self._history = history

    def batches(self) -> list[str]:
        return list_batch_ids(self._history[entity] for entity in ENTITIES)

    def read(self, entity: Entity, batch_id: str | None = None) -> DataFrame:
        return filter_by_batch(self._history[entity], batch_id)

    def split_last(self) -> tuple[EntityTables, EntityTables]:
        """Split the history into all earlier batches and the latest batch."""
        is_latest_batch = F.col("batch_id") == max(self.batches(), default=NO_BATCH)
        return self._history.where(~is_latest_batch), self._history.where(
            is_latest_batch
        )


def open_feed(spark: SparkSession, location: str | Feed) -> Feed:
    """Open a ``LandingFeed`` for a ``.parquet`` path, otherwise a ``CsvFeed``. An existing feed is returned as is."""
    apply_defaults(spark, get_job_defaults(spark))
    if not isinstance(location, str):
        return location
    return (
        LandingFeed(spark.read.parquet(location))
        if _is_parquet(location)
        else CsvFeed(spark, location)
    )


def read_landing_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read numbered lines from a landing table or CSV directories, detecting the format as ``open_feed`` does."""
    return (
        spark.read.parquet(location)
        if _is_parquet(location)
        else CsvFeed(spark, location).lines()
    )


@contextmanager
def for_batches(
    spark: SparkSession, feed: Feed, batches: Sequence[str]
) -> Iterator[Feed]:
    """Yield a feed for loading multiple batches without rescanning the landing table for each batch and entity."""
    if not isinstance(feed, LandingFeed) or len(set(batches)) < 2:
        yield feed
        return
    with Workspace(spark) as workspace:
        yield feed.split(batches, workspace)


def read_rows(
    spark: SparkSession,
    location: str,
    expected_schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read ``location`` as Parquet if it ends in ``.parquet``, otherwise as CSV with a header.

    CSV columns in ``expected_schema`` use the declared type, and a value that does not match fails the job. Other
    types are inferred. This avoids false schema mismatches when a small batch's low IDs would infer a narrower type.
    """
    if _is_parquet(location):
        return spark.read.parquet(location)
    known_types = {
        field.name: field.dataType.simpleString() for field in expected_schema or ()
    }
    return read_extract(
        spark, location, strict=True, multiline=multiline, known_types=known_types
    )


def _is_parquet(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")
