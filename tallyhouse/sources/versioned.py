"""Versioned tables stored as plain Parquet folders.

A write has two phases. *Staging* runs a regular Spark job into a new folder; *committing* records which folders now
make up the table. Data files are immutable, so earlier versions stay readable and a failed job leaves the table
unchanged. A job that writes several tables can stage them all before committing any. Each table supports a single
writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import UsageError, VersionUnavailableError, WriteConflictError
from tallyhouse.functions.text import quoted
from tallyhouse.operators.dedupe import get_latest_per_key
from tallyhouse.operators.merge import MergeSpec
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.metrics import observe_metrics
from tallyhouse.sources.schemas import resolve_write_schema
from tallyhouse.sources.table_files import (
    VERSION_COLUMN,
    TableFiles,
    rebalance_by_partition,
    add_version_field,
)
from tallyhouse.sources.table_merge import PendingMerge, write_changes
from tallyhouse.sources.table_tidying import compact_partitions
from tallyhouse.sources.version_log import Version, VersionLog, filter_by_partitions

Properties = Mapping[str, str | int | None]

MAX_FOLDERS = 12


class VersionedTable:
    """A Parquet table with schema enforcement, upserts, time travel and retention."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self.log = VersionLog(spark, path)
        self._data = TableFiles(spark, f"{path}/data")

    @property
    def latest(self) -> Version:
        return self.log.latest()

    def exists(self) -> bool:
        return self.latest.number >= 0

    def history(self) -> DataFrame:
        """Return one row per committed version, including expired versions."""
        self._readable(None)
        return self.log.history()

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given version (default: the latest), optionally pruned to ``partitions``."""
        snapshot = self._readable(version)
        parts = (
            snapshot.parts
            if partitions is None
            else filter_by_partitions(snapshot.parts, partitions)
        )
        return self._data.live_rows(snapshot, parts)

    def read_replacements(self, versions: Collection[int], partition: str) -> DataFrame:
        """Read a partition as overwritten by each of ``versions`` in one scan, tagging rows with ``table_version``."""
        parts = {
            part
            for number in versions
            for part in filter_by_partitions(self._readable(number).parts, [partition])
        }
        return self._with_version(parts, self.latest.schema)

    def read_appended(self, since: int, until: int | None = None) -> DataFrame | None:
        """Read the rows appended after version ``since``.

        Return None if any rows of that version were replaced, or if this cannot be determined.
        """
        snapshot = self._readable(until)
        parts = set(self.log.get(since).parts)
        appended_parts = set()
        for version in self.log.between(since, snapshot.number):
            previous_parts, parts = parts, set(version.parts)
            if version.operation == "COMPACT":
                continue
            removed_parts = previous_parts - parts
            new_parts = parts - previous_parts
            if (
                not removed_parts <= appended_parts
                or version.metrics.get("update")
                or version.metrics.get("delete")
            ):
                return None
            appended_parts = (appended_parts - removed_parts) | new_parts
        if appended_parts - parts and since + 1 < self.log.oldest_readable():
            return None
        return self._data.scan(appended_parts, snapshot.schema)

    def read_changes(
        self, since: int, until: int | None = None, notes: Sequence[str] = ()
    ) -> DataFrame:
        """Read the change data feed after version ``since``, with ``change_type`` and ``table_version`` columns.

        ``notes`` lists extra columns to read, each as ``name type``. Only merges produce change data. Raises
        ``VersionUnavailableError`` if the range includes expired versions.
        """
        if since + 1 < self.log.oldest_readable():
            raise VersionUnavailableError(
                f"the changes to {self.path} after version {since} have expired"
            )
        schema = StructType(
            [
                *self.latest.schema,
                *StructType.fromDDL(", ".join(["change_type string", *notes])),
            ]
        )
        parts = [
            part
            for version in self.log.between(since, until)
            for part in version.change_parts
        ]
        return self._with_version(parts, schema)

    def operations(self, since: int) -> set[str]:
        """Return the operation types that may have changed rows after version ``since``."""
        return {version.operation for version in self.log.between(since)} - {"COMPACT"}

    def knows_changes(self, since: int) -> bool:
        """Return whether ``read_changes`` covers every change after version ``since``."""
        return since + 1 >= self.log.oldest_readable() and self.operations(since) <= {
            "MERGE",
            "SYNC",
        }

    def create(self, df: DataFrame, partition_by: str | None = None) -> Version:
        """Write the first version, failing if the table already exists."""
        self._require_absent()
        return self.overwrite(df, partition_by)

    def adopt(self, parquet_path: str, schema: StructType) -> Version:
        """Create the table from existing Parquet data without copying it. That data is never modified or deleted."""
        self._require_absent()
        parts = [Folder(self.spark, parquet_path).uri]
        row_count = self._data.scan(parts, schema).count()
        draft = self.latest.successor("WRITE", schema, mode="Adopt")
        return self.commit(replace(draft, parts=parts, row_count=row_count))

    def overwrite(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        properties: Properties | None = None,
        sort_by: str | None = None,
    ) -> Version:
        """Replace all rows and the schema. ``partition_by`` is a SQL expression; ``sort_by`` sorts within each file."""
        draft = self.latest.successor("WRITE", df.schema, mode="Overwrite").emptied()
        return self.commit(
            self._add_rows(
                replace(draft, partition_by=partition_by, sort_by=sort_by), df
            ),
            properties,
        )

    def append(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        replace_partitions: Collection[str] = (),
        allow_new_columns: bool = False,
        properties: Properties | None = None,
        sort_by: str | None = None,
    ) -> Version:
        """Append rows with schema enforcement, creating the table with ``partition_by`` and ``sort_by`` if needed.

        Existing rows in ``replace_partitions`` are removed in the same commit; other partitions are not rewritten.
        ``allow_new_columns`` enables schema evolution for this write only. New columns are null for older rows.
        """
        staged_version = self.stage_append(
            df, partition_by, replace_partitions, allow_new_columns, sort_by=sort_by
        )
        return self.commit(staged_version, properties)

    def merge(
        self,
        source_df: DataFrame,
        key: str,
        newer_by: Sequence[str] = (),
        allow_new_columns: bool = False,
        metrics: Mapping[str, str] | None = None,
        properties: Properties | None = None,
    ) -> Version:
        """Upsert by ``key``: update matched rows, insert unmatched rows, and create the table if needed.

        With ``newer_by``, keep the latest row per key by those columns across source and target. Without it,
        source keys must be unique. Null keys are rejected because rerunning the merge would duplicate their rows.
        """
        ambiguous_count_expr = f"count_if({quoted(key)} IS NULL OR {'false' if newer_by else '_copies > 1'})"
        merge_spec = MergeSpec(
            key,
            newer_by,
            notes={"_copies": "_copies"},
            metrics={"ambiguous": ambiguous_count_expr, **(metrics or {})},
        )
        deduplicated_df = get_latest_per_key(
            source_df, [key], newer_by, count_as="_copies"
        )
        pending_merge = self.prepare_merge(
            deduplicated_df, source_df, merge_spec, allow_new_columns
        )
        if pending_merge.draft.metrics.pop("ambiguous"):
            raise WriteConflictError(
                f"the source for {self.path} has null or repeated values of {key}"
            )
        return self.commit(pending_merge.stage(), properties)

    def stage_append(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        replace_partitions: Collection[str] = (),
        allow_new_columns: bool = False,
        metrics: Mapping[str, str] | None = None,
        sort_by: str | None = None,
    ) -> Version:
        """Stage an append and return the uncommitted version. ``metrics`` are SQL aggregates to record with it."""
        snapshot = self.latest
        if snapshot.number < 0:
            draft = snapshot.successor("WRITE", df.schema, mode="Append")
            return self._add_rows(
                replace(draft, partition_by=partition_by, sort_by=sort_by), df, metrics
            )
        if replace_partitions and not snapshot.partition_by:
            raise WriteConflictError(f"{self.path} has no partitions to replace")
        draft = snapshot.successor(
            "WRITE",
            resolve_write_schema(snapshot.schema, df.schema, allow_new_columns),
            mode="Append",
        )
        if replaced_parts := filter_by_partitions(snapshot.parts, replace_partitions):
            retained_partitions = snapshot.partitions - set(replace_partitions)
            draft = replace(
                draft,
                parts=filter_by_partitions(snapshot.parts, retained_partitions),
                masks=filter_by_partitions(snapshot.masks, retained_partitions),
                row_count=snapshot.row_count
                - self._data.live_rows(snapshot, replaced_parts).count(),
            )
        return self._add_rows(draft, df, metrics)

    def prepare_merge(
        self,
        source_df: DataFrame,
        source_keys_df: DataFrame,
        merge_spec: MergeSpec,
        allow_new_columns: bool = False,
    ) -> PendingMerge:
        """Compute a merge's changes so a job can derive other tables from them before committing.

        ``source_df`` must have one row per non-null key. ``source_keys_df`` should be cheap to read and must contain
        a superset of those keys.
        """
        snapshot = self.latest
        schema = source_df.drop(*merge_spec.notes).schema
        if snapshot.number >= 0:
            schema = resolve_write_schema(
                snapshot.schema, schema, allow_new_columns, allow_missing_columns=False
            )
        if snapshot.masks and snapshot.mask_key != merge_spec.key:
            snapshot = self.compact()
        draft = snapshot.successor(
            "SYNC" if merge_spec.is_complete and self.exists() else "MERGE",
            schema,
            key=merge_spec.key,
        )
        return write_changes(self._data, draft, source_df, source_keys_df, merge_spec)

    def commit(
        self, staged_version: Version, properties: Properties | None = None
    ) -> Version:
        """Commit a staged version. Fails if another write has been committed since it was staged."""
        now = datetime.now(UTC).isoformat()
        version = replace(
            staged_version,
            committed_at=now,
            properties={**staged_version.properties, **(properties or {})},
        )
        self.log.add(version)
        return version

    def compact(self, cluster_by: str | None = None) -> Version:
        """Rewrite the table into evenly sized files, dropping superseded rows.

        With ``cluster_by``, rows are range-partitioned by that column so filters on it can skip files.
        """
        snapshot, df = self._readable(None), self.read()
        if cluster_by:
            df = df.repartitionByRange(
                *map(F.expr, [*snapshot.layout.values(), quoted(cluster_by)])
            )
        else:
            df = (
                rebalance_by_partition(df, snapshot.layout)
                if snapshot.partition_by
                else df.hint("rebalance")
            )
        draft = snapshot.successor("COMPACT", snapshot.schema).emptied()
        return self.commit(replace(self._add_rows(draft, df), metrics={}))

    def tidy(self, max_folders: int | None = None) -> None:
        """Compact small folders in partitions with more than ``max_folders`` folders (default: ``MAX_FOLDERS``).

        Jobs that write frequently call this on every write. It is usually a no-op, and rewrites each row at most a
        logarithmic number of times.
        """
        if draft := compact_partitions(
            self._data, self.latest, max_folders or MAX_FOLDERS
        ):
            self.commit(draft)

    def restore(self, version: int) -> Version:
        """Restore the rows, schema and properties of an earlier version by committing a new version."""
        snapshot = self._readable(version)
        next_number = self.latest.number + 1
        return self.commit(
            replace(
                snapshot.successor("RESTORE", snapshot.schema, to=str(version)),
                number=next_number,
            )
        )

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions and clean up folders that are no longer referenced.

        Only folders written by this run are deleted. Folders from earlier runs are returned on every call until
        their owner or a storage lifecycle rule removes them. Data registered by ``adopt`` is never included.
        """
        if keep < 1:
            raise UsageError("at least the latest version must be kept")
        next_number = self.latest.number + 1
        if next_number - keep > self.log.oldest_readable():
            self.log.expire_before(next_number - keep)
        oldest_number = self.log.oldest_readable()
        return self._data.release(
            self._folders_of(range(oldest_number))
            - self._folders_of(range(oldest_number, next_number))
        )

    def _require_absent(self) -> None:
        if self.exists():
            raise WriteConflictError(f"{self.path} already exists")

    def _readable(self, version_number: int | None) -> Version:
        latest = self.latest
        if latest.number < 0:
            raise VersionUnavailableError(f"there is no table at {self.path}")
        if version_number is None:
            return latest
        version = self.log.get(version_number)
        if version_number < self.log.oldest_readable():
            raise VersionUnavailableError(
                f"version {version_number} of {self.path} has expired"
            )
        return version

    def _add_rows(
        self, draft: Version, df: DataFrame, metrics: Mapping[str, str] | None = None
    ) -> Version:
        observed_df, observation = observe_metrics(
            df, {"insert": "count(*)", **(metrics or {})}
        )
        new_parts = self._data.write(observed_df, draft)
        write_metrics = dict(observation.get)
        if not write_metrics["insert"]:
            self._data.release(new_parts)
            return replace(draft, metrics=write_metrics)
        parts = [*draft.parts, *new_parts]
        return replace(
            draft,
            parts=parts,
            row_count=draft.row_count + write_metrics["insert"],
            metrics=write_metrics,
        )

    def _with_version(self, folders: Collection[str], schema: StructType) -> DataFrame:
        return self._data.scan(folders, add_version_field(schema)).withColumnRenamed(
            VERSION_COLUMN, "table_version"
        )

    def _folders_of(self, version_numbers: range) -> set[str]:
        versions = map(self.log.get, version_numbers)
        return {
            folder
            for version in versions
            for folder in (*version.parts, *version.masks, *version.change_parts)
        }
