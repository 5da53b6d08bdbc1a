"""Maintain a versioned customer table from a CDC feed of full row images."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.entities import CUSTOMERS, to_ddl
from tallyhouse.operators.dedupe import get_latest_per_key
from tallyhouse.operators.diff import diff_column_values, compute_row_changes
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.merge import compare_with_previous
from tallyhouse.operators.timelines import build_validity_periods
from tallyhouse.plans.table_care import (
    add_columns,
    merge_and_verify_idempotent,
    overwrite_from_file,
    get_readable_versions,
    verify_append_rejected,
    get_write_history,
    get_write_modes,
)
from tallyhouse.sources.feeds import list_batch_ids, filter_by_batch
from tallyhouse.sources.sinks import publish_parquet
from tallyhouse.sources.version_log import Version
from tallyhouse.sources.versioned import Properties, VersionedTable

log = logging.getLogger(__name__)

KEY = CUSTOMERS.key
CHANGE_ORDER = ["changed_at", "change_id"]
IMAGE_COLUMNS = [*CUSTOMERS.columns, "source_system"]
FEED_TYPES = {
    "source_system": "string",
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
}
TRACKED_COLUMNS = ["email", "city", "segment"]


def get_latest_images(changes: DataFrame) -> DataFrame:
    """Return the latest row image for each customer across all batches."""
    valid_changes = changes.where(f"{KEY} IS NOT NULL").select(
        *IMAGE_COLUMNS, *CHANGE_ORDER
    )
    return get_latest_per_key(valid_changes, [KEY], CHANGE_ORDER).select(IMAGE_COLUMNS)


def find_new_customers(changes: DataFrame, customers: DataFrame) -> DataFrame:
    return get_latest_images(changes).join(customers, KEY, "left_anti")


def filter_null_key_changes(changes: DataFrame) -> DataFrame:
    """Return changes with a null customer key, which cannot be merged."""
    return changes.where(f"{KEY} IS NULL")


def build_customer_periods(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of email, city and segment, using ``customers`` as the initial snapshot."""
    records = union_all(
        [changes.where(f"{KEY} IS NOT NULL"), customers], fill_missing=True
    )
    return build_validity_periods(records, KEY, TRACKED_COLUMNS, CHANGE_ORDER)


class CustomerTable(VersionedTable):
    """Customer table that stores each row's change timestamp and ID to detect stale, late-arriving changes."""

    def seed(self, customers: DataFrame) -> None:
        """Create version 0 from ``customers`` with null CDC metadata if the table does not exist."""
        if not self.exists():
            self.create(
                customers.selectExpr(
                    "*",
                    *(
                        f"CAST(NULL AS {dtype}) AS {name}"
                        for name, dtype in FEED_TYPES.items()
                    ),
                )
            )

    def apply_changes(
        self, changes: DataFrame, properties: Properties | None = None
    ) -> Version:
        """Merge changes as a single version, handling late, duplicate and out-of-order records."""
        valid_changes = changes.where(f"{KEY} IS NOT NULL").select(
            *CUSTOMERS.columns, *FEED_TYPES
        )
        same_values_expr = f"count_if(change_type = 'update' AND {compare_with_previous(CUSTOMERS.columns, '<=>')})"
        return self.merge(
            valid_changes,
            KEY,
            CHANGE_ORDER,
            metrics={"same_values": same_values_expr},
            properties=properties,
        )

    def apply_batches(self, changes: DataFrame) -> None:
        """Merge a feed in batch order, committing one version per batch."""
        for batch_id in list_batch_ids([changes]):
            self.apply_changes(
                filter_by_batch(changes, batch_id), {"batch_id": batch_id}
            )

    def change_feed(self, since: int = 0) -> DataFrame:
        """Return the rows changed by each version after ``since``, with ``version`` and ``change_type``.

        Merges persist their change data. For other writes, such as a rollback, changes are derived by diffing
        against the previous version. Raises ``VersionUnavailableError`` if the range has expired.
        """
        versions_to_diff = (
            version.number
            for version in self.log.between(since)
            if version.operation in ("WRITE", "RESTORE")
        )
        version_diffs = (
            compute_row_changes(
                self.read(number - 1), self.read(number), KEY
            ).selectExpr("*", f"{number} AS table_version")
            for number in versions_to_diff
        )
        changes = union_all(
            [self.read_changes(since), *version_diffs], fill_missing=True
        )
        return changes.selectExpr(
            "table_version AS version", "change_type", *self.latest.schema.names
        )

    def batch_metrics(self) -> DataFrame:
        """Return inserted, stale, unchanged, updated and untouched counts per merged batch from the table history."""
        source_rows_expr = (
            "metrics.insert + metrics.stale + metrics.unchanged + metrics.update"
        )
        return (
            self.history()
            .where("operation = 'MERGE'")
            .selectExpr(
                "properties.batch_id AS batch_id",
                f"{source_rows_expr} AS source_rows",
                "metrics.insert AS inserted_rows",
                "metrics.stale AS stale_rows",
                "metrics.unchanged + metrics.same_values AS unchanged_rows",
                "metrics.update - metrics.same_values AS updated_rows",
                f"row_count - ({source_rows_expr}) AS untouched_rows",
                "row_count AS table_rows",
            )
        )


def diff_customer_versions(
    table: VersionedTable, old_version: int = 0, new_version: int | None = None
) -> DataFrame:
    """Return old and new email, city and segment for customers whose values differ between two table versions."""
    return diff_column_values(
        table.read(old_version), table.read(new_version), KEY, TRACKED_COLUMNS
    )


def upsert_customers(
    spark: SparkSession, customers: DataFrame, changes: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert a change feed into the table at ``table_dir``, creating it from ``customers`` if it does not exist.

    Adds the ``source_system`` column and quarantines changes with a null customer key in ``table_dir/set_aside``.
    """
    table = VersionedTable(spark, table_dir)
    latest_images = get_latest_images(changes)
    if not table.exists():
        table.create(customers)
    if "source_system" not in table.latest.schema.names:
        add_columns(table, latest_images)
    VersionedTable(spark, f"{table_dir}/set_aside").overwrite(
        filter_null_key_changes(changes)
    )
    merge_and_verify_idempotent(table, latest_images, KEY)
    return table.read()


def bootstrap_customer_table(
    table: VersionedTable, customers: DataFrame, latest_images: DataFrame
) -> DataFrame:
    """Create a customer table and apply its first batch of changes, verifying each step.

    ``latest_images`` has one row per customer and extra columns, so schema enforcement must reject a plain append.
    The schema is then evolved explicitly, and the rows are merged and replayed to verify idempotency. Changes to
    existing customers are written to ``changed_customers`` under the table directory. Returns the write history.
    """
    table.create(customers)
    verify_append_rejected(table, latest_images)
    add_columns(table, latest_images)
    merge_and_verify_idempotent(table, latest_images, KEY)
    report = publish_parquet(
        diff_customer_versions(table), f"{table.path}/changed_customers"
    )
    log.info("%d customers changed email, city or segment", report.row_count)
    return get_write_history(table)


def merge_between_reloads(
    table: VersionedTable,
    customers_csv: str,
    changes: DataFrame,
    multiline: bool = False,
) -> DataFrame:
    """Run one reload cycle: load the full extract, append new customers, merge all changes, and reload.

    The append adds columns and the reload restores the original schema. Returns the write mode of each version.
    """
    schema = StructType.fromDDL(to_ddl(CUSTOMERS.types))
    latest_images = get_latest_images(changes)
    overwrite_from_file(
        table, customers_csv, schema, replace_schema=True, multiline=multiline
    )
    table.append(find_new_customers(changes, table.read()), allow_new_columns=True)
    table.merge(latest_images, KEY)
    overwrite_from_file(
        table, customers_csv, schema, replace_schema=True, multiline=multiline
    )
    return get_write_modes(table).join(get_readable_versions(table), "version")
