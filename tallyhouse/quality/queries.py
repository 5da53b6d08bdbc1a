"""Data quality queries that run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.star import sales_lines
from tallyhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REJECT_REASON,
    Entity,
)
from tallyhouse.operators import profile
from tallyhouse.operators.cleaning import IS_REJECTED, clean_and_deduplicate
from tallyhouse.operators.dedupe import get_latest_per_key
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.operators.sketches import find_frequent_values
from tallyhouse.quality import extracts, identity, landing, loads, rejects
from tallyhouse.quality.screening import ValidationPipeline, union_entity_reports
from tallyhouse.runtime.scratch import allocate_scratch_folder
from tallyhouse.sources.csv import parse_lines
from tallyhouse.sources.dataset import read_raw_tables, read_table, read_shop_tables
from tallyhouse.sources.feeds import LandingFeed, filter_data_lines
from tallyhouse.sources.sinks import publish_json, publish_parquet


def _build_validation_pipeline(
    spark: SparkSession, data_dir: str
) -> ValidationPipeline:
    return ValidationPipeline(read_raw_tables(spark, data_dir))


def _read_cleaned_entity(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    landed_df = LandingFeed(read_table(spark, data_dir, "landing_lines")).read(entity)
    return clean_and_deduplicate(
        landed_df.select(*entity.columns, "batch_id"), entity, count_as="delivered_rows"
    )


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed order items with their declared schema. Malformed lines are kept, with nulls."""
    lines_df = filter_data_lines(
        read_table(spark, data_dir, "landing_lines"), ORDER_ITEMS
    )
    return parse_lines(lines_df, ORDER_ITEMS.raw_types, keep=["line_id", "batch_id"])


def csv_malformed_quarantine(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Write landed lines that do not match their schema to a quarantine directory and return them."""
    malformed_df = landing.find_malformed_lines(
        read_table(spark, data_dir, "landing_lines")
    )
    return publish_parquet(
        malformed_df, quarantine_dir or allocate_scratch_folder(spark, "quarantine")
    ).rows


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the header of each landed file with the declared columns."""
    return landing.validate_headers(read_table(spark, data_dir, "landing_lines"))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise landed customers and deduplicate them by key, without validation."""
    return _read_cleaned_entity(spark, data_dir, CUSTOMERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise landed products and deduplicate them by key, without validation."""
    return _read_cleaned_entity(spark, data_dir, PRODUCTS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise landed orders and deduplicate them by key, without validation."""
    return _read_cleaned_entity(spark, data_dir, ORDERS)


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed order items by key, without validation."""
    return _read_cleaned_entity(spark, data_dir, ORDER_ITEMS)


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise raw customers and tag each row with its first failed validation rule."""
    return _build_validation_pipeline(spark, data_dir).checked(CUSTOMERS)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise raw products and tag each row with its first failed validation rule."""
    return _build_validation_pipeline(spark, data_dir).checked(PRODUCTS)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise raw orders and tag each row with its first failed validation rule."""
    return _build_validation_pipeline(spark, data_dir).checked(ORDERS)


def validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw order item with its first failed validation rule."""
    return _build_validation_pipeline(spark, data_dir).checked(ORDER_ITEMS)


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each order item, valid or not, with its version count."""
    raw_df = read_table(spark, data_dir, "raw_order_items")
    return get_latest_per_key(
        raw_df, [ORDER_ITEMS.key], ORDER_ITEMS.recency, count_as="version_rows"
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each customer."""
    return _build_validation_pipeline(spark, data_dir).accepted(CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each product."""
    return _build_validation_pipeline(spark, data_dir).accepted(PRODUCTS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each order, if its customer is accepted."""
    return _build_validation_pipeline(spark, data_dir).accepted(ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each order item, if its order and product are accepted."""
    return _build_validation_pipeline(spark, data_dir).accepted(ORDER_ITEMS)


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders that fail validation and current orders without a valid customer."""
    return _build_validation_pipeline(spark, data_dir).rejects(ORDERS)


def order_item_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order items that fail validation and current items without an accepted order or product."""
    return _build_validation_pipeline(spark, data_dir).rejects(ORDER_ITEMS)


def json_rejects_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export rejected customers as JSON Lines for the data owners, then read them back."""
    rejected_df = _build_validation_pipeline(spark, data_dir).rejects(CUSTOMERS)
    return publish_json(
        rejected_df, output_dir or allocate_scratch_folder(spark, "customer-rejects")
    ).rows


def reject_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows and distinct keys per entity and reject reason."""
    pipeline = _build_validation_pipeline(spark, data_dir)
    return union_entity_reports(
        lambda entity: rejects.count_rejects_by_reason(pipeline.rejects(entity), entity)
    )


def open_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose latest version is still rejected."""
    return rejects.find_unresolved_rejects(
        _build_validation_pipeline(spark, data_dir), ORDERS
    )


def reject_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise orphaned order items and their gross sales by blocking entity and root cause."""
    return rejects.trace_root_causes(_build_validation_pipeline(spark, data_dir))


def reject_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Return a deterministic sample of rejected order items per reject reason, for manual review."""
    rejected_df = validate_order_items(spark, data_dir).where(IS_REJECTED)
    return sample_per_group(
        rejected_df.select(*ORDER_ITEMS.columns, REJECT_REASON), REJECT_REASON, size
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's raw keys found in silver only, rejects only, both or neither."""
    pipeline = _build_validation_pipeline(spark, data_dir)

    def reconcile_entity(entity: Entity) -> DataFrame:
        layers = (
            pipeline.history[entity],
            pipeline.accepted_keys(entity),
            pipeline.rejects(entity),
        )
        return rejects.key_accounting(*layers, entity.key)

    return union_entity_reports(reconcile_entity)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting records within a single load, across all entities."""
    raw_tables = read_raw_tables(spark, data_dir)
    return union_entity_reports(
        lambda entity: loads.find_load_conflicts(raw_tables[entity], entity)
    )


def batch_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, new key count and reject rate per entity and batch."""
    pipeline = _build_validation_pipeline(spark, data_dir)
    return union_entity_reports(
        lambda entity: loads.compute_quality_trend(pipeline.checked(entity), entity)
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, distinct and duplicate values in each business column of the raw tables."""
    raw_tables = read_raw_tables(spark, data_dir)
    return union_all(
        profile.profile_columns(raw_tables[entity], entity.columns).selectExpr(
            f"'raw_{entity.name}' AS table_name", "*"
        )
        for entity in ENTITIES
    )


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order item rows that the last batch added to or removed from the current snapshot."""
    return loads.diff_last_batch(
        read_table(spark, data_dir, "raw_order_items"), ORDER_ITEMS
    )


def join_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the order item fan-out and row loss caused by joining the raw tables directly."""
    return loads.compute_join_fanout(read_raw_tables(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions between loads."""
    return loads.count_status_transitions(validate_orders(spark, data_dir))


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of late-arriving orders and the maximum delay per load."""
    return loads.summarise_late_arrivals(validate_orders(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw customer IDs that are transitively linked by shared email addresses."""
    return identity.build_identity_clusters(
        read_table(spark, data_dir, "raw_customers")
    )


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop rows with a null or unmatched foreign key, per relationship."""
    return extracts.count_orphans(read_shop_tables(spark, data_dir))


def financial_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of line-level rounding on total gross sales, net sales and profit."""
    return extracts.compare_rounded_totals(
        sales_lines(read_shop_tables(spark, data_dir))
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items priced above three times, or below a third of, their product's median price."""
    return extracts.find_price_outliers(read_table(spark, data_dir, "shop_order_items"))


def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, share and rank of each product ID in the order items."""
    counts_df = profile.count_rows_per_key(
        read_table(spark, data_dir, "shop_order_items"), PRODUCTS.key
    )
    return profile.compute_key_skew(counts_df, PRODUCTS.key)


def hottest_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product ID with the most order items and its share of all rows."""
    counts_df = profile.count_rows_per_key(
        read_table(spark, data_dir, "shop_order_items"), PRODUCTS.key
    )
    return profile.find_hottest_key(counts_df, PRODUCTS.key)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that account for roughly 1% or more of a join key column in the star schema."""
    shop_tables = read_shop_tables(spark, data_dir)
    return union_all(
        find_frequent_values(
            shop_tables[child], parent.key, share=0.01, error=0.0025
        ).selectExpr(f"'{parent.key}' key_column", "*")
        for child in ENTITIES
        for parent in child.parents
    )


def partition_profile(
    spark: SparkSession, data_dir: str, try_out: bool = False
) -> DataFrame:
    """Count order items per partition, both as scanned and when hash-partitioned by product.

    If ``try_out`` is set, also profile round-robin and coalesced partitioning.
    """
    return profile.compare_partitionings(
        read_table(spark, data_dir, "shop_order_items"), PRODUCTS.key, try_out
    )
