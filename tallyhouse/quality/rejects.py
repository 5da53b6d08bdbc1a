"""Reject analysis: counts, unresolved rejects, root causes and key reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REJECT_REASON,
    Entity,
)
from tallyhouse.operators.cleaning import IS_REJECTED, IS_VALID, validate_foreign_keys
from tallyhouse.operators.dedupe import get_latest_per_key
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.quality.screening import ValidationPipeline


def count_rejects_by_reason(rejects_df: DataFrame, entity: Entity) -> DataFrame:
    """Count rejected rows and distinct keys per reject reason."""
    return rejects_df.groupBy(REJECT_REASON).agg(
        F.expr("count(*) AS reject_rows"),
        F.expr(f"count(DISTINCT {entity.key}) AS reject_keys"),
    )


def find_unresolved_rejects(pipeline: ValidationPipeline, entity: Entity) -> DataFrame:
    """Return keys whose latest record is rejected. ``in_silver`` is true if silver holds an older version."""
    keyed_df = pipeline.checked(entity).where(f"{entity.key} IS NOT NULL")
    latest_df = validate_foreign_keys(
        get_latest_per_key(keyed_df, [entity.key], entity.recency),
        entity,
        pipeline.accepted_keys,
    )
    silver_keys_df = pipeline.accepted_keys(entity).selectExpr(
        entity.key, "true AS served"
    )
    return (
        latest_df.where(IS_REJECTED)
        .join(silver_keys_df, entity.key, "left")
        .selectExpr(
            entity.key,
            REJECT_REASON,
            "ingested_at AS rejected_at",
            "batch_id",
            "served <=> true AS in_silver",
        )
    )


def trace_root_causes(pipeline: ValidationPipeline) -> DataFrame:
    """Trace each orphaned order item to its blocking record and sum the affected gross sales.

    The blocking record is the first of the order, the order's customer and the product to have no valid row.
    Its ``cause`` is ``never_sent`` or ``never_valid``.
    """
    orders_df = pipeline.current(ORDERS).selectExpr(
        "order_id", "customer_id", f"{IS_VALID} AS has_customer"
    )
    products_df = pipeline.accepted_keys(PRODUCTS).selectExpr(
        "product_id", "true AS has_product"
    )
    items_df = join_lookup(
        join_lookup(pipeline.newest(ORDER_ITEMS), orders_df, "order_id", "left"),
        products_df,
        "product_id",
        "left",
    )
    root_cause_sql = """
        CASE
            WHEN has_customer IS NULL THEN struct('orders' AS blocking_entity, order_id AS id)
            WHEN NOT has_customer THEN struct('customers' AS blocking_entity, customer_id AS id)
            WHEN has_product IS NULL THEN struct('products' AS blocking_entity, product_id AS id)
        END"""
    orphans_df = items_df.selectExpr(
        f"{root_cause_sql} AS fault", "quantity * unit_price AS gross"
    ).where("fault IS NOT NULL")
    blockers_df = orphans_df.groupBy("fault.blocking_entity", "fault.id").agg(
        F.expr("count(*) AS items"), F.expr("sum(gross) AS gross")
    )
    raw_keys_df = union_all(
        pipeline.history[entity].selectExpr(
            f"'{entity.name}' AS blocking_entity", f"{entity.key} AS id"
        )
        for entity in (CUSTOMERS, PRODUCTS, ORDERS)
    )
    traced_df = blockers_df.join(
        raw_keys_df.distinct().selectExpr("*", "true AS was_sent"),
        ["blocking_entity", "id"],
        "left",
    )
    return traced_df.groupBy(
        "blocking_entity", F.expr("IF(was_sent, 'never_valid', 'never_sent') AS cause")
    ).agg(
        F.expr("count(*) AS blocking_keys"),
        F.expr("sum(items) AS item_count"),
        F.expr("CAST(sum(gross) AS decimal(28,2)) AS gross_held"),
    )


def count_key_rows_by_layer(
    bronze_df: DataFrame,
    silver_df: DataFrame,
    rejects_df: DataFrame,
    key: str,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Count rows per ``key``, including null, as ``in_bronze``, ``in_silver`` and ``in_rejects``.

    The same pass counts nulls in silver for each of ``required_columns``, as ``null_<column>``.
    """
    layers = [
        bronze_df.selectExpr(key, "true AS in_bronze"),
        silver_df.selectExpr(
            key,
            "true AS in_silver",
            *(f"{column} IS NULL AS null_{column}" for column in required_columns),
        ),
        rejects_df.selectExpr(key, "true AS in_rejects"),
    ]
    flagged_df = union_all(layers, fill_missing=True)
    return flagged_df.groupBy(key).agg(
        *(F.count_if(flag).alias(flag) for flag in flagged_df.columns[1:])
    )


def key_accounting(
    bronze_df: DataFrame, silver_df: DataFrame, rejects_df: DataFrame, key: str
) -> DataFrame:
    """Reconcile bronze keys against silver and rejects in one summary row. ``lost_keys`` should always be 0."""
    is_bronze_key = f"{key} IS NOT NULL AND in_bronze > 0"
    return count_key_rows_by_layer(bronze_df, silver_df, rejects_df, key).selectExpr(
        f"count_if({is_bronze_key}) AS bronze_keys",
        f"count_if({is_bronze_key} AND in_silver > 0 AND in_rejects = 0) AS silver_only_keys",
        f"count_if({is_bronze_key} AND in_silver = 0 AND in_rejects > 0) AS rejected_only_keys",
        f"count_if({is_bronze_key} AND in_silver > 0 AND in_rejects > 0) AS both_keys",
        f"count_if({is_bronze_key} AND in_silver = 0 AND in_rejects = 0) AS lost_keys",
        f"nvl(sum(in_bronze) FILTER (WHERE {key} IS NULL), 0) AS null_key_rows",
    )
