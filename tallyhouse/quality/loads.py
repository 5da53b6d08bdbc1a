"""Load history audits that compare each batch with earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
    EntityTables,
)
from tallyhouse.operators.cleaning import IS_REJECTED, IS_VALID
from tallyhouse.operators.dedupe import find_conflicting_keys, get_latest_per_key
from tallyhouse.operators.diff import find_count_mismatches
from tallyhouse.operators.joins import join_lookup


def find_load_conflicts(history_df: DataFrame, entity: Entity) -> DataFrame:
    """Return keys with conflicting rows in the same load, where ingestion time cannot break the tie."""
    keyed_df = history_df.where(f"{entity.key} IS NOT NULL").withColumnRenamed(
        entity.key, "business_key"
    )
    return find_conflicting_keys(
        keyed_df, ["business_key", "ingested_at"], entity.columns[1:]
    )


def compute_quality_trend(df: DataFrame, entity: Entity) -> DataFrame:
    """Return each batch's row count, new key count and reject rate, along with the previous batch's reject rate."""
    counts_df = df.groupBy("batch_id").agg(
        F.expr("count(*) AS raw_rows"),
        F.expr(f"count_if({IS_REJECTED}) AS rejected_rows"),
    )
    first_seen_df = (
        df.where(f"{entity.key} IS NOT NULL")
        .groupBy(entity.key)
        .agg(F.expr("min(batch_id) AS batch_id"))
    )
    batches_df = counts_df.join(
        first_seen_df.groupBy("batch_id").count(), "batch_id", "left"
    ).selectExpr("batch_id", "raw_rows", "nvl(count, 0) AS new_keys", "rejected_rows")
    reject_rates_df = batches_df.selectExpr(
        "*", "100D * rejected_rows / raw_rows AS reject_pct"
    )
    return reject_rates_df.selectExpr(
        "*", "lag(reject_pct) OVER (ORDER BY batch_id) AS previous_reject_pct"
    )


def diff_last_batch(history_df: DataFrame, entity: Entity) -> DataFrame:
    """Compare the snapshots before and after the last batch. A snapshot holds all rows from each key's latest load.

    Only keys that are in the last batch can differ, so only their rows are compared.
    """
    last_batch = history_df.agg(F.max("batch_id")).scalar()
    flagged_df = history_df.select(
        *entity.columns,
        "ingested_at",
        (F.col("batch_id") != last_batch).alias("is_old"),
    )
    latest_loads_df = flagged_df.groupBy(entity.key).agg(
        F.expr("max(IF(is_old, ingested_at, NULL)) AS old_load"),
        F.expr("max(ingested_at) AS new_load"),
        F.expr("any(NOT is_old) AS in_last_batch"),
    )
    df = join_lookup(
        flagged_df, latest_loads_df.where("in_last_batch"), entity.key, match_nulls=True
    )
    return find_count_mismatches(
        df,
        entity.columns,
        "is_old AND ingested_at = old_load",
        "ingested_at = new_load",
    )


def compute_join_fanout(history: EntityTables) -> DataFrame:
    """Count the output rows and matched item rows at each star schema join on uncleaned data.

    Per-key row counts are multiplied to avoid materialising the fan-out.
    """
    customers_df = (
        history[CUSTOMERS]
        .groupBy("customer_id")
        .agg(F.expr("count(*) AS customer_copies"))
    )
    products_df = (
        history[PRODUCTS]
        .groupBy("product_id")
        .agg(F.expr("count(*) AS product_copies"))
    )
    orders_df = (
        join_lookup(history[ORDERS], customers_df, "customer_id", "left")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS order_copies"),
            F.expr("sum(customer_copies) AS order_customer_copies"),
        )
    )
    df = join_lookup(
        join_lookup(history[ORDER_ITEMS], orders_df, "order_id", "left"),
        products_df,
        "product_id",
        "left",
    )
    fanout_by_stage = {
        "order_items": "1L",
        "orders": "order_copies",
        "customers": "order_customer_copies",
        "products": "order_customer_copies * product_copies",
    }
    stage_structs = ", ".join(
        f"struct({stage_no} AS stage_no, '{stage}' AS stage, nvl(sum({fanout}), 0) AS joined_rows,"
        f" count_if({fanout} > 0) AS surviving_item_rows)"
        for stage_no, (stage, fanout) in enumerate(fanout_by_stage.items(), start=1)
    )
    return df.selectExpr(f"array({stage_structs}) AS stages").selectExpr(
        "inline(stages)"
    )


def count_status_transitions(checked_orders_df: DataFrame) -> DataFrame:
    """Count the occurrences and distinct orders of each status transition between loads.

    Orders are first deduplicated to one row per load, so the number of loads bounds each window partition.
    """
    tie_breakers = ["customer_id", "order_date", "order_status"]
    valid_df = checked_orders_df.where(IS_VALID).select(
        "order_id", "ingested_at", *tie_breakers
    )
    transitions_df = get_latest_per_key(
        valid_df, ["order_id", "ingested_at"], tie_breakers
    ).selectExpr(
        "order_id",
        "lag(order_status) OVER (PARTITION BY order_id ORDER BY ingested_at) AS from_status",
        "order_status AS to_status",
    )
    return (
        transitions_df.where("from_status != to_status")
        .groupBy("from_status", "to_status")
        .agg(
            F.expr("count(*) AS transition_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
        )
    )


def summarise_late_arrivals(checked_orders_df: DataFrame) -> DataFrame:
    """Return each load's new order count, late-arriving order count and maximum delay in days.

    An order is new in the first load where it is valid, and late if it is dated before the previous load's date.
    """
    loads_df = (
        checked_orders_df.select("ingested_at")
        .distinct()
        .selectExpr(
            "ingested_at",
            "CAST(lag(ingested_at) OVER (ORDER BY ingested_at) AS date) AS previous_day",
        )
    )
    first_valid_df = (
        checked_orders_df.where(IS_VALID)
        .groupBy("order_id")
        .agg(F.expr("min(struct(ingested_at, order_date)) AS arrival"))
    )
    arrivals_df = first_valid_df.groupBy(
        "arrival.ingested_at", "arrival.order_date"
    ).count()
    return (
        loads_df.join(arrivals_df, "ingested_at", "left")
        .groupBy("ingested_at")
        .agg(
            F.expr("nvl(sum(count), 0) AS new_orders"),
            F.expr("sum(IF(order_date < previous_day, count, 0)) AS late_orders"),
            F.expr(
                "max(datediff(CAST(ingested_at AS date), order_date)) AS max_delay_days"
            ),
        )
    )
