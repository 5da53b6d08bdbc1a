"""Streaming jobs that maintain reports incrementally.

Each job applies a micro-batch to its report *before* updating its state tables. If it fails in between, the replayed
micro-batch skips the already committed report and sees the state unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.sales import total
from tallyhouse.analytics.star import sales_lines
from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, EntityTables
from tallyhouse.functions.orders import IS_SALE
from tallyhouse.operators.cleaning import IS_VALID, validate
from tallyhouse.operators.dedupe import get_latest_per_key
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.merge import MergeSpec
from tallyhouse.runtime.scratch import staged
from tallyhouse.runtime.session import run_in_parallel
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.memory import BucketedStateStore
from tallyhouse.streaming.runner import (
    MicroBatch,
    LandingZone,
    union_streams,
    run_stream,
    unbundle,
)


def _add_deltas(
    deltas_df: DataFrame, table: VersionedTable, group_keys: Sequence[str]
) -> DataFrame:
    """Return the table's aggregates plus ``deltas_df``, which must have the same columns."""
    sum_exprs = (
        F.expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
        for name, dtype in deltas_df.dtypes
        if name not in group_keys
    )
    return (
        (deltas_df.unionByName(table.read()) if table.exists() else deltas_df)
        .groupBy(*group_keys)
        .agg(*sum_exprs)
    )


def maintain_monthly_category(
    spark: SparkSession, inbox: LandingZone, tables: EntityTables, output_dir: str
) -> VersionedTable:
    """Maintain ``monthly_category`` by joining incoming items to the orders, customers and products in ``tables``.

    The ``counted`` state table tracks (order, category) pairs already seen, so order counts stay exact when an
    order's items span micro-batches. Orders and customers are copied once into bucketed tables for key lookups.
    """
    report_table = VersionedTable(spark, f"{output_dir}/monthly_category")
    counted_store, orders_store = (
        BucketedStateStore(spark, f"{output_dir}/{name}", ORDERS.key)
        for name in ("counted", "orders")
    )
    customers_store = BucketedStateStore(
        spark, f"{output_dir}/customers", CUSTOMERS.key
    )
    lookup_sources = [
        (orders_store, tables[ORDERS]),
        (customers_store, tables[CUSTOMERS].select(CUSTOMERS.key)),
    ]
    run_in_parallel(
        spark,
        lambda store_and_df: BucketedStateStore.mirror(*store_and_df),
        lookup_sources,
    )
    group_keys = ["order_month", "category"]
    amount_columns = ["gross_sales", "net_sales", "profit"]

    def process_batch(items_df: DataFrame, micro_batch: MicroBatch) -> None:
        batch_tables = tables.replacing(ORDER_ITEMS, items_df).replacing(
            ORDERS, orders_store.matching(items_df)
        )
        sales_df = sales_lines(
            batch_tables.replacing(
                CUSTOMERS, customers_store.matching(batch_tables[ORDERS])
            )
        )
        totals_df = sales_df.groupBy("order_id", *group_keys).agg(
            F.expr("sum(quantity) AS units_sold"), *map(total, amount_columns)
        )
        counted_df = (
            counted_store.matching(items_df)
            if counted_store.table.exists()
            else totals_df.limit(0)
        )
        seen_df = counted_df.selectExpr(
            "order_id AS seen_order", "category AS seen_category"
        )
        joined_df = totals_df.join(
            seen_df,
            F.expr("order_id = seen_order AND category <=> seen_category"),
            "left",
        )
        with staged(joined_df, "order-sums") as staged_df:
            deltas_df = staged_df.selectExpr(
                *group_keys,
                "bigint(seen_order IS NULL) AS num_orders",
                "units_sold",
                *amount_columns,
            )
            micro_batch.overwrite(
                report_table, _add_deltas(deltas_df, report_table, group_keys)
            )
            counted_store.remember(
                staged_df.where("seen_order IS NULL").select("order_id", "category"),
                micro_batch,
            )

    run_stream(
        inbox,
        inbox.read(spark, "shop_order_items"),
        f"{output_dir}/checkpoint",
        process_batch,
    )
    return report_table


def maintain_daily_order_status(
    spark: SparkSession, inbox: LandingZone, output_dir: str
) -> VersionedTable:
    """Maintain order counts by day and status in ``daily_status``. An update moves its order between groups."""
    report_table, orders_table = (
        VersionedTable(spark, f"{output_dir}/{name}")
        for name in ("daily_status", "current_orders")
    )
    group_keys = ["order_date", "order_status"]
    ordering_columns = ["ingested_at", "customer_id", *group_keys]
    merge_spec = MergeSpec(
        ORDERS.key,
        ordering_columns,
        notes={f"old_{name}": f"previous.{name}" for name in group_keys},
    )

    def process_batch(orders_df: DataFrame, micro_batch: MicroBatch) -> None:
        if not micro_batch.is_due(orders_table):
            return
        orders_table.tidy()
        pending_merge = orders_table.prepare_merge(
            get_latest_per_key(orders_df, [ORDERS.key], ordering_columns),
            orders_df,
            merge_spec,
        )
        deltas_df = pending_merge.changes.selectExpr(
            "stack(2, order_date, order_status, 1L, old_order_date, old_order_status, -1L)"
            " AS (order_date, order_status, order_count)"
        )
        micro_batch.overwrite(
            report_table,
            _add_deltas(
                deltas_df.where("order_date IS NOT NULL"), report_table, group_keys
            ).where("order_count > 0"),
        )
        orders_table.commit(pending_merge.stage(), micro_batch.mark)

    valid_df = (
        validate(inbox.read(spark, "raw_orders"), ORDERS)
        .where(IS_VALID)
        .select(ORDERS.key, *ordering_columns)
    )
    run_stream(inbox, valid_df, f"{output_dir}/checkpoint", process_batch)
    return report_table


def match_items_to_orders(
    spark: SparkSession, inbox: LandingZone, output_dir: str
) -> VersionedTable:
    """Join items to their non-cancelled orders and append them to ``matches``, whichever side arrives first.

    State holds only the orders and the unmatched items (``waiting``). Without a watermark, Spark's stream-stream
    join would retain every item indefinitely and send all items of an order to a single task.
    """
    matches_table = VersionedTable(spark, f"{output_dir}/matches")
    unmatched_store, orders_store = (
        BucketedStateStore(spark, f"{output_dir}/{name}", ORDERS.key)
        for name in ("waiting", "orders")
    )

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        entity_dfs = unbundle(batch_df)
        orders_store.remember(entity_dfs[ORDERS], micro_batch)
        items_df = entity_dfs[ORDER_ITEMS].where(f"{ORDERS.key} IS NOT NULL")
        retry_buckets = (
            unmatched_store.buckets_of(entity_dfs[ORDERS])
            if unmatched_store.table.exists()
            else set()
        )
        if retry_buckets:
            items_df = items_df.unionByName(
                unmatched_store.table.read(partitions=retry_buckets)
            )
        joined_df = join_lookup(
            items_df,
            orders_store.matching(items_df).selectExpr("*", "true AS has_order"),
            ORDERS.key,
            "left",
        )
        with staged(joined_df, "tried-items") as staged_df:
            sales_df = staged_df.where(IS_SALE).select(
                *ORDER_ITEMS.columns, "customer_id", "order_date", "sales_channel"
            )
            micro_batch.append(matches_table, sales_df)
            unmatched_store.remember(
                staged_df.where("has_order IS NULL").select(ORDER_ITEMS.columns),
                micro_batch,
                replacing=retry_buckets,
            )

    stream_df = union_streams(
        {
            entity: inbox.read(spark, f"shop_{entity.name}")
            for entity in (ORDERS, ORDER_ITEMS)
        }
    )
    run_stream(inbox, stream_df, f"{output_dir}/checkpoint", process_batch)
    return matches_table
