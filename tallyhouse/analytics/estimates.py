"""Approximate sales metrics, for cases where exact results would require shuffling every key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.sales import total
from tallyhouse.operators.quantiles import approximate_quantiles

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
HLL_LG_CONFIG_K = 14
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and HyperLogLog sketches of order and customer ids per category and month."""
    return (
        lines.where("order_date IS NOT NULL")
        .groupBy("category", "order_month")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"hll_sketch_agg(order_id, {HLL_LG_CONFIG_K}) AS orders"),
            F.expr(f"hll_sketch_agg(customer_id, {HLL_LG_CONFIG_K}) AS customers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per category, for each month and for period ``all``.

    Only needs the output of ``build_buyer_sketches``. Sketches for the same month are merged, so later loads can append.
    """
    period_sketches = sketches.selectExpr(
        "*", "explode(array(order_month, 'all')) AS period"
    )
    return period_sketches.groupBy("category", "period").agg(
        F.expr("sum(line_count) AS line_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS approx_orders"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
    )


def estimate_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Return the order count and the approximate p50, p90 and p99 of net order value per channel."""
    orders = lines.groupBy("order_id", "sales_channel").agg(
        total("net_sales", "order_value")
    )
    valid_orders = orders.where("order_value IS NOT NULL")
    return approximate_quantiles(
        valid_orders,
        "sales_channel",
        "order_value",
        ORDER_VALUE_QUANTILES,
        count_as="order_count",
    )
