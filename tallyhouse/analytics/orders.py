"""Reports that use only the orders table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import ORDERS
from tallyhouse.functions.orders import IS_CANCELLED, IS_FULFILLED, IS_SALE
from tallyhouse.functions.text import format_year_month

# Default channel and start date filters for the online order export.
ONLINE_CHANNELS = ("Web", "Mobile")
EXPORT_START_DATE = date(2026, 1, 10)


def filter_orders(
    orders: DataFrame,
    channels: Sequence[str] = ONLINE_CHANNELS,
    since: date = EXPORT_START_DATE,
) -> DataFrame:
    """Return non-cancelled orders in ``channels`` placed on or after ``since``, with order month and status group."""
    condition = F.col("sales_channel").isin(*channels) & (F.col("order_date") >= since)
    return (
        orders.where(f"order_id IS NOT NULL AND {IS_SALE}")
        .where(condition)
        .selectExpr(
            *ORDERS.columns,
            f"{format_year_month('order_date')} AS order_month",
            f"IF({IS_FULFILLED}, 'FULFILLED', 'OTHER') AS status_group",
        )
    )


def compute_fulfilment_rates(orders: DataFrame) -> DataFrame:
    """Compute order fulfilment and cancellation rates per month and channel."""
    counts = orders.groupBy(
        F.expr(f"{format_year_month('order_date')} AS order_month"), "sales_channel"
    ).agg(
        F.expr("count(*) AS order_count"),
        F.expr(f"count_if({IS_FULFILLED}) AS fulfilled_orders"),
        F.expr(f"count_if({IS_CANCELLED}) AS cancelled_orders"),
    )
    return counts.selectExpr(
        "*",
        "fulfilled_orders / order_count AS fulfilled_rate",
        "cancelled_orders / order_count AS cancelled_rate",
    )
