"""Product reports built from order items and the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.orders import IS_SALE
from tallyhouse.operators.joins import join_lookup

HIGH_VOLUME_UNITS = 10_000


def aggregate_product_totals(items: DataFrame) -> DataFrame:
    """Return units, gross revenue and row count per product. Partial aggregation reduces a hot key to one row per task.

    Prices are summed as decimals even if they were read as doubles, so totals do not depend on row order.
    """
    return items.groupBy("product_id").agg(
        F.expr("sum(CAST(quantity AS bigint)) AS units"),
        F.expr(
            "sum(CAST(quantity AS bigint) * CAST(unit_price AS decimal(18,6))) AS revenue"
        ),
        F.expr("count(*) AS row_count"),
    )


def compute_category_performance(
    totals: DataFrame, products: DataFrame, high_volume_units: int = HIGH_VOLUME_UNITS
) -> DataFrame:
    """Roll up ``aggregate_product_totals`` by category, rank by revenue and flag high-volume categories."""
    catalogue = products.selectExpr("product_id", "string(category) AS category")
    category_totals = (
        join_lookup(totals, catalogue, "product_id")
        .groupBy("category")
        .agg(
            F.expr("sum(units) AS units"),
            F.expr("sum(revenue) AS exact_revenue"),
            F.expr("sum(row_count) AS order_items"),
        )
    )
    return category_totals.selectExpr(
        "category",
        "units",
        "CAST(exact_revenue AS double) AS revenue",
        "order_items",
        "row_number() OVER (ORDER BY exact_revenue DESC NULLS LAST, category NULLS LAST) AS revenue_rank",
        f"nvl(units >= {high_volume_units}, false) AS high_volume",
    )


def get_basket_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct (order, product) pairs of non-cancelled orders as ``basket`` and ``item``."""
    sold_items = join_lookup(
        items, orders.where(IS_SALE).select("order_id"), "order_id", "left_semi"
    )
    return (
        sold_items.where("product_id IS NOT NULL")
        .selectExpr("order_id AS basket", "product_id AS item")
        .distinct()
    )
