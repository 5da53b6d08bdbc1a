"""The sales fact table: order items joined to orders, customers and products.

A *sales line* is an order item with a matching product, order and customer, whose order is not cancelled.
Orders are joined to customers before items, so the items are shuffled only once, by order id; reports that count
orders reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, EntityTables
from tallyhouse.functions.money import LINE_MEASURES
from tallyhouse.functions.orders import IS_SALE
from tallyhouse.functions.text import format_year_month
from tallyhouse.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    join_lookup,
    measure_size_bytes,
    hint_merge_join_if_large,
)

CUSTOMER_DETAILS = ["customer_name", "segment", "city", "state"]
PRODUCT_DETAILS = ["product_name", "category", "brand", "cost_price"]
DETAIL_COLUMNS = [
    *ORDER_ITEMS.columns,
    *ORDERS.columns[1:],
    *CUSTOMER_DETAILS,
    *PRODUCT_DETAILS,
    "order_month",
    *LINE_MEASURES,
]


def add_line_measures(lines: DataFrame) -> DataFrame:
    """Add gross sales, discount, net sales and profit. A measure is null if any input is null or the result overflows."""
    for name, expr in LINE_MEASURES.items():
        lines = lines.selectExpr("*", f"{expr} AS {name}")
    return lines


def sales_lines(tables: EntityTables) -> DataFrame:
    """Build the sales fact table without customer attributes, for reports that only need the customer to exist."""
    customers = hint_merge_join_if_large(tables[CUSTOMERS].select("customer_id"))
    orders = join_lookup(
        _orders(tables, IS_SALE), customers, "customer_id", "left_semi"
    )
    return _build_sales_lines(orders, tables)


def sales_detail(
    tables: EntityTables, orders_where: str = IS_SALE, by_month: bool = False
) -> DataFrame:
    """Build the full sales fact table, one row per sales line. ``orders_where`` overrides the default order filter.

    ``by_month`` rebalances the rows by month for a partitioned write. Large months are split across partitions.
    """
    return wide_sales_detail(tables, orders_where, by_month).selectExpr(*DETAIL_COLUMNS)


def wide_sales_detail(
    tables: EntityTables, orders_where: str = IS_SALE, by_month: bool = False
) -> DataFrame:
    """Return ``sales_detail`` with every column of the four source tables."""
    customers = hint_merge_join_if_large(
        tables[CUSTOMERS].selectExpr(*CUSTOMERS.columns)
    )
    orders = join_lookup(_orders(tables, orders_where), customers, "customer_id")
    return _build_sales_lines(orders, tables, by_month).selectExpr(
        *DETAIL_COLUMNS, "email", "signup_date", "list_price"
    )


def _orders(tables: EntityTables, condition: str) -> DataFrame:
    return (
        tables[ORDERS]
        .where(condition)
        .selectExpr(
            *ORDERS.columns, f"{format_year_month('order_date')} AS order_month"
        )
    )


def _build_sales_lines(
    orders: DataFrame, tables: EntityTables, by_month: bool = False
) -> DataFrame:
    """Join items to orders and products. Measures and any broadcast product join follow the month shuffle to keep it small."""
    items = join_lookup(
        tables[ORDER_ITEMS].selectExpr(*ORDER_ITEMS.columns),
        hint_merge_join_if_large(orders),
        "order_id",
    )
    products = tables[PRODUCTS].selectExpr(*PRODUCTS.columns)
    if not by_month:
        lines = join_lookup(items, products, "product_id")
    elif measure_size_bytes(products) <= BROADCAST_LIMIT_BYTES:
        lines = join_lookup(
            items.hint("rebalance", "order_month"),
            products.hint("broadcast"),
            "product_id",
        )
    else:
        lines = join_lookup(items, products.hint("merge"), "product_id").hint(
            "rebalance", "order_month"
        )
    return add_line_measures(lines)
