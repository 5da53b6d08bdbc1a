"""Reports on the sales fact table. Sums ignore nulls, and a null month, category or channel forms its own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import LINE_MEASURES, TOTAL_TYPE, percentage
from tallyhouse.operators.joins import union_all

DETAIL_VIEW = "gold_sales_detail"

MONTHLY_CATEGORY_SALES_SQL = f"""
    WITH per_order AS (
        SELECT order_month, category, order_id, sum(net_sales) AS net_sales, sum(profit) AS profit
        FROM {DETAIL_VIEW}
        GROUP BY ALL
    )
    SELECT order_month, category, count(order_id) AS num_orders,
           CAST(sum(net_sales) AS {TOTAL_TYPE}) AS net_sales, CAST(sum(profit) AS {TOTAL_TYPE}) AS profit
    FROM per_order
    GROUP BY ALL
"""

CONTROL_TOTALS = {
    "line_count": "count(*)",
    **{name: f"CAST(sum({name}) AS {TOTAL_TYPE})" for name in LINE_MEASURES},
}


def total(measure: str, name: str | None = None) -> Column:
    return F.expr(f"CAST(sum({measure}) AS {TOTAL_TYPE}) AS {name or measure}")


def count_distinct_orders(name: str = "num_orders") -> Column:
    return F.expr(f"count(DISTINCT order_id) AS {name}")


def control_totals(lines: DataFrame) -> DataFrame:
    """Return one row with the line count and each measure's sum, for reconciling against accounting and across runs."""
    return lines.selectExpr(
        *(f"{expr} AS {name}" for name, expr in CONTROL_TOTALS.items())
    )


def monthly_category(lines: DataFrame, stored: bool = False) -> DataFrame:
    """Aggregate orders, units, gross and net sales and profit by month and category. An order counts once per category.

    Set ``stored`` if the lines are materialised and cheap to scan twice. The sums are then computed in a separate
    pass, which keeps them out of the shuffle for the distinct order count.
    """
    keys = ["order_month", "category"]
    grouped = lines.groupBy(*keys)
    sums = [
        F.expr("sum(quantity) AS units_sold"),
        *map(total, ("gross_sales", "net_sales", "profit")),
    ]
    if not stored:
        return grouped.agg(count_distinct_orders(), *sums)
    aggregates = union_all(
        [grouped.agg(count_distinct_orders()), grouped.agg(*sums)], fill_missing=True
    )
    return aggregates.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in aggregates.columns if name not in keys)
    )


def monthly_category_sales(lines: DataFrame) -> DataFrame:
    """Return ``monthly_category`` with only the order count, net sales and profit measures."""
    return monthly_category(lines).drop("units_sold", "gross_sales")


def query_monthly_category_sales(detail: DataFrame) -> DataFrame:
    """Register ``detail`` as the temp view ``gold_sales_detail`` for SQL users and run the monthly report against it."""
    detail.createOrReplaceTempView(DETAIL_VIEW)
    return detail.sparkSession.sql(MONTHLY_CATEGORY_SALES_SQL)


def top_products(lines: DataFrame, per_category: int = 3) -> DataFrame:
    """Return the top products by net revenue in each category, breaking ties by lowest product id."""
    revenue = lines.groupBy("category", "product_id", "product_name").agg(
        total("net_sales", "revenue")
    )
    rank_expr = "row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id)"
    return revenue.selectExpr("*", f"{rank_expr} AS product_rank").where(
        f"product_rank <= {per_category}"
    )


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Return monthly net revenue and its percentage change from the most recent prior month with sales."""
    monthly_sales = lines.groupBy("order_month").agg(
        total("net_sales", "monthly_revenue")
    )
    lag_expr = "lag(monthly_revenue) OVER (PARTITION BY order_month IS NULL ORDER BY order_month)"
    growth_expr = percentage(
        "monthly_revenue - previous_month_sales", "previous_month_sales", places=4
    )
    return monthly_sales.selectExpr(
        "*", f"{lag_expr} AS previous_month_sales"
    ).selectExpr("*", f"{growth_expr} AS monthly_growth")


def sales_cube(lines: DataFrame) -> DataFrame:
    """Cube sales by month, category and channel; ``subtotal_code`` sets bits 4, 2 and 1 respectively when rolled up.

    An order has one month and one channel, so order counts are additive across both. It can span categories, so category
    rollups count it only in its first one. The cube can then run on a small pre-aggregate, not expand every line eightfold.
    """
    dimensions = ["order_month", "category", "sales_channel"]
    sums = [total("net_sales"), total("profit")]
    per_order = lines.groupBy("order_id", *dimensions).agg(*sums)
    ranked = per_order.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY order_id ORDER BY category) AS category_no",
    )
    pre_aggregated = ranked.groupBy(*dimensions).agg(
        F.expr("count(*) AS orders"),
        F.expr("count_if(category_no = 1) AS first_orders"),
        *sums,
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.expr("CAST(grouping_id() AS int) AS subtotal_code"),
        F.expr(
            "IF(grouping(category) = 1, sum(first_orders), sum(orders)) AS num_orders"
        ),
        *sums,
    )
    return cube.select(
        "subtotal_code", *dimensions, "num_orders", "net_sales", "profit"
    )


def compute_daily_trend(lines: DataFrame) -> DataFrame:
    """Compute daily net sales per category with trailing-week and year-to-date totals, windowed over daily aggregates."""
    dated_lines = lines.where("order_date IS NOT NULL")
    daily_sales = (
        dated_lines.groupBy("category", "order_date")
        .agg(total("net_sales"))
        .where("net_sales IS NOT NULL")
    )
    week_window = (
        "PARTITION BY category ORDER BY unix_date(order_date) RANGE 6 PRECEDING"
    )
    ytd_window = "PARTITION BY category, year(order_date) ORDER BY order_date"
    return daily_sales.selectExpr(
        "*",
        f"CAST(sum(net_sales) OVER ({week_window}) AS {TOTAL_TYPE}) AS trailing_week_sales",
        f"CAST(sum(net_sales) OVER ({ytd_window}) AS {TOTAL_TYPE}) AS year_to_date_sales",
    )


def compute_price_waterfall(wide_detail: DataFrame) -> DataFrame:
    """Compute the waterfall from list price to profit per month and category, over lines where both are non-null."""
    is_priced = "list_price IS NOT NULL AND profit IS NOT NULL"
    steps = {
        "list_value": "quantity * list_price",
        "markdown": "quantity * list_price - gross_sales",
        "discount_amount": "discount_amount",
        "net_sales": "net_sales",
        "cost_of_goods": "quantity * cost_price",
        "profit": "profit",
    }
    return wide_detail.groupBy("order_month", "category").agg(
        F.expr("count(*) AS line_count"),
        F.expr(f"count_if({is_priced}) AS priced_lines"),
        *(
            total(f"IF({is_priced}, {expr}, NULL)", name)
            for name, expr in steps.items()
        ),
    )
