"""Sales report queries over the ``shop_`` tables in a dataset folder."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customers, estimates, orders, products, sales, star
from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tallyhouse.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tallyhouse.operators.joins import BROADCAST_LIMIT_BYTES, join_dimension
from tallyhouse.runtime.scratch import materialise, allocate_scratch_folder
from tallyhouse.runtime.session import size_tasks_by_rows
from tallyhouse.sources.dataset import read_table, read_shop_tables
from tallyhouse.sources.sinks import publish_parquet


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.sales_lines(read_shop_tables(spark, data_dir))


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_shop_tables(spark, data_dir)
    return products.get_basket_items(tables[ORDER_ITEMS], tables[ORDERS])


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table: each line with its order, customer, product and exact measures."""
    return star.sales_detail(read_shop_tables(spark, data_dir))


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals of the sales fact table."""
    return sales.control_totals(_lines(spark, data_dir))


def monthly_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, gross and net sales and profit per month and category, as in the gold layer."""
    return sales.monthly_category(_lines(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, net sales and profit per month and category."""
    return sales.monthly_category_sales(_lines(spark, data_dir))


def monthly_category_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``monthly_category_sales`` in Spark SQL, using the ``gold_sales_detail`` view."""
    return sales.query_monthly_category_sales(sales_detail(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and lifetime value of each customer with a purchase."""
    lines = _lines(spark, data_dir)
    with size_tasks_by_rows(lines):
        return materialise(customers.customer_summary(lines), "customer-summary")


def top3_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by net revenue in each category."""
    return sales.top_products(_lines(spark, data_dir), per_category=3)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net revenue and month-over-month growth."""
    return sales.monthly_growth(_lines(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with all subtotals over month, category and channel."""
    return sales.sales_cube(_lines(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net sales per category with trailing-week and year-to-date totals."""
    return sales.compute_daily_trend(_lines(spark, data_dir))


def channel_fulfilment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fulfilment and cancellation rates per month and channel."""
    return orders.compute_fulfilment_rates(read_table(spark, data_dir, "shop_orders"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention by first-order cohort."""
    tables = read_shop_tables(spark, data_dir)
    return customers.compute_cohort_retention(tables[ORDERS], tables[CUSTOMERS])


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and spend scores for each customer with a purchase."""
    return customers.compute_rfm_scores(_lines(spark, data_dir))


def sales_by_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by customer segment as of the order date."""
    changes = read_table(spark, data_dir, "customer_changes")
    return customers.aggregate_sales_by_segment_as_of(
        sales_detail(spark, data_dir), changes
    )


def skewed_product_join(
    spark: SparkSession, data_dir: str, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Join order items to the product catalogue, using a broadcast join if it fits and a salted join otherwise."""
    tables = read_shop_tables(spark, data_dir)
    catalogue = tables[PRODUCTS].drop("product_name")
    return join_dimension(
        tables[ORDER_ITEMS], catalogue, PRODUCTS.key, ORDER_ITEMS.key, broadcast_limit
    )


def salted_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``skewed_product_join`` with salting forced, as for a catalogue too large to broadcast."""
    return skewed_product_join(spark, data_dir, broadcast_limit=-1)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence and lift."""
    pairs = find_frequent_pairs(_baskets(spark, data_dir), min_baskets=3)
    return pairs.toDF(
        "product_a",
        "product_b",
        "pair_orders",
        "a_orders",
        "b_orders",
        "confidence",
        "lift",
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of three or more products that occur in at least three orders, with minimum support 1/2,000."""
    itemsets = find_frequent_itemsets(
        _baskets(spark, data_dir), min_baskets=3, min_share=Fraction(1, 2000)
    )
    return itemsets.where("size(items) >= 3").selectExpr(
        "items AS product_ids",
        "size(items) AS set_size",
        "baskets AS order_count",
        "support",
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders and buyers per category, for each month and overall, from stored monthly sketches."""
    sketches = estimates.build_buyer_sketches(_lines(spark, data_dir))
    published = publish_parquet(
        sketches, summary_dir or allocate_scratch_folder(spark, "buyer-summaries")
    )
    return estimates.estimate_distinct_buyers(published.rows)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per channel."""
    return estimates.estimate_order_value_quantiles(_lines(spark, data_dir))
