"""Customer reports: lifetime value, RFM scores, cohort retention and sales by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.sales import count_distinct_orders, total
from tallyhouse.functions.orders import IS_SALE
from tallyhouse.functions.text import format_year_month
from tallyhouse.operators.quantiles import with_quantile_scores
from tallyhouse.operators.timelines import value_as_of
from tallyhouse.runtime.scratch import materialise
from tallyhouse.runtime.session import size_tasks_by_rows

RFM_MEASURES = {
    "recency_score": "unix_date(last_order_date)",
    "frequency_score": "order_count",
    "spend_score": "net_spend",
}


def customer_summary(lines: DataFrame) -> DataFrame:
    """Return the order count and lifetime value of each customer with at least one sales line."""
    return lines.groupBy("customer_id").agg(
        count_distinct_orders("order_count"), total("net_sales", "lifetime_value")
    )


def build_purchase_profile(lines: DataFrame) -> DataFrame:
    """Return each customer's last order date, order count and net spend, ignoring lines with a null date or net sales."""
    valid_lines = lines.where("order_date IS NOT NULL AND net_sales IS NOT NULL")
    return valid_lines.groupBy("customer_id").agg(
        F.expr("max(order_date) AS last_order_date"),
        count_distinct_orders("order_count"),
        total("net_sales", "net_spend"),
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Return the purchase profile with recency, frequency and spend scores from 1 to 5, based on exact quintiles."""
    with size_tasks_by_rows(lines):
        profile = materialise(build_purchase_profile(lines), "buying-profile")
    return with_quantile_scores(profile, RFM_MEASURES, levels=5)


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention by first-order cohort, for customers present in ``customers``.

    Orders are first deduplicated by customer and month, so the month count bounds the rows per join or window key.
    """
    sales = orders.where(f"order_date IS NOT NULL AND {IS_SALE}")
    customer_months = sales.selectExpr(
        "customer_id", "trunc(order_date, 'month') AS month"
    ).distinct()
    # Use an inner join, because the optimizer would push a semi join below the deduplication.
    matched = customer_months.join(customers.select("customer_id"), "customer_id")
    with_cohort = matched.selectExpr(
        "month", "min(month) OVER (PARTITION BY customer_id) AS cohort"
    )
    cohort_counts = with_cohort.groupBy("cohort", "month").agg(
        F.expr("count(*) AS active_customers")
    )
    return cohort_counts.selectExpr(
        f"{format_year_month('cohort')} AS cohort_month",
        "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since",
        "active_customers",
        "max(active_customers) OVER (PARTITION BY cohort) AS cohort_size",
    ).selectExpr("*", "active_customers / cohort_size AS retention")


def aggregate_sales_by_segment_as_of(
    detail: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate orders and net sales by month and by the customer's segment as of the start of the order date."""
    dated_lines = detail.where("order_date IS NOT NULL")
    daily_sales = dated_lines.groupBy("customer_id", "order_date", "segment").agg(
        count_distinct_orders(), total("net_sales")
    )
    attributed = value_as_of(
        daily_sales,
        changes,
        "customer_id",
        "order_date",
        "segment",
        ["changed_at", "change_id"],
    )
    return attributed.groupBy(
        F.expr(f"{format_year_month('order_date')} AS order_month"), "segment"
    ).agg(F.expr("sum(num_orders) AS num_orders"), total("net_sales"))
