"""Jobs that read clean extracts and publish reports. With ``multiline``, quoted CSV fields may span lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import sales
from tallyhouse.analytics.customers import customer_summary
from tallyhouse.analytics.orders import EXPORT_START_DATE, filter_orders
from tallyhouse.analytics.products import (
    compute_category_performance,
    aggregate_product_totals,
)
from tallyhouse.analytics.star import sales_detail, wide_sales_detail
from tallyhouse.entities import ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS, EntityTables
from tallyhouse.functions.money import LINE_MEASURES
from tallyhouse.functions.orders import IS_SALE
from tallyhouse.operators.diff import verify_same_rows
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.profile import find_hottest_key
from tallyhouse.runtime.metrics import observe_metrics, was_observed
from tallyhouse.runtime.scratch import materialise
from tallyhouse.runtime.session import run_in_parallel
from tallyhouse.sources.csv import read_extract
from tallyhouse.sources.dataset import read_shop_tables
from tallyhouse.sources.sinks import publish_parquet

log = logging.getLogger(__name__)

# Reports derived from the sales detail: report name -> (builder function, net sales column).
REPORTS = {
    "monthly_category_sales": (sales.monthly_category_sales, "net_sales"),
    "customer_summary": (customer_summary, "lifetime_value"),
    "top3_products": (sales.top_products, "revenue"),
    "monthly_growth": (sales.monthly_growth, "monthly_revenue"),
}


def read_extracts(
    spark: SparkSession, input_dir: str, multiline: bool = False
) -> EntityTables:
    """``customers.csv``, ``products.csv``, ``orders.csv`` and ``order_items.csv`` under their declared schemas."""
    return EntityTables(
        lambda entity: read_extract(
            spark, f"{input_dir}/{entity.file_name}", entity.types, multiline=multiline
        )
    )


def export_selected_orders(
    spark: SparkSession,
    orders_csv: str,
    output_dir: str,
    start_date: date = EXPORT_START_DATE,
    multiline: bool = False,
) -> DataFrame:
    """Export online orders from ``start_date`` onwards as Parquet. Return the output, read back and counted."""
    orders = read_extract(spark, orders_csv, ORDERS.types, multiline=multiline)
    return publish_parquet(filter_orders(orders, since=start_date), output_dir).rows


def publish_sales_analytics(
    spark: SparkSession, input_dir: str, output_dir: str, multiline: bool = False
) -> DataFrame:
    """Publish the sales detail and four reports as Parquet. Return each output's row count and net total.

    The star schema is joined once, and the reports read the published detail, which remains available as the view
    ``gold_sales_detail``. The job fails if the monthly report differs from the equivalent SQL query.
    """
    extracts = read_extracts(spark, input_dir, multiline)
    run_in_parallel(spark, extracts.__getitem__, ENTITIES)
    items, items_observation = observe_metrics(
        extracts[ORDER_ITEMS], {"row_count": "count(*)"}
    )
    order_lines = sales_detail(
        extracts.replacing(ORDER_ITEMS, items), orders_where="true"
    )
    joined_df, join_observation = observe_metrics(
        order_lines, {"joined_rows": "count(*)"}
    )
    total_exprs = {measure: f"sum({measure})" for measure in LINE_MEASURES}
    detail = publish_parquet(
        joined_df.where(IS_SALE), f"{output_dir}/sales_detail", total_exprs
    )
    item_count = (
        items_observation.get["row_count"]
        if was_observed(items_observation)
        else extracts[ORDER_ITEMS].count()
    )
    counts = item_count, join_observation.get["joined_rows"], detail.row_count
    log.info(
        "%d items, %d joined, %d not cancelled; totals: %s", *counts, detail.metrics
    )

    def publish_report(name: str) -> DataFrame:
        return publish_parquet(
            REPORTS[name][0](detail.rows), f"{output_dir}/{name}"
        ).rows

    reports = dict(zip(REPORTS, run_in_parallel(spark, publish_report, REPORTS)))
    sql_result = sales.query_monthly_category_sales(detail.rows)
    verify_same_rows(
        reports["monthly_category_sales"],
        sql_result,
        "monthly category sales against SQL",
    )

    outputs = [
        ("sales_detail", detail.rows, "net_sales"),
        *(
            (name, reports[name], net_column)
            for name, (_, net_column) in REPORTS.items()
        ),
    ]
    return union_all(
        df.agg(
            F.lit(name).alias("output_name"),
            F.expr("count(*) AS row_count"),
            sales.total(net_column, "net_total"),
        )
        for name, df, net_column in outputs
    )


def publish_price_waterfall(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Publish ``wide_sales_detail``, then publish and return the ``price_waterfall`` computed from that output."""
    detail = publish_parquet(
        wide_sales_detail(read_shop_tables(spark, data_dir)),
        f"{output_dir}/wide_sales_detail",
    )
    return publish_parquet(
        sales.compute_price_waterfall(detail.rows), f"{output_dir}/price_waterfall"
    ).rows


@dataclass(frozen=True)
class CategoryReport:
    """Category totals, computed once for both report views, and the product with the most order items, if any."""

    totals: DataFrame
    hottest_product: Row | None

    @property
    def ranking(self) -> DataFrame:
        return self.totals.orderBy("revenue_rank")

    @property
    def high_volume(self) -> DataFrame:
        return self.totals.where("high_volume").drop("high_volume")


def report_categories(
    spark: SparkSession, items_csv: str, products_csv: str, multiline: bool = False
) -> CategoryReport:
    """Aggregate order items by product category, inferring the schemas of both extracts.

    ``category`` is always read as a string, so numeric-looking values such as ``007`` and ``7`` remain distinct.
    """
    read_csv = partial(
        read_extract, spark, multiline=multiline, known_types={"category": "string"}
    )
    items, products = run_in_parallel(spark, read_csv, (items_csv, products_csv))
    product_totals = materialise(aggregate_product_totals(items), "product-totals")
    hottest_product = find_hottest_key(product_totals, PRODUCTS.key).first()
    log.info("hottest product: %s", hottest_product)
    return CategoryReport(
        materialise(
            compute_category_performance(product_totals, products), "category-totals"
        ),
        hottest_product,
    )
