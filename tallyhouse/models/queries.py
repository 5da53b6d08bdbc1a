"""Entry points that train and evaluate the models on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.star import sales_lines
from tallyhouse.models import (
    cancellations,
    demand,
    discounts,
    recommendations,
    segments,
)
from tallyhouse.runtime.scratch import allocate_scratch_folder
from tallyhouse.sources.dataset import read_shop_tables


def customer_value_clusters(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend. Save the model to ``location``."""
    model_dir = location or allocate_scratch_folder(spark, "cluster-model")
    return segments.cluster_customers_by_value(
        sales_lines(read_shop_tables(spark, data_dir)), model_dir
    )


def order_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 3, 1),
    location: str | None = None,
) -> DataFrame:
    """Predict the cancellation probability of each order on or after ``cutoff``. Save the model to ``location``."""
    model_dir = location or allocate_scratch_folder(spark, "cancellation-model")
    return cancellations.predict_cancellations(
        read_shop_tables(spark, data_dir), cutoff, model_dir
    ).predictions


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 4, 1),
    location: str | None = None,
) -> DataFrame:
    """Recommend five new products per customer based on purchases before ``cutoff``. Write them to ``location``."""
    output_dir = location or allocate_scratch_folder(spark, "recommendations")
    return recommendations.recommend_products(
        sales_lines(read_shop_tables(spark, data_dir)), cutoff, output_dir
    ).predictions


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 6, 3)
) -> DataFrame:
    """Return forecast and actual daily units per category for the four weeks from ``start``."""
    return demand.forecast_demand(
        sales_lines(read_shop_tables(spark, data_dir)), start
    ).predictions


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in units per order line for each percentage point of discount, by category."""
    return discounts.discount_response(sales_lines(read_shop_tables(spark, data_dir)))
