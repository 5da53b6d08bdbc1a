"""Tests for the models: output completeness on any dataset, holdout accuracy, and absence of data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallyhouse.analytics.sql import PURCHASE_PROFILE
from tallyhouse.analytics.star import sales_lines
from tallyhouse.entities import ORDERS
from tallyhouse.models import queries
from tallyhouse.models.cancellations import (
    build_order_features,
    predict_cancellations,
    score,
)
from tallyhouse.models.demand import forecast_demand
from tallyhouse.models.segments import assign_clusters
from tallyhouse.models.sql import DAILY_UNITS, DATED_PURCHASES, LABELLED_ORDERS
from tallyhouse.sources.dataset import read_shop_tables
from tests.support import query_duckdb, to_multiset

# Only these datasets have enough rows and real signal to measure accuracy.
REALISTIC_DATASETS = ("sf0.01", "sf0.1")

parametrize_datasets = pytest.mark.parametrize(
    "dataset", [*REALISTIC_DATASETS, "tangled", "empty"]
)


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


@parametrize_datasets
def test_clusters_have_lower_inertia_than_spend_quintiles(spark, datasets, dataset):
    profile = query_duckdb(datasets[dataset], PURCHASE_PROFILE)
    last_day = max((row[1] for row in profile), default=None)
    predictions = queries.customer_value_clusters(spark, datasets[dataset]).collect()
    assert to_multiset(row[:4] for row in predictions) == to_multiset(
        (key, (last_day - day).days, *rest) for key, day, *rest in profile
    )
    assert {row.cluster_no for row in predictions} <= set(range(5))
    if dataset in REALISTIC_DATASETS:
        log_features = np.log(
            [
                (
                    1 + row.recency_days,
                    row.order_count,
                    1 + max(float(row.net_spend), 0),
                )
                for row in predictions
            ]
        )
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        labels = np.array([row.cluster_no for row in predictions])
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        quintiles = points[:, 2].argsort().argsort() * 5 // len(points)
        assert len(set(labels)) == 5 and (nearest_labels == labels).mean() >= 0.9
        assert compute_inertia(points, labels) <= 0.8 * compute_inertia(
            points, quintiles
        )


def log_loss(outcomes):
    return -np.mean(
        [
            math.log(probability if label else 1 - probability)
            for label, probability in outcomes
        ]
    )


@parametrize_datasets
def test_cancellation_model_beats_constant_rate_baseline(spark, datasets, dataset):
    cutoff = date(2026, 3, 1)
    orders = query_duckdb(datasets[dataset], LABELLED_ORDERS)
    predictions = queries.order_cancellation_model(spark, datasets[dataset]).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (key, cancelled) for key, day, cancelled in orders if day >= cutoff
    )
    assert all(0 < row.cancel_probability < 1 for row in predictions)
    if dataset in REALISTIC_DATASETS:
        base_rate = np.mean([cancelled for _, day, cancelled in orders if day < cutoff])
        assert log_loss(row[1:] for row in predictions) <= 0.97 * log_loss(
            (row.cancelled, base_rate) for row in predictions
        )


def test_scored_order_status_does_not_leak_into_predictions(spark, datasets, tmp_path):
    cutoff = date(2026, 3, 1)
    shop_tables = read_shop_tables(spark, datasets["tangled"])
    status_expr = F.expr(
        f"IF(order_date >= DATE '{cutoff}' AND order_status IS NOT NULL, 'Cancelled', order_status)"
    )
    altered_tables = shop_tables.replacing(
        ORDERS, shop_tables[ORDERS].withColumn("order_status", status_expr)
    )
    before, after = (
        dict(
            predict_cancellations(tables, cutoff, str(tmp_path / name))
            .predictions.drop("cancelled")
            .collect()
        )
        for name, tables in {"before": shop_tables, "after": altered_tables}.items()
    )
    assert before and before == after


@parametrize_datasets
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, datasets, dataset
):
    past_purchases = defaultdict(set)
    holdout_purchases = set()
    recommendations = defaultdict(list)
    for customer, product, _, day in query_duckdb(datasets[dataset], DATED_PURCHASES):
        if day < date(2026, 4, 1):
            past_purchases[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    for row in sorted(
        queries.product_recommendations(spark, datasets[dataset]).collect()
    ):
        recommendations[row.customer_id].append(row)

    assert set(recommendations) <= set(past_purchases)
    for customer, products in past_purchases.items():
        rows, expected_count = recommendations[customer], min(
            5, len(buyer_counts) - len(products)
        )
        assert [row.recommendation_rank for row in rows] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {row.product_id for row in rows if row.product_id in buyer_counts}
                - products
            )
            == expected_count
        )
        assert [row.score for row in rows] == sorted(
            filter(math.isfinite, (row.score for row in rows)), reverse=True
        )
    if dataset in REALISTIC_DATASETS:
        best_sellers = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline_pairs = {
            (c, p)
            for c, purchased in past_purchases.items()
            for p in [
                p for p in best_sellers[: len(purchased) + 5] if p not in purchased
            ][:5]
        }
        model_pairs = {
            (row.customer_id, row.product_id)
            for rows in recommendations.values()
            for row in rows
        }
        assert len(model_pairs & holdout_purchases) >= 1.1 * len(
            baseline_pairs & holdout_purchases
        )


@parametrize_datasets
def test_forecast_beats_weekly_seasonal_naive_baseline(spark, datasets, dataset):
    start = date(2026, 6, 3)
    units = Counter(
        {
            (category, day): sold
            for category, day, sold in query_duckdb(datasets[dataset], DAILY_UNITS)
        }
    )
    forecast_keys = {
        (category, start + timedelta(offset))
        for category, day in units
        if day < start
        for offset in range(28)
    }
    predictions = queries.category_demand_forecast(spark, datasets[dataset]).collect()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        (*key, units[key]) for key in forecast_keys
    )
    assert all(0 <= row.forecast_units < math.inf for row in predictions)
    if dataset in REALISTIC_DATASETS:
        baseline_errors = (
            abs(units[c, day] - units[c, start + timedelta((day - start).days % 7 - 7)])
            for c, day in forecast_keys
        )
        assert sum(
            abs(row.forecast_units - row.actual_units) for row in predictions
        ) < sum(baseline_errors)


def test_future_sales_do_not_leak_into_forecast(spark, datasets):
    start = date(2026, 6, 3)
    lines_df = sales_lines(read_shop_tables(spark, datasets["sf0.001"]))
    full_data_forecast, past_only_forecast = (
        {
            row[:2]: row.forecast_units
            for row in forecast_demand(df, start).predictions.collect()
        }
        for df in (lines_df, lines_df.where(F.col("order_date") < start))
    )
    assert full_data_forecast and full_data_forecast == pytest.approx(
        past_only_forecast
    )


def test_saved_models_reproduce_predictions_in_new_session(spark, datasets, tmp_path):
    dataset_dir = datasets["sf0.001"]
    new_session = spark.newSession()
    clusters_df = queries.customer_value_clusters(
        spark, dataset_dir, location=f"{tmp_path}/clusters"
    )
    profile_df = new_session.createDataFrame(clusters_df.drop("cluster_no").toArrow())
    assert to_multiset(
        assign_clusters(profile_df, f"{tmp_path}/clusters")
    ) == to_multiset(clusters_df)

    predictions = to_multiset(
        queries.order_cancellation_model(
            spark, dataset_dir, location=f"{tmp_path}/cancellations"
        )
    )
    model = PipelineModel.load(f"{tmp_path}/cancellations")
    assert predictions and predictions <= to_multiset(
        score(model, build_order_features(read_shop_tables(new_session, dataset_dir)))
    )

    recommendations = to_multiset(
        queries.product_recommendations(
            spark, dataset_dir, location=f"{tmp_path}/offers"
        )
    )
    assert recommendations and recommendations == to_multiset(
        new_session.read.parquet(f"{tmp_path}/offers")
    )


def test_discount_feature_preserves_nulls_and_high_values(spark, datasets):
    discounts = {
        row.discount_tens
        for row in build_order_features(
            read_shop_tables(spark, datasets["tangled"])
        ).collect()
    }
    assert None in discounts and max(discounts - {None}) > 5
