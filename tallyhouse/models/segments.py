"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import build_purchase_profile
from tallyhouse.runtime.metrics import observe_metrics
from tallyhouse.runtime.scratch import materialise
from tallyhouse.runtime.session import size_tasks_by_rows
from tallyhouse.sources.sinks import publish_parquet

# Log-transform the features so that a few very large accounts do not dominate the clustering.
CLUSTER_FEATURES = (
    "log1p(recency_days)",
    "ln(order_count)",
    "log1p(greatest(net_spend, 0))",
)


def _double_array_literal(values) -> str:
    return f"array({', '.join(f'{value:.17e}' for value in values)})"


def _standardise_features(means: list[float], scales: list[float]) -> str:
    """Build a SQL expression for the standardised feature array. Constant features have scale 0."""
    terms = (
        f"({expr} - {mean:.17e}) * {scale:.17e}"
        for expr, mean, scale in zip(CLUSTER_FEATURES, means, scales)
    )
    return f"array({', '.join(terms)})"


def fit_clusters(
    profile: DataFrame, model_dir: str, num_clusters: int = 5, seed: int = 1
) -> None:
    """Fit k-means and save the model as one Parquet row with ``means``, ``scales`` and ``centres``.

    Clusters are numbered by ascending spend. Fewer than ``num_clusters`` result if there are too few distinct points.
    """
    mean_exprs = ", ".join(f"nvl(avg({expr}), 0)" for expr in CLUSTER_FEATURES)
    scale_exprs = ", ".join(
        f"IF(min({expr}) < max({expr}), 1 / stddev_pop({expr}), 0)"
        for expr in CLUSTER_FEATURES
    )
    agg_exprs = [
        "count(*) AS customers",
        f"array({mean_exprs}) AS means",
        f"array({scale_exprs}) AS scales",
    ]
    stats = profile.selectExpr(*agg_exprs).first()
    centroids = [[0.0] * len(CLUSTER_FEATURES)]
    if stats.customers:
        features = profile.select(
            array_to_vector(
                F.expr(_standardise_features(stats.means, stats.scales))
            ).alias("features")
        )
        centroids = (
            KMeans(k=num_clusters, seed=seed, maxIter=40, tol=0.02)
            .fit(features)
            .clusterCenters()
        )
    centroid_literals = ", ".join(
        map(_double_array_literal, sorted(centroids, key=lambda centroid: centroid[-1]))
    )
    model = profile.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{_double_array_literal(stats.means)} AS means",
        f"{_double_array_literal(stats.scales)} AS scales",
        f"array({centroid_literals}) AS centres",
    )
    publish_parquet(model, model_dir)


def assign_clusters(profile: DataFrame, model_dir: str) -> DataFrame:
    """Add ``cluster_no``, the index of the nearest centroid in the saved model."""
    model = profile.sparkSession.read.parquet(model_dir).first()
    distance_exprs = ", ".join(
        " + ".join(
            f"pow(_point[{axis}] - {value:.17e}, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in model.centres
    )
    return (
        profile.selectExpr(
            "*", f"{_standardise_features(model.means, model.scales)} AS _point"
        )
        .selectExpr("*", f"array({distance_exprs}) AS _distances")
        .selectExpr(
            *profile.columns,
            "int(array_position(_distances, array_min(_distances)) - 1) AS cluster_no",
        )
    )


def cluster_customers_by_value(
    lines: DataFrame, model_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster purchasing customers by recency, order count and spend, and return those features with the cluster."""
    buyers, metrics = observe_metrics(
        build_purchase_profile(lines),
        {"last_day": "nvl(max(unix_date(last_order_date)), 0)"},
    )
    with size_tasks_by_rows(lines):
        buyers = materialise(buyers, "buying-profile")
    recency = f"{metrics.get['last_day']} - unix_date(last_order_date) AS recency_days"
    profile = buyers.selectExpr("customer_id", recency, "order_count", "net_spend")
    fit_clusters(profile, model_dir, num_clusters)
    return assign_clusters(profile, model_dir)
