"""Order cancellation prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, EntityTables
from tallyhouse.functions.orders import IS_CANCELLED
from tallyhouse.models.outcome import ModelResult
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.metrics import observe_metrics
from tallyhouse.runtime.scratch import materialise

NEW_ACCOUNT_DAYS = 30
MIN_PROBABILITY = 1e-6

# All features have low cardinality, so any number of orders aggregates to a small weighted training set.
FEATURES = {
    "sales_channel": "sales_channel",
    "segment": "segment",
    "is_new_account": f"datediff(order_date, signup_date) < {NEW_ACCOUNT_DAYS}",
    "discount_tens": "rint(mean_discount / 2.5) / 4",
}


def build_order_features(tables: EntityTables) -> DataFrame:
    """Build the label and features for each order that has a status and a date. Missing values stay null."""
    orders = tables[ORDERS].where("order_status IS NOT NULL AND order_date IS NOT NULL")
    customers = tables[CUSTOMERS].select("customer_id", "segment", "signup_date")
    discounts = (
        tables[ORDER_ITEMS]
        .groupBy("order_id")
        .agg(F.expr("double(avg(discount_pct)) AS mean_discount"))
    )
    enriched_orders = join_lookup(orders, customers, "customer_id", "left").join(
        discounts, "order_id", "left"
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    return enriched_orders.selectExpr(
        "order_id", "order_date", f"{IS_CANCELLED} AS cancelled", *feature_exprs
    )


def train(features: DataFrame) -> tuple[PipelineModel, float]:
    """Fit a logistic regression and return it with the overall cancellation rate, which serves as the baseline.

    A pseudocount of 0.5 per class keeps the fit well defined when the input is empty or contains only one class.
    """
    counts = features.groupBy(*FEATURES, F.expr("double(cancelled) AS label")).agg(
        F.expr("double(count(*)) AS weight")
    )
    prior = features.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    training_data, totals = observe_metrics(
        counts.unionByName(prior, allowMissingColumns=True),
        {"orders": "sum(weight)", "lost": "sum(weight * label)"},
    )
    training_data = materialise(training_data, "training-cases")
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 12
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / totals.get["orders"],
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return (
        Pipeline(stages=[hasher, regression]).fit(training_data),
        totals.get["lost"] / totals.get["orders"],
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict each order's ``cancel_probability``, clipped to lie strictly between 0 and 1."""
    scored = model.transform(features).withColumn(
        "p", vector_to_array(F.col("probability"))[1]
    )
    clipped_probability = (
        f"least(greatest(p, {MIN_PROBABILITY}), 1 - {MIN_PROBABILITY})"
    )
    return scored.selectExpr(
        "order_id", "cancelled", f"{clipped_probability} AS cancel_probability"
    )


def predict_cancellations(
    tables: EntityTables, cutoff: date, model_dir: str
) -> ModelResult:
    """Train on orders before ``cutoff``, save the model to ``model_dir`` (must not exist), and score the rest."""
    features = build_order_features(tables)
    model, base_rate = train(features.where(f"order_date < DATE '{cutoff}'"))
    model.save(model_dir)

    def build_log_loss_expr(probability: str) -> str:
        return f"avg(-ln(IF(cancelled, {probability}, 1 - {probability})))"

    scored, losses = observe_metrics(
        score(
            PipelineModel.load(model_dir),
            features.where(f"order_date >= DATE '{cutoff}'"),
        ),
        {
            "model": build_log_loss_expr("cancel_probability"),
            "baseline": build_log_loss_expr(f"{base_rate:.17e}"),
        },
    )
    return ModelResult(
        materialise(scored, "cancellation-scores"), "log loss", **losses.get
    ).logged()
