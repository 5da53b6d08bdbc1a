"""Recommend products that a customer has not yet purchased.

This is a mixture model: a customer chooses a category according to their preferences, then a product according to its
share of that category's buyers. Preferences come from purchase history, smoothed towards the global distribution::

    score = (customer purchases in category * buyers / category buyers + PRIOR_PURCHASES * buyers / total buyers)
            / (customer purchases + PRIOR_PURCHASES)

Within a category, and across all categories the customer has not purchased from, the score is monotonic in the buyer
count. The exact top-k products can therefore be read from the top of a few best-seller rankings, which avoids a cross
join between customers and the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.outcome import ModelResult
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.runtime.scratch import materialise, materialise_with_count
from tallyhouse.sources.sinks import publish_parquet

# Weight of the global prior, as a pseudocount of customer purchases.
PRIOR_PURCHASES = 2

# Each product is ranked twice: within its category and overall.
RANKING_SCOPES_EXPR = "explode(array(struct(false AS overall, category), struct(true AS overall, string(NULL) AS category)))"
CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def _rank_best_sellers(purchases: DataFrame) -> DataFrame:
    """Return each product's position in each ranking (``place``), its buyer count and the ranking's total buyers."""
    buyer_counts = purchases.groupBy("product_id", "category").agg(
        F.expr("count(*) AS buyers")
    )
    scoped_counts = buyer_counts.selectExpr(
        "product_id", "buyers", "-buyers AS fewer", f"{RANKING_SCOPES_EXPR} AS list"
    )
    rankings = OrderedGroups.of(scoped_counts, ["list"], ["fewer", "product_id"])
    ranking_totals = rankings.rows.groupBy("list").agg(
        F.expr("sum(buyers) AS list_buyers")
    )
    return join_lookup(
        rankings.with_running_sum("position", "1").rows, ranking_totals, "list"
    ).selectExpr(
        "struct(list, position) AS place", "product_id", "buyers", "list_buyers"
    )


def _generate_candidates(
    purchases: DataFrame, total_purchases: int, k: int
) -> DataFrame:
    """Return scored, unpurchased products per customer, guaranteed to include the top ``k`` by score and by buyers.

    Each ranking is read to a depth of ``k`` plus the customer's purchase count in that ranking, so there are at most
    a few candidates per purchase.
    """
    category_counts = purchases.groupBy("customer_id", "category").count()
    preferences = (
        category_counts.selectExpr(
            "customer_id", f"{RANKING_SCOPES_EXPR} AS list", "count"
        )
        .groupBy("customer_id", "list")
        .agg(F.expr("sum(count) AS owned"))
        .selectExpr("*", "max(owned) OVER (PARTITION BY customer_id) AS all_owned")
    )
    positions = preferences.selectExpr(
        "*", f"explode(sequence(1L, owned + {k})) AS position"
    )
    candidates = join_lookup(
        positions.selectExpr("*", "struct(list, position) AS place"),
        materialise(_rank_best_sellers(purchases), "best-sellers"),
        "place",
    )
    affinity = f"IF(list.overall, 0, owned / list_buyers) + {PRIOR_PURCHASES} / {max(total_purchases, 1)}"
    scored = candidates.groupBy(*CUSTOMER_PRODUCT_KEY, "buyers").agg(
        F.expr(f"max(buyers * ({affinity}) / (all_owned + {PRIOR_PURCHASES})) AS score")
    )
    return scored.join(purchases, CUSTOMER_PRODUCT_KEY, "left_anti")


def _select_top_k(candidates: DataFrame, order_by: str, k: int) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY customer_id ORDER BY {order_by} DESC, product_id)"
    ranked = candidates.selectExpr(
        "customer_id", f"{rank} AS recommendation_rank", "product_id", "score"
    )
    return ranked.where(f"recommendation_rank <= {k}")


def recommend_products(
    lines: DataFrame, cutoff: date, output_dir: str, k: int = 5
) -> ModelResult:
    """Train on order lines before ``cutoff`` and write ``k`` recommendations for each customer in the training data.

    A hit is a recommended product that the customer bought later. The baseline recommends the best sellers.
    """
    grouped_lines = lines.where("order_date IS NOT NULL").groupBy(
        *CUSTOMER_PRODUCT_KEY, "category"
    )
    first_purchases = grouped_lines.agg(
        F.expr(f"min(order_date) < DATE '{cutoff}' AS is_known")
    )
    history, total_purchases = materialise_with_count(
        first_purchases, "purchases", where="is_known"
    )
    candidates = materialise(
        _generate_candidates(history.where("is_known"), total_purchases, k),
        "candidates",
    )
    recommendations = publish_parquet(
        _select_top_k(candidates, "score", k), output_dir
    ).rows

    all_recommendations = recommendations.selectExpr(
        *CUSTOMER_PRODUCT_KEY, "true AS by_model"
    ).unionByName(
        _select_top_k(candidates, "buyers", k).selectExpr(
            *CUSTOMER_PRODUCT_KEY, "false AS by_model"
        )
    )
    hits = all_recommendations.join(
        history.where("NOT is_known"), CUSTOMER_PRODUCT_KEY, "left_semi"
    )
    hit_counts = hits.selectExpr("count_if(by_model)", "count_if(NOT by_model)").first()
    return ModelResult(recommendations, "hits", *hit_counts).logged()
