"""Identity resolution: cluster customer IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_email, normalise_lowercase
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup

# Emails shared by more customer IDs than this are treated as placeholders and excluded from matching.
MAX_CUSTOMERS_PER_EMAIL = 20


def build_email_edges(
    customers_df: DataFrame, max_holders: int = MAX_CUSTOMERS_PER_EMAIL
) -> DataFrame:
    """Build an edge from each customer to the lowest customer ID with the same valid email, avoiding all-pairs edges.

    ``max_holders + 1`` customers are enough to detect a placeholder, so each task emits at most that many per email.
    """
    contacts_df = customers_df.selectExpr(
        "customer_id", f"{normalise_lowercase('email')} AS email"
    )
    valid_df = contacts_df.where(
        f"customer_id IS NOT NULL AND {is_email('email')}"
    ).distinct()
    ranked_df = valid_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY email ORDER BY customer_id) AS holder_no"
    )
    edges_df = ranked_df.where(f"holder_no <= {max_holders + 1}").selectExpr(
        "customer_id",
        "min(customer_id) OVER (PARTITION BY email) AS first_holder",
        "count(*) OVER (PARTITION BY email) AS holders",
    )
    return edges_df.where(f"holders <= {max_holders}").select(
        "customer_id", "first_holder"
    )


def build_identity_clusters(
    customers_df: DataFrame, max_holders: int = MAX_CUSTOMERS_PER_EMAIL
) -> DataFrame:
    """Return each customer's cluster ID (the lowest member ID) and cluster size, linking transitively by email."""
    roots_df = connected_components(build_email_edges(customers_df, max_holders)).toDF(
        "customer_id", "cluster_id"
    )
    sizes_df = roots_df.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    ids_df = (
        customers_df.select("customer_id").where("customer_id IS NOT NULL").distinct()
    )
    df = ids_df.join(roots_df, "customer_id", "left").withColumn(
        "cluster_id", F.expr("nvl(cluster_id, customer_id)")
    )
    return join_lookup(df, sizes_df, "cluster_id", "left").withColumn(
        "cluster_size", F.expr("nvl(cluster_size, 1)")
    )
