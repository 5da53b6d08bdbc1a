"""Check every deterministic query against its reference SQL on typical, edge-case and empty datasets."""

from itertools import product

import pytest

from tallyhouse.catalog import QUERIES
from tests.stated import REFERENCE_SQL
from tests.support import assert_matches_sql, run_ahead

CASES = list(
    product(
        ["sf0.001", "tangled", "empty"], [query.__name__ for query in REFERENCE_SQL]
    )
)

# These queries have more than one valid result. Each has a dedicated test for its invariants.
QUERIES_WITHOUT_REFERENCE_SQL = {
    "approx_distinct_buyers",
    "approx_hot_keys",
    "approx_order_value_quantiles",
    "category_demand_forecast",
    "customer_value_clusters",
    "order_cancellation_model",
    "order_items_rebalance",
    "partition_profile",
    "product_recommendations",
    "reject_audit_sample",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    def compare(dataset, name):
        query, data_dir = QUERIES[name], datasets[dataset]
        assert_matches_sql(
            query(spark.newSession(), data_dir), data_dir, REFERENCE_SQL[query]
        )

    with run_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize(("dataset", "name"), CASES)
def test_query_matches_reference_sql(comparisons, dataset, name):
    comparisons[dataset, name].result()


def test_every_query_has_reference_sql_or_is_exempt():
    assert (
        set(QUERIES)
        == {query.__name__ for query in REFERENCE_SQL} | QUERIES_WITHOUT_REFERENCE_SQL
    )
