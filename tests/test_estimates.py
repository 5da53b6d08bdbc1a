"""Test that approximate aggregations and samples stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.analytics.estimates import (
    ORDER_VALUE_QUANTILES,
    build_buyer_sketches,
    estimate_distinct_buyers,
)
from tallyhouse.analytics.sql import EXACT_DISTINCT_BUYERS, SORTED_ORDER_VALUES
from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.operators.sketches import find_frequent_values
from tallyhouse.quality import queries as quality
from tallyhouse.quality.sql import DISTINCT_ITEM_REJECTS, EXACT_JOIN_KEY_COUNTS
from tests.support import query_duckdb, to_multiset


@pytest.fixture(params=["sf0.1", "tangled", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact = {row[:2]: row[2:] for row in query_duckdb(data_dir, EXACT_DISTINCT_BUYERS)}
    actual = analytics.approx_distinct_buyers(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*group, counts[0]) for group, counts in exact.items()
    )
    for row in actual:
        assert row[3:] == pytest.approx(exact[row[:2]][1:], rel=0.05, abs=2)


def test_merged_sketches_match_full_dataset_estimates(spark, datasets):
    sales_df = analytics.sales_detail(spark, datasets["tangled"])
    first_df, second_df = (
        build_buyer_sketches(sales_df.where(predicate))
        for predicate in ("order_item_id < 200", "order_item_id >= 200")
    )
    assert to_multiset(
        estimate_distinct_buyers(first_df.union(second_df))
    ) == to_multiset(estimate_distinct_buyers(build_buyer_sketches(sales_df)))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = dict(query_duckdb(data_dir, SORTED_ORDER_VALUES))
    actual = analytics.approx_order_value_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (channel, len(values)) for channel, values in exact.items()
    )
    for row in actual:
        values, tolerance = exact[row.sales_channel], 0.005 * row.order_count + 1
        for name, quantile in ORDER_VALUE_QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_reports_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    exact = {row[:2]: row[2:] for row in query_duckdb(data_dir, EXACT_JOIN_KEY_COUNTS)}
    actual = {
        row[:2]: row[2:] for row in quality.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= 0.01 * total
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        row_count, exact_total = exact[key]
        assert (
            total == exact_total
            and row_count >= 0.005 * total
            and abs(estimate - row_count) <= 0.005 * total
        )


def test_finds_key_at_frequency_threshold_in_high_cardinality_column(spark):
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "IF(id % 100 = 0, -1, IF(id % 250 = 1, -2, id)) AS key"
    )
    assert find_frequent_values(df, "key", share=0.01, error=0.0025).select(
        "key_value"
    ).collect() == [(-1,)]


def test_audit_sample_has_up_to_twenty_distinct_rejects_per_reason(spark, data_dir):
    population = defaultdict(set)
    for row in query_duckdb(data_dir, DISTINCT_ITEM_REJECTS):
        population[row[-1]].add(row)
    sample = quality.reject_audit_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample)
    assert Counter(row.reject_reason for row in sample) == {
        reason: min(20, len(rows)) for reason, rows in population.items()
    }
    for row in sample:
        assert row[:-1] in population[row.reject_reason] and row.population_rows == len(
            population[row.reject_reason]
        )


def test_sample_is_deterministic_and_uniform(spark):
    df = spark.range(4000).selectExpr("id % 10 AS position", "id DIV 10 AS reason")
    sample = sample_per_group(df, "reason", size=5).collect()
    assert to_multiset(sample) == to_multiset(
        sample_per_group(df.union(df).repartition(7), "reason", size=5)
    )
    assert all(
        160 < count < 240 for count in Counter(row.position for row in sample).values()
    )
