"""Tests that compare each operator with a plain Python reference result."""

from collections import Counter, defaultdict
from datetime import date, datetime
from fractions import Fraction
from itertools import accumulate, combinations, groupby
from random import Random

import pytest

from tallyhouse.errors import VerificationError
from tallyhouse.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import get_latest_per_key
from tallyhouse.operators.diff import (
    diff_column_values,
    multiset_diff,
    verify_same_rows,
)
from tallyhouse.operators.merge import MergeSpec, classify_changes
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.profile import (
    profile_columns,
    compare_partitionings,
    partition_profile,
)
from tallyhouse.operators.quantiles import lower_median, with_quantile_scores
from tallyhouse.operators.timelines import build_validity_periods, value_as_of
from tallyhouse.quality.identity import build_identity_clusters
from tests.support import to_multiset, make_df


def test_deduplication_is_independent_of_row_order(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "b"),
        (1, 5, None),
        (1, 4, "z"),
        (None, 1, "x"),
        (None, 2, None),
        (2, None, "y"),
    ]
    for input_rows in (rows, rows[::-1]):
        latest_df = get_latest_per_key(
            make_df(spark, "id int, at int, text string", input_rows),
            ["id"],
            ["at"],
            "versions",
        )
        assert to_multiset(latest_df) == to_multiset(
            [(1, 5, "b", 4), (None, 2, None, 2), (2, None, "y", 1)]
        )


def test_multiset_diff_counts_occurrences_on_both_sides(spark):
    old_df = make_df(
        spark, "id int, text string", [(1, "a"), (1, "a"), (2, None), (3, "c")]
    )
    new_df = make_df(spark, "id int, text string", [(1, "a"), (2, None), (4, "d")])
    assert to_multiset(multiset_diff(old_df, new_df)) == to_multiset(
        [(1, "a", 2, 1), (3, "c", 1, 0), (4, "d", 0, 1)]
    )
    verify_same_rows(old_df, old_df.repartition(3), "the same rows")
    with pytest.raises(VerificationError, match="3 rows differ"):
        verify_same_rows(old_df, new_df, "other rows")


def test_column_diff_detects_changes_to_and_from_null(spark):
    old_df = make_df(
        spark, "id int, city string", [(1, None), (2, "Oslo"), (3, None), (4, "Lima")]
    )
    new_df = make_df(
        spark,
        "id int, city string, added int",
        [(1, "Oslo", 0), (2, None, 0), (3, None, 0), (5, "Rome", 0)],
    )
    assert to_multiset(diff_column_values(old_df, new_df, "id")) == to_multiset(
        [(1, None, "Oslo"), (2, "Oslo", None)]
    )


def test_merge_assigns_one_change_type_per_source_row(spark):
    target_df = make_df(
        spark, "id int, at int, text string", [(key, 5, None) for key in range(1, 5)]
    )
    source_rows = [
        (1, 5, None),
        (2, 6, "new"),
        (3, 4, "late"),
        (4, 6, "gone"),
        (5, 1, "new"),
        (6, 1, "gone"),
    ]
    spec = MergeSpec("id", newer_by=["at"], delete_when="text = 'gone'")
    changes_df = classify_changes(
        target_df, make_df(spark, "id int, at int, text string", source_rows), spec
    ).orderBy("id")
    actual = [row.change_type for row in changes_df.collect()]
    assert actual == ["unchanged", "update", "stale", "delete", "insert", "skipped"]


def test_running_sum_lag_and_lead_span_blocks_of_large_group(own_session):
    own_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(1)
    groups = [None] * 20 + ["a"] + ["hot"] * 300 + ["z"] * 30
    rows = [
        (group, position, rng.choice([None, 1, 2, 3]))
        for position, group in enumerate(groups)
    ]
    df = make_df(own_session, "name string, position int, value int", rows)
    ordered = OrderedGroups.of(df, ["name"], ["position"])
    assert ordered.blocks.where("name = 'hot'").select("_block").distinct().count() > 2

    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        values = [value for *_, value in group_rows]
        window_values = zip(
            accumulate(value or 0 for value in values),
            [None, *values],
            [*values[1:], None],
        )
        expected += [(*row, *extra) for row, extra in zip(group_rows, window_values)]
    actual = (
        ordered.with_running_sum("so_far", "nvl(value, 0)")
        .with_previous("was", "value")
        .with_next("will", "value")
    )
    assert to_multiset(actual.rows) == to_multiset(expected)


def test_lower_median_is_exact_for_odd_and_even_counts(spark):
    rng = Random(2)
    groups = {
        size: [rng.randrange(40) for _ in range(size)]
        for size in (1, 2, 3, 4, 500, 501)
    }
    df = make_df(
        spark,
        "size int, price int",
        [(size, price) for size, prices in groups.items() for price in prices],
    )
    expected = [
        (size, sorted(prices)[(size - 1) // 2]) for size, prices in groups.items()
    ]
    assert to_multiset(lower_median(df, "size", "price", "median")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("values", [[7], [1, 2], [3] * 40 + list(range(23))])
def test_quantile_score_counts_strictly_smaller_values(spark, values):
    scored_df = with_quantile_scores(
        make_df(spark, "spend int", zip(values)), {"score": "spend"}, levels=5
    )
    assert to_multiset(scored_df) == to_multiset(
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7, 7),
        (900, 900),
        (500, 200),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 400), 500]),
    ]
    assert to_multiset(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == to_multiset(expected)


def test_identity_clusters_ignore_emails_shared_by_too_many_customers(spark):
    # Synthetic email addresses.
    ids_by_email = {
        "pair@example.com": [1, 2],
        " PAIR@example.com": [3],
        "none@example.com": [3, 4, 5, 6],
        "n/a": [7, 8],
    }
    df = make_df(
        spark,
        "customer_id bigint, email string",
        [(n, email) for email, ids in ids_by_email.items() for n in ids],
    )
    expected = [*((n, 1, 3) for n in (1, 2, 3)), *((n, n, 1) for n in range(4, 9))]
    assert to_multiset(build_identity_clusters(df, max_holders=3)) == to_multiset(
        expected
    )


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets, plus four that exceed a tile size of five items."""
    rng = Random(4)
    sizes = [*(rng.randrange(1, 6) for _ in range(60)), 8, 9, 10, 11]
    return [sorted(rng.sample(range(14), size)) for size in sizes]


def make_basket_items_df(spark, baskets):
    return make_df(
        spark,
        "basket int, item bigint",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )


def count_itemsets(baskets, size):
    return Counter(
        itemset for items in baskets for itemset in combinations(items, size)
    )


@pytest.mark.parametrize("tile", [5, 64])
def test_pair_counts_are_exact_regardless_of_basket_size(spark, baskets, tile):
    item_counts = count_itemsets(baskets, 1)
    pair_counts = count_itemsets(baskets, 2)
    actual = find_frequent_pairs(
        make_basket_items_df(spark, baskets), min_baskets=3, tile=tile
    ).collect()
    expected = [
        (a, b, count, item_counts[a,], item_counts[b,])
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    for row in actual:
        assert row.lift == pytest.approx(
            row.pair_baskets * len(baskets) / row.a_baskets / row.b_baskets
        )


def test_finds_frequent_itemsets_of_every_size(spark, baskets):
    counts = sum((count_itemsets(baskets, size) for size in range(2, 12)), Counter())
    actual = find_frequent_itemsets(
        make_basket_items_df(spark, baskets),
        min_baskets=2,
        min_share=Fraction(1, 25),
        tile=5,
    ).collect()
    assert to_multiset(
        (tuple(row.items), row.baskets) for row in actual
    ) == to_multiset(c for c in counts.items() if c[1] >= 3)


def test_new_validity_period_starts_when_tracked_value_changes(spark):
    january, february, march = (datetime(2026, month, 1) for month in (1, 2, 3))
    changes = [
        (None, None, "A"),
        (january, 1, "B"),
        (january, 2, None),
        (february, 3, None),
        (march, 4, "A"),
    ]
    df = make_df(
        spark, "at timestamp_ntz, change int, city string", changes
    ).selectExpr("1 AS id", "*")
    assert to_multiset(
        build_validity_periods(df, "id", ["city"], ["at", "change"])
    ) == to_multiset(
        [
            (1, 1, "A", None, january, False),
            (1, 2, None, january, march, False),
            (1, 3, "A", march, None, True),
        ]
    )


def test_as_of_join_applies_midnight_change_from_next_day(spark):
    days = [date(2026, 1, day) for day in (1, 2, 3, 5)]
    facts_df = make_df(
        spark, "id int, day date, segment string", [(1, day, "first") for day in days]
    )
    changes = [
        (1, "2026-01-02 00:00:00", "second"),
        (1, "2026-01-04 23:59:59", None),
        (None, "2025-01-01", "stray"),
    ]
    changes = make_df(spark, "id int, at timestamp_ntz, segment string", changes)
    as_of_df = value_as_of(facts_df, changes, "id", "day", "segment", ["at"]).orderBy(
        "day"
    )
    assert [row.segment for row in as_of_df.collect()] == [
        "first",
        "first",
        "second",
        None,
    ]


def test_column_profile_distinguishes_nulls_blanks_and_duplicates(spark):
    df = make_df(
        spark,
        "id int, `odd name` string",
        [(1, "a"), (1, " "), (None, ""), (2, None), (2, "\t")],
    )
    assert to_multiset(profile_columns(df, df.columns)) == to_multiset(
        [("id", 5, 1, 0, 2, 2), ("odd name", 5, 1, 2, 4, 0)]
    )


def test_partition_profiles_show_skew_from_hot_key(spark):
    df = spark.range(900, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, id, NULL) AS product_id"
    )
    partition_sizes = defaultdict(list)
    for layout, _, row_count in compare_partitionings(
        df, "product_id", try_out=True
    ).collect():
        partition_sizes[layout].append(row_count)
    assert {sum(counts) for counts in partition_sizes.values()} == {900}
    assert partition_sizes["scanned"] == [300] * 3 and partition_sizes["coalesced"] == [
        900
    ]
    assert max(partition_sizes["even"]) <= 228 and max(partition_sizes["by_key"]) >= 600
    hash_partition_sizes_df = partition_profile(df.repartition(4, "product_id")).select(
        "row_count"
    )
    assert to_multiset(zip(partition_sizes["by_key"])) == to_multiset(
        hash_partition_sizes_df
    )
