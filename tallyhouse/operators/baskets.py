"""Market basket analysis with exact counts. The input has one row per distinct ``basket`` and ``item``."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.runtime.metrics import observe_metrics
from tallyhouse.runtime.scratch import Workspace, materialise, materialise_with_count
from tallyhouse.runtime.session import get_shuffle_partitions

# Limits the number of items paired with each other in a single row.
TILE_SIZE = 64


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Find pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items = materialise(basket_items, "basket-members")
    total_baskets, large_baskets = _profile_basket_sizes(basket_items, tile)
    item_support = materialise(
        _count_item_support(basket_items, min_baskets), "item-supports"
    )
    pairs = _count_pairs(
        join_lookup(basket_items, item_support, "item", "left_semi"),
        large_baskets,
        min_baskets,
        tile,
    )
    for side in "ab":
        pairs = join_lookup(
            pairs, item_support.toDF(f"item_{side}", f"{side}_baskets"), f"item_{side}"
        )
    lift = f"double(pair_baskets) * {total_baskets} / (double(a_baskets) * b_baskets)"
    return pairs.selectExpr(
        "*", "pair_baskets / a_baskets AS confidence", f"{lift} AS lift"
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    min_share: Fraction,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Find itemsets of size two or more that occur in at least ``min_baskets`` baskets and ``min_share`` of all baskets.

    Itemsets grow by one item per iteration, as in Apriori (Agrawal and Srikant, 1994). For each frequent itemset, the
    candidate extensions are the items in its baskets that sort after it and form a frequent pair with each of its
    members. Returns ``items`` (sorted ascending), ``baskets`` and ``support``.
    """
    basket_items = materialise(basket_items, "basket-members")
    total_baskets, large_baskets = _profile_basket_sizes(basket_items, tile)
    threshold = max(min_baskets, math.ceil(total_baskets * min_share))
    frequent_basket_items = join_lookup(
        basket_items, _count_item_support(basket_items, threshold), "item", "left_semi"
    )
    pairs = materialise(
        _count_pairs(frequent_basket_items, large_baskets, threshold, tile),
        "frequent-pairs",
    )
    itemsets_by_size = [
        pairs.selectExpr("array(item_a, item_b) AS items", "pair_baskets AS baskets")
    ]

    # The collected arrays hold only frequent items, so their length is bounded by mean basket size / min_share.
    partners = pairs.groupBy(F.expr("item_a AS item")).agg(
        F.expr("collect_list(item_b) AS partners")
    )
    paired_items = pairs.selectExpr("explode(array(item_a, item_b)) AS item").distinct()
    baskets = (
        join_lookup(basket_items, paired_items, "item", "left_semi")
        .groupBy("basket")
        .agg(F.expr("collect_list(item) AS rest"))
    )
    empty_itemsets = baskets.where("size(rest) > 2").selectExpr(
        "slice(rest, 1, 0) AS items", "rest", "1L AS baskets"
    )
    prefixes = _extend_itemsets(empty_itemsets, partners)
    with Workspace(basket_items.sparkSession) as current_workspace, Workspace(
        basket_items.sparkSession
    ) as next_workspace:
        while True:
            extended = join_lookup(
                _extend_itemsets(prefixes, partners),
                itemsets_by_size[-1].select("items"),
                "items",
                "left_semi",
            )
            prefixes, prefix_count = next_workspace.store_counted(
                extended, "growing-sets"
            )
            current_workspace.clear()
            current_workspace, next_workspace = next_workspace, current_workspace
            if not prefix_count:
                return union_all(itemsets_by_size).selectExpr(
                    "*", f"baskets / {max(total_baskets, 1)}D AS support"
                )
            candidates = prefixes.selectExpr(
                "items", "explode(rest) AS item", "baskets"
            )
            counts = candidates.groupBy(
                F.expr("array_append(items, item) AS items")
            ).agg(F.expr("sum(baskets) AS baskets"))
            itemsets_by_size.append(
                materialise(counts.where(f"baskets >= {threshold}"), "frequent-sets")
            )


def _extend_itemsets(itemsets: DataFrame, partners: DataFrame) -> DataFrame:
    """Extend itemsets by each item in ``rest``, prune ``rest`` to that item's larger partners, and merge duplicates."""
    candidates = join_lookup(
        itemsets.where("size(rest) > 1").selectExpr("*", "explode(rest) AS item"),
        partners,
        "item",
    )
    extended = candidates.selectExpr(
        "array_append(items, item) AS items",
        "sort_array(filter(rest, other -> other > item AND array_contains(partners, other))) AS rest",
        "baskets",
    )
    return (
        extended.where("size(rest) > 0")
        .groupBy("items", "rest")
        .agg(F.expr("sum(baskets) AS baskets"))
    )


def _count_item_support(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    return (
        basket_items.groupBy("item")
        .agg(F.expr("count(*) AS baskets"))
        .where(f"baskets >= {min_baskets}")
    )


def _profile_basket_sizes(
    basket_items: DataFrame, tile: int
) -> tuple[int, DataFrame | None]:
    """Return the total basket count and the baskets with more than ``tile`` items (None if there are none)."""
    sizes, metrics = observe_metrics(
        basket_items.groupBy("basket").count(), {"baskets": "count(*)"}
    )
    large_baskets, large_basket_count = materialise_with_count(
        sizes.where(f"count > {tile}").select("basket"), "large-baskets"
    )
    return metrics.get["baskets"], large_baskets if large_basket_count else None


def _count_pairs(
    basket_items: DataFrame,
    large_baskets: DataFrame | None,
    min_baskets: int,
    tile: int,
) -> DataFrame:
    """Return ``item_a, item_b, pair_baskets`` for pairs that occur in at least ``min_baskets`` baskets.

    Pairs are enumerated directly only for small baskets (at most ``tile`` items), which keeps that work linear in
    the row count. An item in fewer than ``min_baskets`` large baskets can be in a frequent pair only if the pair also
    occurs in a small basket, so its large baskets are only probed for pairs already found. Items that are frequent
    in large baskets are paired in tiles distributed across the cluster.
    """
    small_basket_items = (
        basket_items
        if large_baskets is None
        else join_lookup(basket_items, large_baskets, "basket", "left_anti")
    )
    counts = _count_tile_pairs(
        small_basket_items.groupBy("basket")
        .agg(F.expr("collect_list(item) AS a"))
        .selectExpr("a", "a AS b")
    )
    if large_baskets is not None:
        large_basket_items = materialise(
            join_lookup(basket_items, large_baskets, "basket", "left_semi"),
            "large-members",
        )
        frequent_items = _count_item_support(large_basket_items, min_baskets)
        probed_counts = _probe_large_baskets(
            counts,
            join_lookup(large_basket_items, frequent_items, "item", "left_anti"),
            large_basket_items,
        )
        tiled_counts = _count_tile_pairs(
            _build_tiles(
                join_lookup(large_basket_items, frequent_items, "item", "left_semi"),
                tile,
            )
        )
        counts = (
            union_all([counts, probed_counts, tiled_counts])
            .groupBy("item_a", "item_b")
            .agg(F.expr("sum(count) AS count"))
        )
    return counts.where(f"count >= {min_baskets}").withColumnRenamed(
        "count", "pair_baskets"
    )


def _count_tile_pairs(tiles: DataFrame) -> DataFrame:
    pairs = tiles.selectExpr("explode(a) AS item_a", "b").selectExpr(
        "item_a", "explode(b) AS item_b"
    )
    return pairs.where("item_a < item_b").groupBy("item_a", "item_b").count()


def _probe_large_baskets(
    pairs: DataFrame, infrequent_items: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """For each pair with an item in ``infrequent_items``, return one row per large basket containing both items."""
    directed_pairs = pairs.selectExpr(
        "item_a", "item_b", "stack(2, item_a, item_b, item_b, item_a) AS (item, other)"
    )
    matches = join_lookup(directed_pairs, infrequent_items, "item").join(
        large_basket_items.toDF("basket", "other"), ["basket", "other"], "left_semi"
    )
    return (
        matches.select("item_a", "item_b", "basket")
        .distinct()
        .selectExpr("item_a", "item_b", "1L AS count")
    )


def _build_tiles(basket_items: DataFrame, tile: int) -> DataFrame:
    """Hash each basket into buckets of about ``tile`` items, and return every pair of its buckets as ``a`` and ``b``."""
    bucket_counts = basket_items.groupBy("basket").agg(
        F.expr(f"ceil(count(*) / {tile}) AS strips")
    )
    buckets = (
        join_lookup(basket_items, bucket_counts, "basket")
        .groupBy("basket", "strips", F.expr("pmod(xxhash64(item), strips) AS strip"))
        .agg(F.expr("collect_list(item) AS items"))
    )
    left = buckets.selectExpr(
        "basket", "explode(sequence(0L, strips - 1)) AS strip", "items AS a"
    )
    tiles = left.join(
        buckets.selectExpr("basket", "strip", "items AS b"), ["basket", "strip"]
    )
    # Tiles are small but explode into many pairs, so fix the partition count to stop AQE coalescing them by size.
    return tiles.repartition(get_shuffle_partitions(basket_items.sparkSession))
