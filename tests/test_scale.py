"""Tests for behaviour required on large clusters: query plan shape, skew handling, and task failure recovery."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.catalog import QUERIES
from tallyhouse.operators.joins import (
    hint_join_by_key_count,
    join_dimension,
    join_lookup,
    measure_size_bytes,
    semi_join_if_small,
)
from tallyhouse.operators.profile import partition_profile
from tallyhouse.runtime.files import FolderAllocator
from tallyhouse.runtime.scratch import cached, materialise, get_shared_folder, staged
from tallyhouse.runtime.session import run_in_parallel
from tallyhouse.sources.versioned import VersionedTable
from tests.support import (
    simulate_large_tables,
    to_multiset,
    get_executed_plan,
    count_records_read,
)


def largest_partition_fraction(df):
    sizes = [row.row_count for row in partition_profile(df).collect()]
    return max(sizes) / sum(sizes)


def make_skewed_facts(spark):
    """Return a fact DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 997) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_partition_when_lookup_is_grouped_by_join_key(
    own_session, how
):
    facts_df = make_skewed_facts(simulate_large_tables(own_session))
    joined_df = join_lookup(facts_df, facts_df.groupBy("key").count(), "key", how)
    assert "skew=true" in get_executed_plan(joined_df)
    rows_per_task = Counter(
        row.task
        for row in joined_df.selectExpr("spark_partition_id() AS task", "*").collect()
    )
    assert rows_per_task.total() == 60_000 and max(rows_per_task.values()) < 8_000


def test_dimension_is_broadcast_only_if_measured_size_is_within_limit(own_session):
    facts_df = make_skewed_facts(simulate_large_tables(own_session))
    own_session.conf.set("spark.sql.adaptive.enabled", False)
    dimension_df = own_session.range(990).selectExpr(
        "id AS key", "repeat('x', 100) AS text"
    )
    size_bytes = measure_size_bytes(dimension_df)
    assert size_bytes > 990 * 100

    broadcast_df, sort_merge_df = (
        join_dimension(facts_df, dimension_df, "key", "id", limit)
        for limit in (size_bytes, size_bytes - 1)
    )
    assert "SortMergeJoin" not in get_executed_plan(
        broadcast_df
    ) and "SortMergeJoin" in get_executed_plan(sort_merge_df)
    assert (
        to_multiset(broadcast_df)
        == to_multiset(sort_merge_df)
        == to_multiset(facts_df.join(dimension_df, "key").select("id", "key", "text"))
    )
    assert largest_partition_fraction(sort_merge_df) < 0.15


@pytest.mark.parametrize(
    ("kind", "count", "join"),
    [
        ("bigint", 3, "Broadcast"),
        ("bigint", 10**9, "SortMerge"),
        ("string", 3, "SortMerge"),
    ],
)
def test_join_keys_are_broadcast_only_if_few_and_fixed_width(
    own_session, kind, count, join
):
    df, keys_df = (
        simulate_large_tables(own_session).range(size).selectExpr(f"{kind}(id) AS key")
        for size in (100, 3)
    )
    assert join in get_executed_plan(
        join_lookup(df, hint_join_by_key_count(keys_df, count), "key", "left_semi")
    )


def test_semi_join_is_applied_only_for_small_batches(spark):
    df = spark.range(100)
    assert to_multiset(
        semi_join_if_small(df, spark.range(98, 105), "id")
    ) == to_multiset([(98,), (99,)])
    assert semi_join_if_small(df, spark.range(10**7), "id") is df


@pytest.mark.parametrize(
    "name",
    [
        "sales_detail",
        "sales_cube",
        "silver_order_items",
        "reject_root_cause",
        "join_fanout_check",
        "table_diff",
    ],
)
def test_large_table_plans_avoid_broadcasts_cartesian_joins_and_python_udfs(
    own_session, datasets, name
):
    plan = get_executed_plan(
        QUERIES[name](simulate_large_tables(own_session), datasets["tangled"])
    )
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(own_session, datasets):
    own_session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(
        QUERIES["monthly_growth"](own_session, datasets["sf0.001"])
    )
    assert "Not(EqualTo(order_status,Cancelled))" in plan
    assert (
        "ReadSchema: struct<customer_id:bigint>" in plan
        and "ReadSchema: struct<product_id:bigint>" in plan
    )


def test_lookup_join_pushes_key_filter_to_both_sides_and_preserves_session_config(
    own_session, datasets
):
    own_session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    original_conf = own_session.conf.getAll
    dataset_dir = datasets["sf0.001"]
    items_df, orders_df = (
        own_session.read.parquet(f"{dataset_dir}/shop_{name}.parquet")
        for name in ("order_items", "orders")
    )
    assert (
        get_executed_plan(
            join_lookup(items_df, orders_df, "order_id").where("order_id > 5")
        ).count("GreaterThan(order_id,5)")
        == 2
    )
    assert own_session.conf.getAll == original_conf


def test_landing_table_scan_count_is_bounded(spark, datasets, tmp_path):
    line_count = spark.read.parquet(
        f"{datasets['sf0.01']}/landing_lines.parquet"
    ).count()
    records_read = count_records_read(
        spark,
        tmp_path / "log",
        lambda: QUERIES["bronze_ingest"](spark, datasets["sf0.01"]),
    )
    assert line_count < records_read <= 3 * line_count


def test_validation_does_not_evaluate_initcap(spark, datasets):
    reasons_df = QUERIES["validate_orders"](spark, datasets["sf0.001"]).select(
        "reject_reason"
    )
    assert "initcap" not in get_executed_plan(reasons_df)


def test_top_n_applies_window_group_limit_before_shuffle(spark, datasets):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(QUERIES["top3_products"](spark, datasets["sf0.001"])),
    )


def test_task_retry_does_not_duplicate_rows_or_inflate_counts(spark, tmp_path):
    @F.udf("bigint")
    def fail_on_first_attempt(value):
        if value % 250 == 249 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return value

    table = VersionedTable(spark, tmp_path)
    version = table.append(
        spark.range(1000, numPartitions=4).select(
            fail_on_first_attempt("id").alias("id")
        )
    )
    assert version.row_count == 1000
    assert to_multiset(table.read()) == to_multiset(zip(range(1000)))


def test_materialise_writes_to_checkpoint_dir(spark):
    files = materialise(spark.range(5), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_staged_files_are_deleted_on_exit(spark):
    with staged(spark.range(5), "numbers") as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.parent.exists()


def test_cached_dataframe_is_unpersisted_after_exception(spark):
    with pytest.raises(KeyError), cached(spark.range(5)) as df:
        assert df.storageLevel.useMemory and df.storageLevel.useDisk
        raise KeyError
    assert not df.storageLevel.useMemory


def test_allocator_refuses_to_remove_folders_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    allocator = FolderAllocator(spark, tmp_path)
    for name in ("theirs", "", f"{allocator.new_subfolder('mine')}/../theirs"):
        with pytest.raises(PermissionError):
            allocator.remove(name)
    assert (tmp_path / "theirs").exists()


def test_parallel_actions_preserve_order_and_propagate_exceptions(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda size: 1 / size, [1, 0])
