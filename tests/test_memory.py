"""Tests that a job's broadcast size and maximum task size stay bounded as tables grow."""

import duckdb
import pytest

from tallyhouse.analytics import star
from tallyhouse.analytics.sales import monthly_category
from tallyhouse.analytics.star import sales_detail, sales_lines
from tallyhouse.catalog import QUERIES
from tallyhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from tallyhouse.plans.reconcile import run_reconciliation_checks
from tallyhouse.quality.screening import ValidationPipeline
from tallyhouse.runtime import session
from tallyhouse.sources.dataset import (
    read_raw_tables,
    read_table,
    read_shop_tables,
    table_path,
)
from tallyhouse.sources.versioned import VersionedTable
from tests.support import simulate_large_tables, to_multiset, collect_task_metrics

QUERIES_OVER_ALL_ITEMS = [
    "sales_cube",
    "monthly_category",
    "stream_monthly_category",
    "monthly_category_sales",
    "silver_build",
    "dormant_customer_erasure",
    "gold_build",
    "stream_medallion",
    "gold_incremental_refresh",
    "silver_batch_correction",
    "late_parent_release",
    "customer_summary",
    "customer_rfm_scores",
    "customer_value_clusters",
]


def write_shop_dataset(dataset_dir, customers, orders, items):
    """Write a valid synthetic dataset with two batches, plus a corrected version of the second batch."""
    row_counts = {
        CUSTOMERS: customers,
        PRODUCTS: 50,
        ORDERS: orders,
        ORDER_ITEMS: items,
    }
    exprs_by_name = {"email": "'someone@example.com'", "product_name": "md5(n::text)"}
    exprs_by_type = {"string": "'Text'", "date": "DATE '2025-07-01' + (n % 365)::int"}
    metadata_sql = "TIMESTAMP '2026-07-01' AS ingested_at, 'made-up.csv' AS source_file, IF(n % 5 > 0, 'a', 'b') AS batch_id"
    with duckdb.connect() as connection:
        for entity in ENTITIES:
            exprs = (
                exprs_by_name
                | {entity.key: "n"}
                | {p.key: f"hash(n) % {row_counts[p]}" for p in entity.parents}
            )
            exprs = {
                name: exprs.get(name, exprs_by_type.get(dtype, "1 + n % 7"))
                for name, dtype in entity.types.items()
            }
            typed_sql, raw_sql = (
                ", ".join(
                    f"CAST({exprs[name]} AS {dtype}) AS {name}"
                    for name, dtype in types.items()
                )
                for types in (entity.types, entity.raw_types)
            )
            numbers = connection.sql(f"FROM range({row_counts[entity]}) AS numbers(n)")
            history = numbers.select(f"{raw_sql}, {metadata_sql}")
            tables = {
                "shop": numbers.select(typed_sql),
                "raw": history,
                "corrected": history.filter("batch_id = 'b'"),
            }
            for prefix, relation in tables.items():
                relation.to_parquet(
                    table_path(str(dataset_dir), f"{prefix}_{entity.name}")
                )
    return str(dataset_dir)


@pytest.fixture(scope="module")
def many_keys(tmp_path_factory):
    """Write tables with many rows whose file sizes are still below Spark's broadcast threshold."""
    return write_shop_dataset(
        tmp_path_factory.mktemp("many-keys"), 600_000, 600_000, 600_000
    )


def get_broadcast_join_keys(df):
    """Return the broadcast join keys in the initial physical plan, before Spark has runtime statistics."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {
        entity.key for entity in ENTITIES if f"BroadcastHashJoin [{entity.key}#" in plan
    }


def test_reconciliation_broadcasts_products_but_not_orders_or_customers(
    own_session, many_keys
):
    tables = read_shop_tables(own_session, many_keys)
    detail_df = sales_detail(tables).limit(0)
    assert get_broadcast_join_keys(
        run_reconciliation_checks(
            tables, tables, tables, detail_df, monthly_category(detail_df)
        )
    ) == {"product_id"}


@pytest.mark.parametrize("fact", [sales_detail, sales_lines])
def test_sales_fact_broadcasts_only_products(own_session, many_keys, fact):
    for tables in (
        read_shop_tables(own_session, many_keys),
        ValidationPipeline(read_raw_tables(own_session, many_keys)).star(),
    ):
        assert get_broadcast_join_keys(fact(tables)) == {"product_id"}


@pytest.mark.parametrize(
    "name", ["files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes"]
)
def test_partition_size_defaults_to_16mb_unless_set_by_user(
    own_session, many_keys, name
):
    read_table(own_session, many_keys, "shop_orders")
    assert own_session.conf.get(f"spark.sql.{name}") == "16m"
    own_session.conf.set(f"spark.sql.{name}", "256m")
    read_table(own_session, many_keys, "shop_orders")
    assert own_session.conf.get(f"spark.sql.{name}") == "256m"


@pytest.mark.parametrize("name", QUERIES_OVER_ALL_ITEMS)
def test_shuffle_partitions_scale_with_input_size_despite_low_setting(
    own_session, tmp_path, monkeypatch, name
):
    dataset_dir = write_shop_dataset(
        tmp_path, customers=500, orders=2_000, items=12_000
    )
    simulate_large_tables(own_session).conf.set("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 12_000)
    tasks = collect_task_metrics(
        own_session,
        tmp_path / "log",
        lambda: QUERIES[name](own_session, dataset_dir).collect(),
    )
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 6_000
    )


@pytest.mark.parametrize(("broadcast_limit", "share"), [(10**6, 0.7), (0, 0.99)])
def test_partitioning_by_month_before_enrichment_reduces_shuffle_bytes(
    own_session, tmp_path, monkeypatch, broadcast_limit, share
):
    def measure_shuffle_bytes(df, log_name):
        tasks = collect_task_metrics(own_session, tmp_path / log_name, df.collect)
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )

    tables = read_shop_tables(
        own_session,
        write_shop_dataset(tmp_path, customers=500, orders=2_000, items=12_000),
    )
    monkeypatch.setattr(star, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    own_session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    early_shuffle_df = sales_detail(tables, by_month=True)
    late_shuffle_df = sales_detail(tables).hint("rebalance", "order_month")
    assert measure_shuffle_bytes(
        early_shuffle_df, "narrow"
    ) < share * measure_shuffle_bytes(late_shuffle_df, "wide")
    assert to_multiset(early_shuffle_df) == to_multiset(late_shuffle_df)


def test_two_pass_aggregation_of_stored_lines_matches_single_pass(spark, datasets):
    lines_df = sales_lines(read_shop_tables(spark, datasets["tangled"]))
    single_pass_df = monthly_category(lines_df)
    two_pass_df = monthly_category(lines_df, stored=True)
    assert single_pass_df.dtypes == two_pass_df.dtypes and to_multiset(
        single_pass_df
    ) == to_multiset(two_pass_df)


def test_large_merge_does_not_shuffle_unmatched_target_rows(own_session, tmp_path):
    own_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = VersionedTable(own_session, tmp_path / "table")
    table.create(
        own_session.range(-1_500_000, 1_500_000).selectExpr("id", "0 AS value")
    )
    own_session.range(-1_500_000, 4_500_000, 10).selectExpr(
        "id", "1 AS value"
    ).write.parquet(f"{tmp_path}/source")
    source_df = own_session.read.parquet(f"{tmp_path}/source")
    tasks = collect_task_metrics(
        own_session, tmp_path / "log", lambda: table.merge(source_df, "id")
    )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 2_000_000
    )
    assert to_multiset(table.read().groupBy("value").count()) == to_multiset(
        [(0, 2_700_000), (1, 600_000)]
    )
