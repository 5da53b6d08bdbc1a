"""Task sizes must stay bounded regardless of key skew, file layout or the job's entry point."""

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.analytics import sql
from tallyhouse.catalog import QUERIES
from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS
from tallyhouse.plans.bronze import BronzeLayer
from tallyhouse.plans.correction import apply_corrections
from tallyhouse.plans.gold import build_gold
from tallyhouse.plans.silver import SilverLayer
from tallyhouse.runtime import session
from tallyhouse.sources.dataset import read_raw_tables, table_path
from tallyhouse.streaming.runner import LandingZone
from tallyhouse.streaming.upserts import run_medallion_stream
from tests.support import assert_matches_sql, collect_task_metrics, write_dataset
from tests.test_memory import write_shop_dataset

QUERIES_THAT_JOIN_BY_CUSTOMER = [
    "monthly_category",
    "monthly_category_sales",
    "silver_build",
    "gold_build",
    "stream_medallion",
    "silver_batch_correction",
    "late_parent_release",
    "customer_summary",
    "customer_rfm_scores",
    "customer_value_clusters",
]


def max_shuffle_records_per_task(spark, log_dir, action):
    """Run the action and return the maximum number of shuffle records read by any task."""
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in collect_task_metrics(spark, log_dir, action)
    )


def with_tiny_tasks(spark):
    """Scale down task sizes, but let each job decide when to split a skewed partition."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return spark


def store_bronze_and_silver(spark, data_dir):
    bronze = BronzeLayer(spark, f"{data_dir}/bronze")
    bronze.store_history(read_raw_tables(spark, data_dir))
    SilverLayer(spark, f"{data_dir}/silver").refresh(bronze)


@pytest.fixture
def narrow_session(spark, monkeypatch):
    """Return a new session with one shuffle partition; jobs add one per 12 kB of estimated input."""
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 12_000)
    new_session = with_tiny_tasks(spark.newSession())
    new_session.conf.set("spark.sql.shuffle.partitions", 1)
    return new_session


@pytest.fixture(scope="module")
def one_buyer(tmp_path_factory):
    """Write a skewed synthetic dataset in which one customer has 11,000 of the 12,000 orders."""
    data_dir = write_shop_dataset(
        tmp_path_factory.mktemp("one-buyer"), customers=200, orders=12_000, items=2_000
    )
    for prefix in ("shop", "raw", "corrected"):
        orders = pq.read_table(path := table_path(data_dir, f"{prefix}_orders"))
        customer_ids = pc.if_else(
            pc.less(orders["order_id"], 11_000), 1, orders["customer_id"]
        )
        pq.write_table(
            orders.set_column(1, "customer_id", customer_ids), path, row_group_size=500
        )
    return data_dir


@pytest.mark.parametrize("name", QUERIES_THAT_JOIN_BY_CUSTOMER)
def test_skewed_customer_orders_are_split_across_tasks(
    own_session, one_buyer, tmp_path, name
):
    with_tiny_tasks(own_session).conf.set("spark.sql.shuffle.partitions", 8)
    own_session.conf.set("spark.sql.files.openCostInBytes", "16k")
    max_records = max_shuffle_records_per_task(
        own_session,
        tmp_path / "log",
        lambda: QUERIES[name](own_session, one_buyer).collect(),
    )
    assert 0 < max_records < 6_000


def test_highly_compressed_items_are_partitioned_by_row_count(narrow_session, tmp_path):
    data_dir = write_shop_dataset(tmp_path, customers=50, orders=200, items=16_000)
    items = pq.read_table(path := table_path(data_dir, "shop_order_items"))
    encoding_options = {
        "use_dictionary": items.column_names[1:],
        "column_encoding": {"order_item_id": "DELTA_BINARY_PACKED"},
    }
    pq.write_table(items, path, compression="zstd", **encoding_options)
    report = QUERIES["monthly_category_sales"](narrow_session, data_dir)
    assert (
        0
        < max_shuffle_records_per_task(narrow_session, tmp_path / "log", report.collect)
        < 4_000
    )


def test_single_row_group_input_is_not_sorted_by_one_task(own_session, tmp_path):
    data_dir = write_shop_dataset(tmp_path, customers=50, orders=2_000, items=1_000_000)
    items = pq.read_table(path := table_path(data_dir, "raw_order_items"))
    pq.write_table(items, path, row_group_size=len(items))
    own_session.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    tasks = collect_task_metrics(
        own_session,
        tmp_path / "log",
        lambda: QUERIES["silver_build"](own_session, data_dir),
    )
    assert (
        0
        < max(
            task["Input Metrics"]["Records Read"]
            for task in tasks
            if task["Peak Execution Memory"]
        )
        < 750_000
    )


def test_gold_build_in_new_session_scales_partitions_to_silver_size(
    own_session, narrow_session, tmp_path
):
    def run_gold_build():
        build_gold(narrow_session, f"{tmp_path}/silver", f"{tmp_path}/gold")

    store_bronze_and_silver(
        own_session,
        write_shop_dataset(tmp_path, customers=500, orders=2_000, items=12_000),
    )
    assert (
        0
        < max_shuffle_records_per_task(narrow_session, tmp_path / "log", run_gold_build)
        < 6_000
    )


def test_streamed_cost_updates_scale_partitions_to_affected_order_lines(
    own_session, narrow_session, tmp_path
):
    def run_pipeline(spark):
        return run_medallion_stream(
            spark,
            LandingZone(data_dir),
            *(f"{data_dir}/{layer}" for layer in ("bronze", "silver", "gold")),
        )

    data_dir = write_shop_dataset(tmp_path, customers=500, orders=2_000, items=12_000)
    run_pipeline(own_session)
    products = duckdb.read_parquet(table_path(data_dir, "raw_products"))
    cost_update_sql = "0.5::decimal(10,2) AS cost_price, TIMESTAMP '2026-07-02' AS ingested_at, 'c' AS batch_id"
    products.select(f"* REPLACE ({cost_update_sql})").to_parquet(
        table_path(data_dir, "raw_products.later")
    )
    assert (
        0
        < max_shuffle_records_per_task(
            narrow_session, tmp_path / "log", lambda: run_pipeline(narrow_session)
        )
        < 6_000
    )
    assert (
        run_pipeline(own_session).detail.read().where("cost_price = 0.5").count()
        == 12_000
    )


def test_small_correction_scales_partitions_to_reprocessed_history(
    own_session, narrow_session, tmp_path
):
    def run_corrections():
        outcomes = apply_corrections(
            narrow_session, data_dir, f"{data_dir}/bronze", f"{data_dir}/silver"
        )
        assert (
            outcomes.where(
                "entity = 'order_items' AND outcome IN ('inserted', 'unchanged')"
            ).count()
            == 9_601
        )

    data_dir = write_shop_dataset(tmp_path, customers=50, orders=200, items=12_000)
    pq.write_table(
        pq.read_table(table_path(data_dir, "raw_products")),
        table_path(data_dir, "corrected_products"),
    )
    for path in (
        table_path(data_dir, "raw_products"),
        table_path(data_dir, "corrected_order_items"),
    ):
        pq.write_table(pq.read_table(path).slice(0, 1), path)
    store_bronze_and_silver(own_session, data_dir)
    assert (
        0
        < max_shuffle_records_per_task(
            narrow_session, tmp_path / "log", run_corrections
        )
        < 6_000
    )


def test_late_arriving_parents_scale_partitions_to_released_child_rows(
    own_session, narrow_session, tmp_path
):
    data_dir = write_shop_dataset(tmp_path, customers=50, orders=2_000, items=12_000)
    initial_tables = read_raw_tables(own_session, data_dir)
    SilverLayer(own_session, f"{data_dir}/silver").absorb(
        initial_tables.replacing(CUSTOMERS, initial_tables[CUSTOMERS].limit(0))
    )
    (tmp_path / "late").mkdir()
    late_tables = read_raw_tables(
        narrow_session,
        write_shop_dataset(tmp_path / "late", customers=50, orders=0, items=0),
    )
    silver = SilverLayer(narrow_session, f"{data_dir}/silver")
    assert (
        0
        < max_shuffle_records_per_task(
            narrow_session, tmp_path / "log", lambda: silver.absorb(late_tables)
        )
        < 6_000
    )
    assert silver.read()[ORDER_ITEMS].count() == 12_000


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory):
    """Write a synthetic dataset whose orders and items need several tasks by row count but only one by byte size."""
    data_dir = write_dataset(tmp_path_factory.mktemp("busy-shop"), {})
    return write_shop_dataset(
        data_dir, customers=2_000, orders=600_000, items=1_200_000
    )


@pytest.fixture
def roomy_session(own_session):
    """Return a session configured for a small number of large partitions."""
    own_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    own_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    own_session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    own_session.conf.set("spark.sql.files.minPartitionNum", 1)
    return own_session


def test_customer_summary_bounds_task_size_despite_large_partition_config(
    roomy_session, busy_shop, tmp_path
):
    def check_summary():
        assert_matches_sql(
            QUERIES["customer_summary"](roomy_session, busy_shop),
            busy_shop,
            sql.CUSTOMER_SUMMARY,
        )

    assert (
        0
        < max_shuffle_records_per_task(roomy_session, tmp_path / "log", check_summary)
        < 500_000
    )


def test_more_rows_increase_task_count_not_task_size(
    roomy_session, busy_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50_000)
    monkeypatch.setattr(session, "ROWS_PER_SCAN", 200_000)
    query = QUERIES["customer_summary"]
    tasks = collect_task_metrics(
        roomy_session,
        tmp_path / "log",
        lambda: query(roomy_session, busy_shop).collect(),
    )
    assert (
        45_000
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 55_000
    )
    assert (
        0
        < max(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )
        < 400_000
    )


def test_skewed_customer_is_split_into_tasks_sized_by_row_count(
    narrow_session, one_buyer, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2_000)
    monkeypatch.setattr(session, "ROWS_PER_SCAN", 2_000)
    narrow_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    query = QUERIES["customer_summary"]
    max_records = max_shuffle_records_per_task(
        narrow_session,
        tmp_path / "log",
        lambda: query(narrow_session, one_buyer).collect(),
    )
    assert 0 < max_records < 6_000


def test_session_config_is_restored_after_concurrent_jobs_fail(
    roomy_session, busy_shop
):
    def run_failing_job(_):
        with session.size_tasks_by_rows(items):
            items.count()
            raise ValueError(
                roomy_session.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
            )

    items = roomy_session.read.parquet(table_path(busy_shop, "shop_order_items"))
    original_conf = roomy_session.conf.getAll
    with pytest.raises(ValueError, match="false"):
        session.run_in_parallel(roomy_session, run_failing_job, range(4))
    assert roomy_session.conf.getAll == original_conf


def test_rfm_scores_bound_task_size_despite_large_partition_config(
    roomy_session, busy_shop, tmp_path
):
    def check_scores():
        assert_matches_sql(
            QUERIES["customer_rfm_scores"](roomy_session, busy_shop),
            busy_shop,
            sql.CUSTOMER_RFM_SCORES,
        )

    assert (
        0
        < max_shuffle_records_per_task(roomy_session, tmp_path / "log", check_scores)
        < 500_000
    )


def test_value_clusters_bound_task_size_despite_large_partition_config(
    roomy_session, busy_shop, tmp_path
):
    def check_clusters():
        customers = QUERIES["customer_value_clusters"](
            roomy_session, busy_shop
        ).collect()
        assert sorted(customer.customer_id for customer in customers) == list(
            range(2_000)
        )
        assert {customer.cluster_no for customer in customers} == set(range(5))
        assert min(customer.recency_days for customer in customers) == 0

    assert (
        0
        < max_shuffle_records_per_task(roomy_session, tmp_path / "log", check_clusters)
        < 500_000
    )
