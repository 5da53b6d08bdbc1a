"""End-to-end tests that run jobs through the CLI with on-disk inputs and outputs, as in production."""

import json
import math
from decimal import Decimal

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.cli.main import COMMANDS, main
from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tallyhouse.plans.publish import report_categories
from tallyhouse.sources.csv import write_csv
from tallyhouse.sources.dataset import read_table, table_path
from tallyhouse.sources.versioned import VersionedTable
from tests.shop import (
    FIRST_BATCH,
    SALES_AFTER_FIRST,
    SALES_AFTER_SECOND,
    SECOND_BATCH,
    deliver,
    collect_sales,
)
from tests.support import to_multiset

# Synthetic extracts that need no cleaning.
CLEAN_BATCH = {
    CUSTOMERS: ["1,Ana Ruiz,ana@example.com,Oslo,N,2025-01-05,Plus"],
    PRODUCTS: FIRST_BATCH[PRODUCTS],
    ORDERS: [
        "10,1,2026-01-09,Completed,Web",
        "11,1,2026-01-10,Shipped,Mobile",
        "12,1,2026-03-01,Pending,Web",
        "13,1,2026-03-02,Cancelled,Web",
        "14,,2026-03-03,Pending,web",
    ],
    ORDER_ITEMS: [
        "1,10,1,1,10.00,0",
        "2,11,2,1,20.00,0",
        "3,12,2,4,20.00,50",
        "4,13,1,10000,10.00,0",
    ],
}


@pytest.fixture
def run(spark):
    """Provide a CLI runner that takes options as keyword arguments and returns the exit code."""

    def run_command(command, *flags, **options):
        return main(
            [command, *flags, *(f"--{name}={value}" for name, value in options.items())]
        )

    return run_command


@pytest.fixture
def layers(tmp_path):
    return {layer: tmp_path / layer for layer in ("bronze", "silver", "gold")}


def read_sorted_rows(spark, path, *columns):
    return sorted(spark.read.parquet(str(path)).select(*columns).collect())


def test_every_command_prints_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([name.replace("_", "-"), "--help"])
        assert "usage: tallyhouse" in capsys.readouterr().out


def test_medallion_processes_batches_in_given_order(spark, run, layers, tmp_path):
    deliver(tmp_path / "in/initial", FIRST_BATCH)
    deliver(tmp_path / "in/delta", SECOND_BATCH)
    assert (
        run(
            "medallion",
            "--batches",
            "initial",
            "delta",
            "--replay-last",
            source=tmp_path / "in",
            **layers,
        )
        == 0
    )
    assert (
        collect_sales(
            VersionedTable(spark, layers["gold"] / "gold_sales_detail").read()
        )
        == SALES_AFTER_SECOND
    )
    runs_df = (
        VersionedTable(spark, layers["gold"] / "runs")
        .read()
        .select("run_no", "batch_id", "gold_rows")
    )
    assert to_multiset(runs_df) == to_multiset(
        [(1, "initial", 3), (2, "delta", 4), (3, "delta", 4)]
    )


def test_layers_run_separately_and_reconcile_detects_stale_gold(
    spark, run, layers, tmp_path, capsys
):
    bronze, silver, gold = layers.values()
    assert (
        run("bronze", source=deliver(tmp_path / "may", FIRST_BATCH), bronze=bronze) == 0
    )
    assert run("silver", bronze=bronze, silver=silver) == 0
    assert run("gold", silver=silver, gold=gold) == 0
    assert (
        collect_sales(VersionedTable(spark, gold / "gold_sales_detail").read())
        == SALES_AFTER_FIRST
    )
    assert (
        run("rejects", silver=silver) == 0
        and "unknown_product_id" in capsys.readouterr().out
    )

    deliver(tmp_path / "inbox/june", SECOND_BATCH)
    assert run("stream-csv", inbox=tmp_path / "inbox", bronze=bronze) == 0
    assert run("silver", bronze=bronze, silver=silver) == 0
    assert run("reconcile", **layers) == 1
    assert run("gold", "--incremental", silver=silver, gold=gold) == 0
    assert run("reconcile", **layers) == 0


def test_strict_delivery_check_fails_on_reordered_columns(spark, run, tmp_path):
    source = deliver(tmp_path / "in", FIRST_BATCH)
    assert (
        run("check-delivery", "--strict", source=source, output=tmp_path / "out") == 0
    )

    # Synthetic file with deliberately reversed columns.
    (tmp_path / "in/orders_south.csv").write_text(
        ",".join(ORDERS.columns[::-1]) + "\nWeb,Pending,2026-01-10,1,20\n"
    )
    assert (
        run("check-delivery", "--strict", source=source, output=tmp_path / "out") == 1
    )
    assert read_sorted_rows(spark, tmp_path / "out/headers", "verdict") == [
        ("ok",)
    ] * 4 + [("reordered",)]
    assert read_sorted_rows(
        spark, tmp_path / "out/quarantine", "problem", "bad_column"
    ) == [("bad_number", "order_id")]


def test_curate_validates_latest_record_per_key(spark, run, tmp_path):
    deliver(tmp_path / "in/1", FIRST_BATCH)
    deliver(tmp_path / "in/2", SECOND_BATCH)
    assert run("curate", source=tmp_path / "in", output=tmp_path) == 0
    assert read_sorted_rows(spark, tmp_path / "curated/orders", "order_id") == [
        (11,),
        (12,),
        (13,),
        (15,),
    ]
    lines = (
        line
        for file in tmp_path.glob("rejects/orders/*.json")
        for line in file.read_text().splitlines()
    )
    reasons = {row["order_id"]: row["reject_reason"] for row in map(json.loads, lines)}
    assert reasons == {10: "missing_sales_channel", 14: "invalid_order_date"}
    count_columns = (
        f"orders_{metric}" for metric in ("raw", "duplicates", "valid", "rejected")
    )
    assert read_sorted_rows(spark, tmp_path / "quality_summary", *count_columns) == [
        (8, 2, 4, 2)
    ]


def test_publish_analytics_writes_reports_and_registers_sql_view(
    spark, run, tmp_path, caplog
):
    assert (
        run(
            "publish-analytics",
            source=deliver(tmp_path / "in", CLEAN_BATCH),
            output=tmp_path,
        )
        == 0
    )
    assert "4 items, 4 joined, 3 not cancelled" in caplog.text
    assert read_sorted_rows(spark, tmp_path / "customer_summary", "*") == [(1, 3, 70)]
    expected_growth = [
        ("2026-01", 30, None, None),
        ("2026-03", 40, 30, Decimal("33.3333")),
    ]
    assert read_sorted_rows(spark, tmp_path / "monthly_growth", "*") == expected_growth
    assert spark.sql("SELECT sum(profit) FROM gold_sales_detail").first()[0] == 6


def test_export_orders_keeps_recent_online_sales(spark, run, tmp_path):
    source = f"{deliver(tmp_path / 'in', CLEAN_BATCH)}/orders.csv"
    assert run("export-orders", source=source, output=tmp_path / "out") == 0
    assert read_sorted_rows(spark, tmp_path / "out", "order_id", "status_group") == [
        (11, "FULFILLED"),
        (12, "OTHER"),
    ]
    assert (
        run("export-orders", source=source, output=tmp_path / "out", since="2026-01-11")
        == 0
    )
    assert read_sorted_rows(spark, tmp_path / "out", "order_id") == [(12,)]


def test_job_does_not_overwrite_its_input(run, tmp_path):
    source = f"{deliver(tmp_path, CLEAN_BATCH)}/orders.csv"
    assert [
        run("export-orders", source=source, output=output)
        for output in (tmp_path, source)
    ] == [1, 1]
    assert (
        len(list(tmp_path.glob("*.csv"))) == 4 and (tmp_path / "orders.csv").is_file()
    )


@pytest.mark.parametrize(
    "write", [write_csv, lambda df, path: df.write.csv(path, header=True)]
)
def test_job_does_not_overwrite_spark_written_input_directory(
    spark, run, datasets, tmp_path, write
):
    source = tmp_path / "orders"
    write(read_table(spark, datasets["tangled"], "shop_orders"), str(source))
    original_contents = {file: file.read_bytes() for file in source.iterdir()}
    assert [
        run("export-orders", source=source, output=output)
        for output in (source, tmp_path)
    ] == [1, 1]
    assert original_contents == {file: file.read_bytes() for file in source.iterdir()}
    assert [
        run("export-orders", source=source, output=tmp_path / "out") for _ in range(2)
    ] == [0, 0]


def test_numeric_category_strings_remain_distinct(spark, tmp_path):
    source_dir = deliver(
        tmp_path,
        {**CLEAN_BATCH, PRODUCTS: ["1,Mug,007,,4.00,10.00", "2,Kite,7,,12.00,20.00"]},
    )
    report = report_categories(
        spark, f"{source_dir}/order_items.csv", f"{source_dir}/products.csv"
    )
    assert report.ranking.select("category", "units").collect() == [
        ("007", 10001),
        ("7", 5),
    ]


def test_bronze_by_header_handles_schema_drift(spark, run, tmp_path):
    # Synthetic file with reordered, missing and extra columns.
    source = deliver(tmp_path / "in", {ORDERS: CLEAN_BATCH[ORDERS][:1]})
    (tmp_path / "in/orders_south.csv").write_text(
        ' Customer_ID,order_id,note\n1,20,"a, ""b"""\ntwo,21\n'
    )
    for _ in range(2):
        assert run("bronze-by-header", source=source, bronze=tmp_path) == 0
    orders_df, undeclared_df = (
        VersionedTable(spark, tmp_path / name).read()
        for name in ("orders", "undeclared_fields")
    )
    assert to_multiset(orders_df.select(ORDERS.columns[:3])) == to_multiset(
        [(10, 1, "2026-01-09"), (20, 1, None), (21, None, None)]
    )
    assert undeclared_df.select("column_name", "text").collect() == [("note", 'a, "b"')]


def test_table_overwrite_requires_flag_to_replace_schema(spark, run, tmp_path, capsys):
    table = tmp_path / "table"
    narrow_csv = tmp_path / "narrow.csv"
    wide_csv = tmp_path / "wide.csv"
    narrow_csv.write_text("id\n1\n")
    wide_csv.write_text("id,city\n2,Rome\n")
    assert [
        run("table-overwrite", table=table, source=source)
        for source in (narrow_csv, narrow_csv, wide_csv)
    ] == [0, 0, 1]
    assert run("table-overwrite", "--replace-schema", table=table, source=wide_csv) == 0
    assert "|2|WRITE|Overwrite|NULL|1|" in capsys.readouterr().out.replace(" ", "")
    assert [
        VersionedTable(spark, table).read(version).collect() for version in (1, 2)
    ] == [[(1,)], [(2, "Rome")]]


def test_ranks_categories_from_csv_without_explicit_schema(run, tmp_path, capsys):
    source_dir = deliver(tmp_path, CLEAN_BATCH)
    assert (
        run(
            "rank-categories",
            items=f"{source_dir}/order_items.csv",
            products=f"{source_dir}/products.csv",
        )
        == 0
    )
    assert run("describe-csv", sources=f"{source_dir}/orders.csv") == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|Home|10001|100010.0|2|1|true|\n|Toys|5|100.0|2|2|false|" in stdout
    assert "|customer_id|2|4|int|" in stdout and "|order_date|3|5|date|" in stdout


@pytest.mark.parametrize("dataset", ["sf0.01", "tangled", "empty"])
def test_rebalance_partitions_evenly_and_preserves_rows(
    spark, run, datasets, tmp_path, dataset
):
    items = to_multiset(read_table(spark, datasets[dataset], "shop_order_items"))
    assert (
        run(
            "rebalance",
            source=table_path(datasets[dataset], "shop_order_items"),
            output=tmp_path,
        )
        == 0
    )
    assert all(
        to_multiset(spark.read.parquet(str(tmp_path / layout))) == items
        for layout in ("spread", "compact")
    )

    report = sorted(
        QUERIES["order_items_rebalance"](spark, datasets[dataset]).collect()
    )
    assert [row[:2] for row in report] == [
        ("compact", 0),
        ("compact", 1),
        *(("spread", n) for n in range(8)),
    ]
    compact_counts = [row.row_count for row in report[:2]]
    spread_counts = [row.row_count for row in report[2:]]
    assert sum(compact_counts) == sum(spread_counts) == items.total()
    assert all(
        math.isclose(row_count, items.total() / 8, rel_tol=0.05, abs_tol=10)
        for row_count in spread_counts
    )


def test_versioned_table_lifecycle(spark, run, tmp_path, capsys):
    table = tmp_path / "table"
    initial_csv = tmp_path / "initial.csv"
    changes_csv = tmp_path / "changes.csv"
    initial_csv.write_text("customer_id,city\n1,Oslo\n5000000000,Lima\n")
    changes_csv.write_text("customer_id,city,source_system\n1,Rome,crm\n2,,crm\n")
    assert run("table-append", table=table, source=initial_csv) == 0
    assert run("table-append", table=table, source=changes_csv) == 1
    assert (
        run(
            "table-merge",
            "--allow-new-columns",
            table=table,
            source=changes_csv,
            key="customer_id",
        )
        == 0
    )
    assert run("table-diff", table=table, key="customer_id") == 0
    assert "|1|Oslo|Rome|" in capsys.readouterr().out.replace(" ", "")

    assert (
        run("table-restore", table=table, version=0)
        == run("table-compact", table=table)
        == 0
    )
    assert (
        run("table-expire", table=table, keep=1) == 0
        and len(list(table.rglob("*.parquet"))) == 1
    )
    assert (
        run("table-show", table=table),
        run("table-show", table=table, version=1),
    ) == (0, 1)
    assert to_multiset(VersionedTable(spark, table).read()) == to_multiset(
        [(1, "Oslo"), (5_000_000_000, "Lima")]
    )


@pytest.mark.parametrize(
    ("command", "options", "table"),
    [
        ("stream-lines", ["bronze"], "bronze/orders"),
        ("stream-quarantine", ["entity", "output"], "quarantine"),
        ("stream-dedupe", ["entity", "output"], "versions"),
        ("stream-customers", ["data", "output"], "customers"),
        ("stream-sales", ["data", "output"], "monthly_category"),
        ("stream-order-status", ["output"], "daily_status"),
        ("stream-matches", ["output"], "matches"),
        ("stream-medallion", ["bronze", "silver", "gold"], "gold/gold_sales_detail"),
    ],
)
def test_streaming_command_populates_target_table(
    spark, run, datasets, layers, tmp_path, command, options, table
):
    option_values = {
        "entity": "customers",
        "data": datasets["tangled"],
        "output": tmp_path,
        **layers,
    }
    assert (
        run(
            command,
            inbox=datasets["tangled"],
            **{name: option_values[name] for name in options},
        )
        == 0
    )
    assert VersionedTable(spark, tmp_path / table).latest.row_count > 0


def test_named_query_can_be_listed_run_and_saved(
    spark, run, datasets, tmp_path, capsys
):
    assert run("queries") == 0 and "sales_totals" in capsys.readouterr().out
    assert (
        run("query", name="sales_totals", data=datasets["sf0.001"], output=tmp_path)
        == 0
    )
    assert (
        read_sorted_rows(spark, tmp_path, "*")
        == QUERIES["sales_totals"](spark, datasets["sf0.001"]).collect()
    )


def test_invalid_argument_fails_with_error_message(run, tmp_path, caplog):
    assert run("query", name="nonsense", data=tmp_path) == 1
    assert run("bronze", source=tmp_path / "missing", bronze=tmp_path) == 1
    assert run("stream-dedupe", inbox=tmp_path, entity="invoices", output=tmp_path) == 1
    assert all(word in caplog.text for word in ("nonsense", "missing", "invoices"))
