"""Reconciliation checks across the layers: row counts, keys, nulls, referential integrity and financial totals.

All metrics for a table are computed in one aggregation. Actual and expected values are then matched in Spark.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import (
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
    EntityTables,
)
from tallyhouse.errors import VerificationError
from tallyhouse.functions.money import TOTAL_TYPE, to_amount
from tallyhouse.functions.orders import IS_CANCELLED, IS_SALE
from tallyhouse.operators.joins import join_lookup, hint_merge_join_if_large, union_all
from tallyhouse.operators.profile import count_rows_per_key
from tallyhouse.plans.bronze import BronzeLayer
from tallyhouse.plans.gold import DETAIL_TABLE, MONTHLY_TABLE, GoldLayer
from tallyhouse.plans.silver import SilverLayer
from tallyhouse.quality.rejects import count_key_rows_by_layer
from tallyhouse.sources.csv import read_extract, write_csv

log = logging.getLogger(__name__)

NO_EXPECTED_VALUE = "'-'"
TOTALS = {
    "total_gross": "gross_sales",
    "total_net": "net_sales",
    "total_profit": "profit",
}


class CheckMetric(NamedTuple):
    """SQL aggregates for a check's actual value, expected value or both. An omitted one may come from another table."""

    subject: str
    check_name: str
    actual: str = "NULL"
    expected: str = "NULL"


def _compute_metrics(df: DataFrame, metrics: Sequence[CheckMetric]) -> DataFrame:
    structs = ", ".join(
        f"struct('{subject}' AS subject, '{name}' AS check_name, string({actual}) AS actual,"
        f" string({expected}) AS expected)"
        for subject, name, actual, expected in metrics
    )
    return df.selectExpr(f"array({structs}) AS figures").selectExpr("inline(figures)")


def _sum_expr(measure: str) -> str:
    return f"CAST(nvl(sum({measure}), 0) AS {TOTAL_TYPE})"


def _compute_entity_metrics(
    entity: Entity, bronze: EntityTables, silver: EntityTables, rejects: EntityTables
) -> Iterator[DataFrame]:
    name, key = entity.name, entity.key
    row_counts = ", ".join(
        f"string(nvl(sum({layer}), 0))"
        for layer in ("in_bronze", "in_silver", "in_rejects")
    )
    keys_found = f"count_if({key} IS NOT NULL AND in_silver + in_rejects > 0)"
    required_columns = [
        column for column in entity.columns if f"missing_{column}" in entity.rules
    ]
    yield _compute_metrics(
        count_key_rows_by_layer(
            bronze[entity], silver[entity], rejects[entity], key, required_columns
        ),
        [
            CheckMetric(
                name, "row_counts", f"concat_ws(' / ', {row_counts})", NO_EXPECTED_VALUE
            ),
            CheckMetric(
                name,
                "key_accounting",
                keys_found,
                f"count_if({key} IS NOT NULL AND in_bronze > 0)",
            ),
            CheckMetric(
                name,
                "duplicate_keys",
                "nvl(sum(in_silver), 0) - count_if(in_silver > 0)",
                "0",
            ),
            *(
                CheckMetric(name, f"null_{column}", f"nvl(sum(null_{column}), 0)", "0")
                for column in required_columns
            ),
        ],
    )
    for parent in entity.parents:
        parent_keys = hint_merge_join_if_large(silver[parent].select(parent.key))
        orphans = count_rows_per_key(silver[entity], parent.key).join(
            parent_keys, parent.key, "left_anti"
        )
        check_name = f"without_{parent.key.removesuffix('_id')}"
        yield _compute_metrics(
            orphans, [CheckMetric(name, check_name, "nvl(sum(row_count), 0)", "0")]
        )


def _recompute_sales(silver: EntityTables) -> DataFrame:
    """Recompute the sales lines from silver as an independent check, without reusing gold's joins or formulas."""
    sale_order_ids = hint_merge_join_if_large(
        silver[ORDERS].where(IS_SALE).select("order_id")
    )
    costs = hint_merge_join_if_large(
        silver[PRODUCTS].select("product_id", "cost_price")
    )
    items_with_cost = join_lookup(
        join_lookup(silver[ORDER_ITEMS], sale_order_ids, "order_id", "left_semi"),
        costs,
        "product_id",
        "left",
    )
    return (
        items_with_cost.selectExpr(
            "*", f"{to_amount('unit_price * quantity')} AS gross_sales"
        )
        .selectExpr(
            "*",
            "gross_sales - round(unit_price * discount_pct * quantity * 0.01, 4) AS net_sales",
        )
        .selectExpr("*", f"{to_amount('net_sales - cost_price * quantity')} AS profit")
    )


def _compute_gold_metrics(
    silver: EntityTables, detail: DataFrame, monthly: DataFrame
) -> Iterator[DataFrame]:
    def build_total_metrics(subject: str, field: str) -> list[CheckMetric]:
        return [
            CheckMetric(subject, name, **{field: _sum_expr(measure)})
            for name, measure in TOTALS.items()
        ]

    yield _compute_metrics(
        detail,
        [
            CheckMetric(
                DETAIL_TABLE, "cancelled_rows", f"count_if({IS_CANCELLED})", "0"
            ),
            CheckMetric(DETAIL_TABLE, "row_parity", actual="count(*)"),
            *build_total_metrics(DETAIL_TABLE, "actual"),
            *build_total_metrics(MONTHLY_TABLE, "expected"),
        ],
    )
    row_parity = CheckMetric(DETAIL_TABLE, "row_parity", expected="count(*)")
    yield _compute_metrics(
        _recompute_sales(silver),
        [row_parity, *build_total_metrics(DETAIL_TABLE, "expected")],
    )
    yield _compute_metrics(monthly, build_total_metrics(MONTHLY_TABLE, "actual"))


def run_reconciliation_checks(
    bronze: EntityTables,
    silver: EntityTables,
    rejects: EntityTables,
    detail: DataFrame,
    monthly: DataFrame,
) -> DataFrame:
    """Return one row per check: ``subject``, ``check_name``, ``actual``, ``expected``, ``status`` (PASS/FAIL/INFO)."""
    metric_dfs = [
        df
        for entity in ENTITIES
        for df in _compute_entity_metrics(entity, bronze, silver, rejects)
    ]
    checks = (
        union_all([*metric_dfs, *_compute_gold_metrics(silver, detail, monthly)])
        .groupBy("subject", "check_name")
        .agg(F.expr("max(actual) AS actual"), F.expr("max(expected) AS expected"))
    )
    status = f"CASE expected WHEN {NO_EXPECTED_VALUE} THEN 'INFO' WHEN actual THEN 'PASS' ELSE 'FAIL' END"
    return checks.selectExpr("*", f"{status} AS status")


def get_failed_checks(report: DataFrame) -> DataFrame:
    """Return the report's failed checks, with the total failure count on each row."""
    failed = report.where("status = 'FAIL'").drop("status")
    return failed.withColumn(
        "failed_checks", failed.selectExpr("int(count(*))").scalar()
    )


def reconcile_layers(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
    report_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reconcile the layers and overwrite the report as a single CSV file, by default in ``gold_dir/reconciliation``.

    Logs the number of failed checks. With ``strict``, any failure raises ``VerificationError`` after the write.
    """
    silver = SilverLayer(spark, silver_dir)
    gold = GoldLayer(spark, gold_dir)
    rejects = EntityTables(lambda entity: silver.rejects[entity].read())
    checks = run_reconciliation_checks(
        BronzeLayer(spark, bronze_dir).read(),
        silver.read(),
        rejects,
        gold.detail.read(),
        gold.monthly.read(),
    )
    report_dir = report_dir or f"{gold_dir}/reconciliation"
    write_csv(
        checks.coalesce(1).sortWithinPartitions("subject", "check_name"), report_dir
    )
    report = read_extract(spark, report_dir, dict(checks.dtypes))
    failure_count = report.where("status = 'FAIL'").count()
    log.log(
        logging.WARNING if failure_count else logging.INFO,
        "%d checks failed; report in %s",
        failure_count,
        report_dir,
    )
    if failure_count and strict:
        raise VerificationError("the layers do not reconcile")
    return report
