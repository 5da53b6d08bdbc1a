"""Anonymise the names and emails of inactive customers in all layers without changing sales figures."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.sales import control_totals
from tallyhouse.entities import CUSTOMERS, ORDERS
from tallyhouse.errors import VerificationError
from tallyhouse.functions.text import is_email
from tallyhouse.operators.diff import verify_same_rows
from tallyhouse.operators.joins import join_lookup, hint_merge_join_if_large, union_all
from tallyhouse.plans.bronze import BronzeLayer
from tallyhouse.plans.gold import DETAIL_TABLE, GoldLayer
from tallyhouse.plans.silver import SilverLayer
from tallyhouse.runtime.metrics import observe_metrics
from tallyhouse.runtime.scratch import staged
from tallyhouse.runtime.session import run_in_parallel
from tallyhouse.sources.table_files import rebalance_by_partition
from tallyhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Placeholders for erased values. Valid emails stay valid and invalid ones invalid, preserving validation results.
ANONYMISED_VALUES = {
    "customer_name": "'Erased'",
    "email": f"IF({is_email(CUSTOMERS.standard_forms['email'])}, 'erased@erased.example', 'erased')",
}


@dataclass(frozen=True)
class ErasureResult:
    """The rewritten tables and their changed row counts, keyed by table name.

    ``leftovers`` lists orphaned directories from earlier runs that still contain the erased values. No table version
    references them, but their owner must delete them.
    """

    tables: dict[str, VersionedTable]
    erased_rows: dict[str, int]
    leftovers: list[str]

    def identities(self) -> DataFrame:
        """Return current row counts grouped by table, customer ID, name and email."""
        table_dfs = (
            table.read().withColumn("table_name", F.lit(name))
            for name, table in self.tables.items()
        )
        keys = ["table_name", CUSTOMERS.key, *ANONYMISED_VALUES]
        identity_dfs = (
            df.select([key for key in keys if key in df.columns]) for df in table_dfs
        )
        return (
            union_all(identity_dfs, fill_missing=True)
            .groupBy(keys)
            .agg(F.expr("count(*) AS row_count"))
        )


def get_active_customer_ids(silver: SilverLayer, cutoff: date) -> DataFrame:
    """Return the IDs of customers who signed up or ordered on or after ``cutoff``, regardless of order status."""
    recent_id_dfs = (
        silver.tables[entity]
        .read()
        .where(F.col(date_column) >= cutoff)
        .select(CUSTOMERS.key)
        for entity, date_column in {
            CUSTOMERS: "signup_date",
            ORDERS: "order_date",
        }.items()
    )
    return union_all(recent_id_dfs).distinct()


def erase_inactive_customers(
    spark: SparkSession, bronze_dir: str, silver_dir: str, gold_dir: str, cutoff: date
) -> ErasureResult:
    """Anonymise customers not returned by ``get_active_customer_ids``, including rows with a null ID.

    Rerunning changes no values. Earlier versions expire only after row counts and gold totals are verified unchanged.
    """
    silver = SilverLayer(spark, silver_dir)
    detail = GoldLayer(spark, gold_dir).detail
    tables = {
        "bronze_customers": BronzeLayer(spark, bronze_dir).tables[CUSTOMERS],
        "silver_customers": silver.tables[CUSTOMERS],
        "customer_rejects": silver.rejects[CUSTOMERS],
        DETAIL_TABLE: detail,
    }
    totals_before = control_totals(detail.read())
    with staged(
        get_active_customer_ids(silver, cutoff), "active-customers"
    ) as staged_ids:
        active_ids = hint_merge_join_if_large(staged_ids)
        erased_counts = dict(
            zip(
                tables,
                run_in_parallel(
                    spark, lambda table: _erase(table, active_ids), tables.values()
                ),
            )
        )
    verify_same_rows(
        totals_before, control_totals(detail.read()), "gold's totals after the erasure"
    )
    orphaned_paths = [
        path for table in tables.values() for path in table.expire(keep=1)
    ]
    log.info("erased rows: %s", erased_counts)
    if orphaned_paths:
        log.warning(
            "%d folders of earlier runs still hold erased values, and must be deleted",
            len(orphaned_paths),
        )
    return ErasureResult(tables, erased_counts, orphaned_paths)


def _erase(table: VersionedTable, active_ids: DataFrame) -> int:
    base_version = table.latest
    masking_exprs = {
        name: f"IF(_is_active OR {name} IS NULL, {name}, {placeholder})"
        for name, placeholder in ANONYMISED_VALUES.items()
        if name in base_version.schema.names
    }
    flagged_df = join_lookup(
        table.read(),
        active_ids.selectExpr("*", "true AS _is_active"),
        CUSTOMERS.key,
        "left",
    )
    change_condition = " OR ".join(
        f"{name} != {expr}" for name, expr in masking_exprs.items()
    )
    flagged_df, observation = observe_metrics(
        rebalance_by_partition(flagged_df, base_version.layout),
        {"erased": f"count_if({change_condition})"},
    )
    anonymised_df = flagged_df.withColumns(
        {name: F.expr(expr) for name, expr in masking_exprs.items()}
    ).drop("_is_active")
    if (
        table.overwrite(anonymised_df, base_version.partition_by).row_count
        != base_version.row_count
    ):
        raise VerificationError(
            f"the erasure changed the number of rows of {table.path}"
        )
    return observation.get["erased"]
