"""Audits of typed extracts for issues that row-level validation cannot detect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType

from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, EntityTables
from tallyhouse.functions.money import TOTAL_TYPE, percent_of
from tallyhouse.functions.text import literal, quoted
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.profile import profile_orphans
from tallyhouse.operators.quantiles import lower_median
from tallyhouse.runtime.session import run_in_parallel
from tallyhouse.sources.csv import read_extract

RELATIONSHIPS = {
    "order_customer": (ORDERS, CUSTOMERS),
    "item_order": (ORDER_ITEMS, ORDERS),
    "item_product": (ORDER_ITEMS, PRODUCTS),
}


def count_orphans(tables: EntityTables) -> DataFrame:
    """Count the orphan rows that an inner join would silently drop, per parent-child relationship."""
    return union_all(
        profile_orphans(tables[child], tables[parent], parent.key).selectExpr(
            f"'{name}' AS relationship", "*"
        )
        for name, (child, parent) in RELATIONSHIPS.items()
    )


def find_price_outliers(items_df: DataFrame, factor: int = 3) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their product's exact lower median price."""
    prices_df = items_df.select("order_item_id", "product_id", "unit_price")
    valid_df = prices_df.where("product_id IS NOT NULL AND unit_price > 0")
    joined_df = join_lookup(
        valid_df,
        lower_median(valid_df, "product_id", "unit_price", "median_price"),
        "product_id",
    )
    outliers_df = joined_df.where(
        f"unit_price > {factor} * median_price OR {factor} * unit_price < median_price"
    )
    return outliers_df.selectExpr(
        "*", "IF(unit_price > median_price, 'high', 'low') AS direction"
    )


def compare_rounded_totals(sales_df: DataFrame) -> DataFrame:
    """Compare reported gross, net and profit with totals that are rounded once instead of per line item."""
    exact_gross = "quantity * unit_price"
    exact_net = percent_of(exact_gross, "100 - discount_pct")
    formulas = {
        "gross": ("gross_sales", exact_gross),
        "net": ("net_sales", exact_net),
        "profit": ("profit", f"{exact_net} - quantity * cost_price"),
    }
    metric_structs = ", ".join(
        f"""struct(
            '{metric}' AS metric, count({reported}) AS line_count,
            CAST(nvl(sum({reported}), 0) AS {TOTAL_TYPE}) AS detail_total,
            CAST(nvl(sum(IF({reported} IS NULL, NULL, {exact})), 0) AS {TOTAL_TYPE}) AS recomputed_total)"""
        for metric, (reported, exact) in formulas.items()
    )
    totals_df = sales_df.selectExpr(f"array({metric_structs}) AS metrics").selectExpr(
        "inline(metrics)"
    )
    return totals_df.selectExpr(
        "*", f"CAST(detail_total - recomputed_total AS {TOTAL_TYPE}) AS difference"
    )


def infer_extract_schemas(
    spark: SparkSession, extract_paths: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Return each column's ordinal, non-null count and inferred type for named CSV extracts with no declared schema.

    Types are inferred from all rows because sampling could miss an ID that requires 64 bits.
    """

    def profile_extract(name: str) -> DataFrame:
        extract_df = read_extract(spark, extract_paths[name], multiline=multiline)
        return _describe_inferred_columns(extract_df).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(run_in_parallel(spark, profile_extract, extract_paths))


def _describe_inferred_columns(extract_df: DataFrame) -> DataFrame:
    column_structs = ", ".join(
        f"""struct({literal(field.name)} AS column_name, {ordinal} AS ordinal,
            count({quoted(field.name)}) AS filled_rows, '{_simplify_type(field.dataType)}' AS inferred_type)"""
        for ordinal, field in enumerate(extract_df.schema, start=1)
    )
    return extract_df.agg(F.expr(f"array({column_structs}) AS found")).selectExpr(
        "inline(found)"
    )


def _simplify_type(data_type: DataType) -> str:
    if isinstance(data_type, (IntegralType, DateType)):
        return data_type.simpleString()
    return "double" if isinstance(data_type, NumericType) else "string"
