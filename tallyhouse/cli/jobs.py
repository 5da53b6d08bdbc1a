"""Commands for the batch jobs. Each returns the rows to print, if any."""

import inspect
from collections.abc import Sequence
from datetime import date
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.orders import EXPORT_START_DATE
from tallyhouse.catalog import QUERIES
from tallyhouse.cli.options import (
    BronzePath,
    DatasetPath,
    LandingPath,
    GoldPath,
    Incremental,
    Multiline,
    OutputPath,
    InputPath,
    SilverPath,
)
from tallyhouse.errors import UsageError
from tallyhouse.plans import layout, publish
from tallyhouse.plans.bronze import ingest_bronze
from tallyhouse.plans.correction import apply_corrections
from tallyhouse.plans.curate import curate_extracts
from tallyhouse.plans.drift import load_by_header
from tallyhouse.plans.erasure import erase_inactive_customers
from tallyhouse.plans.gold import build_gold
from tallyhouse.plans.inspection import inspect_source_files
from tallyhouse.plans.medallion import run_medallion
from tallyhouse.plans.reconcile import reconcile_layers
from tallyhouse.plans.silver import SilverLayer, build_silver
from tallyhouse.quality.extracts import infer_extract_schemas
from tallyhouse.sources.feeds import read_rows
from tallyhouse.sources.sinks import publish_parquet


def medallion(
    spark: SparkSession,
    source: LandingPath,
    bronze: BronzePath,
    silver: SilverPath,
    gold: GoldPath,
    batches: Annotated[
        Sequence[str],
        "the batches to load, in this order; by default all, ordered by name",
    ] = (),
    replay_last: Annotated[
        bool, "load the last batch once more, and verify that gold keeps its lines"
    ] = False,
    incremental: Incremental = False,
) -> DataFrame:
    """Process all new batches through bronze, silver and gold, and reconcile the layers.

    After a failure, rerun the same command: it resumes the interrupted batch and skips completed ones.
    """
    runs = run_medallion(
        spark,
        source,
        bronze,
        silver,
        gold,
        batches,
        replay_last,
        incremental,
        strict=True,
    )
    return runs.orderBy("run_no")


def check_delivery(
    spark: SparkSession,
    source: Annotated[
        str, "a folder of CSV files, or one with a subfolder of them per batch"
    ],
    output: OutputPath,
    strict: Annotated[
        bool, "fail if a header departs from the declared columns"
    ] = False,
) -> DataFrame:
    """Validate the headers of source CSV files and copy malformed lines to quarantine."""
    return inspect_source_files(spark, source, output, strict)


def bronze(
    spark: SparkSession,
    source: LandingPath,
    bronze: BronzePath,
    batch: Annotated[
        str | None, "the batch to load; by default all that bronze lacks"
    ] = None,
    replace: Annotated[
        bool, "put the delivery in the place of the batch's earlier loads"
    ] = False,
) -> DataFrame:
    """Ingest source CSV files into bronze."""
    return ingest_bronze(spark, source, bronze, batch, replace).orderBy(
        "batch_id", "source_file"
    )


def bronze_by_header(
    spark: SparkSession, source: LandingPath, bronze: BronzePath
) -> DataFrame:
    """Ingest source CSV files into bronze by header name, and count the values a positional load would misread."""
    mismatches = load_by_header(spark, source, bronze)
    return (
        mismatches.groupBy("batch_id", "source_file", "column_name")
        .count()
        .orderBy("batch_id", "source_file")
    )


def correct(
    spark: SparkSession,
    corrections: Annotated[str, "a folder with the tables corrected_<entity>.parquet"],
    bronze: BronzePath,
    silver: SilverPath,
) -> DataFrame:
    """Replace faulty batches with corrected data, and count the outcomes in silver per entity."""
    outcomes = apply_corrections(spark, corrections, bronze, silver)
    return outcomes.groupBy("entity", "outcome").count().orderBy("entity", "outcome")


def erase_dormant(
    spark: SparkSession,
    bronze: BronzePath,
    silver: SilverPath,
    gold: GoldPath,
    cutoff: Annotated[
        date,
        "customers who have neither signed up nor ordered since this day are dormant",
    ],
) -> None:
    """Erase inactive customers' names and emails in all layers, and print the old folders that must be deleted."""
    for path in erase_inactive_customers(spark, bronze, silver, gold, cutoff).leftovers:
        print(path)


def silver(
    spark: SparkSession,
    bronze: BronzePath,
    silver: SilverPath,
    withdraw: Annotated[
        bool, "take a stored row out while its newest version lacks a parent"
    ] = False,
) -> DataFrame:
    """Update silver and its rejected records from bronze, and account for every bronze row."""
    return build_silver(spark, bronze, silver, withdraw).orderBy("entity")


def rejects(spark: SparkSession, silver: SilverPath) -> DataFrame:
    """Count the rejected records stored in silver per entity and reason."""
    return SilverLayer(spark, silver).reject_counts().orderBy("entity", "reject_reason")


def gold(
    spark: SparkSession,
    silver: SilverPath,
    gold: GoldPath,
    incremental: Incremental = False,
) -> DataFrame:
    """Publish the sales detail and its monthly summary from silver."""
    return build_gold(spark, silver, gold, incremental).orderBy(
        "order_month", "category"
    )


def reconcile(
    spark: SparkSession,
    bronze: BronzePath,
    silver: SilverPath,
    gold: GoldPath,
    report: Annotated[
        str | None,
        "the folder for the CSV report; by default reconciliation inside gold",
    ] = None,
) -> DataFrame:
    """Reconcile bronze, silver and gold, write the report, and raise an error if any check fails."""
    return reconcile_layers(spark, bronze, silver, gold, report, strict=True)


def curate(spark: SparkSession, source: LandingPath, output: OutputPath) -> DataFrame:
    """Clean and validate CSV extracts as a single load, writing curated rows as Parquet and rejects as JSON."""
    return curate_extracts(spark, source, output).unpivot([], None, "figure", "rows")


def publish_analytics(
    spark: SparkSession,
    source: Annotated[
        str,
        "a folder with clean customers.csv, products.csv, orders.csv and order_items.csv",
    ],
    output: OutputPath,
    multiline: Multiline = False,
) -> DataFrame:
    """Publish the sales detail and four reports as Parquet."""
    return publish.publish_sales_analytics(spark, source, output, multiline)


def publish_waterfall(
    spark: SparkSession, data: DatasetPath, output: OutputPath
) -> DataFrame:
    """Publish the sales detail with every source column, and the waterfall from list price to profit."""
    return publish.publish_price_waterfall(spark, data, output).orderBy(
        "order_month", "category"
    )


def export_orders(
    spark: SparkSession,
    source: Annotated[str, "a clean CSV extract of orders"],
    output: OutputPath,
    since: Annotated[
        date, f"the first order date to export (default: {EXPORT_START_DATE})"
    ] = EXPORT_START_DATE,
    multiline: Multiline = False,
) -> DataFrame:
    """Publish recent online orders from an extract as Parquet."""
    return publish.export_selected_orders(spark, source, output, since, multiline)


def rank_categories(
    spark: SparkSession,
    items: Annotated[str, "a CSV extract of order items"],
    products: Annotated[str, "a CSV extract of products"],
    multiline: Multiline = False,
) -> DataFrame:
    """Rank product categories by revenue and flag those with high unit volume."""
    return publish.report_categories(spark, items, products, multiline).ranking


def describe_csv(
    spark: SparkSession,
    sources: Annotated[Sequence[str], "CSV files or folders"],
    multiline: Multiline = False,
) -> DataFrame:
    """Infer column names and types for CSV files with no declared schema."""
    return infer_extract_schemas(
        spark, {source: source for source in sources}, multiline
    )


def rebalance(
    spark: SparkSession,
    source: InputPath,
    output: OutputPath,
    file_rows: Annotated[
        int, f"the rows per spread file (default: {layout.ROWS_PER_FILE})"
    ] = layout.ROWS_PER_FILE,
    multiline: Multiline = False,
) -> DataFrame:
    """Repartition a table into evenly sized Parquet files, then compact them into a quarter as many files."""
    df = read_rows(spark, source, multiline=multiline)
    return layout.rebalance(df, output, file_rows).orderBy("layout", "file_no")


def query(
    spark: SparkSession,
    name: Annotated[str, "one of the names that the command queries lists"],
    data: DatasetPath,
    output: Annotated[
        str | None, "a folder to overwrite with the whole result, as Parquet"
    ] = None,
    keep: Annotated[
        str | None, "a new folder in which a model keeps what it has learned"
    ] = None,
) -> DataFrame:
    """Run a named report, audit or model on a dataset folder."""
    if name not in QUERIES:
        raise UsageError(f"there is no query named {name}")
    if keep and "location" not in inspect.signature(QUERIES[name]).parameters:
        raise UsageError(f"{name} learns nothing that could be kept")
    result = QUERIES[name](spark, data, **({"location": keep} if keep else {}))
    return publish_parquet(result, output).rows if output else result


def queries() -> None:
    """List the named reports, audits and models."""
    for name, query_fn in sorted(QUERIES.items()):
        print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
