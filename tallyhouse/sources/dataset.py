"""Readers for the retail dataset, a directory with one Parquet file or subdirectory per table.

``shop_<entity>``        typed extracts with one row per key
``raw_<entity>``         the load history of an uncleaned batch feed
``corrected_<entity>``   batches of that feed that were redelivered in full
``customer_changes``     a CDC feed of full customer row images
``landing_lines``        raw CSV text, one row per line
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    INGESTION_METADATA_TYPES,
    EntityTables,
    to_ddl,
)
from tallyhouse.runtime.session import configure_task_sizes

SCHEMAS = {
    **{f"shop_{entity.name}": to_ddl(entity.types) for entity in ENTITIES},
    **{
        f"raw_{entity.name}": to_ddl({**entity.raw_types, **INGESTION_METADATA_TYPES})
        for entity in ENTITIES
    },
    **{
        f"corrected_{entity.name}": to_ddl(
            {**entity.raw_types, **INGESTION_METADATA_TYPES}
        )
        for entity in ENTITIES
    },
    "customer_changes": (
        f"change_id bigint, {to_ddl(CUSTOMERS.types)}, source_system string, changed_at timestamp_ntz, batch_id string"
    ),
    "landing_lines": (
        "line_id bigint, file_id bigint, batch_id string, source_file string, line_no int, line_text string"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a query's input table and scale the shuffle partition count to its size.

    Also enables small tasks and skew join optimization, unless the session already overrides those settings.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    configure_task_sizes(df)
    return df


def read_shop_tables(spark: SparkSession, data_dir: str) -> EntityTables:
    return EntityTables(
        lambda entity: read_table(spark, data_dir, f"shop_{entity.name}")
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> EntityTables:
    return EntityTables(
        lambda entity: read_table(spark, data_dir, f"raw_{entity.name}")
    )
