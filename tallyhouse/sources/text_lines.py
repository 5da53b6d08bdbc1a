"""Read text files with per-file line numbers, including files split across multiple tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.scratch import materialise


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line as ``line_text``, with a ``split`` column identifying its input split."""
    split_expr = (
        "struct(_metadata.file_path AS file, _metadata.file_block_start AS start)"
    )
    return spark.read.text(paths).selectExpr(
        "value AS line_text", f"{split_expr} AS split"
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a unique ``line_id``, a ``file_id`` and a 1-based per-file ``line_no`` to unshuffled ``read_lines`` output.

    IDs are consecutive within a split, so one offset per split is enough to number its lines. The IDs are
    materialised first because they depend on how Spark assigns splits to tasks.
    """
    lines_with_id_df = materialise(
        lines_df.withColumn("line_id", F.monotonically_increasing_id()), "lines"
    )
    split_stats_df = lines_with_id_df.groupBy("split").agg(
        F.expr("min(line_id) AS first_id"), F.expr("count(*) AS size")
    )
    file_window = "PARTITION BY split.file ORDER BY split.start"
    offsets_df = split_stats_df.selectExpr(
        "split",
        f"first(first_id) OVER ({file_window}) AS file_id",
        f"sum(size) OVER ({file_window}) - size - first_id AS shift",
    )
    numbered_df = join_lookup(lines_with_id_df, offsets_df, "split").withColumn(
        "line_no", F.expr("int(line_id + shift + 1)")
    )
    return numbered_df.drop("split", "shift")
