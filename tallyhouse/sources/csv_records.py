"""Reassemble multiline CSV records while keeping the input files splittable.

A line continues the previous record if the running count of preceding quotes in its file is odd.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import VerificationError
from tallyhouse.functions.csv_text import is_blank
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.runtime.metrics import observe_metrics
from tallyhouse.runtime.scratch import materialise, allocate_scratch_folder

RECORD_SEPARATOR = "\x1e"
MAX_RECORD_LINES = 1_000_000

QUOTE_COUNT_EXPR = """(octet_length(value) - octet_length(replace(value, '"')))"""
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def has_open_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any line has unbalanced quotes. If none does, each line is a complete record."""
    return spark.read.text(path).where(f"{QUOTE_COUNT_EXPR} % 2 = 1").count() > 0


def stage_records(spark: SparkSession, path: str) -> str:
    """Write all non-header records to scratch storage, delimited by ``RECORD_SEPARATOR``, and return the directory.

    LF and CRLF line endings may be mixed within a file. A quote that is unclosed or does not enclose a whole field
    fails the job, because subsequent rows would otherwise be merged into its record.
    """
    by_record = _read_numbered_lines(spark, path).groupBy("file", "record")
    if not by_record.count().where(f"count > {MAX_RECORD_LINES}").isEmpty():
        raise VerificationError(
            f"{path} has a quote that stays open for over {MAX_RECORD_LINES} lines"
        )
    sorted_lines = F.expr("sort_array(collect_list(struct(split, line, value))).value")
    records_df = by_record.agg(
        F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias("value")
    )
    is_single_line = rf"{QUOTE_COUNT_EXPR} % 2 = 0 AND NOT rlike(value, r'[\r\n]')"
    is_well_formed = rf"{is_single_line} OR rlike(value, r'\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z')"
    is_valid = f"({is_well_formed}) AND NOT contains(value, '{RECORD_SEPARATOR}')"
    location_expr = "format_string('record %d of %s', record, file)"
    observed_df, observation = observe_metrics(
        records_df, {"first": f"min(IF({is_valid}, NULL, {location_expr}))"}
    )
    staging_dir = allocate_scratch_folder(spark, "csv-records")
    observed_df.where("record > 1").select("value").write.text(
        staging_dir, lineSep=RECORD_SEPARATOR
    )
    if observation.get["first"]:
        raise VerificationError(
            f"{observation.get['first']} has a misplaced or unclosed quote, or a control character"
        )
    return staging_dir


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and assign each its per-file record number, dropping blank lines between records."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
    )
    quote_counts = OrderedGroups.of(
        lines_df, ["file"], ["split", "line"]
    ).with_running_sum("quotes", QUOTE_COUNT_EXPR)
    is_record_start = f"(quotes - {QUOTE_COUNT_EXPR}) % 2 = 0"
    record_lines = quote_counts.where(
        f"NOT ({is_record_start} AND {is_blank('value')})"
    )
    return materialise(
        record_lines.with_running_sum("record", f"int({is_record_start})").rows,
        "csv-lines",
    )
