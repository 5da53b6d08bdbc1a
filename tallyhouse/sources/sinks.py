"""Output sinks with read-after-write verification."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.errors import UsageError, VerificationError
from tallyhouse.runtime.files import Folder, escape_glob
from tallyhouse.runtime.lineage import get_input_paths
from tallyhouse.runtime.metrics import observe_metrics

OUTPUT_MARKER = "_TALLYHOUSE_OUTPUT"

# Spark's default JSON timestamp formats truncate to milliseconds.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class PublishedOutput:
    """An output read back from storage, with the metrics observed during the write."""

    rows: DataFrame
    row_count: int
    metrics: Mapping[str, Any]


def publish_parquet(
    rows: DataFrame, path: str, metrics: Mapping[str, str] | None = None
) -> PublishedOutput:
    """Overwrite ``path`` with Parquet, and fail if the row count read back differs from the count written."""
    return _publish(rows, path, "parquet", {}, metrics or {})


def publish_json(
    rows: DataFrame, path: str, metrics: Mapping[str, str] | None = None
) -> PublishedOutput:
    """Overwrite ``path`` with JSON Lines. It is read back with the writer's schema, since null fields are omitted."""
    return _publish(rows, path, "json", JSON_OPTIONS, metrics or {})


@contextmanager
def replacing_output(rows: DataFrame, path: str) -> Iterator[None]:
    """Check that ``path`` is safe to overwrite with ``rows``, and create the ``OUTPUT_MARKER`` file after the write.

    The directory must be empty or already have the marker, and must not contain any input of ``rows``.
    """
    output_dir = Folder(rows.sparkSession, path)
    if output_dir.names(hidden=("_temporary",)):
        if not output_dir.exists(OUTPUT_MARKER):
            raise UsageError(
                f"{path} is not an earlier output of this library, and is not overwritten"
            )
        if any(
            f"{input_path}/".startswith(f"{output_dir.uri}/")
            for input_path in get_input_paths(rows)
        ):
            raise UsageError(
                f"{path} holds the job's own input, and is not overwritten"
            )
    yield
    output_dir.create_text(OUTPUT_MARKER, "")


def _publish(
    rows: DataFrame,
    path: str,
    file_format: str,
    options: Mapping[str, str],
    metrics: Mapping[str, str],
) -> PublishedOutput:
    observed_df, observation = observe_metrics(
        rows, {"row_count": "count(*)", **metrics}
    )
    with replacing_output(rows, path):
        observed_df.write.mode("overwrite").format(file_format).options(**options).save(
            path
        )
    observed_metrics = dict(observation.get)
    written_count = observed_metrics.pop("row_count")
    output_df = rows.sparkSession.read.load(
        escape_glob(path), file_format, rows.schema, **options
    )
    read_count = output_df.count()
    if read_count != written_count:
        raise VerificationError(
            f"{written_count} rows were written to {path}, but {read_count} were read back"
        )
    return PublishedOutput(output_df, read_count, observed_metrics)
