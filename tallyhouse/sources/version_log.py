"""Transaction log for a versioned table, stored as one small JSON file per version."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import VersionUnavailableError, WriteConflictError
from tallyhouse.runtime.files import Folder, escape_glob

PARTITION_COLUMN = "table_partition"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

HISTORY_SCHEMA = """
    number int, operation string, committed_at timestamp, row_count bigint, columns array<struct<name: string>>,
    parameters map<string, string>, metrics map<string, bigint>, properties map<string, string>
"""


def partition_of(part: str) -> str:
    """Extract the partition value from a data path. Null and empty values both map to an empty string."""
    match = re.search(f"/{PARTITION_COLUMN}=([^/]*)", part)
    return unquote(match[1]) if match and match[1] != NULL_PARTITION else ""


def filter_by_partitions(
    folders: Iterable[str], partitions: Collection[str]
) -> list[str]:
    return [folder for folder in folders if partition_of(folder) in partitions]


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot. Version -1 means the table does not exist yet.

    ``parts`` lists the Parquet data folders. ``masks`` lists equality deletes: up to ``masked_rows`` values of
    ``mask_key`` whose earlier rows were superseded by a merge. ``change_parts`` lists the merge's change data.
    ``parameters`` and ``metrics`` apply to this write only. ``properties`` are inherited by later versions, which
    lets a job commit its progress atomically with its data.
    """

    number: int = -1
    operation: str = ""
    committed_at: str = ""
    columns: list[dict] = field(default_factory=list)
    partition_by: str | None = None
    sort_by: str | None = None
    row_count: int = 0
    parameters: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, int] = field(default_factory=dict)
    properties: dict[str, str | int | None] = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    masks: list[str] = field(default_factory=list)
    mask_key: str | None = None
    masked_rows: int = 0
    change_parts: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.columns})

    @property
    def partitions(self) -> set[str]:
        return set(map(partition_of, self.parts))

    @property
    def layout(self) -> dict[str, str]:
        return {PARTITION_COLUMN: self.partition_by} if self.partition_by else {}

    def successor(
        self, operation: str, schema: StructType, **parameters: str
    ) -> Version:
        """Return an uncommitted draft of the next version that references the same data."""
        columns = schema.toNullable().jsonValue()["fields"]
        draft = replace(
            self, number=self.number + 1, columns=columns, metrics={}, change_parts=[]
        )
        return replace(draft, operation=operation, parameters=parameters)

    def emptied(self) -> Version:
        return replace(self, parts=[], masks=[], masked_rows=0, row_count=0)


class VersionLog:
    """A table's transaction log. Creating a version's file commits it, so readers never see a partial write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._latest: Version | None = None

    def latest(self) -> Version:
        if self._latest is None:
            file_names = self._folder.names("versions")
            self._latest = (
                self.get(int(file_names[-1].removesuffix(".json")))
                if file_names
                else Version()
            )
        while self._folder.exists(self._name(self._latest.number + 1)):
            self._latest = self.get(self._latest.number + 1)
        return self._latest

    def get(self, version_number: int) -> Version:
        if not self._folder.exists(self._name(version_number)):
            raise VersionUnavailableError(
                f"{self._folder.uri} has no version {version_number}"
            )
        return Version(**json.loads(self._folder.read_text(self._name(version_number))))

    def between(self, since: int, until: int | None = None) -> list[Version]:
        """Return the versions after ``since``, up to and including ``until`` (default: the latest)."""
        end_version = self.latest().number if until is None else until
        return [
            self.get(version_number)
            for version_number in range(since + 1, end_version + 1)
        ]

    def add(self, version: Version) -> None:
        try:
            self._folder.create_text(
                self._name(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise WriteConflictError(
                f"another write took version {version.number} of {self._folder.uri}"
            ) from error
        self._latest = version

    def oldest_readable(self) -> int:
        return max(map(int, self._folder.names("expired_before")), default=0)

    def expire_before(self, version_number: int) -> None:
        self._folder.create_text(f"expired_before/{version_number}", "")

    def history(self) -> DataFrame:
        log_df = self._spark.read.schema(HISTORY_SCHEMA).json(
            escape_glob(f"{self._folder.uri}/versions")
        )
        return log_df.selectExpr(
            "number AS version",
            "operation",
            "committed_at",
            "row_count",
            "size(columns) AS column_count",
            "parameters",
            "metrics",
            "properties",
        )

    @staticmethod
    def _name(version_number: int) -> str:
        return f"versions/{version_number:010d}.json"
