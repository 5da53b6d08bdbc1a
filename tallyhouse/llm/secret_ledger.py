"""Incremental secret scanning: each distinct text is scanned once per rule version, however often it occurs.

Implemented entirely with native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import UsageError
from tallyhouse.functions.text import quoted
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.secret_rules import (
    DEFAULT_RULES,
    SPANS_SCHEMA,
    SecretRule,
    empty_spans,
)
from tallyhouse.operators.joins import BROADCAST_LIMIT_BYTES, join_lookup
from tallyhouse.runtime.files import Folder, escape_glob
from tallyhouse.runtime.metrics import observe_metrics
from tallyhouse.runtime.scratch import Workspace

ENTRY_SCHEMA = f"blob binary, rule_versions array<string>, spans {SPANS_SCHEMA}"
BYTES_PER_BROADCAST_BLOB = 128
BYTES_PER_BROADCAST_FINDING = 256


def content_hash(text: Column | str) -> Column:
    return F.unhex(F.sha2(null_to_empty(text), 256))


class SecretLedger:
    """A Parquet dataset that records which blobs were scanned by which rule versions, and the findings.

    It stores offsets, never the secrets themselves. Entries are self-contained and append-only, so a retry after a
    failed run scans only what is missing, and duplicate entries are harmless.

    Input DataFrames need a ``text`` column and may have others, such as a path and a revision. Null text is treated
    as empty, and texts are never truncated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        if not rules:
            raise UsageError("a secret scan needs at least one rule")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rules = tuple(dict.fromkeys(rules))

    def scan(self, df: DataFrame) -> DataFrame:
        """Update the ledger, then return ``df`` annotated with its findings."""
        self.update(df)
        return self.annotate(df)

    def update(self, df: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return the number of pairs scanned."""
        texts = df.select(
            content_hash("text").alias("blob"), null_to_empty("text").alias("text")
        )
        rule_spans = [
            F.when(
                F.array_contains("rule_versions", rule.version),
                rule.spans(F.col("text")),
            ).otherwise(empty_spans())
            for rule in self._rules
        ]
        with Workspace(self._spark) as workspace:
            entries = self._unseen(texts, workspace).select(
                "blob", "rule_versions", F.concat(*rule_spans).alias("spans")
            )
            entries, observation = observe_metrics(
                entries, {"pairs": "nvl(sum(size(rule_versions)), 0)"}
            )
            entries.write.mode("append").parquet(self._folder.uri)
        return observation.get["pairs"]

    def annotate(self, df: DataFrame) -> DataFrame:
        """Add a ``secrets`` column with the ledger's findings for each row's text under the current rules.

        Findings are sorted by start offset, then rule order. An existing ``secrets`` column is replaced, and
        duplicate rows are preserved. Findings are counted and, if few enough, broadcast to avoid shuffling ``df``.
        """
        findings = self._entries().select("blob", F.explode("spans").alias("span"))
        findings = findings.withColumn(
            "rule", F.array_position(self._versions(), F.col("span.rule_version"))
        )
        findings = findings.where("rule > 0")
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("span.start", "rule", "span"))
        )["span"]
        secrets_by_blob = findings.groupBy("blob").agg(sorted_spans.alias("secrets"))
        if findings.count() * BYTES_PER_BROADCAST_FINDING <= BROADCAST_LIMIT_BYTES:
            secrets_by_blob = F.broadcast(secrets_by_blob)
        row = F.struct(*map(quoted, df.drop("secrets").columns)).alias("row")
        joined = join_lookup(
            df.select(row, content_hash("text").alias("blob")),
            secrets_by_blob,
            "blob",
            "left",
        )
        return joined.select(
            "row.*", F.coalesce("secrets", empty_spans()).alias("secrets")
        )

    def _entries(self) -> DataFrame:
        return self._spark.read.schema(ENTRY_SCHEMA).parquet(
            escape_glob(self._folder.uri)
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self._rules])

    def _unseen(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        """Return one text per blob with its pending ``rule_versions``, deduplicating before the shuffle."""
        if not self._folder.exists():
            return texts.dropDuplicates(["blob"]).withColumn(
                "rule_versions", self._versions()
            )
        scanned = (
            self._entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        missing_versions = F.array_except(
            self._versions(), F.coalesce("seen", F.array())
        ).alias("rule_versions")
        pending = (
            texts.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select("blob", missing_versions)
        )
        pending, num_pending = workspace.store_counted(
            pending.where("size(rule_versions) > 0"), "pending-blobs"
        )
        if num_pending * BYTES_PER_BROADCAST_BLOB <= BROADCAST_LIMIT_BYTES:
            texts = texts.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
        return texts.dropDuplicates(["blob"]).join(pending, "blob")
