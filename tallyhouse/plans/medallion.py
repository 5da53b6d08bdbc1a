"""Process batches through bronze, silver and gold in a pipeline that can resume after any interruption."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import ENTITIES, ORDER_ITEMS, Entity
from tallyhouse.functions.money import LINE_MEASURES
from tallyhouse.functions.text import literal
from tallyhouse.operators.diff import verify_same_rows
from tallyhouse.plans.bronze import BronzeLayer
from tallyhouse.plans.gold import GoldLayer
from tallyhouse.plans.reconcile import reconcile_layers
from tallyhouse.plans.silver import SilverLayer, SilverUpdate
from tallyhouse.runtime.session import concurrently
from tallyhouse.sources.feeds import NO_BATCH, Feed, for_batches, open_feed
from tallyhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class Medallion:
    """Orchestrate the three layers and a run log. A batch is complete only once its run is recorded in the log.

    Gold is overwritten on each run; with ``incremental``, only the sales lines that a batch changes are applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze_dir: str,
        silver_dir: str,
        gold_dir: str,
        incremental: bool = False,
    ) -> None:
        self.spark = spark
        self.bronze = BronzeLayer(spark, bronze_dir)
        self.silver = SilverLayer(spark, silver_dir)
        self.gold = GoldLayer(spark, gold_dir)
        self.runs = VersionedTable(spark, f"{gold_dir}/runs")
        self._update_gold = self.gold.refresh if incremental else self.gold.rebuild

    def catch_up(
        self,
        feed: Feed,
        batch_ids: Sequence[str] = (),
        replay_last: bool = False,
        stop_after: Entity | None = None,
    ) -> None:
        """Process the pending batches in ``batch_ids`` in order, defaulting to all batches in the feed.

        Each layer skips work that is already committed, so an interrupted batch resumes without duplicating rows.

        ``replay_last`` reprocesses the last batch and fails if that adds or removes a sales line.
        ``stop_after`` ends the last run once that entity is committed to silver, e.g. to inspect it before gold runs.
        """
        batch_ids, completed = batch_ids or feed.batches(), self.runs.latest.partitions
        pending = [batch_id for batch_id in batch_ids if batch_id not in completed]
        if not batch_ids and not self.runs.exists():
            self._create_empty(feed)
        elif batches_to_run := [*pending, *batch_ids[-1:]] if replay_last else pending:
            with for_batches(self.spark, feed, batches_to_run) as batch_feed:
                self._run(
                    batch_feed, batches_to_run, stop_after, ends_in_replay=replay_last
                )
        else:
            self._follow_bronze()

    def _run(
        self,
        feed: Feed,
        batch_ids: Sequence[str],
        stop_after: Entity | None,
        ends_in_replay: bool,
    ) -> None:
        """Stage each batch while the previous one publishes to gold; commit to silver only after gold finishes."""
        self.silver.tidy()
        for index, batch_id in enumerate(batch_ids):
            is_last = index == len(batch_ids) - 1
            with concurrently(self.spark) as submit:
                if index > 0:
                    submit(self._publish, batch_ids[index - 1])
                updates = self._prepare(
                    feed, batch_id, again=is_last and ends_in_replay
                )
            for update in updates:
                self.silver.commit(update)
                if is_last and update.entity is stop_after:
                    return
        self._publish(batch_ids[-1], ends_in_replay)

    def _prepare(self, feed: Feed, batch_id: str, again: bool) -> list[SilverUpdate]:
        """Ingest the batch into bronze and stage its silver updates.

        Unless ``again`` is set, skip a batch already committed to silver, as bronze may then be one batch ahead.
        """
        if (
            not again
            and self.silver.tables[ENTITIES[-1]].latest.properties.get("batch_id")
            == batch_id
        ):
            return []
        self.bronze.ingest(feed, batch_id, again)
        return self.silver.stage_refresh(self.bronze, {"batch_id": batch_id})

    def _publish(self, batch_id: str, is_replay: bool = False) -> None:
        previous_version = self.gold.detail.latest.number
        if self.gold.is_behind(self.silver):
            self._update_gold(self.silver)
        if is_replay:
            old_keys, new_keys = (
                self.gold.detail.read(version).select(ORDER_ITEMS.key)
                for version in (previous_version, None)
            )
            verify_same_rows(old_keys, new_keys, f"gold keys after {batch_id} again")
        self.runs.append(self._run_record(batch_id), partition_by="batch_id")
        log.info(
            "%s is complete: %d sales lines",
            batch_id,
            self.gold.detail.latest.row_count,
        )

    def _run_record(self, batch_id: str) -> DataFrame:
        return self.gold.control_totals().selectExpr(
            f"{self.runs.latest.row_count + 1} AS run_no",
            f"{literal(batch_id)} AS batch_id",
            *(
                f"{table.latest.row_count}L AS silver_{entity.name}"
                for entity, table in self.silver.tables.items()
            ),
            "line_count AS gold_rows",
            *LINE_MEASURES,
        )

    def _follow_bronze(self) -> None:
        """Propagate bronze changes made without a new batch, such as a corrected delivery, to silver and gold."""
        self.silver.refresh(self.bronze)
        if self.gold.is_behind(self.silver):
            self._update_gold(self.silver)

    def _create_empty(self, feed: Feed) -> None:
        """Create empty tables so readers can query them before the first batch arrives."""
        self.bronze.ingest(feed, NO_BATCH)
        self._follow_bronze()
        self.runs.create(self._run_record(NO_BATCH).limit(0), partition_by="batch_id")


def run_medallion(
    spark: SparkSession,
    source: str | Feed,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
    batch_ids: Sequence[str] = (),
    replay_last: bool = False,
    incremental: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load all new batches, optionally replay the last, and write the reconciliation report.

    Batches run in name order unless ``batch_ids`` specifies another order. With ``strict``, a failed check
    fails the job. Returns the run log: silver row counts and gold control totals after each run.
    """
    medallion = Medallion(spark, bronze_dir, silver_dir, gold_dir, incremental)
    medallion.catch_up(open_feed(spark, source), batch_ids, replay_last)
    reconcile_layers(spark, bronze_dir, silver_dir, gold_dir, strict=strict)
    return medallion.runs.read()
