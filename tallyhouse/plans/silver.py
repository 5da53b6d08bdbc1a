"""The silver layer: the latest valid row per key that passes foreign key checks, plus the reject tables.

The layer is maintained incrementally. A key's latest valid row is always either in silver or *held* in the reject
table because a parent is missing. Each run therefore only needs to evaluate the incoming rows and the held rows,
and a late-arriving parent releases its children without the source resending them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, REJECT_REASON, Entity, EntityTables
from tallyhouse.operators.cleaning import (
    IS_REJECTED,
    IS_VALID,
    LACKS_PARENT,
    validate_foreign_keys,
    get_latest_valid_records,
    build_reject_count_exprs,
    validate,
)
from tallyhouse.operators.joins import (
    hint_join_by_key_count,
    join_lookup,
    hint_merge_join_if_large,
    union_all,
)
from tallyhouse.operators.merge import MergeSpec, compare_with_previous
from tallyhouse.plans.bronze import BronzeLayer
from tallyhouse.quality.rejects import count_rejects_by_reason
from tallyhouse.quality.screening import union_entity_reports
from tallyhouse.runtime.scratch import Workspace
from tallyhouse.runtime.session import concurrently, configure_task_sizes
from tallyhouse.sources.feeds import list_batch_ids
from tallyhouse.sources.table_merge import PendingMerge
from tallyhouse.sources.version_log import Version
from tallyhouse.sources.versioned import Properties, VersionedTable

log = logging.getLogger(__name__)

# Reject table partitions: rule violations accumulate in one partition per batch. Held rows are overwritten every run.
HELD, BROKEN_IN = "held", "broken-"
REJECT_PARTITION = f"IF({LACKS_PARENT}, '{HELD}', '{BROKEN_IN}' || batch_id)"

# A revoked key was already in silver but is now held. Only these keys can have children in silver to hold as well.
IS_REVOKED = "previous IS NOT NULL AND change_type IN ('delete', 'skipped')"

# Use small row groups: a task reads at least one (128 MB by default), and deduplication sorts the task's entire input.
SMALL_ROW_GROUPS = {"parquet.block.size": str(4 << 20)}


def version_property(entity: Entity) -> str:
    return f"{entity.name}_version"


class SilverUpdate(NamedTuple):
    """Staged versions of an entity's silver and reject tables, written but not yet visible to readers."""

    entity: Entity
    rows: Version
    rejects: Version
    properties: Properties


class _EntityLoad(NamedTuple):
    """An entity's validated rows for one run, and the checkpoint properties to commit with them.

    ``afresh`` marks a full refresh: the rows are the entity's entire history, so its table is synced to them and its
    rejects are rebuilt. Otherwise, existing rule violations are overwritten only for the batches in ``whole_batches``.
    """

    checked: DataFrame
    afresh: bool
    properties: Properties
    whole_batches: Sequence[str] = ()


class _ParentKeys(NamedTuple):
    """The parent keys that children may reference, plus the revoked keys if the entity has parents of its own."""

    accepted: DataFrame
    revoked: DataFrame | None = None


class SilverLayer:
    """Manages one silver table and one reject table per entity.

    By default nothing is deleted: if a key's latest version is orphaned, its existing row is kept. With ``withdraw``,
    that row is deleted from silver until the parent is available again. An entity and its descendants are fully
    reprocessed, and the differences merged, only if bronze removes rows silver has consumed (e.g. a corrected batch).
    """

    def __init__(self, spark: SparkSession, path: str, withdraw: bool = False) -> None:
        self.spark = spark
        self.withdraw = withdraw
        self.tables = {
            entity: VersionedTable(spark, f"{path}/{entity.name}")
            for entity in ENTITIES
        }
        self.rejects = {
            entity: VersionedTable(spark, f"{path}/rejects/{entity.name}")
            for entity in ENTITIES
        }

    def read(self) -> EntityTables:
        return EntityTables(lambda entity: self.tables[entity].read())

    def held(self, entity: Entity) -> DataFrame:
        """Return the valid rows that are held because a parent is missing."""
        return self.rejects[entity].read(partitions=[HELD])

    def reject_counts(self) -> DataFrame:
        return union_entity_reports(
            lambda entity: count_rejects_by_reason(self.rejects[entity].read(), entity)
        )

    def refresh(self, bronze: BronzeLayer) -> None:
        """Process the rows added to bronze since the last refresh."""
        self.tidy()
        for update in self.stage_refresh(bronze):
            self.commit(update)

    def tidy(self) -> None:
        for table in (*self.tables.values(), *self.rejects.values()):
            table.tidy()

    def absorb(
        self,
        incoming: EntityTables,
        properties: Properties | None = None,
        entities: Sequence[Entity] = ENTITIES,
    ) -> None:
        """Merge the given complete batches of bronze rows into silver. This operation is idempotent."""
        batch_ids = list_batch_ids(incoming[entity] for entity in entities)
        loads = {
            e: _EntityLoad(
                validate(incoming[e], e),
                not self.tables[e].exists(),
                properties or {},
                batch_ids,
            )
            for e in entities
        }
        for update in _SilverRun(self, loads).stage():
            self.commit(update)

    def stage_refresh(
        self, bronze: BronzeLayer, properties: Properties | None = None
    ) -> list[SilverUpdate]:
        """Stage and return the updates that ``refresh`` would commit, parents first, skipping up-to-date entities."""
        loads: dict[Entity, _EntityLoad] = {}
        for entity in ENTITIES:
            source, parent_loads = bronze.tables[entity], [
                loads[p] for p in entity.parents if p in loads
            ]
            if parent_loads or self._is_behind(entity, source):
                full_refresh = any(
                    load.afresh for load in parent_loads
                ) or self._missed_a_rebuild(entity)
                loads[entity] = self._unread_rows(
                    entity, source, full_refresh, properties or {}
                )
        return _SilverRun(self, loads).stage()

    def commit(self, update: SilverUpdate) -> None:
        """Commit the rejects, then the silver version that references them. Only that last commit applies the update."""
        entity, silver_version, rejects_version, properties = update
        self.rejects[entity].commit(rejects_version, {"run": silver_version.number})
        checkpoint = {
            "run": silver_version.number,
            "rejects_version": rejects_version.number,
            **self.versions(entity.parents),
        }
        self.tables[entity].commit(silver_version, {**checkpoint, **properties})
        counts_by_reason = {
            reason: rejects_version.metrics[reason]
            for reason in entity.reject_reasons
            if rejects_version.metrics[reason]
        }
        log.info(
            "silver %s: %d rows; rejected in this run: %s",
            entity.name,
            silver_version.row_count,
            counts_by_reason,
        )

    def versions(self, entities: Sequence[Entity] = ENTITIES) -> dict[str, int]:
        """Return the entities' latest version numbers as properties for a downstream table."""
        return {
            version_property(entity): self.tables[entity].latest.number
            for entity in entities
        }

    def has_seen_parents(self, entity: Entity) -> bool:
        """Return whether the entity is up to date with its parents. False if a run stopped after a parent's commit."""
        return (
            self.versions(entity.parents).items()
            <= self.tables[entity].latest.properties.items()
        )

    def _is_behind(self, entity: Entity, source: VersionedTable) -> bool:
        consumed_version = self.tables[entity].latest.properties.get("bronze_version")
        return consumed_version != source.latest.number or not self.has_seen_parents(
            entity
        )

    def _missed_a_rebuild(self, entity: Entity) -> bool:
        checkpoint = self.tables[entity].latest.properties
        return any(
            self.tables[p].operations(checkpoint.get(version_property(p), -1))
            - {"MERGE"}
            for p in entity.parents
        )

    def _unread_rows(
        self,
        entity: Entity,
        source: VersionedTable,
        full_refresh: bool,
        properties: Properties,
    ) -> _EntityLoad:
        """Load the new bronze rows, or all rows if a full refresh is requested or the new ones cannot be identified."""
        consumed_version = self.tables[entity].latest.properties.get("bronze_version")
        latest_version = source.latest.number
        appended = (
            None
            if full_refresh or consumed_version is None
            else source.read_appended(consumed_version, latest_version)
        )
        df = source.read(latest_version) if appended is None else appended
        return _EntityLoad(
            validate(df, entity),
            appended is None,
            {**properties, "bronze_version": latest_version},
        )


class _SilverRun:
    """Computes and stages the silver layer updates for a set of entity loads."""

    def __init__(self, layer: SilverLayer, loads: Mapping[Entity, _EntityLoad]) -> None:
        self._layer = layer
        self._intakes = loads
        self._checked: dict[Entity, Future[DataFrame]] = {}
        self._merges: dict[Entity, Future[PendingMerge]] = {}

    def stage(self) -> list[SilverUpdate]:
        """Stage all entities concurrently. A child waits only for its parents' merges to be prepared, not written.

        The validated rows are materialized first, as merge candidates, parent keys, children and rejects reuse them.
        """
        self._size_tasks()
        with Workspace(self._layer.spark) as workspace, concurrently(
            self._layer.spark
        ) as submit:
            for entity, load in self._intakes.items():
                self._checked[entity] = submit(
                    workspace.store,
                    load.checked,
                    f"validated-{entity.name}",
                    SMALL_ROW_GROUPS,
                )
            for entity in self._intakes:
                self._merges[entity] = submit(self._decide, entity)
            write_futures = [
                (submit(self._stage_rows, entity), submit(self._stage_rejects, entity))
                for entity in self._intakes
            ]
        return [
            SilverUpdate(
                entity, rows_future.result(), rejects_future.result(), load.properties
            )
            for (entity, load), (rows_future, rejects_future) in zip(
                self._intakes.items(), write_futures
            )
        ]

    def _size_tasks(self) -> None:
        """Size tasks for all rows the run may touch, since a few incoming rows can affect any number of others."""
        for entity, load in self._intakes.items():
            configure_task_sizes(load.checked)
            if self._layer.tables[entity].exists():
                configure_task_sizes(self._layer.tables[entity].read())
            if entity.parents and not load.afresh:
                configure_task_sizes(self._layer.held(entity))

    def _decide(self, entity: Entity) -> PendingMerge:
        """Prepare the merge for the incoming rows and for existing rows whose status can change without a resend:
        held rows, and silver rows whose parent key was revoked.
        """
        table = self._layer.tables[entity]
        load = self._intakes[entity]
        keys_by_parent = {
            parent: self._standing(parent, entity) for parent in entity.parents
        }
        candidate_dfs = [self._checked[entity].result()]
        if not load.afresh:
            self._forget_unfinished_update(entity)
            candidate_dfs.append(self._layer.held(entity).drop(REJECT_REASON))
            for parent, parent_keys in keys_by_parent.items():
                if parent_keys.revoked is not None:
                    candidate_dfs.append(
                        join_lookup(
                            table.read(), parent_keys.revoked, parent.key, "left_semi"
                        )
                    )
        candidates = union_all(candidate_dfs, fill_missing=True)
        latest_records = get_latest_valid_records(candidates, entity)
        merge_source = validate_foreign_keys(
            latest_records,
            entity,
            lambda parent: hint_merge_join_if_large(keys_by_parent[parent].accepted),
        )
        return table.prepare_merge(merge_source, candidates, self._merge_rule(entity))

    def _standing(self, parent: Entity, child: Entity) -> _ParentKeys:
        """Return the parent's keys after this run. If the child missed a parent update, all held keys count as revoked."""
        key = parent.key
        table = self._layer.tables[parent]
        load = self._intakes.get(parent)
        key_dfs = [table.read().select(key)] if table.exists() else []
        if load is None:
            revoked_keys = self._layer.held(parent).select(key)
        elif parent.parents:
            merge = self._merges[parent].result()
            key_dfs.append(merge.changes.where("change_type = 'insert'").select(key))
            revoked_keys = hint_join_by_key_count(
                merge.set_aside.where("is_revoked").select(key),
                merge.draft.metrics["revoked"],
            )
            if self._layer.tables[child].exists() and not self._layer.has_seen_parents(
                child
            ):
                revoked_keys = merge.set_aside.select(key)
        else:
            incoming_keys = self._checked[parent].result().where(IS_VALID).select(key)
            return _ParentKeys(
                union_all(
                    [incoming_keys] if load.afresh else [*key_dfs, incoming_keys]
                ).distinct()
            )
        return _ParentKeys(
            union_all(key_dfs).join(revoked_keys, key, "left_anti"), revoked_keys
        )

    def _merge_rule(self, entity: Entity) -> MergeSpec:
        """Build the entity's merge spec.

        ``notes`` holds the held-row columns that rejects and children need, plus ``is_resend`` so gold can skip work.
        """
        full_refresh = self._intakes[entity].afresh
        return MergeSpec(
            entity.key,
            newer_by=() if full_refresh else entity.recency,
            delete_when=(
                IS_REJECTED if full_refresh or self._layer.withdraw else "false"
            ),
            skip_when=IS_REJECTED,
            is_complete=full_refresh,
            notes={
                REJECT_REASON: REJECT_REASON,
                **{
                    raw_column: f"IF({IS_REJECTED}, {raw_column}, NULL)"
                    for raw_column in entity.raw_dates.values()
                },
                "is_revoked": IS_REVOKED,
                "is_resend": f"change_type = 'update' AND {compare_with_previous(entity.columns, '<=>')}",
            },
            metrics={"revoked": f"count_if({IS_REVOKED})"},
        )

    def _stage_rows(self, entity: Entity) -> Version:
        return self._merges[entity].result().stage()

    def _stage_rejects(self, entity: Entity) -> Version:
        rejects = self._layer.rejects[entity]
        load = self._intakes[entity]
        validated = self._checked[entity].result()
        orphans = self._merges[entity].result().set_aside
        replaced_partitions = [
            HELD,
            *(f"{BROKEN_IN}{batch_id}" for batch_id in load.whole_batches),
        ]
        return rejects.stage_append(
            validated.union(orphans.select(validated.columns)).where(IS_REJECTED),
            partition_by=REJECT_PARTITION,
            replace_partitions=(
                rejects.latest.partitions if load.afresh else replaced_partitions
            ),
            metrics=build_reject_count_exprs(entity),
        )

    def _forget_unfinished_update(self, entity: Entity) -> None:
        checkpoint = self._layer.tables[entity].latest.properties
        rejects = self._layer.rejects[entity]
        if rejects.latest.properties["run"] != checkpoint["run"]:
            rejects.restore(checkpoint["rejects_version"])


def reconcile_row_counts(bronze: BronzeLayer, silver: SilverLayer) -> DataFrame:
    """Count each entity's bronze rows by outcome. Counts are computed independently, so their sum is a valid check."""

    def count_by_outcome(entity: Entity) -> DataFrame:
        valid_key = f"IF({IS_VALID}, {entity.key}, NULL)"
        validated = validate(bronze.tables[entity].read(), entity)
        rejects = silver.rejects[entity].read()
        count_dfs = [
            validated.selectExpr(
                "count(*) AS bronze_rows",
                f"count({valid_key}) - count(DISTINCT {valid_key}) AS superseded_rows",
            ),
            rejects.selectExpr(
                f"count_if(NOT {LACKS_PARENT}) AS rule_rejects",
                f"count_if({LACKS_PARENT}) AS orphan_rejects",
            ),
            silver.tables[entity].read().selectExpr("count(*) AS silver_rows"),
        ]
        return union_all(count_dfs, fill_missing=True)

    count_columns = [
        "bronze_rows",
        "rule_rejects",
        "superseded_rows",
        "orphan_rejects",
        "silver_rows",
    ]
    return (
        union_entity_reports(count_by_outcome)
        .groupBy("entity")
        .agg(*(F.max(name).alias(name) for name in count_columns))
    )


def build_silver(
    spark: SparkSession, bronze_dir: str, silver_dir: str, withdraw: bool = False
) -> DataFrame:
    """Refresh silver and its rejects from bronze and return the row count reconciliation."""
    bronze = BronzeLayer(spark, bronze_dir)
    silver = SilverLayer(spark, silver_dir, withdraw)
    silver.refresh(bronze)
    return reconcile_row_counts(bronze, silver)
