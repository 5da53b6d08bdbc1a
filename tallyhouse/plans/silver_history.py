"""Batch-level lineage reports for silver rows, derived from table version history.

These reports require every run to have been committed with a ``batch_id`` property. They raise
``VersionUnavailableError`` if a run's version has expired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, REJECT_REASON, Entity, EntityTables
from tallyhouse.functions.text import literal
from tallyhouse.plans.silver import HELD, SilverLayer
from tallyhouse.sources.feeds import NO_BATCH, list_batch_ids
from tallyhouse.sources.version_log import Version


def load_batches(
    silver: SilverLayer, history: EntityTables, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Load the history into silver one batch at a time. The tables are created even if the history is empty."""
    for batch_id in list_batch_ids(history[entity] for entity in entities) or [
        NO_BATCH
    ]:
        silver.absorb(
            history.where(F.col("batch_id") == batch_id),
            {"batch_id": batch_id},
            entities,
        )


def _get_run_versions(silver: SilverLayer, entity: Entity) -> list[Version]:
    table = silver.tables[entity]
    versions = map(table.log.get, range(table.latest.number + 1))
    return [
        version for version in versions if version.properties["run"] == version.number
    ]


def find_first_holds(silver: SilverLayer, entity: Entity) -> DataFrame:
    """Return the start batch, reason and release batch of each key's first hold for a missing parent.

    A key with a valid row is either held or accepted, so only the small held partition of each run is read.
    """
    runs = _get_run_versions(silver, entity)
    reject_versions = [run.properties["rejects_version"] for run in runs]
    held_rows = silver.rejects[entity].read_replacements(reject_versions, HELD)
    held_by_run = held_rows.withColumn(
        "run",
        F.array_position(F.lit(reject_versions), F.col("table_version")).cast("int")
        - 1,
    )
    window_spec = f"PARTITION BY {entity.key} ORDER BY run"
    flagged = held_by_run.selectExpr(
        "*",
        f"run - min(run) OVER ({window_spec}) < row_number() OVER ({window_spec}) AS in_first_spell",
    )
    first_hold_groups = flagged.where("in_first_spell").groupBy(entity.key)
    first_holds = first_hold_groups.agg(
        F.min("run").alias("first_run"),
        F.min_by(REJECT_REASON, "run").alias("reason"),
        F.max("run").alias("last_run"),
    )
    batch_ids_expr = (
        f"array({', '.join(literal(run.properties['batch_id']) for run in runs)})"
    )
    return first_holds.selectExpr(
        entity.key,
        f"get({batch_ids_expr}, first_run) AS held_batch",
        "reason AS held_reason",
        f"get({batch_ids_expr}, last_run + 1) AS released_batch",
    )


def with_provenance(silver: SilverLayer, entity: Entity) -> DataFrame:
    """Return silver rows with ``first_stored_batch`` and ``is_stale`` (a newer version is held for a missing parent)."""
    table = silver.tables[entity]
    version_batch_pairs = ", ".join(
        f"{run.number}, {literal(run.properties['batch_id'])}"
        for run in _get_run_versions(silver, entity)
    )
    inserts = table.read_changes(since=-1).where("change_type = 'insert'")
    first_inserts = inserts.groupBy(entity.key).agg(
        F.expr(f"map({version_batch_pairs})[min(table_version)] AS first_stored_batch")
    )
    held_keys = silver.held(entity).selectExpr(entity.key, "true AS is_stale")
    return (
        table.read()
        .join(first_inserts, entity.key)
        .join(held_keys, entity.key, "left")
        .fillna({"is_stale": False})
    )
