"""Derive the silver tables and their rejects from the full load history.

This is the reference definition. ``plans.silver`` maintains the same result in storage incrementally, batch by batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.entities import ENTITIES, Entity, EntityTables
from tallyhouse.operators.cleaning import (
    IS_REJECTED,
    IS_VALID,
    validate_foreign_keys,
    get_latest_valid_records,
    split_valid,
    validate,
)
from tallyhouse.operators.joins import union_all


def union_entity_reports(build_report: Callable[[Entity], DataFrame]) -> DataFrame:
    """Build a report for each entity and union the results, with a leading ``entity`` column."""
    return union_all(
        build_report(entity).selectExpr(f"'{entity.name}' AS entity", "*")
        for entity in ENTITIES
    )


class ValidationPipeline:
    """Validate rows, keep the latest valid record per key, then check foreign keys.

    This order ensures that an invalid update never replaces a valid record and that a parent can arrive in any batch.
    """

    def __init__(self, history: EntityTables) -> None:
        self.history = history

    def checked(self, entity: Entity) -> DataFrame:
        """Standardise all rows and tag each with its first failed validation rule."""
        return validate(self.history[entity], entity)

    def newest(self, entity: Entity) -> DataFrame:
        return get_latest_valid_records(self.checked(entity), entity)

    def current(self, entity: Entity) -> DataFrame:
        """Return the latest valid record per key, with ``reject_reason`` set if a parent is missing."""
        return validate_foreign_keys(self.newest(entity), entity, self.accepted_keys)

    def accepted(self, entity: Entity) -> DataFrame:
        return split_valid(self.current(entity), entity)[0]

    def accepted_keys(self, entity: Entity) -> DataFrame:
        """Return the keys accepted into silver.

        For an entity without parents, any valid row qualifies its key, so selecting the latest record is skipped.
        """
        if entity.parents:
            return self.accepted(entity).select(entity.key)
        return self.checked(entity).where(IS_VALID).select(entity.key).distinct()

    def rejects(self, entity: Entity) -> DataFrame:
        """Return all rows that fail validation, including duplicates, plus current rows with a missing parent."""
        invalid_df = self.checked(entity).where(IS_REJECTED)
        return (
            invalid_df.unionByName(self.current(entity).where(IS_REJECTED))
            if entity.parents
            else invalid_df
        )

    def silver(self) -> EntityTables:
        return EntityTables(self.accepted)

    def star(self) -> EntityTables:
        """Return tables that yield the same sales as silver when joined.

        Foreign key checks are skipped because the joins drop orphans anyway.
        """
        return EntityTables(self.newest)
