"""One-off curation of CSV extracts that have no load history to merge into."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import ENTITIES, DEPENDENCY_LEVELS, Entity
from tallyhouse.operators.cleaning import (
    IS_REJECTED,
    IS_VALID,
    apply_validation_rules,
    validate_foreign_keys,
    clean_and_deduplicate,
    build_reject_count_exprs,
    split_valid,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze import with_ingestion_time
from tallyhouse.runtime.scratch import materialise
from tallyhouse.runtime.session import run_in_parallel
from tallyhouse.sources.feeds import Feed, open_feed
from tallyhouse.sources.sinks import publish_json, publish_parquet

log = logging.getLogger(__name__)


def curate_extracts(
    spark: SparkSession, source: str | Feed, output_dir: str
) -> DataFrame:
    """Clean, deduplicate and validate all source files as one load, and return a one-row quality summary.

    Writes ``curated/<entity>`` as Parquet, ``rejects/<entity>`` as JSON lines, and ``quality_summary``. Unlike
    silver, this deduplicates before validating, so a key is rejected if its latest row is invalid.
    """
    feed = open_feed(spark, source)
    ingested_at = datetime.now(UTC)
    validated: dict[Entity, DataFrame] = {}

    def validate_entity(entity: Entity) -> DataFrame:
        deduped = clean_and_deduplicate(
            with_ingestion_time(feed.read(entity), entity, ingested_at),
            entity,
            count_as="copies",
        )
        df = validate_foreign_keys(
            apply_validation_rules(deduped, entity),
            entity,
            lambda parent: validated[parent].where(IS_VALID),
        )
        return materialise(df, f"assessed-{entity.name}")

    def publish_entity(entity: Entity) -> None:
        valid_df, rejected_df = split_valid(validated[entity].drop("copies"), entity)
        curated = publish_parquet(valid_df, f"{output_dir}/curated/{entity.name}")
        rejects = publish_json(
            rejected_df,
            f"{output_dir}/rejects/{entity.name}",
            build_reject_count_exprs(entity),
        )
        reason_counts = {
            reason: count for reason, count in rejects.metrics.items() if count
        }
        log.info(
            "%s: %d curated, %d rejected: %s",
            entity.name,
            curated.row_count,
            rejects.row_count,
            reason_counts,
        )

    for level in DEPENDENCY_LEVELS:
        validated.update(zip(level, run_in_parallel(spark, validate_entity, level)))
    run_in_parallel(spark, publish_entity, ENTITIES)
    return publish_parquet(
        _build_quality_summary(validated), f"{output_dir}/quality_summary"
    ).rows


def _build_quality_summary(validated: dict[Entity, DataFrame]) -> DataFrame:
    metric_exprs = {
        "raw": "nvl(sum(copies), 0)",
        "duplicates": "nvl(sum(copies - 1), 0)",
        "valid": f"count_if({IS_VALID})",
        "rejected": f"count_if({IS_REJECTED})",
    }
    entity_counts = (
        df.selectExpr(
            *(f"{sql} AS {entity.name}_{name}" for name, sql in metric_exprs.items())
        )
        for entity, df in validated.items()
    )
    counts = union_all(entity_counts, fill_missing=True)
    return counts.selectExpr(
        *(f"max({name}) AS {name}" for name in sorted(counts.columns))
    )
