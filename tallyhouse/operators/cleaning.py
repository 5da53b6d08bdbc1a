"""Row standardisation and validation. Each invalid row is tagged with the first rule it fails."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import REJECT_REASON, Entity
from tallyhouse.operators.dedupe import get_latest_per_key
from tallyhouse.operators.joins import join_lookup

IS_VALID = f"{REJECT_REASON} IS NULL"
IS_REJECTED = f"{REJECT_REASON} IS NOT NULL"
LACKS_PARENT = f"startswith({REJECT_REASON}, 'unknown_')"


def standardise_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Standardise text and date columns, appending each date's raw string as an extra column."""
    return df.selectExpr(
        *(f"{entity.standard_forms.get(name, name)} AS {name}" for name in df.columns),
        *(f"{name} AS {raw_name}" for name, raw_name in entity.raw_dates.items()),
    )


def clean_and_deduplicate(
    df: DataFrame, entity: Entity, count_as: str | None = None
) -> DataFrame:
    """Standardise a load and deduplicate by key regardless of validity, preferring the latest batch, then highest values."""
    return get_latest_per_key(
        standardise_columns(df, entity),
        [entity.key],
        ["batch_id", *entity.columns[1:]],
        count_as,
    )


def apply_validation_rules(standardised: DataFrame, entity: Entity) -> DataFrame:
    """Add ``reject_reason``: the first of the entity's rules that a row fails, or null if it is valid."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in entity.rules.items()
    )
    return standardised.selectExpr("*", f"CASE {when_clauses} END AS {REJECT_REASON}")


def validate(df: DataFrame, entity: Entity) -> DataFrame:
    """Standardise raw rows and apply the validation rules. Requires no shuffle and supports streaming DataFrames."""
    return apply_validation_rules(standardise_columns(df, entity), entity)


def get_latest_valid_records(validated: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest record per key among those without a reject reason."""
    latest = get_latest_per_key(
        validated.where(IS_VALID).drop(REJECT_REASON), [entity.key], entity.recency
    )
    return latest.selectExpr("*", f"CAST(NULL AS string) AS {REJECT_REASON}")


def validate_foreign_keys(
    validated: DataFrame, entity: Entity, get_parent_keys: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Reject rows with an unmatched foreign key. Existing reject reasons take precedence, then parents in listed order.

    ``get_parent_keys`` returns a parent's distinct keys. One left join per parent identifies both matched and
    unmatched rows, whereas a semi join plus an anti join would scan the child table twice.
    """
    for parent in entity.parents:
        parent_keys = get_parent_keys(parent).selectExpr(parent.key, "true AS _known")
        reason = F.expr(
            f"coalesce({REJECT_REASON}, IF(_known, NULL, '{parent.unknown_reason}'))"
        )
        validated = (
            join_lookup(validated, parent_keys, parent.key, "left")
            .withColumn(REJECT_REASON, reason)
            .drop("_known")
        )
    return validated


def split_valid(validated: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. Only rejected rows keep the reject reason and raw date columns."""
    return validated.where(IS_VALID).drop(
        REJECT_REASON, *entity.raw_dates.values()
    ), validated.where(IS_REJECTED)


def build_reject_count_exprs(entity: Entity) -> dict[str, str]:
    """Build one SQL aggregate per reject reason, for counting rejected rows during the write."""
    return {
        reason: f"count_if({REJECT_REASON} = '{reason}')"
        for reason in entity.reject_reasons
    }
