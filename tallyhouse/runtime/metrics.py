"""Collect DataFrame metrics during writes with Spark's Observation API."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates that the next action on the returned DataFrame computes without a second scan.

    Avoid a downstream shuffle: Spark counts a retried task exactly once only in a job's final stage.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )


def was_observed(observation: Observation) -> bool:
    """Return False if Spark pruned the observed node from the executed plan, e.g. below a join with an empty table."""
    return observation._jo.getRow().length() > 0
