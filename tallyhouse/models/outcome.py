"""The result of a predictive job."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """Predictions with model and baseline ``metric`` scores on held-out data (None if there is no such data)."""

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None

    def logged(self) -> ModelResult:
        log.info("%s: model %s, baseline %s", self.metric, self.model, self.baseline)
        return self
