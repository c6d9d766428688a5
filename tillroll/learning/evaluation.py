"""Model predictions and error metrics on held-out data."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class ScoringResult(NamedTuple):
    """Predictions and a single row of `errors` comparing the model with a constant baseline."""

    predictions: DataFrame
    errors: DataFrame

    def report(self) -> dict[str, float | None]:
        """Compute, log and return the error metrics."""
        metrics = self.errors.first().asDict()
        log.info("held-out errors: %s", metrics)
        return metrics
