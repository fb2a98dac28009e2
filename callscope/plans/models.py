"""Learning jobs over the call summaries of the step records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import calls as call_ops
from callscope.operators import models
from callscope.sources.tables import step_logs


def caller_clustering(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Calling parties clustered by service mix and latency profile into k usage types."""
    return models.cluster_callers(call_ops.call_summary(step_logs(spark, root)), k, seed)


def error_status_model(spark: SparkSession, root: str, holdout_days: int = 7) -> DataFrame:
    """Predictions of an error-status model from service, caller and hour of day, the last days' held out."""
    examples = models.error_examples(call_ops.call_summary(step_logs(spark, root)))
    _, scored, _ = models.train_error_model(examples, holdout_days)
    return scored


def latency_forecast_by_service(spark: SparkSession, root: str, half_life_days: float = 7.0) -> DataFrame:
    """Next-day hourly call volume and median latency per service."""
    return models.forecast_next_day(call_ops.call_summary(step_logs(spark, root)), half_life_days)
