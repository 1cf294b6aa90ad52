"""Shared helpers for train/test splitting, model persistence and holdout evaluation."""

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, isnull, substring, when

from aerolake.session import materialize

log = logging.getLogger(__name__)

# Labelled rows whose ID ends in one of these suffixes are held out, so an airport is never in both train and test.
_TEST_ID_SUFFIXES = ("0", "1", "2")


class Evaluation(NamedTuple):
    """All scored rows, plus the mean test-set metric for the model and for a constant baseline."""

    rows: DataFrame
    test_rows: int
    score: float | None
    baseline: float | None


def with_train_test_split(df: DataFrame, label: Column) -> DataFrame:
    """Add the label as ``actual`` and a ``split`` column: unknown for unlabelled rows, otherwise test or train."""
    is_test = substring("airport_id", -1, 1).isin(*_TEST_ID_SUFFIXES)
    split = when(isnull("actual"), "unknown").when(is_test, "test").otherwise("train")
    return df.withColumn("actual", label).withColumn("split", split)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to ``path``, which must not already exist, and return the reloaded model."""
    model.save(path)
    return PipelineModel.load(path)


def evaluate(
    scored_df: DataFrame,
    metric_name: str,
    model_metric: Column,
    baseline_metric: Column,
) -> Evaluation:
    """Materialize ``scored_df`` once and log the test-set means of the per-row model and baseline metrics."""
    is_test = col("split") == "test"
    observation = Observation()
    metrics = {"score": model_metric, "baseline": baseline_metric}
    means = (
        avg(when(is_test, metric.cast("double"))).alias(name)
        for name, metric in metrics.items()
    )
    materialized_df = materialize(
        scored_df.observe(observation, count_if(is_test).alias("test_rows"), *means)
    )
    result = Evaluation(materialized_df, **observation.get)
    log.info("%s on %s test rows: %s (baseline %s)", metric_name, *result[1:])
    return result


def median_train_label(df: DataFrame) -> float:
    """Return the approximate median of the training labels, or 0 if there are none."""
    return (
        df.filter("split = 'train'")
        .selectExpr("coalesce(percentile_approx(actual, 0.5), 0)")
        .first()[0]
    )


def evaluate_regression(scored_df: DataFrame, median: float) -> Evaluation:
    """Evaluate estimates by mean absolute error against a baseline that always predicts ``median``."""
    df = scored_df.select(
        "airport_id", "longitude", "latitude", "split", "actual", "estimate"
    )
    return evaluate(
        df,
        "mean absolute error",
        expr("abs(estimate - actual)"),
        F.abs(col("actual") - median),
    )
