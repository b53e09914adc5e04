"""Shared ML workflow: train on earlier seasons, save and reload the model, then score and evaluate a holdout."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.scratch import (
    materialize,
    materialize_with_metrics,
    save,
    new_scratch_path,
)

log = logging.getLogger(__name__)

HOLDOUT_SEASON = 2020

# Probabilities are clipped this far from 0 and 1, so one wrong prediction cannot make the log loss infinite.
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class Task:
    """A supervised learning task: an estimator factory and an error metric for the ``label`` column."""

    metric: str
    estimator: Callable[[], Estimator]
    error: Callable[[Column], Column]


def _clip_probability(probability: Column) -> Column:
    return F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )


def _log_loss(probability: Column) -> Column:
    clipped_prob = _clip_probability(probability)
    return -F.avg(
        F.log(F.when(F.col("label") == 1, clipped_prob).otherwise(1 - clipped_prob))
    )


def _rmse(estimate: Column) -> Column:
    return F.sqrt(F.avg(F.pow(estimate - F.col("label"), 2)))


CLASSIFICATION = Task(
    "log_loss", lambda: LogisticRegression(regParam=0.02, tol=1e-5), _log_loss
)
REGRESSION = Task(
    "rmse", lambda: LinearRegression(regParam=0.001, solver="normal"), _rmse
)


def train(
    task: Task, examples: DataFrame, feature_cols: Sequence[str], model_dir: str
) -> None:
    """Fit a model to predict ``label`` and save it under ``model_dir``, which must not already contain one."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            task.estimator(),
        ]
    )
    pipeline.fit(examples).save(f"{model_dir}/model")


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add an ``estimate`` column using the model saved under ``model_dir``."""
    predictions = PipelineModel.load(f"{model_dir}/model").transform(examples)
    is_classifier = "probability" in predictions.columns
    estimate = (
        _clip_probability(vector_to_array("probability")[1])
        if is_classifier
        else F.col("prediction")
    )
    return predictions.select(*examples.columns, estimate.alias("estimate"))


def evaluate_holdout(
    task: Task,
    examples: DataFrame,
    feature_cols: Sequence[str],
    holdout_season: int,
    model_dir: str | None,
    *,
    untrained: float | None,
    baseline_groups: Sequence[str] = ("true",),
) -> DataFrame:
    """Train on the seasons before ``holdout_season`` and return the holdout examples with their ``estimate``.

    The model and baseline errors are written to ``<model_dir>/evaluation``. The baseline predicts the mean
    training label, computed separately for each SQL predicate in ``baseline_groups``. If there are no training
    examples, no model is fitted and every estimate falls back to ``untrained``.
    """
    spark = examples.sparkSession
    model_dir = model_dir or new_scratch_path(spark, "model")
    is_training = F.col("season") < holdout_season
    mean_exprs = {
        group: F.avg(F.when(is_training & F.expr(group), F.col("label")))
        for group in baseline_groups
    }
    examples, training_means = materialize_with_metrics(
        examples, "examples", **mean_exprs
    )
    holdout = examples.where(F.col("season") == holdout_season)
    if all(mean is None for mean in training_means.values()):
        return holdout.withColumn("estimate", F.lit(untrained).cast("double"))

    train(task, examples.where(is_training), feature_cols, model_dir)
    predictions = materialize(score(holdout, model_dir).drop(*feature_cols), "scored")
    baseline = F.coalesce(
        *(F.when(F.expr(group), mean) for group, mean in training_means.items())
    )
    evaluation = predictions.agg(
        F.lit(holdout_season).alias("held_out_season"),
        F.count("*").alias("example_count"),
        F.lit(task.metric).alias("metric"),
        task.error(F.col("estimate")).alias("model_error"),
        task.error(baseline).alias("baseline_error"),
    )
    log.info(
        "Model in %s: %s",
        model_dir,
        save(evaluation, f"{model_dir}/evaluation").first().asDict(),
    )
    return predictions
