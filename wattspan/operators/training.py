"""Training set preparation, hyperparameter search and model fitting for each series."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from wattspan.functions.errors import mae, mse, error_metrics
from wattspan.functions.values import from_log_scale, to_log_scale
from wattspan.operators.features import FeatureSpec, build_feature_table
from wattspan.operators.fitting import Learner, fit_models, holdout_rows
from wattspan.operators.splits import (
    N_FOLDS,
    TEST_SHARE,
    chronological_split,
    expanding_folds,
)
from wattspan.operators.trees import TreeSettings
from wattspan.session import spread
from wattspan.sources.scratch import materialize

MODEL_NAME_COL = "model_name"
TRAINED = "trained"
TOO_SHORT = "too_short"
BAD_TARGET = "bad_target"

# Hyperparameter values for the random search. Boosting does not subsample rows, so ``row_share`` is
# recorded with each candidate but has no effect.
SEARCH_SPACE = {
    "max_leaves": (31, 50, 80, 100, 150),
    "max_depth": (-1, 6, 10, 20, 30),
    "learning_rate": (0.01, 0.03, 0.05, 0.1),
    "n_trees": (200, 500, 800, 1200),
    "row_share": (0.6, 0.7, 0.8, 0.9, 1.0),
    "feature_share": (0.6, 0.7, 0.8, 0.9, 1.0),
    "l1": (0.0, 0.1, 0.5),
    "l2": (0.0, 0.1, 0.5),
}


def as_series(
    df: DataFrame, name_col: str | Column, period_col: str, target_col: str | Column
) -> DataFrame:
    """Rename the columns of gap-free series to the schema used for training and forecasting."""
    return df.select(name_col, period_col, target_col).toDF(
        MODEL_NAME_COL, "period", "target"
    )


def repartition_series(series_df: DataFrame) -> DataFrame:
    """Repartition by series into bounded partitions. Runs a count, so materialize the input."""
    return spread(series_df, series_df.count() * len(series_df.columns), MODEL_NAME_COL)


@dataclass(frozen=True)
class TrainingSet:
    """Train and test feature ``rows`` for the trainable series, and a ``summary`` of all series.

    The summary's ``status`` records why a series can't be trained: too few training rows, or a
    training target of -1 or less, where the log transform is undefined. Such series are skipped
    without affecting the others.
    """

    rows: DataFrame
    summary: DataFrame
    features: Sequence[str]
    n_rows: int

    @classmethod
    def of(
        cls,
        series_df: DataFrame,
        spec: FeatureSpec,
        test_share: float = TEST_SHARE,
        min_train_rows: int = 1,
    ) -> TrainingSet:
        """Compute and materialize the features. ``series_df`` should already be materialized."""
        features_df = build_feature_table(
            repartition_series(series_df), spec, MODEL_NAME_COL, "period"
        )
        split_df = chronological_split(
            features_df, test_share, MODEL_NAME_COL, "period"
        ).withColumns(
            {"is_train": col("split") == "train", "label": to_log_scale(col("target"))}
        )
        # Flag trainable rows while still partitioned by series. Joining the summary instead would
        # shuffle and sort all features once there are too many series to broadcast.
        split_df = materialize(
            split_df.withColumn("_trainable", _is_trainable(min_train_rows)), "features"
        )
        summary_df = (
            series_df.select(MODEL_NAME_COL)
            .distinct()
            .join(summarize_splits(split_df), MODEL_NAME_COL, "left")
        )
        status = (
            when(coalesce("n_train", lit(0)) < min_train_rows, TOO_SHORT)
            .when(col("learnable"), TRAINED)
            .otherwise(BAD_TARGET)
        )
        summary_df = materialize(
            summary_df.withColumn("status", status).drop("learnable"), "summary"
        )
        trainable_df = summary_df.filter(col("status") == TRAINED)
        n_rows = trainable_df.agg(F.sum(col("n_train") + col("n_test"))).first()[0]
        return cls(
            split_df.filter("_trainable").drop("_trainable"),
            summary_df,
            spec.names,
            n_rows or 0,
        )

    def fit(self, learners: Sequence[Learner], keep_models: bool = True) -> DataFrame:
        """Fit every trainable series once with each learner."""
        return fit_models(
            self.rows, [MODEL_NAME_COL], learners, self.n_rows, keep_models
        )

    def forecasts(self, fits_df: DataFrame) -> DataFrame:
        """Return test rows with ``actual``, ``forecast`` and ``baseline`` (the training mean)."""
        scored_df = holdout_rows(
            fits_df.join(self.summary, MODEL_NAME_COL),
            MODEL_NAME_COL,
            "learner",
            "baseline",
        )
        forecast = from_log_scale(col("score")).alias("forecast")
        actual = col("target").alias("actual")
        return scored_df.select(
            MODEL_NAME_COL, "learner", "period", actual, "baseline", forecast
        )

    def evaluate(self, forecasts_df: DataFrame) -> DataFrame:
        """Return the summary with test error metrics. Untrained series have only a status."""
        baseline_mae = mae(col("actual"), col("baseline")).alias("baseline_mae")
        metrics_df = forecasts_df.groupBy(MODEL_NAME_COL).agg(
            *error_metrics(), baseline_mae
        )
        trained_df = self.summary.drop("status").join(metrics_df, MODEL_NAME_COL)
        return self.summary.select(MODEL_NAME_COL, "status").join(
            trained_df, MODEL_NAME_COL, "left"
        )


def summarize_splits(split_df: DataFrame) -> DataFrame:
    """Return the split sizes, date ranges and training target statistics of each series."""

    def when_train(col_name: str) -> Column:
        return when(col("split") == "train", col(col_name))

    test_period = when(col("split") == "test", col("period"))
    train_target = when_train("target")
    return split_df.groupBy(MODEL_NAME_COL).agg(
        count(train_target).alias("n_train"),
        count(test_period).alias("n_test"),
        F.min(when_train("period")).alias("train_start"),
        F.max(when_train("period")).alias("train_end"),
        F.min(test_period).alias("test_start"),
        F.max(test_period).alias("test_end"),
        max_by("target", when_train("period")).alias("train_last_target"),
        avg(train_target).alias("baseline"),
        _has_valid_targets(train_target).alias("learnable"),
    )


def _has_valid_targets(target: Column) -> Column:
    """Return an aggregate that checks whether all non-null targets are finite on the log scale."""
    return F.min((target > -1) & (target < math.inf))


def _is_trainable(min_train_rows: int) -> Column:
    """Return whether a row of a chronological split belongs to a trainable series."""
    has_valid_targets = _has_valid_targets(when(col("is_train"), col("target")))
    has_enough_rows = col(MODEL_NAME_COL).isNotNull() & (
        col("n_train") >= min_train_rows
    )
    return has_enough_rows & has_valid_targets.over(Window.partitionBy(MODEL_NAME_COL))


def sample_candidates(
    n: int, seed: int, search_space: dict = SEARCH_SPACE
) -> list[dict]:
    """Sample ``n`` distinct hyperparameter combinations, or all of them if there are fewer."""
    rng, candidates = random.Random(seed), {}
    while len(candidates) < min(
        n, math.prod(len(set(values)) for values in search_space.values())
    ):
        candidate = {name: rng.choice(values) for name, values in search_space.items()}
        candidates[tuple(candidate.values())] = candidate
    return list(candidates.values())


def build_candidate_learners(
    dataset: TrainingSet, candidates: Sequence[dict], defaults: TreeSettings
) -> list[Learner]:
    def merge_settings(candidate: dict) -> TreeSettings:
        return defaults._replace(
            **{name: candidate[name] for name in candidate.keys() & defaults._fields}
        )

    return [
        Learner(dataset.features, merge_settings(candidate)) for candidate in candidates
    ]


def cross_validate(
    dataset: TrainingSet, candidates: Sequence[dict], defaults: TreeSettings
) -> DataFrame:
    """Return the settings, log-scale MSE per fold, mean ``cv_mse`` and ``is_best`` for each series
    and candidate (1-based). All series, candidates and folds are fitted in parallel.
    """
    learners = build_candidate_learners(dataset, candidates, defaults)
    folds_df = expanding_folds(dataset.rows).withColumn(
        "is_train", col("role") == "train"
    )
    n_fold_rows = dataset.n_rows * N_FOLDS // 2
    fits_df = fit_models(
        folds_df, [MODEL_NAME_COL, "fold"], learners, n_fold_rows, keep_models=False
    )

    log_target = to_log_scale(col("target"))
    fold_errors = {
        f"mse_{fold}": mse(when(col("fold") == fold, log_target), col("score"))
        for fold in range(N_FOLDS)
    }
    scores_df = holdout_rows(fits_df, MODEL_NAME_COL, "learner", "fold").groupBy(
        MODEL_NAME_COL, "learner"
    )
    scores_df = scores_df.agg(
        *(error.alias(name) for name, error in fold_errors.items()),
        (sum(fold_errors.values()) / N_FOLDS).alias("cv_mse"),
    )
    rank = row_number().over(
        Window.partitionBy(MODEL_NAME_COL).orderBy("cv_mse", "learner")
    )
    return scores_df.withColumn("settings", learner_settings_column(candidates)).select(
        MODEL_NAME_COL,
        (col("learner") + 1).alias("candidate"),
        "settings.*",
        *fold_errors,
        "cv_mse",
        (rank == 1).alias("is_best"),
    )


def refit_best(
    dataset: TrainingSet,
    scores_df: DataFrame,
    candidates: Sequence[dict],
    defaults: TreeSettings,
) -> DataFrame:
    """Refit each series on all its training rows using its best candidate in ``scores_df``."""
    best_df = scores_df.filter("is_best").select(
        MODEL_NAME_COL, (col("candidate") - 1).alias("learner")
    )
    learners = build_candidate_learners(dataset, candidates, defaults)
    return fit_models(
        dataset.rows.join(best_df, MODEL_NAME_COL),
        [MODEL_NAME_COL],
        learners,
        dataset.n_rows,
    )


def learner_settings_column(candidates: Sequence[dict]) -> Column:
    """Return a struct column with the hyperparameters of the row's ``learner``."""
    return struct(
        *(
            get(lit([candidate[name] for candidate in candidates]), "learner").alias(
                name
            )
            for name in candidates[0]
        )
    )
