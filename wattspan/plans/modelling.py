"""The modelling jobs: load series, tune, train, evaluate and store models, and forecast."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    crc32,
    format_string,
    get_json_object,
    lit,
    max_by,
    pmod,
    struct,
)

from wattspan.functions.periods import DayFrequency, Frequency, parse_frequency
from wattspan.operators import training
from wattspan.operators.clustering import cluster_levels
from wattspan.operators.features import FeatureSpec, forward_fill
from wattspan.operators.fitting import Learner
from wattspan.operators.forecasting import HORIZON, check_horizon, forecast_ahead
from wattspan.operators.model_rows import packed_nodes
from wattspan.operators.resample import TimeSpan, method_column, resample, union_all
from wattspan.operators.selection import select_meters
from wattspan.operators.splits import N_FOLDS, TEST_SHARE
from wattspan.operators.training import (
    MODEL_NAME_COL,
    TRAINED,
    TrainingSet,
    as_series,
    repartition_series,
)
from wattspan.operators.trees import TreeSettings
from wattspan.plans.exports import aggregate_panels
from wattspan.sources.dataset import replace_nan_with_null
from wattspan.sources.files import Folder
from wattspan.sources.inputs import read_input
from wattspan.sources.model_store import ModelStore
from wattspan.sources.outputs import Outputs
from wattspan.sources.scratch import materialize
from wattspan.sources.versioned import split_by_partition

Meters = DataFrame | Collection[str] | None
HISTORY_MODES = ("holdout", "full")


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration. A positive ``n_candidates`` enables a random search per series.

    ``freq`` and ``method`` record how the series were resampled and are stored with the models.
    """

    features: FeatureSpec = FeatureSpec()
    test_share: float = TEST_SHARE
    trees: TreeSettings = TreeSettings()
    n_candidates: int = 0
    freq: str = "D"
    method: str = "sum"


def get_model_store(out: Outputs, freq: str = "D", method: str = "sum") -> ModelStore:
    """Return the store for a frequency and method. Each has its own, so models never collide."""
    return ModelStore(out.spark, out.path(f"models/{freq}_{method}"))


def list_stored_resolutions(out: Outputs) -> list[list[str]]:
    """List the frequency and method of each model store in the output folder."""
    return [
        name.split("_") for name in Folder(out.spark, out.path("models")).names("*_*")
    ]


def build_meter_series(
    readings_df: DataFrame,
    meters: Meters = None,
    freq: str = "D",
    method: str = "sum",
    time_column: str = "ts",
) -> DataFrame:
    """Materialize the selected meters' ``kwh`` series, resampled to the calendar of all meters."""
    target = method_column(method)
    readings_df = replace_nan_with_null(readings_df, "kwh")
    resampled_df = select_meters(
        resample(
            readings_df,
            freq,
            "kwh",
            TimeSpan.of(readings_df, time_column),
            time=time_column,
        ),
        meters,
    )
    return materialize(as_series(resampled_df, "meter", "period", target), "series")


def load_series(
    path: str,
    out: Outputs,
    time_column: str | None = None,
    freq: str = "D",
    method: str = "sum",
    meters: Meters = None,
) -> DataFrame:
    """Load series from wide CSV files, an archive of their lines, or a long table of readings.

    A meter that appears in several files (e.g. one per week) is combined into a single series.
    """
    target = method_column(method)
    input_df = read_input(out.spark, path)
    if "meter" in input_df.columns:
        return build_meter_series(input_df, meters, freq, method, time_column or "ts")
    panels_df = aggregate_panels(input_df, out, time_column, freq)
    selected_df = select_meters(panels_df, meters)
    frequency = _resolve_frequency(panels_df, freq)
    combined_df = resample(
        selected_df, frequency, "kwh_sum", None, time="period", counts="n_values"
    )
    return materialize(as_series(combined_df, "meter", "period", target), "series")


def _resolve_frequency(series_df: DataFrame, freq: str) -> Frequency:
    return parse_frequency(freq).through(TimeSpan.of(series_df, "period").first)


def cluster_series(
    series_df: DataFrame,
    out: Outputs,
    n_clusters: int = 4,
    frequency: Frequency = DayFrequency(),
) -> DataFrame:
    """Cluster meters by mean load and return each cluster's mean series, named ``cluster_<n>``.

    Writes the assignments to ``cluster_members`` and the sizes and load ranges to ``clusters``.
    """
    meter_series_df = series_df.withColumnRenamed(MODEL_NAME_COL, "meter")
    mean_load_df = (
        meter_series_df.groupBy("meter").agg(avg("target").alias("level")).dropna()
    )
    members_df = cluster_levels(mean_load_df, "level", n_clusters)
    members_df = members_df.withColumn(
        MODEL_NAME_COL, format_string("cluster_%d", "cluster")
    )
    members_df = out.write("cluster_members", members_df)
    cluster_stats_df = members_df.groupBy(MODEL_NAME_COL).agg(
        count("*").alias("n_meters"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
    )
    out.report("clusters", cluster_stats_df)
    cluster_means_df = resample(
        meter_series_df.join(members_df, "meter"),
        frequency,
        "target",
        None,
        [MODEL_NAME_COL],
        "period",
    )
    return materialize(
        as_series(cluster_means_df, MODEL_NAME_COL, "period", "mean"), "series"
    )


def train_models(
    series_df: DataFrame,
    out: Outputs,
    options: TrainingOptions = TrainingOptions(),
    store: ModelStore | None = None,
) -> DataFrame:
    """Fit, evaluate and store a model per series, and return ``training_report``.

    The report contains each series' status, split dates, hyperparameters and test errors. Each
    model's report row is also stored as its metadata. Test rows and their forecasts are written
    to ``test_forecasts``. When tuning, every candidate's errors are written to ``tuning_scores``.
    """
    min_train_rows = N_FOLDS + 1 if options.n_candidates else 1
    dataset = TrainingSet.of(
        series_df, options.features, options.test_share, min_train_rows
    )
    fits_df, settings_df = (
        _tune(dataset, options, out) if options.n_candidates else _fit(dataset, options)
    )
    settings_df = settings_df.withColumn("recipe", _preprocessing_metadata(options))

    def evaluate(saved_fits_df: DataFrame) -> DataFrame:
        forecasts_df = dataset.forecasts(saved_fits_df)
        test_df = dataset.rows.filter(~col("is_train")).join(
            forecasts_df, [MODEL_NAME_COL, "period"]
        )
        test_df = test_df.select(
            MODEL_NAME_COL, "period", "target", *dataset.features, "forecast"
        )
        out.write("test_forecasts", test_df)
        return out.report(
            "training_report",
            dataset.evaluate(forecasts_df).join(settings_df, MODEL_NAME_COL, "left"),
        )

    return (store or get_model_store(out, options.freq, options.method)).save(
        fits_df, evaluate
    )


def _preprocessing_metadata(options: TrainingOptions) -> Column:
    """Return a struct column with a model's resampling and feature engineering settings."""
    spec = options.features
    metadata = {"freq": options.freq, "method": options.method, "causal": spec.causal}
    metadata |= {
        "lags": list(spec.lags),
        "frames": list(spec.frames),
        "diffs": list(spec.diffs),
    }
    spark_types = {str: "string", bool: "boolean", list: "array<int>"}
    return struct(
        *(
            lit(value).cast(spark_types[type(value)]).alias(name)
            for name, value in metadata.items()
        )
    )


def _fit(dataset: TrainingSet, options: TrainingOptions) -> tuple[DataFrame, DataFrame]:
    tree_settings = options.trees
    settings_col = struct(
        *(lit(value).alias(name) for name, value in tree_settings._asdict().items())
    )
    trained_df = dataset.summary.filter(col("status") == TRAINED).select(MODEL_NAME_COL)
    return dataset.fit(
        [Learner(dataset.features, tree_settings)]
    ), trained_df.withColumn("settings", settings_col)


def _tune(
    dataset: TrainingSet, options: TrainingOptions, out: Outputs
) -> tuple[DataFrame, DataFrame]:
    candidates = training.sample_candidates(options.n_candidates, options.trees.seed)
    scores_df = out.write(
        "tuning_scores", training.cross_validate(dataset, candidates, options.trees)
    )
    best_df = scores_df.filter("is_best").withColumn("settings", struct(*candidates[0]))
    fits_df = training.refit_best(dataset, scores_df, candidates, options.trees)
    return fits_df, best_df.select(MODEL_NAME_COL, "settings", "cv_mse")


def train_meters(
    readings_df: DataFrame,
    output_dir: str | None = None,
    meters: Meters = None,
    test_share: float = TEST_SHARE,
    **options,
) -> DataFrame:
    """Train a model for each meter. Additional ``options`` are passed to ``TrainingOptions``."""
    out = Outputs(readings_df.sparkSession, output_dir)
    settings = TrainingOptions(test_share=test_share, **options)
    return train_models(
        build_meter_series(readings_df, meters, settings.freq, settings.method),
        out,
        settings,
    )


def train_missing_models(
    readings_df: DataFrame,
    out: Outputs,
    options: TrainingOptions = TrainingOptions(),
    meters_per_batch: int = 1_000_000,
) -> DataFrame:
    """Train only the meters without a stored model, e.g. to resume an interrupted run.

    Models are saved after each batch, so another interruption loses at most one batch. Returns one
    row per meter: status ``kept`` with its ``kept_model_id``, or its training report row.
    """
    store = get_model_store(out, options.freq, options.method)
    stored_ids_df = store.ids().toDF("meter", "kept_model_id")
    meters_df = materialize(
        readings_df.select("meter").distinct().join(stored_ids_df, "meter", "left"),
        "meters",
    )
    missing_df = meters_df.filter(col("kept_model_id").isNull())
    series_df = build_meter_series(
        readings_df, missing_df, options.freq, options.method
    )
    n_batches = math.ceil(missing_df.count() / meters_per_batch)
    batches = {"0": series_df}
    if n_batches > 1:
        batches = split_by_partition(
            series_df, pmod(crc32(col(MODEL_NAME_COL).cast("binary")), lit(n_batches))
        )
    reports_df = union_all(
        train_models(batch_df, out.within(f"wave_{batch_id}"), options, store)
        for batch_id, batch_df in batches.items()
    )
    existing_df = (
        meters_df.dropna()
        .withColumnRenamed("meter", MODEL_NAME_COL)
        .withColumn("status", lit("kept"))
    )
    return existing_df.unionByName(reports_df, allowMissingColumns=True)


def forecast_last_trained(
    out: Outputs,
    series_df: DataFrame | None = None,
    horizon: int = HORIZON,
    frequency: Frequency = DayFrequency(),
    store: ModelStore | None = None,
) -> DataFrame:
    """Forecast the series from the latest training run in ``out`` using their stored models.

    Uses ``series_df`` as history if given, otherwise only the test set targets.
    """
    if series_df is None:
        history_df = out.read("test_forecasts")
    else:
        trained_df = out.read("training_report").filter(col("status") == TRAINED)
        history_df = repartition_series(series_df).join(
            trained_df, MODEL_NAME_COL, "left_semi"
        )
        history_df = history_df.withColumn(
            "target", forward_fill("target", MODEL_NAME_COL, "period")
        ).dropna()
    models_df = (store or get_model_store(out)).models_with(packed_nodes())
    return forecast_ahead(history_df, models_df, horizon, frequency)


def forecast_stored_models(
    out: Outputs, readings_df: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Write ``meter_forecasts`` from every model in ``out``, each at its own frequency and method.

    No models are trained. Each series uses its non-null values as history and reports the latest
    as ``last_value``. Forecasts start after the last period across all of ``readings_df``.
    """

    def forecast_resolution(freq: str, method: str) -> DataFrame:
        series_df = build_meter_series(readings_df, None, freq, method)
        store = get_model_store(out, freq, method)
        models_df = store.models_with(packed_nodes())
        forecasts_df = forecast_ahead(
            repartition_series(series_df),
            models_df,
            horizon,
            _resolve_frequency(series_df, freq),
        )
        latest_df = (
            series_df.dropna()
            .groupBy(MODEL_NAME_COL)
            .agg(max_by("target", "period").alias("last_value"))
        )
        n_train = get_json_object("metadata", "$.n_train").cast("long").alias("n_train")
        enriched_df = forecasts_df.join(latest_df, MODEL_NAME_COL).join(
            store.metadata().select(MODEL_NAME_COL, n_train), MODEL_NAME_COL, "left"
        )
        return enriched_df.select(
            col(MODEL_NAME_COL).alias("meter"),
            lit(freq).alias("freq"),
            lit(method).alias("method"),
            *("step", "period", "model_id", "n_train", "last_value", "forecast"),
        )

    resolutions = list_stored_resolutions(out)
    if not resolutions:
        raise FileNotFoundError(f"no models have been stored in {out.folder}")
    return out.report(
        "meter_forecasts",
        union_all(forecast_resolution(*resolution) for resolution in resolutions),
    )


def run_forecast(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    time_column: str | None = None,
    freq: str = "D",
    method: str = "sum",
    meters: Meters = None,
    clustering: bool = False,
    n_clusters: int = 4,
    test_share: float = TEST_SHARE,
    n_candidates: int = 25,
    horizon: int = HORIZON,
    history: str = "holdout",
    **options,
) -> DataFrame:
    """Run the end-to-end job: load and resample series, tune, train and store models, and forecast.

    With ``clustering``, one model is trained per cluster of meters with similar load. ``history``
    selects the forecast input: only the ``holdout`` rows, where out-of-range lags fall back to the
    latest value, or the ``full`` series. Additional ``options`` are passed to ``TrainingOptions``.
    """
    if history not in HISTORY_MODES:
        raise ValueError(
            f"unknown history {history!r}: use {' or '.join(HISTORY_MODES)}"
        )
    check_horizon(horizon)
    out = Outputs(spark, output_dir)
    series_df = load_series(input_path, out, time_column, freq, method, meters)
    frequency = _resolve_frequency(series_df, freq)
    if clustering:
        series_df = cluster_series(series_df, out, n_clusters, frequency)
    options |= {"test_share": test_share, "n_candidates": n_candidates}
    store = get_model_store(out, freq, method)
    train_models(
        series_df, out, TrainingOptions(freq=freq, method=method, **options), store
    )
    history_df = series_df if history == "full" else None
    return out.write(
        "forecasts", forecast_last_trained(out, history_df, horizon, frequency, store)
    )
