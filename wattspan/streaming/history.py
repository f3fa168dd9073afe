"""Streaming jobs that read Parquet energy readings from a landing folder, keeping all late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from wattspan.operators.activity import INACTIVE_SHARE, activity_from_counts
from wattspan.operators.daily import daily_totals
from wattspan.operators.forecasting import forecast_ahead, required_history_ranges
from wattspan.operators.resample import TimeSpan
from wattspan.operators.training import MODEL_NAME_COL, as_series
from wattspan.plans.deliveries import add_to_totals, daily_totals_table, month_of
from wattspan.plans.scoring import METER_DAY_RENAMES
from wattspan.sources.dataset import SCHEMAS
from wattspan.sources.outputs import Outputs
from wattspan.sources.scratch import cached, materialize
from wattspan.sources.versioned import VersionedTable
from wattspan.streaming.runner import start

_METER_DAY_KEYS = ["meter", "day"]


def _read_usage_stream(landing: str, out: Outputs) -> DataFrame:
    return out.spark.readStream.schema(SCHEMAS["usage_history"]).parquet(landing)


def track_activity(
    landing: str,
    out: Outputs,
    inactive_share: float = INACTIVE_SHARE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``meter_status`` incrementally from daily totals that change to or from zero."""
    daily_table = daily_totals_table(out)
    status_table = out.table("meter_status")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(daily_totals(batch_df)) as totals_df:
            months = daily_table.partitions_of(totals_df)
            span = TimeSpan.parse(status_table.facts().get("span")).union(
                TimeSpan.of(totals_df, "day")
            )
            existing_df = daily_table.read(months, like=totals_df).withColumnRenamed(
                "kwh", "stored"
            )
            previous_kwh = coalesce("stored", lit(0.0))
            active_delta = (previous_kwh + col("kwh") != 0).cast("long") - (
                previous_kwh != 0
            ).cast("long")
            counts_df = totals_df.join(existing_df, _METER_DAY_KEYS, "left").select(
                "meter", active_delta.alias("n")
            )
            if status_table.exists():
                previous_counts_df = status_table.read().select(
                    "meter", col("n_days") - col("zero_days")
                )
                counts_df = counts_df.union(previous_counts_df)
            counts_df = counts_df.groupBy("meter").agg(
                lit(span.n_days).cast("long").alias("n_days"),
                F.sum("n").alias("active_days"),
            )
            # Write the status first because it is computed against the pre-batch totals.
            facts = {"span": span.as_text()}
            status_table.replace(
                activity_from_counts(counts_df, inactive_share),
                batch=batch_id,
                facts=facts,
            )
            add_to_totals(daily_table, totals_df, _METER_DAY_KEYS, batch_id)

    return start(_read_usage_stream(landing, out), process_batch, out, every)


def track_next_day_forecasts(
    landing: str, out: Outputs, models: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``next_day_forecasts`` for every meter with readings and a model in ``models``.

    A batch that extends the overall date range recomputes all forecasts; otherwise only meters in
    the batch are refreshed. Only the monthly partitions required by those meters' models are read.
    """
    daily_table = daily_totals_table(out)
    forecasts_table = out.table("next_day_forecasts")
    lookbacks_df = models.select(
        col(MODEL_NAME_COL).alias("meter"), inline(required_history_ranges())
    )
    lookbacks_df = materialize(lookbacks_df, "stretches")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(daily_totals(batch_df)) as totals_df:
            add_to_totals(daily_table, totals_df, _METER_DAY_KEYS, batch_id)
            previous_span = TimeSpan.parse(forecasts_table.facts().get("span"))
            span = previous_span.union(TimeSpan.of(totals_df, "day"))
            stale_meters_df = totals_df.select("meter")
            if span != previous_span:
                stale_meters_df = stale_meters_df.union(
                    forecasts_table.read(like=stale_meters_df).select("meter")
                )
            series_df = recent_series(
                daily_table,
                lookbacks_df.join(stale_meters_df, "meter", "left_semi"),
                span,
            )
            forecasts_df = forecast_ahead(series_df, models, horizon=1).drop("step")
            forecasts_df = forecasts_df.withColumnsRenamed(METER_DAY_RENAMES)
            forecasts_table.upsert(
                forecasts_df, ["meter"], batch=batch_id, facts={"span": span.as_text()}
            )

    return start(_read_usage_stream(landing, out), process_batch, out, every)


def recent_series(
    daily_table: VersionedTable, lookbacks_df: DataFrame, span: TimeSpan
) -> DataFrame:
    """Return each meter's daily series, starting at its earliest lookback range.

    Values are guaranteed correct only within the lookback ranges. Months outside every range are
    pruned and zero-filled, so a multi-year lag reads just one monthly partition.
    """
    last_day = lit(span.last_day).cast("date")
    range_start, range_end = (
        date_sub(last_day, least(lag_col, lit(span.n_days - 1)).cast("int"))
        for lag_col in ("farthest", "nearest")
    )
    ranges_df = lookbacks_df.filter(col("nearest") < span.n_days)
    ranges_df = ranges_df.select(
        "meter", range_start.alias("first"), range_end.alias("last")
    )
    months = sequence(month_of("first"), month_of("last"), expr("INTERVAL 1 MONTH"))
    totals_df = daily_table.read(
        daily_table.partitions_of(ranges_df.select(explode(months).alias("day")))
    )
    start_dates_df = ranges_df.groupBy("meter").agg(F.min("first").alias("first"))
    date_spine_df = start_dates_df.select(
        "meter", explode(sequence("first", last_day)).alias("day")
    )
    return as_series(
        date_spine_df.join(totals_df, _METER_DAY_KEYS, "left").fillna({"kwh": 0}),
        *_METER_DAY_KEYS,
        "kwh",
    )
