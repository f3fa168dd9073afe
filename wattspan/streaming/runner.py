"""Helpers to start streaming queries that update tables and to backfill them from archived data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from wattspan.functions.clock import to_wall_seconds
from wattspan.sources.outputs import Outputs
from wattspan.sources.scratch import new_scratch_path, temporary_scratch
from wattspan.sources.text_lines import write_lines
from wattspan.sources.wide_files import line_block

N_REPLAY_BATCHES = 3

StartJob = Callable[[str], StreamingQuery]


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out: Outputs,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    By default the query stops after processing the available files. If ``every`` sets a trigger
    interval (e.g. "5 minutes"), it runs until stopped.

    On restart, Spark retries the unfinished batch with the same ID. Tables skip committed batch
    IDs, so every row is applied exactly once. ``out`` must be exclusive to this stream.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            process_batch(batch_df, batch_id)
        out.release()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_and_clean_up)
        .option("checkpointLocation", out.path("_progress"))
        .trigger(**trigger)
        .start()
    )


def replay_rows(
    df: DataFrame,
    arrival_col: str,
    start_job: StartJob,
    n_batches: int = N_REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job by replaying rows unchanged, in equal ``arrival_col`` intervals."""
    landing = new_scratch_path(df.sparkSession, "landing")
    arrival_seconds = to_wall_seconds(col(arrival_col))
    min_seconds, max_seconds = (
        bound or 0
        for bound in df.agg(F.min(arrival_seconds), F.max(arrival_seconds)).first()
    )
    bounds = [
        min_seconds + (max_seconds + 1 - min_seconds) * i // n_batches
        for i in range(n_batches + 1)
    ]
    for lower, upper in zip(bounds, bounds[1:]):
        df.filter(arrival_seconds.between(lower, upper - 1)).write.mode(
            "append"
        ).parquet(landing)
        start_job(landing).awaitTermination()


def replay_files(
    lines_df: DataFrame, start_job: StartJob, n_batches: int = N_REPLAY_BATCHES
) -> None:
    """Backfill a streaming job by replaying archived lines as text files, each in a single batch."""
    landing = new_scratch_path(lines_df.sparkSession, "landing")
    blocks_df = lines_df.withColumn("part", line_block(col("line_no")))
    for batch_index in range(n_batches):
        write_lines(
            blocks_df.filter(pmod(F.hash("file_name"), lit(n_batches)) == batch_index),
            landing,
        )
        start_job(landing).awaitTermination()
