"""Tests that incremental and streaming jobs recover correctly from a failure between writes."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.odd_fleet import EXPORT_FILES
from tests.support import (
    assert_results_equal,
    parse_timestamp,
    run_duckdb_query,
    collect_sorted,
    write_files,
)
from wattspan.queries import files_sql, streams_sql
from wattspan.queries.shared import saved_models
from wattspan.sources.dataset import read_table
from wattspan.streaming import feed, history

NEW_YEAR = date(2024, 1, 1)


# Job -> (source table, table whose write is interrupted, result table, SQL for the expected result).
STREAMS = {
    feed.track_daily_energy: (
        "readings",
        "daily_energy",
        "daily_energy",
        streams_sql.STREAM_DAILY_TOTALS,
    ),
    feed.track_meter_stats: (
        "readings",
        "meter_stats",
        "meter_stats",
        streams_sql.STREAM_METER_STATS,
    ),
    feed.track_group_load: (
        "readings",
        "group_load",
        "group_load",
        streams_sql.STREAM_CLUSTER_LOAD,
    ),
    history.track_activity: (
        "usage_history",
        "daily_totals",
        "meter_status",
        streams_sql.STREAM_ACTIVITY_STATUS,
    ),
    history.track_next_day_forecasts: (
        "usage_history",
        "next_day_forecasts",
        "next_day_forecasts",
        streams_sql.STREAM_NEXT_DAY_FORECAST,
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_failure_with_out_of_order_batches(
    spark, odd_dir, out, tmp_path, stop_before_commit, job
):
    source_table, failing_table, result_table, expected_sql = STREAMS[job]
    lookups = {
        feed.track_group_load: [read_table(spark, odd_dir, "meters")],
        history.track_next_day_forecasts: [saved_models(spark, odd_dir)],
    }
    source_df = read_table(spark, odd_dir, source_table)
    landing_dir = str(tmp_path / "landing")

    def ingest_batch(batch_index: int) -> None:
        source_df.filter(
            pmod(F.hash(*source_df.columns), lit(3)) == batch_index
        ).write.parquet(landing_dir, "append")
        job(landing_dir, out, *lookups.get(job, [])).awaitTermination()

    ingest_batch(0)
    stop_before_commit(failing_table)
    with pytest.raises(StreamingQueryException):
        ingest_batch(1)
    ingest_batch(2)
    expected = run_duckdb_query(expected_sql, odd_dir)
    assert_results_equal(out.read(result_table).select(expected.column_names), expected)


def test_every_export_file_is_ingested_exactly_once(
    spark, odd_dir, out, tmp_path, stop_before_commit
):
    first_file, *remaining_files = EXPORT_FILES.items()
    landing_dir = write_files(tmp_path / "landing", dict([first_file]))
    stop_before_commit("export_readings", 2)
    with pytest.raises(StreamingQueryException):
        feed.ingest_exports(landing_dir, out).awaitTermination()
    write_files(tmp_path / "landing", dict(remaining_files))
    for _ in range(2):
        feed.ingest_exports(landing_dir, out).awaitTermination()
    assert_results_equal(
        out.read("export_readings"),
        run_duckdb_query(streams_sql.STREAM_EXPORT_INGEST, odd_dir),
    )
    quarantine_sql = f"FROM ({files_sql.EXPORT_REJECTS}) WHERE reason <> 'bad_number'"
    assert_results_equal(
        out.read("quarantine"), run_duckdb_query(quarantine_sql, odd_dir)
    )


def test_running_stream_ingests_new_files(out, tmp_path, scratch_dir):
    landing_dir = write_files(tmp_path / "landing", {})
    query = feed.ingest_exports(landing_dir, out, every="100 milliseconds")
    try:
        assert out.read("export_readings").isEmpty()
        write_files(tmp_path, {"late.txt": ["t;m", "2024-01-01 00:00:00;6"]})
        (tmp_path / "landing" / "late.txt").hardlink_to(tmp_path / "late.txt")
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(out.read("export_readings"), "meter", "kwh") == [("m", 1.5)]
    assert not list(scratch_dir.iterdir())
