"""End-to-end CLI tests, from raw export to forecast."""

import pytest

from tests.support import assert_results_equal, date_range, collect_sorted, write_files
from wattspan.cli import main
from wattspan.sources.dataset import read_table, table_path
from wattspan.sources.outputs import Outputs, log


@pytest.fixture(autouse=True)
def restore_log_level():
    level = log.level
    yield
    log.setLevel(level)


def test_clean_forecast_export_and_show(spark, tmp_path, capsys):
    lines = [
        f'"{day} 12:00:00";40,{n:03};0'
        for n, day in enumerate(date_range("2023-01-01", 120))
    ]
    raw_dir = write_files(
        tmp_path / "raw", {"export.txt": ['"";"live";"dead"', *lines]}
    )
    cleaned_dir = str(tmp_path / "cleaned")
    models_dir = str(tmp_path / "models")

    main(["clean", raw_dir, cleaned_dir])
    options = "--candidates 0 --lags 1 7 --horizon 2 --causal".split()
    main(["forecast", f"{cleaned_dir}/cleaned_readings", models_dir, *options])
    forecasts = collect_sorted(
        Outputs(spark, models_dir).read("forecasts"), "model_name", "step", "forecast"
    )
    assert forecasts == [("live", step, pytest.approx(10, abs=0.1)) for step in (1, 2)]

    main(
        ["export", models_dir, "forecasts", str(tmp_path / "plain"), "--format", "csv"]
    )
    assert spark.read.csv(str(tmp_path / "plain"), header=True).count() == 2

    main(["show", models_dir])
    assert capsys.readouterr().out.split() == [
        "forecasts",
        "test_forecasts",
        "training_report",
    ]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("inspect export_lines", "export_overview"),
        ("convert export_lines", "rejected_lines"),
        ("rollup export_lines --freqs W --keep-snapshots", "rollup_W"),
        ("clean-feed readings --keep-kw --keep-snapshots", "cleaned_readings"),
        ("merge readings --keep-versions 1", "current_readings"),
        ("refresh usage_history --initial-before 2025-01-01", "features"),
        ("profile usage_history", "month_profile"),
        ("segment usage_history --clusters 2 --components 3", "segment_means"),
    ],
)
def test_jobs_write_output_tables(odd_dir, out, command, table):
    job, source_table, *options = command.split()
    main([job, table_path(odd_dir, source_table), out.folder, *options])
    assert not out.read(table).isEmpty()


def test_batch_and_streaming_forecasts_match(spark, odd_dir, out, tmp_path):
    readings_dir = str(tmp_path / "reads")
    stream_outputs = out.within("live")
    read_table(spark, odd_dir, "usage_history").filter("meter = 'shop'").write.parquet(
        readings_dir
    )
    main(["train", readings_dir, out.folder, "--causal"])
    main(["predict", readings_dir, out.folder, "--horizon", "1"])
    main(
        [
            "stream",
            readings_dir,
            stream_outputs.folder,
            "--kind",
            "next-day",
            "--lookup",
            out.folder,
        ]
    )
    batch_df = out.read("meter_forecasts").selectExpr(
        "meter", "period AS day", "model_id", "forecast"
    )
    assert_results_equal(stream_outputs.read("next_day_forecasts"), batch_df)


def test_full_study_runs_from_single_raw_export(out, tmp_path):
    lines = [
        f"{day} 12:00:00;{40 + day.weekday()},{n:03};{400 + n};{n % 5 // 4};0"
        for n, day in enumerate(date_range("2022-01-01", 450))
    ]
    raw_dir = write_files(
        tmp_path / "raw", {"export.txt": [";small;large;idle;dead", *lines]}
    )
    main(["full-study", raw_dir, out.folder, "--candidates", "1"])
    segments = collect_sorted(
        out.within("segmentation").read("assignments"), "meter", "cluster"
    )
    assert segments == [("idle", -1), ("large", 1), ("small", 0)]
    errors = collect_sorted(
        out.within("forecasting").read("meter_errors"), "meter", "band_label"
    )
    assert errors == [("idle", "70–80%"), ("large", "0–10%"), ("small", "0–10%")]
    assert out.within("forecasting").read("forecasts").count() == 3 * 30


def test_stream_reports_missing_required_lookup(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "in", "out", "--kind", "group-load"])
    assert "needs --lookup" in capsys.readouterr().err
