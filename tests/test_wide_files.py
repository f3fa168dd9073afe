"""Tests for reading, converting, cleaning and writing wide-format text files."""

import csv
import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.odd_fleet import enumerate_lines, write_tables
from tests.support import (
    assert_results_equal,
    parse_timestamp,
    create_df,
    run_duckdb_query,
    collect_sorted,
    write_files,
)
from wattspan.plans import modelling
from wattspan.queries import files, files_sql

# Synthetic data: one meter per cleaning rule; the third data row duplicates the second's values.
DIRTY_LINES = [
    "DateTime;good;gappy;zero;zero_null;const;near",
    "2020-01-01 00:15:00;4;;0;0;7;1",
    "2020-01-01 00:30:00;8;4;0;;7;1",
    "2020-01-01 00:45:00;8,0;4;-0;;7;1",
    "2020-01-01 01:00:00;12;;0;0;7;1",
    "2020-01-01 01:15:00;16;8;0;0;7;1",
    "2020-01-01 01:30:00;20;;0;0;7;2",
]


def create_export_lines_df(spark, lines_by_file: dict[str, list[str]]):
    return create_df(spark, enumerate_lines(lines_by_file), "export_lines")


def test_parsing_random_lines_matches_sql_reference(spark, tmp_path):
    # Synthetic input: well-formed lines mixed with lines corrupted by a character or two.
    rng = random.Random(6)
    tokens = [
        "1",
        "23",
        "0",
        ",",
        ",5",
        "e",
        "E-2",
        "-",
        "+",
        " ",
        '"',
        "\r",
        ".",
        "d",
        "\t",
    ]

    def make_cell() -> str:
        return "".join(
            rng.choices(tokens, [30, 30, 9, 2, 9] + [1] * 10, k=rng.randrange(4))
        )

    data_lines = [
        ";".join(
            [
                "2024-01-01 00:00:00",
                *(make_cell() for _ in range(rng.choice([2, 3, 3, 3, 4]))),
            ]
        )
        for _ in range(3000)
    ]
    wide = [
        "t" + "".join(f";m{n}" for n in range(20_000)),
        "2024-01-01 00:00:00" + ";1,5" * 20_000,
    ]
    data_dir = write_tables(
        {
            "export_lines": enumerate_lines(
                {"f": ["t;a;b;c", *data_lines], "wide": wide}
            )
        },
        tmp_path,
    )
    for query_name in (
        "convert_export",
        "export_rejects",
        "inspect_export",
        "clean_export",
    ):
        expected = run_duckdb_query(getattr(files_sql, query_name.upper()), data_dir)
        assert_results_equal(getattr(files, query_name)(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("method", "targets"), [("sum", [1, 12, 0, 7]), ("mean", [1, 4, None, 7])]
)
def test_load_series_merges_meter_across_files(out, tmp_path, method, targets):
    lines_by_file = {
        "1.csv": ["t,m", "2024-01-01 00:00:00,1", "2024-01-02 00:00:00,2"],
        "2.csv": ["t,other,m", "2024-01-02 08:00:00,9,4", "2024-01-02 16:00:00,9,6"],
        "3.csv": ["t,m", "2024-01-04 00:00:00,7"],
    }
    input_dir = write_files(tmp_path / "panels", lines_by_file)
    series_df = modelling.load_series(input_dir, out, method=method, meters=["m"])
    assert [target for _, _, target in collect_sorted(series_df)] == targets


def test_empty_feed_exports_no_files(spark, tmp_path):
    assert (
        files.write_panel_csv(spark, write_tables({"readings": []}, tmp_path)).collect()
        == []
    )
