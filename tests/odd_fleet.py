"""Synthetic meter fleet whose tables cover edge cases and malformed rows."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, parse_timestamp, date_range
from wattspan.operators.features import FeatureSpec
from wattspan.sources.dataset import table_path

SPECIAL_CHARS_NAME = 'Zähler "7", west '


def _generate_readings() -> list[tuple]:
    rng = random.Random(1)
    timestamps = [
        parse_timestamp("2024-03-30 18:00") + timedelta(minutes=15 * step)
        for step in range(160)
    ]
    del timestamps[70:75]
    generators = {
        "A": lambda step: round(rng.uniform(0, 9), 2),
        "a": lambda step: rng.choice([None, math.nan, -0.0, 0.0, -2.5, 7.0]),
        SPECIAL_CHARS_NAME: lambda step: rng.uniform(0, 1e-4) if step > 20 else None,
        "\U0001f50c": lambda step: rng.uniform(1e7, 1e8),
        "Ａ": lambda step: float(step % 3),
        "dead": lambda step: rng.choice([0.0, -0.0]),
        "dead with a gap": lambda step: None if step == 9 else 0.0,
        "stuck": lambda step: 7.25,
        "nearly stuck": lambda step: 2.0 if step == 5 else 1.0,
        "blank": lambda step: rng.choice([None, math.nan]),
    }
    snapshots = [
        {name: kw_fn(step) for name, kw_fn in generators.items()}
        for step in range(len(timestamps))
    ]
    snapshots[40] = snapshots[100] = snapshots[30]
    snapshots[50] = snapshots[30] | {"A": snapshots[30]["Ａ"], "Ａ": snapshots[30]["A"]}
    readings = [
        (name, ts, kw)
        for ts, snapshot in zip(timestamps, snapshots)
        for name, kw in snapshot.items()
    ]
    readings += [
        ("heavy", rng.choice(timestamps[:25]), rng.choice([None, rng.random()]))
        for _ in range(400)
    ]
    readings += [("heavy", timestamps[3], None)] * 500
    readings += [
        ("A", timestamps[0], None),
        ("A", timestamps[60], 3.0),
        ("A", timestamps[60], 3.0),
    ]
    readings += [
        ("once", timestamps[7], 1.5),
        ("only at a repeated time", timestamps[40], None),
    ]
    rows = [
        (3 * index - 50, meter, ts, kw, ts + timedelta(hours=rng.choice([0, 0, 0, 30])))
        for index, (meter, ts, kw) in enumerate(readings)
    ]
    rng.shuffle(rows)
    return rows


def _generate_usage_history() -> list[tuple]:
    rng = random.Random(2)
    days = date_range("2022-08-01", 560)
    generators = {
        "shop": lambda n: 40 + 30 * (days[n].weekday() < 5) + rng.randrange(12) / 4,
        "plant": lambda n: 9e5
        + round(4e4 * math.sin(n / 58))
        + rng.randrange(4000) / 4,
        SPECIAL_CHARS_NAME: lambda n: None if n % 50 == 3 else rng.randrange(80) / 4,
        "twin 1": lambda n: 5 + n % 4,
        "twin 2": lambda n: 5 + n % 4,
        "solar": lambda n: rng.randrange(-40, 30) / 4,
        "constant": lambda n: 12.25,
        "half idle": lambda n: n % 2 * 8,
        "spiky": lambda n: 500 * (n % 97 == 0),
        "closed": lambda n: 0,
        "blank": lambda n: None,
        "feeds in at times": lambda n: -3 * (n % 9 == 0),
    }
    readings = [
        (name, day, kwh_fn(n))
        for n, day in enumerate(days)
        for name, kwh_fn in generators.items()
    ]
    readings = [
        reading for reading in readings if reading[0] != "shop" or rng.random() > 0.02
    ]
    readings += [("stopped early", day, 9.5 + day.day) for day in days[:100]]
    readings += [("heavy", rng.choice(days), rng.randrange(9) / 4) for _ in range(3500)]
    readings += readings[:30]

    def sample_delivery_date(day: date) -> date:
        return (
            day.replace(day=1) + timedelta(32 * rng.choice([1, 1, 1, 1, 3]))
        ).replace(day=3)

    rows = [
        (
            meter,
            datetime(*day.timetuple()[:3], rng.choice([0, 1, 23])),
            kwh,
            min(sample_delivery_date(day), date(2024, 3, 3)),
        )
        for meter, day, kwh in readings
    ]
    rows += [
        ("newcomer", parse_timestamp("2024-01-20 12:00"), 4.0, date(2024, 2, 3)),
        ("spiky", parse_timestamp("2022-08-01 08:00"), -500.0, date(2024, 2, 3)),
        ("half idle", parse_timestamp("2022-07-30 08:00"), 8.0, date(2024, 3, 3)),
    ]
    rng.shuffle(rows)
    return rows


def enumerate_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


# Synthetic export files with deliberately malformed lines.
EXPORT_FILES = {
    "week 13+ä%.txt": [
        '\N{BYTE ORDER MARK}"";"north, 1";" south ";"dead";"stuck"\r',
        '"2024-03-31 00:45:00";;1,5;0;7\r',
        '"2024-03-31 01:00:00";2,50;-0;0;7\r',
        "  \r",
        '"2024-03-31 01:15:00";25e-1;"0,0";0; 7 \r',
        '"2024-03-31 01:15:00";12.5;NaN;0;7\r',
        '"";"north, 1";" south ";"dead";"stuck"\r',
        '"2024-03-31 01:30:00";1;2;0;7;8\r',
        '"2024-02-30 00:00:00";1;2;0;7\r',
        '"2024-03-31 24:00:00";1;2;0;7\r',
        '"2024-03-31T02:00:00";1;2;0;7\r',
        '"2024-3-31 02:00:00";1;2;0;7\r',
        '"2024-04-02 00:00:00";+3;,5;0;7\r',
        '"2024-03-28 23:45:00";٣;4,;0\r',
        '"2024-03-31 02:15:00";1\t;1,204E+3;0;7\r',
        ";;;;",
        '""',
    ],
    "007": [
        "t;lone",
        "2023-10-29 01:00:00",
        "2023-10-29 01:15:00;1",
        "2023-10-29 01:45:00;0,1",
    ],
    "header only.txt": ["DateTime;silent 1;silent 2"],
    "one line.txt": ["DateTime;single", "2024-01-01 00:00:00;5"],
}

# Synthetic CSV files with deliberately malformed lines.
PANEL_FILES = {
    "gappy.csv": [
        "DateTime,p1,p2",
        "2024-02-28 23:45:00,1.5,NaN",
        "2024-02-24 00:00:00,,2e1\r",
        "",
        '"2024-02-24 00:00:00","3.25", 1',
        "2024-02-25 12:00:00,1,2,3",
        "2024-02-26 12:00:00",
        "28/02/2024,1,2",
    ],
    "empty.csv": ["DateTime,p3"],
}


def generate_random_model(
    rng: random.Random, feature_names: list[str], n_trees: int
) -> tuple[list, list]:
    """Return a random tree ensemble's features and shuffled nodes, with non-contiguous node IDs."""
    nodes = []

    def build_subtree(tree_no: int, node_no: int, depth: int) -> None:
        if depth == 0 or rng.random() < 0.15:
            nodes.append(
                (tree_no, node_no, None, None, None, None, rng.uniform(-0.3, 0.3))
            )
            return
        left, right = 4 * node_no + 3, 4 * node_no + 1
        nodes.append(
            (
                tree_no,
                node_no,
                rng.randrange(len(feature_names)),
                rng.gauss(0, 1),
                left,
                right,
                None,
            )
        )
        build_subtree(tree_no, left, depth - 1)
        build_subtree(tree_no, right, depth - 1)

    for tree_index in range(n_trees):
        build_subtree(5 * tree_index + 2, 0, 4)
    rng.shuffle(nodes)
    return [
        (name, rng.uniform(0, 15), rng.uniform(2, 12)) for name in feature_names
    ], nodes


def _generate_saved_models() -> list[tuple]:
    rng = random.Random(3)
    default_features = FeatureSpec().names
    edge_case_features = [
        "holiday",
        "lag_9999",
        "roll_std_1",
        "diff_700",
        "roll_mean_3",
        "weekend_x_roll",
    ]
    edge_case_features += [
        "roll_min_540",
        "roll_std_600",
        "lag_530",
        "diff_550",
        "lag_x",
        "month",
    ]
    models = [
        *(
            (name, *generate_random_model(rng, default_features, 8))
            for name in ("shop", "shop", "solar", "closed")
        ),
        ("plant", *generate_random_model(rng, default_features[::-1], 12)),
        ("stopped early", *generate_random_model(rng, ["lag_7", "dayofweek"], 3)),
        (SPECIAL_CHARS_NAME, *generate_random_model(rng, edge_case_features, 25)),
        ("newcomer", *generate_random_model(rng, default_features, 4)),
        ("no history", *generate_random_model(rng, default_features, 2)),
        ("SHOP", *generate_random_model(rng, default_features, 2)),
        ("shop", None, generate_random_model(rng, default_features, 1)[1]),
        ("twin 1", generate_random_model(rng, default_features, 1)[0], None),
        ("twin 1", None, None),
    ]
    return [
        (
            10**10 + index,
            name,
            parse_timestamp("2024-03-31 01:30"),
            rng.uniform(1.5, 3),
            features,
            nodes,
        )
        for index, (name, features, nodes) in enumerate(models)
    ]


TABLES = {
    "readings": _generate_readings(),
    "usage_history": _generate_usage_history(),
    "export_lines": enumerate_lines(EXPORT_FILES)[::-1],
    "panel_lines": enumerate_lines(PANEL_FILES)[::-1],
    "saved_models": _generate_saved_models(),
    "meters": [
        ("shop", 0, 1, True),
        ("plant", 0, 2, False),
        ("heavy", 0, None, None),
        ("twin 1", 3, 1, True),
        ("twin 2", 3, 9, False),
        (SPECIAL_CHARS_NAME, 7, 2, True),
        ("solar", None, 1, False),
        ("spiky", 1, 1, True),
        ("Constant", 2, 1, True),
        ("A", 4, 1, False),
        ("a", None, 1, False),
    ],
    "weather": [
        *(
            (1, day, day.toordinal() % 23 - 3.5)
            for day in date_range("2023-01-01", 380)
        ),
        *((1, date(2023, 5, 5), temp) for temp in (1.0, 1.0, None)),
        (2, date(2023, 5, 5), None),
    ],
    "holidays": [
        (date(2023, 12, 25), None, "Winter feast"),
        (date(2023, 12, 25), None, "Winter feast"),
        (date(2023, 12, 25), 1, None),
        (date(2023, 6, 13), 2, "Festa do São Nunca"),
        (date(2023, 6, 13), 2, "Market"),
        (date(2031, 1, 1), None, "Far ahead"),
    ],
}


def write_tables(tables: dict[str, list[tuple]], folder: Path) -> str:
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(rows, name), table_path(str(folder), name))
    return str(folder)
