"""DuckDB reference SQL for feature tables, train/test splits and cross-validation folds."""

from wattspan.queries.usage_sql import DAILY

_LAGS = (1, 2, 3, 7, 14, 30, 365)
_FRAMES = (7, 14, 30, 90)
_DIFFS = (1, 7, 30)
_STATISTICS = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
_BY_DAY = "PARTITION BY meter ORDER BY day"
_TARGETS = "(SELECT meter, day, kwh AS target FROM daily)"

CALENDAR = {
    "dayofweek": "(isodow(day) - 1)::INT",
    "month": "month(day)::INT",
    "quarter": "quarter(day)::INT",
    "year": "year(day)::INT",
    "dayofyear": "dayofyear(day)::INT",
    "is_weekend": "(isodow(day) > 5)::INT",
    "is_month_start": "(dayofmonth(day) = 1)::INT",
    "is_month_end": "(day = last_day(day))::INT",
    "sin_dayofyear": "sin(2 * pi() * dayofyear(day) / 365.25)",
    "cos_dayofyear": "cos(2 * pi() * dayofyear(day) / 365.25)",
    "sin_month": "sin(2 * pi() * month(day) / 12)",
    "cos_month": "cos(2 * pi() * month(day) / 12)",
}


def _lag_sql(offset: int) -> str:
    return f"lag(target, {offset}) OVER ({_BY_DAY})"


def _rolling_expressions(shift: int) -> dict[str, str]:
    return {
        f"roll_{name}_{n}": f"""coalesce({agg_func}(target) OVER (
            {_BY_DAY} ROWS BETWEEN {n - 1 + shift} PRECEDING AND {shift} PRECEDING), 0)"""
        for n in _FRAMES
        for name, agg_func in _STATISTICS.items()
    }


def _diff_expressions(shift: int) -> dict[str, str]:
    return {f"diff_{d}": f"{_lag_sql(shift)} - {_lag_sql(d + shift)}" for d in _DIFFS}


def _select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"{expression} AS {name}" for name, expression in columns.items())


def _with_columns(columns: dict[str, str], source_sql: str = _TARGETS) -> str:
    return f"WITH {DAILY} SELECT meter, day, target, {_select_list(columns)} FROM {source_sql}"


_LAG_EXPRESSIONS = {f"lag_{k}": _lag_sql(k) for k in _LAGS}
FEATURE_NAMES = list(
    CALENDAR | _LAG_EXPRESSIONS | _rolling_expressions(0) | _diff_expressions(0)
)


def _feature_table_sql(shift: int, source_sql: str = _TARGETS) -> str:
    columns = (
        CALENDAR
        | _LAG_EXPRESSIONS
        | _rolling_expressions(shift)
        | _diff_expressions(shift)
    )
    return f"SELECT * FROM ({_with_columns(columns, source_sql)}) WHERE COLUMNS(*) IS NOT NULL"


CALENDAR_FEATURES = _with_columns(CALENDAR)

LAG_DIFF_FEATURES = _with_columns(_LAG_EXPRESSIONS | _diff_expressions(0))

ROLLING_FEATURES = _with_columns(_rolling_expressions(0))

INTERACTION_FEATURES = _with_columns(
    {"is_weekend": CALENDAR["is_weekend"]}
    | {
        f"weekend_roll_mean_{n}": f"is_weekend * {_rolling_expressions(0)[f'roll_mean_{n}']}"
        for n in _FRAMES
    }
)

EXTERNAL_FEATURES = f"""
WITH {DAILY}
SELECT meter, day, kwh AS target,
       EXISTS (FROM holidays h WHERE holiday_date = day
               AND (h.station_id IS NULL OR h.station_id = m.station_id))::INT AS is_holiday,
       (SELECT avg(w.temp_c) FROM weather w
        WHERE obs_date = day AND w.station_id = m.station_id) AS temp_c
FROM daily LEFT JOIN meters m USING (meter)
"""

FEATURE_TABLE = _feature_table_sql(0)

CAUSAL_FEATURE_TABLE = _feature_table_sql(1)

MEAN_FEATURE_TABLE = _feature_table_sql(
    0, "(SELECT meter, day, mean_read AS target FROM daily)"
)

REFRESH_FEATURES = FEATURE_TABLE

_NEXT_STEP_EXPRESSIONS = (
    {f"lag_{k}": f"coalesce(past[{k}], past[1])" for k in _LAGS}
    | {
        f"roll_{name}_{n}": f"coalesce(list_{agg_func}(past[:{n}]), 0)"
        for n in _FRAMES
        for name, agg_func in _STATISTICS.items()
    }
    | {f"diff_{d}": f"coalesce(past[1] - past[{d + 1}], 0)" for d in _DIFFS}
)

NEXT_STEP_FEATURES = f"""
WITH {DAILY}
SELECT meter, day, {_select_list(CALENDAR | _NEXT_STEP_EXPRESSIONS)}
FROM (SELECT meter, max(day) + 1 AS day, list(kwh ORDER BY day DESC) AS past
      FROM daily GROUP BY meter)
"""

SPLIT_FEATURES = f"""
SELECT *, row_number() OVER ({_BY_DAY}) AS row_no,
       count(*) OVER (PARTITION BY meter) * 8 // 10 AS n_train,
       CASE WHEN row_no <= n_train THEN 'train' ELSE 'test' END AS split
FROM ({FEATURE_TABLE})
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT meter, day, row_no, split, target,
       CASE WHEN target > -1 THEN ln(1 + target) END AS log_target
FROM ({SPLIT_FEATURES})
"""

TIME_SERIES_FOLDS = f"""
SELECT meter, fold, day,
       CASE WHEN row_no <= n_train - (3 - fold) * m THEN 'train' ELSE 'validate' END AS role, target
FROM (SELECT *, n_train // 4 AS m, unnest([0, 1, 2]) AS fold FROM ({SPLIT_FEATURES}))
WHERE m > 0 AND row_no <= n_train - (2 - fold) * m
"""


def _standardize_sql(name: str) -> str:
    def train_agg_sql(agg_func: str) -> str:
        return f"{agg_func}(CASE WHEN split = 'train' THEN {name} END) OVER (PARTITION BY meter)"

    train_min = train_agg_sql("min")
    train_max = train_agg_sql("max")
    is_constant = f"{train_max} - {train_min} <= 1e-12 * abs({train_max})"
    scale = f"CASE WHEN {is_constant} THEN 1 ELSE {train_agg_sql('stddev_pop')} END"
    return f"({name} - {train_agg_sql('avg')}) / {scale}"


SCALE_FEATURES = f"""
SELECT meter, day, split, target, {_select_list({name: _standardize_sql(name) for name in FEATURE_NAMES})}
FROM ({SPLIT_FEATURES}) WHERE n_train > 0
"""
