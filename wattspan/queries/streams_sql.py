"""DuckDB reference queries for the final state of the streaming jobs' output tables."""

from wattspan.queries.features_sql import CALENDAR
from wattspan.queries.feed_sql import FEED, LATEST
from wattspan.queries.files_sql import EXPORT_CELLS
from wattspan.queries.stored_models_sql import MODELS, TREE_FORECASTS
from wattspan.queries.usage_sql import ACTIVITY, DAILY

STREAM_EXPORT_INGEST = f"""
WITH {EXPORT_CELLS} SELECT file_name, line_no, meter, ts, value / 4 AS kwh FROM cells
"""

STREAM_DAILY_TOTALS = f"""
WITH {LATEST}
SELECT meter, ts::DATE AS day, count(kw) AS n_values, coalesce(sum(kw) / 4, 0) AS kwh
FROM latest GROUP BY ALL
"""

STREAM_METER_STATS = f"""
WITH {FEED}
SELECT meter, count(*) AS n_rows, count(*) - count(kw) AS n_null,
       count(*) FILTER (kw = 0) AS n_zero, avg(kw) AS mean_kw, min(kw) AS min_kw, max(kw) AS max_kw,
       max(ts) AS last_ts, last(kw ORDER BY ts, reading_id) AS last_kw,
       count(DISTINCT kw) <= 1 AS is_constant
FROM feed GROUP BY meter
"""

STREAM_CLUSTER_LOAD = f"""
WITH {FEED}
SELECT load_group, date_trunc('hour', ts) AS hour_start, count(*) AS n_values, avg(kw) AS mean_kw,
       max(kw) AS max_kw
FROM feed JOIN meters USING (meter) WHERE kw IS NOT NULL AND load_group IS NOT NULL GROUP BY ALL
"""

STREAM_ACTIVITY_STATUS = f"WITH {ACTIVITY} SELECT * EXCLUDE (band) FROM activity"

STREAM_NEXT_DAY_FORECAST = f"""
WITH RECURSIVE {DAILY}, {MODELS},
tomorrow AS (
    SELECT meter, max(day) + 1 AS day, list(kwh ORDER BY day DESC) AS past
    FROM daily GROUP BY meter),
sized AS (
    SELECT *, try_cast(regexp_extract(feature_name, '[0-9]+$') AS BIGINT) AS n FROM model_inputs),
inputs AS (
    SELECT sized.*, day,
           CASE regexp_replace(feature_name, '_[0-9]+$', '_<n>')
               {" ".join(f"WHEN '{name}' THEN {value}" for name, value in CALENDAR.items())}
               WHEN 'lag_<n>' THEN coalesce(past[n], past[1])
               WHEN 'diff_<n>' THEN coalesce(past[1] - past[n + 1], 0)
               WHEN 'roll_mean_<n>' THEN list_avg(past[:n])
               WHEN 'roll_std_<n>' THEN coalesce(list_stddev_samp(past[:n]), 0)
               WHEN 'roll_min_<n>' THEN list_min(past[:n])
               WHEN 'roll_max_<n>' THEN list_max(past[:n])
               ELSE past[1] * regexp_matches(feature_name, 'lag|roll|diff')::INT END AS x
    FROM tomorrow JOIN sized USING (meter)),
{TREE_FORECASTS}
SELECT * FROM forecasts
"""
