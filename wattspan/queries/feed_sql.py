"""DuckDB reference SQL for the feed queries."""

FEED = """
feed AS (SELECT * REPLACE (CASE WHEN NOT isnan(kw) THEN kw + 0.0 END AS kw) FROM readings)"""

LATEST = f"""{FEED},
latest AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY meter, ts ORDER BY reading_id DESC) = 1)"""

PANEL = f"""{LATEST},
grid AS (
    SELECT meter, unnest((SELECT list(DISTINCT ts) FROM feed)) AS ts
    FROM (SELECT DISTINCT meter FROM feed)),
panel AS (SELECT meter, ts, kw FROM grid LEFT JOIN latest USING (meter, ts))"""

SNAPSHOTS = f"""{PANEL},
snapshots AS (
    SELECT ts, min(ts) OVER (PARTITION BY list(kw ORDER BY meter)) AS first_ts,
           ts = first_ts AS kept, count(kw) AS n_values
    FROM panel GROUP BY ts)"""


def screening_sql(table: str) -> str:
    """Build the meter screening query for a table with ``meter`` and ``kw`` columns."""
    return f"""
    SELECT meter, sum(n)::BIGINT AS n_rows, count(kw) AS n_distinct, max(n) / sum(n) AS top_share,
           CASE WHEN bool_and(kw IS NOT DISTINCT FROM 0) THEN 'all_zero'
                WHEN n_distinct <= 1 THEN 'constant'
                WHEN top_share >= 0.99 THEN 'near_constant'
                ELSE 'keep' END AS verdict
    FROM (SELECT meter, kw, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY meter"""


CLEANING = f"""{SNAPSHOTS},
remaining AS (SELECT meter, ts, kw FROM panel JOIN snapshots USING (ts) WHERE kept),
verdicts AS ({screening_sql("remaining")}),
useful AS (
    SELECT meter, ts, kw FROM remaining JOIN verdicts USING (meter) WHERE verdict = 'keep')"""

CLEAN_READINGS = f"""
WITH {CLEANING}
SELECT meter, ts,
       coalesce(last_value(kw IGNORE NULLS) OVER (PARTITION BY meter ORDER BY ts),
                last_value(kw IGNORE NULLS) OVER (PARTITION BY meter ORDER BY ts DESC)) / 4 AS kwh
FROM useful
"""

CLEANING_AUDIT = f"""
WITH {CLEANING}
SELECT 'duplicate_rows' AS measure, count(*) AS n FROM snapshots WHERE NOT kept
UNION ALL SELECT 'all_zero_meters', count(*) FROM verdicts WHERE verdict = 'all_zero'
UNION ALL SELECT 'constant_meters', count(*) FROM verdicts WHERE verdict = 'constant'
UNION ALL SELECT 'near_constant_meters', count(*) FROM verdicts WHERE verdict = 'near_constant'
UNION ALL SELECT 'filled_cells', count(*) FROM useful WHERE kw IS NULL
UNION ALL SELECT 'final_rows', count(*) FROM snapshots WHERE kept
UNION ALL SELECT 'final_meters', count(*) FROM verdicts WHERE verdict = 'keep'
UNION ALL SELECT 'converted_meters', count(*) FROM verdicts WHERE verdict = 'keep'
"""

DROP_DUPLICATE_SNAPSHOTS = f"WITH {SNAPSHOTS} SELECT * FROM snapshots"

SCREEN_METERS = f"WITH {FEED} {screening_sql('feed')}"

DROP_DEAD_METERS = f"""
WITH {FEED} SELECT * FROM feed WHERE meter IN (SELECT meter FROM feed WHERE kw IS DISTINCT FROM 0)
"""

FILL_GAPS = f"""
WITH {FEED}
SELECT reading_id, meter, ts,
       last_value(kw IGNORE NULLS) OVER (own ORDER BY ts, reading_id) AS kw_forward,
       last_value(kw IGNORE NULLS) OVER (own ORDER BY ts DESC, reading_id DESC) AS kw_backward,
       coalesce(kw_forward, kw_backward) AS kw_filled
FROM feed WINDOW own AS (PARTITION BY meter)
"""

VALIDATE_READINGS = f"""
WITH {LATEST},
marks AS (
    SELECT unnest(generate_series(min(ts)::DATE::TIMESTAMP, max(ts), INTERVAL 15 MINUTE)) AS ts,
           min(ts) AS first_ts
    FROM feed),
received AS (
    SELECT meter, ts, count(*) AS n, count(DISTINCT [kw]) AS n_variants FROM feed GROUP BY ALL)
SELECT *, n_absent = 0 AND n_null = 0 AND n_surplus = 0 AS sound
FROM (
    SELECT meter, n_expected, n_expected - count(first_ts) AS n_absent,
           count(*) - count(kw) AS n_null, count(*) FILTER (kw < 0) AS n_negative,
           sum(n - 1)::BIGINT AS n_surplus, count(*) FILTER (n_variants > 1) AS n_conflicts
    FROM (SELECT *, (SELECT count(*) FROM marks WHERE ts >= first_ts) AS n_expected FROM latest)
    JOIN received USING (meter, ts) LEFT JOIN marks USING (ts)
    GROUP BY meter, n_expected)
"""

PANEL_OVERVIEW = f"""
WITH {PANEL}
SELECT (SELECT count(*) FROM feed) AS n_rows, count(DISTINCT meter) AS n_meters,
       count(DISTINCT ts) AS n_timestamps, count(*) AS n_cells, count(*) - count(kw) AS n_missing,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM panel
"""

SAMPLING_INTERVALS = """
WITH gaps AS (
    SELECT date_diff('second', lag(ts) OVER (ORDER BY ts), ts) AS gap_seconds
    FROM (SELECT DISTINCT ts FROM readings))
SELECT (row_number() OVER (ORDER BY count(*) DESC, gap_seconds))::INT AS place, gap_seconds,
       count(*) AS n
FROM gaps WHERE gap_seconds IS NOT NULL GROUP BY gap_seconds QUALIFY place <= 5
"""

METER_SAMPLING_INTERVALS = """
WITH gaps AS (
    SELECT meter,
           date_diff('second', lag(ts) OVER (PARTITION BY meter ORDER BY ts), ts) AS gap_seconds
    FROM readings)
SELECT meter,
       (row_number() OVER (PARTITION BY meter ORDER BY count(*) DESC, gap_seconds))::INT AS place,
       gap_seconds, count(*) AS n
FROM gaps WHERE gap_seconds IS NOT NULL GROUP BY meter, gap_seconds QUALIFY place <= 5
"""

TIME_SLICE = f"""
WITH {FEED}
SELECT reading_id, meter, ts, kw FROM feed WHERE ts::DATE BETWEEN '2024-04-01' AND '2024-04-07'
"""

ORDERED_PREVIEW = f"""
WITH {FEED}
SELECT meter, (row_number() OVER (PARTITION BY meter ORDER BY ts, reading_id))::INT AS place,
       reading_id, ts, kw
FROM feed QUALIFY place <= 5
"""


def bucketed_feed_sql(unit: str) -> str:
    """Build the ``bucketed`` CTE of readings by meter and hour or day; empty buckets get a null row."""
    return f"""{FEED},
    stamped AS (SELECT meter, date_trunc('{unit}', ts)::TIMESTAMP AS bucket, kw FROM feed),
    calendar AS (SELECT generate_series(min(bucket), max(bucket), INTERVAL 1 {unit}) FROM stamped),
    grid AS (
        SELECT meter, unnest((FROM calendar)) AS bucket FROM (SELECT DISTINCT meter FROM feed)),
    bucketed AS (SELECT * FROM grid LEFT JOIN stamped USING (meter, bucket))"""


RESAMPLE_SUM = f"""
WITH {bucketed_feed_sql("hour")}
SELECT meter, bucket AS bucket_start, coalesce(sum(kw), 0) AS kw_sum, count(kw) AS n_values
FROM bucketed GROUP BY ALL
"""

RESAMPLE_MEAN = f"""
WITH {bucketed_feed_sql("day")}
SELECT meter, bucket::DATE AS day, avg(kw) AS kw_mean, count(kw) AS n_values
FROM bucketed GROUP BY ALL
"""

DESCRIBE_METERS = f"""
WITH {FEED}
SELECT meter, count(kw) AS n, avg(kw) AS mean_kw, stddev_samp(kw) AS std_kw, min(kw) AS min_kw,
       quantile_cont(kw, 0.25) AS q25, quantile_cont(kw, 0.5) AS q50,
       quantile_cont(kw, 0.75) AS q75, max(kw) AS max_kw
FROM feed GROUP BY meter
"""

VALUE_HISTOGRAM = f"""
WITH {FEED},
bounds AS (
    SELECT meter, min(kw) - (min(kw) = max(kw))::INT / 2 AS lo,
           max(kw) + (min(kw) = max(kw))::INT / 2 AS hi
    FROM feed WHERE kw IS NOT NULL GROUP BY meter),
counts AS (
    SELECT meter, least(floor((kw - lo) * 50 / (hi - lo)), 49)::INT AS bin, count(*) AS n
    FROM feed JOIN bounds USING (meter) WHERE kw IS NOT NULL GROUP BY ALL)
SELECT meter, bin, lo + bin * (hi - lo) / 50 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_end, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM bounds) LEFT JOIN counts USING (meter, bin)
"""

MERGE_READINGS = (
    f"WITH {LATEST} SELECT meter, ts, reading_id, kw, received_at FROM latest"
)

COMPACT_STORE = f"""
SELECT ts::DATE AS day, count(*) AS n_rows, count(kw) AS n_values, coalesce(sum(kw), 0) AS kw_sum,
       count(*) AS stored_rows
FROM ({MERGE_READINGS}) GROUP BY ALL
"""

PUBLISH_TABLE = (
    f"SELECT unnest(['parquet', 'csv']) AS format, * FROM ({MERGE_READINGS})"
)
