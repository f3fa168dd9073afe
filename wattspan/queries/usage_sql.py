"""DuckDB reference queries for the daily energy analyses."""

from wattspan.queries.feed_sql import DESCRIBE_METERS, VALUE_HISTOGRAM

DAILY = """
span AS (SELECT generate_series(min(ts::DATE), max(ts::DATE), INTERVAL 1 DAY) FROM usage_history),
meter_days AS (
    SELECT meter, unnest((FROM span))::DATE AS day FROM (SELECT DISTINCT meter FROM usage_history)),
daily AS (
    SELECT meter, day, coalesce(sum(kwh), 0) AS kwh, avg(kwh) AS mean_read
    FROM meter_days LEFT JOIN (SELECT *, ts::DATE AS day FROM usage_history) USING (meter, day)
    GROUP BY ALL)"""

ACTIVITY = f"""{DAILY},
bands AS (
    SELECT band::INT AS band, format('{{}}–{{}}%', band * 10 - 10, band * 10) AS band_label
    FROM range(1, 11) AS numbers(band)),
activity AS (
    SELECT meter, count(*) AS n_days, count(*) FILTER (kwh = 0) AS zero_days,
           zero_days / n_days AS zero_ratio,
           greatest(1, (10 * zero_days + n_days - 1) // n_days)::INT AS band,
           CASE WHEN 2 * zero_days >= n_days THEN 'MI' ELSE 'MA' END AS status
    FROM daily GROUP BY meter)"""

CLUSTERS = f"""{ACTIVITY},
members AS (
    SELECT meter, status, CASE WHEN status = 'MI' THEN -1 ELSE load_group END AS cluster
    FROM activity LEFT JOIN meters USING (meter) WHERE cluster IS NOT NULL),
cluster_days AS (
    SELECT cluster, day, count(*) AS n_meters, avg(kwh) AS mean_kwh
    FROM daily JOIN members USING (meter) GROUP BY ALL)"""

_PERIOD_ENDS = {
    "D": "day",
    "W": "day + (7 - isodow(day))::INT",
    "M": "last_day(day)",
    "Q": "last_day(make_date(year(day), 3 * quarter(day), 1))",
    "Y": "make_date(year(day), 12, 31)",
}


def rollups_sql(freqs: str) -> str:
    return f"WITH {DAILY} " + " UNION ALL ".join(
        f"""SELECT '{freq}' AS freq, meter, {_PERIOD_ENDS[freq]} AS period, sum(kwh) AS kwh
            FROM daily GROUP BY ALL"""
        for freq in freqs
    )


MULTI_FREQUENCY_ROLLUP = rollups_sql("DWMQY")

REFRESH_ROLLUPS = rollups_sql("DM")

SELECT_METERS = f"""
WITH {DAILY} SELECT meter, day, kwh FROM daily JOIN meters USING (meter) WHERE watched
"""

WEEKDAY_PROFILE = f"""
WITH {DAILY},
weekdays AS (
    SELECT meter, unnest(range(7))::INT AS dayofweek FROM (SELECT DISTINCT meter FROM daily))
SELECT meter, dayofweek, dayname(DATE '2024-01-01' + dayofweek) AS day_name, count(kwh) AS n_days,
       avg(kwh) AS mean_kwh
FROM weekdays
LEFT JOIN (SELECT *, (isodow(day) - 1)::INT AS dayofweek FROM daily) USING (meter, dayofweek)
GROUP BY ALL
"""

MONTH_PROFILE = f"""
WITH {DAILY}
SELECT meter, month(day)::INT AS month, count(*) AS n_days, avg(kwh) AS mean_kwh
FROM daily GROUP BY ALL
"""

MOVING_AVERAGE = f"""
WITH {DAILY}
SELECT meter, day, kwh,
       CASE WHEN count(*) OVER short = 7 THEN avg(kwh) OVER short END AS mean_7,
       CASE WHEN count(*) OVER long = 30 THEN avg(kwh) OVER long END AS mean_30
FROM daily
WINDOW short AS (PARTITION BY meter ORDER BY day ROWS 6 PRECEDING),
       long AS (PARTITION BY meter ORDER BY day ROWS 29 PRECEDING)
"""

METER_LEVEL_VOLATILITY = f"""
WITH {DAILY}
SELECT meter, avg(kwh) AS mean_kwh, stddev_samp(kwh) AS std_kwh,
       CASE WHEN mean_kwh > 0 THEN std_kwh / mean_kwh END AS volatility
FROM daily GROUP BY meter
"""

METER_ACTIVITY_REPORT = f"""
WITH {ACTIVITY}
SELECT meter, n_days, zero_days, zero_ratio, band, band_label,
       count(*) OVER (PARTITION BY band) AS band_size, status
FROM activity JOIN bands USING (band)
"""

ZERO_BAND_COUNTS = f"""
WITH {ACTIVITY}
SELECT band, band_label, count(meter) AS n_meters
FROM bands LEFT JOIN activity USING (band) GROUP BY ALL
"""

ZERO_BAND_MEMBERS = f"""
SELECT band, band_label, meter, band_size,
       row_number() OVER (PARTITION BY band ORDER BY meter) AS place
FROM ({METER_ACTIVITY_REPORT})
"""

STATUS_COUNTS = f"""
WITH {ACTIVITY}
SELECT status, count(*) AS n_meters,
       (row_number() OVER (ORDER BY count(*) DESC, status))::INT AS place
FROM activity GROUP BY status
"""

ACTIVE_READINGS = f"""
WITH {ACTIVITY}
SELECT meter, ts, kwh FROM usage_history JOIN activity USING (meter) WHERE status = 'MA'
"""

INACTIVE_SPIKES = f"""
WITH {ACTIVITY}
SELECT meter, count(*) FILTER (kwh <> 0) AS active_days, sum(kwh) AS total_kwh,
       total_kwh / nullif(active_days, 0) AS mean_active_kwh,
       first(day ORDER BY kwh DESC, day) AS peak_day, max(kwh) AS peak_kwh,
       CASE WHEN total_kwh > 0 THEN peak_kwh / total_kwh END AS peak_share
FROM daily JOIN activity USING (meter) WHERE status = 'MI' GROUP BY meter
"""

METER_LIFETIMES = f"""
WITH {DAILY},
ends AS (
    SELECT meter, min(day) AS first_use, max(day) AS last_use
    FROM daily WHERE kwh <> 0 GROUP BY meter)
SELECT meter, first_use, last_use, sum((day < first_use)::INT)::INT AS days_before,
       sum((day > last_use)::INT)::INT AS days_after,
       (sum((kwh = 0)::INT) FILTER (day BETWEEN first_use AND last_use))::INT AS idle_days,
       avg((kwh = 0)::INT) FILTER (day BETWEEN first_use AND last_use) AS idle_share
FROM daily LEFT JOIN ends USING (meter) GROUP BY ALL
"""

ATTACH_STATUS = f"""
WITH {ACTIVITY} SELECT meter, load_group, status FROM meters LEFT JOIN activity USING (meter)
"""

PROFILE_VECTORS = f"""
WITH {ACTIVITY}
SELECT meter, min(day) AS first_day, count(*)::INT AS n_days, list(kwh ORDER BY day) AS profile
FROM daily JOIN activity USING (meter) WHERE status = 'MA' GROUP BY meter
"""

STANDARDIZE_PROFILES = f"""
WITH {ACTIVITY}
SELECT meter, day,
       CASE WHEN min(kwh) OVER peers = max(kwh) OVER peers THEN 0
            ELSE (kwh - avg(kwh) OVER peers) / stddev_pop(kwh) OVER peers END AS z
FROM daily JOIN activity USING (meter) WHERE status = 'MA' WINDOW peers AS (PARTITION BY day)
"""

CLUSTER_MEMBERS = f"""
WITH {CLUSTERS}
SELECT *, count(*) OVER (PARTITION BY cluster) AS cluster_size,
       row_number() OVER (PARTITION BY cluster ORDER BY meter) AS place
FROM members
"""

CLUSTER_MEAN_SERIES = f"WITH {CLUSTERS} SELECT * FROM cluster_days"

CLUSTER_PIVOT = f"""
WITH {CLUSTERS}
SELECT day, avg(kwh) FILTER (cluster = -1) AS inactive,
       {", ".join(f"avg(kwh) FILTER (cluster = {n}) AS cluster_{n}" for n in range(5))}
FROM daily LEFT JOIN members USING (meter) GROUP BY day
"""

CLUSTER_OVERALL_MEAN = f"""
WITH {CLUSTERS}
SELECT cluster,
       CASE WHEN cluster = -1 THEN 'Inactive (MI)'
            ELSE 'Cluster ' || cluster || ' (MA)' END AS label,
       n_meters, avg(mean_kwh) AS mean_kwh
FROM cluster_days GROUP BY ALL
"""

CLUSTER_REPRESENTATIVES = f"""
WITH {CLUSTERS},
distances AS (
    SELECT cluster, meter, sqrt(avg((kwh - mean_kwh) ** 2)) AS distance, n_meters
    FROM daily JOIN members USING (meter) JOIN cluster_days USING (cluster, day) GROUP BY ALL),
closest AS (
    SELECT * FROM distances
    QUALIFY distance <= min(distance) OVER (PARTITION BY cluster) * (1 + 1e-9))
SELECT * FROM closest QUALIFY meter = min(meter) OVER (PARTITION BY cluster)
"""

EXPLORATION_RUN = f"""
WITH readings AS (SELECT meter, kwh AS kw FROM usage_history)
SELECT meter, 'stats' AS section,
       unnest(['n', 'mean', 'std', 'min', 'q25', 'q50', 'q75', 'max']) AS item,
       unnest([n, mean_kw, std_kw, min_kw, q25, q50, q75, max_kw]) AS value
FROM ({DESCRIBE_METERS})
UNION ALL SELECT meter, 'histogram', bin::VARCHAR, n FROM ({VALUE_HISTOGRAM})
UNION ALL SELECT meter, unnest(['mean_7', 'mean_30']), day::VARCHAR, unnest([mean_7, mean_30])
          FROM ({MOVING_AVERAGE})
UNION ALL SELECT meter, 'weekday', day_name, mean_kwh FROM ({WEEKDAY_PROFILE})
UNION ALL SELECT meter, 'month', month::VARCHAR, mean_kwh FROM ({MONTH_PROFILE})
UNION ALL SELECT meter, 'activity', 'zero_ratio', zero_ratio FROM ({METER_ACTIVITY_REPORT})
"""
