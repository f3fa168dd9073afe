"""DuckDB reference SQL for the wide-format file queries."""

from wattspan.queries.feed_sql import PANEL


def parsed_cells_sql(table: str, delimiter: str, decimal_mark: str) -> str:
    """Build the ``heads``, ``judged``, ``accepted`` and ``cells`` CTEs that parse raw text lines."""
    return rf"""
    split AS (
        SELECT *, list_transform(string_split(line_text, '{delimiter}'),
                                 lambda f: trim(f, ' "' || chr(13))) AS fields
        FROM {table}),
    heads AS (SELECT file_name, fields AS names FROM split WHERE line_no = 1),
    judged AS (
        SELECT *, len(fields) > len(names) AS too_long,
               CASE WHEN regexp_full_match(fields[1],
                                           '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                    THEN try_cast(fields[1] AS TIMESTAMP) END AS ts
        FROM split JOIN heads USING (file_name)
        WHERE line_no > 1 AND trim(line_text, ' ' || chr(13)) <> ''),
    accepted AS (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no
        FROM judged WHERE NOT too_long AND ts IS NOT NULL),
    texts AS (
        SELECT file_name, line_no, row_no, ts, unnest(names) AS meter, unnest(fields) AS text,
               generate_subscripts(names, 1) AS field_no
        FROM accepted),
    cells AS (
        SELECT *, CASE WHEN regexp_full_match(text, '[+-]?\d+([{decimal_mark}]\d+)?([eE][+-]?\d+)?')
                       THEN try_cast(replace(text, ',', '.') AS DOUBLE) END AS value
        FROM texts WHERE field_no > 1)"""


EXPORT_CELLS = parsed_cells_sql("export_lines", ";", ",")
PANEL_CELLS = parsed_cells_sql("panel_lines", ",", ".")

READ_LOCALE_CSV = f"""
WITH {EXPORT_CELLS} SELECT file_name, line_no, meter, ts, value AS kw FROM cells
"""

CONVERT_EXPORT = (
    f"WITH {EXPORT_CELLS} SELECT file_name, row_no, meter, ts, value AS kw FROM cells"
)

EXPORT_REJECTS = f"""
WITH {EXPORT_CELLS}
SELECT file_name, line_no, 0 AS field_no, 'extra_fields' AS reason, NULL::VARCHAR AS meter,
       line_text AS raw_text
FROM judged WHERE too_long
UNION ALL
SELECT file_name, line_no, 1, 'bad_time', NULL, fields[1]
FROM judged WHERE NOT too_long AND ts IS NULL
UNION ALL
SELECT file_name, line_no, field_no::INT, 'bad_number', meter, text
FROM cells WHERE value IS NULL AND text <> ''
"""

INSPECT_EXPORT = f"""
WITH {EXPORT_CELLS},
gaps AS (
    SELECT file_name,
           date_diff('second', lag(ts) OVER (PARTITION BY file_name ORDER BY line_no), ts) AS gap
    FROM accepted),
top_gap AS (
    SELECT file_name, gap FROM gaps WHERE gap IS NOT NULL GROUP BY file_name, gap
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, gap) = 1)
SELECT file_name, count(DISTINCT line_no) AS n_rows, max(len(names) - 1) AS n_meters,
       count(line_no) - count(value) AS n_missing, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT meter) FILTER (value IS DISTINCT FROM 0) AS n_live_meters,
       max(gap) AS top_gap_seconds
FROM heads LEFT JOIN cells USING (file_name) LEFT JOIN top_gap USING (file_name)
GROUP BY file_name
"""

CLOCK_CHANGE_REPORT = f"""
WITH {EXPORT_CELLS},
hours AS (
    SELECT file_name,
           unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS start
    FROM cells GROUP BY file_name),
changes AS (
    SELECT file_name, start::DATE AS day FROM hours
    WHERE month(start) IN (3, 10) AND day(start) >= 25 AND isodow(start) = 7 AND hour(start) = 1),
measured AS (
    SELECT file_name, day, count(changed) AS n_values, count(*) FILTER (changed = 0) AS n_zero,
           avg(changed) / nullif(avg(value) FILTER (hour(ts) IN (0, 2)), 0) AS load_ratio
    FROM changes LEFT JOIN (
        SELECT *, ts::DATE AS day, if(hour(ts) = 1, value, NULL) AS changed FROM cells
    ) USING (file_name, day)
    GROUP BY ALL)
SELECT *, CASE WHEN n_values = 0 OR month(day) = 10 AND load_ratio IS NULL THEN 'no_data'
               WHEN if(month(day) = 3, n_zero = n_values, load_ratio BETWEEN 1.5 AND 2.5) THEN 'ok'
               ELSE 'unexpected' END AS verdict
FROM measured
"""

CLEAN_EXPORT = f"""
WITH {EXPORT_CELLS},
snapshots AS (
    SELECT file_name, line_no, list(value + 0.0 ORDER BY field_no) AS snapshot
    FROM cells GROUP BY ALL),
firsts AS (SELECT file_name, min(line_no) AS line_no FROM snapshots GROUP BY file_name, snapshot),
remaining AS (SELECT * FROM cells JOIN firsts USING (file_name, line_no)),
counts AS (
    SELECT file_name, meter, value + 0.0 AS value, count(*) AS n FROM remaining GROUP BY ALL),
useful AS (
    SELECT file_name, meter FROM counts GROUP BY ALL
    HAVING count(value) > 1 AND max(n) / sum(n) < 0.99)
SELECT file_name, line_no, meter, ts,
       coalesce(last_value(value IGNORE NULLS) OVER (own ORDER BY line_no),
                last_value(value IGNORE NULLS) OVER (own ORDER BY line_no DESC)) / 4 AS kwh
FROM remaining JOIN useful USING (file_name, meter)
WINDOW own AS (PARTITION BY file_name, meter)
"""

EXPORT_TO_ROLLUPS = f"""
WITH sums AS (
    SELECT file_name, meter, ts::DATE AS day, sum(kwh) AS kwh FROM ({CLEAN_EXPORT}) GROUP BY ALL),
calendar AS (
    SELECT file_name, meter,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM sums GROUP BY file_name, meter),
days AS (SELECT * FROM calendar LEFT JOIN sums USING (file_name, meter, day))
SELECT file_name, meter, 'D' AS freq, day AS period, coalesce(kwh, 0) AS kwh FROM days
UNION ALL
SELECT file_name, meter, 'M', last_day(day), coalesce(sum(kwh), 0) FROM days GROUP BY ALL
"""

READ_PANEL_CSV = (
    f"WITH {PANEL_CELLS} SELECT file_name, line_no, meter, ts, value AS kwh FROM cells"
)

PANEL_DAILY_TOTALS = f"""
WITH {PANEL_CELLS},
calendar AS (
    SELECT file_name, meter,
           unnest(generate_series(min(ts::DATE), max(ts::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM cells GROUP BY file_name, meter)
SELECT file_name, meter, day, coalesce(sum(value), 0) AS kwh_sum, avg(value) AS kwh_mean
FROM calendar LEFT JOIN (SELECT *, ts::DATE AS day FROM cells) USING (file_name, meter, day)
GROUP BY ALL
"""

WRITE_PANEL_CSV = f"""
WITH {PANEL}
SELECT meter, ts, (place // 370 + 1)::INT AS file_no, (place % 370 + 1)::INT AS column_no, kw
FROM (SELECT *, dense_rank() OVER (ORDER BY meter) - 1 AS place FROM panel)
"""
