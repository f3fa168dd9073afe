"""DuckDB reference SQL for the stored models' holdout forecasts and error metrics."""

from wattspan.queries.features_sql import FEATURE_NAMES, SPLIT_FEATURES
from wattspan.queries.usage_sql import ACTIVITY, METER_LEVEL_VOLATILITY

MODELS = """
models AS (
    SELECT * FROM saved_models WHERE features IS NOT NULL AND nodes IS NOT NULL
    QUALIFY model_id = max(model_id) OVER (PARTITION BY model_name)),
model_inputs AS (
    SELECT model_name AS meter, unnest(features, recursive := true),
           generate_subscripts(features, 1) - 1 AS feature_no
    FROM models)"""

# Traverses every tree for each meter and day in ``inputs``, which has one ``x`` per model feature.
TREE_FORECASTS = """
tree_nodes AS (SELECT model_name AS meter, unnest(nodes, recursive := true) FROM models),
walk AS (
    SELECT meter, day, tree_no, node_no
    FROM (SELECT DISTINCT meter, day FROM inputs) JOIN tree_nodes USING (meter) WHERE node_no = 0
    UNION ALL
    SELECT meter, day, tree_no,
           CASE WHEN (x - center) / spread <= threshold THEN left_no ELSE right_no END
    FROM walk JOIN tree_nodes USING (meter, tree_no, node_no)
    JOIN inputs USING (meter, day, feature_no)),
forecasts AS (
    SELECT meter, day, model_id, exp(base_score + sum(leaf_value)) - 1 AS forecast
    FROM walk JOIN tree_nodes USING (meter, tree_no, node_no) JOIN models ON model_name = meter
    GROUP BY meter, day, model_id, base_score)"""

_ERROR_METRICS = """
sqrt(avg((actual - forecast) ** 2)) AS rmse, avg(abs(actual - forecast)) AS mae,
100 * avg(abs((actual - forecast) / nullif(actual, 0))) AS mape"""

MODEL_STORE_UPSERT = f"""
WITH {MODELS}
SELECT model_name, model_id, saved_at, base_score,
       array_to_string([f.feature_name FOR f IN features], ',') AS feature_names,
       list_unique([n.tree_no FOR n IN nodes])::INT AS n_trees, len(nodes)::INT AS n_nodes,
       list_count([n.leaf_value FOR n IN nodes])::INT AS n_leaves
FROM models
"""

HOLDOUT_FORECAST = f"""
WITH RECURSIVE {MODELS},
test_rows AS (SELECT * FROM ({SPLIT_FEATURES}) WHERE split = 'test'),
inputs AS (
    SELECT model_inputs.*, day,
           [{", ".join(FEATURE_NAMES)}][list_position({FEATURE_NAMES}, feature_name)] AS x
    FROM test_rows JOIN model_inputs USING (meter)
    QUALIFY bool_and(x IS NOT NULL) OVER (PARTITION BY meter)),
{TREE_FORECASTS}
SELECT meter, day, model_id, target AS actual, forecast
FROM forecasts JOIN test_rows USING (meter, day)
"""

HOLDOUT_ERRORS = f"""
SELECT meter, model_id, min(day) AS test_start, max(day) AS test_end, count(*) AS n,
       count(*) FILTER (actual <> 0) AS n_nonzero, {_ERROR_METRICS}
FROM ({HOLDOUT_FORECAST}) GROUP BY ALL
"""

MODEL_METADATA = f"""
WITH splits AS (
    SELECT meter AS model_name,
           count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
           min(day) FILTER (split = 'train') AS train_start,
           max(day) FILTER (split = 'train') AS train_end,
           min(day) FILTER (split = 'test') AS test_start, max(day) AS test_end,
           last(target ORDER BY day) FILTER (split = 'train') AS train_last_target
    FROM ({SPLIT_FEATURES}) GROUP BY meter)
SELECT model_name, model_id, feature_names, splits.* EXCLUDE (model_name), rmse, mae, mape,
       CASE WHEN model_name NOT IN (SELECT meter FROM usage_history) THEN 'no_history'
            WHEN NOT list_has_all({FEATURE_NAMES}, string_split(feature_names, ','))
                THEN 'unknown_feature'
            WHEN n_test IS NULL THEN 'too_short' END AS reason
FROM ({MODEL_STORE_UPSERT}) LEFT JOIN splits USING (model_name)
LEFT JOIN ({HOLDOUT_ERRORS}) USING (model_id)
"""

RELATIVE_ERRORS = f"""
SELECT meter, count(*) AS n,
       100 * avg(coalesce(2 * miss / nullif(abs(actual) + abs(forecast), 0), 0)) AS smape,
       100 * sum(miss) / nullif(sum(abs(actual)), 0) AS wmape,
       sqrt(avg(miss ** 2)) / nullif(avg(abs(actual)), 0) AS nrmse
FROM (SELECT *, abs(actual - forecast) AS miss FROM ({HOLDOUT_FORECAST})) GROUP BY meter
"""

BASELINE_ERRORS = f"""
SELECT meter, count(*) AS n_test, {_ERROR_METRICS}
FROM (SELECT meter, split, target AS actual, lag_7 AS forecast FROM ({SPLIT_FEATURES}))
WHERE split = 'test' GROUP BY meter
"""

ERRORS_BY_ZERO_BAND = f"""
WITH {ACTIVITY},
scored AS (SELECT * FROM ({HOLDOUT_ERRORS}) JOIN activity USING (meter))
SELECT band, band_label, count(meter) AS n_meters, avg(rmse) AS mean_rmse, avg(mae) AS mean_mae,
       avg(mape) AS mean_mape
FROM bands LEFT JOIN scored USING (band) GROUP BY ALL
"""

ERROR_DRIVERS = f"""
WITH {ACTIVITY},
scored AS (
    SELECT * FROM ({HOLDOUT_ERRORS}) JOIN activity USING (meter)
    JOIN ({METER_LEVEL_VOLATILITY}) USING (meter))
""" + " UNION ALL ".join(
    f"""SELECT '{driver}' AS driver, '{metric}' AS metric, count(*) AS n_meters,
               CASE WHEN min({driver}) < max({driver}) AND min({metric}) < max({metric})
                    THEN corr({driver}, {metric}) END AS correlation
        FROM scored WHERE {driver} IS NOT NULL AND {metric} IS NOT NULL"""
    for driver in ("zero_ratio", "volatility", "mean_kwh")
    for metric in ("rmse", "mae", "mape")
)
