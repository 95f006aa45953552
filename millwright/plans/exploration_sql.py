"""DuckDB SQL equivalents of the exploratory queries over the reading history."""

from millwright.columns import (
    DERIVED_FEATURES,
    LABELS,
    MEASUREMENTS,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    TARGET,
)
from millwright.plans.common_sql import expand_template, finite_or_null, union

_DERIVED_FEATURE_FORMULAS = {
    "temperature_diff_k": "process_temperature_k - air_temperature_k",
    "torque_speed": "torque_nm * rotational_speed_rpm",
    "wear_torque": "tool_wear_min * torque_nm",
}
_HISTORY_CTE = f"""history AS (
    SELECT *, {", ".join(f"{formula} AS {name}" for name, formula in _DERIVED_FEATURE_FORMULAS.items())}
    FROM (SELECT * REPLACE ({expand_template(f"{finite_or_null('@')} AS @", MEASUREMENTS)}) FROM reading_history))"""

ENGINEERED_FEATURES = f"""
WITH {_HISTORY_CTE}
SELECT udi, product_type, {expand_template("@", NUMERIC_FEATURES)}, machine_failure
FROM history WHERE machine_failure IN (0, 1)"""

NUMERIC_SUMMARY = f"WITH {_HISTORY_CTE} " + union(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3, max(x) AS maximum
        FROM (SELECT {name}::DOUBLE AS x FROM history)"""
    for name in (*NUMERIC_COLUMNS, *DERIVED_FEATURES)
)

LABEL_DISTRIBUTION = union(
    f"""SELECT '{name}' AS label_name, {name} AS label_value, count(*) AS row_count,
               100 * count(*) / (SELECT count(*) FROM reading_history) AS share_pct
        FROM reading_history GROUP BY {name}""" for name in LABELS
)

CORRELATION_MATRIX = union(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
               {finite_or_null(f"corr({a}, {b})")} AS correlation
        FROM reading_history WHERE isfinite({a}) AND isfinite({b})"""
    for a in (*MEASUREMENTS, TARGET)
    for b in (*MEASUREMENTS, TARGET)
)

BOX_STATISTICS = f"""
WITH {_HISTORY_CTE},
points AS (
    SELECT * FROM (UNPIVOT history ON {expand_template("@", MEASUREMENTS)} INTO NAME measurement VALUE x)
    WHERE machine_failure IN (0, 1)),
boxes AS (
    SELECT measurement, machine_failure, count(*) AS value_count, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM points GROUP BY ALL),
judged AS (
    SELECT boxes.*, x, (q1 - 1.5 * (q3 - q1)) - x > 1e-9 AS low, x - (q3 + 1.5 * (q3 - q1)) > 1e-9 AS high
    FROM points JOIN boxes USING (measurement, machine_failure))
SELECT measurement, machine_failure, value_count, q1, median, q3,
       least(q1, min(x) FILTER (NOT low AND NOT high)) AS whisker_low,
       greatest(q3, max(x) FILTER (NOT low AND NOT high)) AS whisker_high,
       count(*) FILTER (low) AS low_outliers, count(*) FILTER (high) AS high_outliers
FROM judged GROUP BY measurement, machine_failure, value_count, q1, median, q3"""

BALANCED_ROW_WEIGHTS = """
SELECT udi, machine_failure AS label, count(*) OVER (PARTITION BY machine_failure) AS class_rows,
       count(*) OVER () / (class_rows * count(DISTINCT machine_failure) OVER ()) AS weight
FROM reading_history WHERE machine_failure IN (0, 1)"""

_NUMERIC_STATISTICS = union(
    f"""SELECT '{name}' AS feature, count(*) - count({name}) AS missing_count, min(fill) AS fill_number,
               NULL::VARCHAR AS fill_text, avg(coalesce({name}, fill)) AS mean,
               coalesce(nullif(stddev_pop(coalesce({name}, fill)), 0), 1) AS scale
        FROM (SELECT {name}, (SELECT coalesce(median({name}), 0) FROM healthy) AS fill FROM healthy)"""
    for name in NUMERIC_FEATURES
)

PREPROCESSING_STATISTICS = f"""
WITH {_HISTORY_CTE}, healthy AS (SELECT * FROM history WHERE coalesce(machine_failure, 0) = 0)
{_NUMERIC_STATISTICS}
UNION ALL
SELECT 'product_type', count(*) - count(product_type), NULL,
       (SELECT product_type FROM healthy GROUP BY 1 ORDER BY count(product_type) DESC, 1 LIMIT 1), NULL, NULL
FROM healthy"""

_STANDARDISED = "(SELECT (coalesce(@, fill_number) - mean) / scale FROM learned WHERE feature = '@') AS z_@"

ENCODE_REQUESTS = f"""
WITH learned AS ({PREPROCESSING_STATISTICS}),
requests AS (SELECT DISTINCT * REPLACE ({expand_template(f"{finite_or_null('@')} AS @", NUMERIC_FEATURES)}) FROM scoring_requests),
completed AS (
    SELECT * REPLACE ({", ".join(f"coalesce({name}, {formula}) AS {name}" for name, formula in _DERIVED_FEATURE_FORMULAS.items())}),
           coalesce(product_type, (SELECT max(fill_text) FROM learned)) AS kind
    FROM requests)
SELECT request_id, {expand_template(_STANDARDISED, NUMERIC_FEATURES)},
       {expand_template("(kind IS NOT DISTINCT FROM upper('@'))::DOUBLE AS type_@", "hlm")}
FROM completed"""

_DRIFT_FEATURE_VALUES = union(
    [
        "SELECT request_day, 'product_type' AS feature, product_type AS text, NULL::DOUBLE AS x FROM sides",
        *(
            f"SELECT request_day, '{name}', NULL, {finite_or_null(name)} FROM sides"
            for name in MEASUREMENTS
        ),
    ]
)

MONITOR_INPUT_DRIFT = f"""
WITH sides AS (
    SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, *
    FROM (SELECT DISTINCT * FROM scoring_requests)
    UNION ALL BY NAME SELECT * FROM reading_history WHERE machine_failure IN (0, 1)),
cells AS (SELECT *, text IS NULL AND x IS NULL AS missing FROM ({_DRIFT_FEATURE_VALUES})),
days AS (
    SELECT request_day, feature, count(*) AS requests, count(*) FILTER (missing) AS missing_count
    FROM cells WHERE request_day IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT days.request_day, feature, text, x, count(cells.request_day) AS own, count(*) - own AS base
    FROM days JOIN cells USING (feature)
    WHERE NOT missing AND coalesce(cells.request_day = days.request_day, true) GROUP BY 1, 2, 3, 4),
shares AS (
    SELECT *, own / nullif(sum(own) OVER whole, 0) - base / nullif(sum(base) OVER whole, 0) AS surplus,
           min(x) FILTER (base > 0) OVER whole AS lowest, max(x) FILTER (base > 0) OVER whole AS highest
    FROM counted WINDOW whole AS (PARTITION BY request_day, feature)),
distances AS (
    SELECT request_day, feature,
           sum(own * coalesce(x NOT BETWEEN lowest AND highest, base = 0)::INT)::BIGINT AS unseen_count,
           if(feature = 'product_type', sum(abs(surplus)) / 2, max(abs(running))) AS distance
    FROM (SELECT *, sum(surplus) OVER (PARTITION BY request_day, feature ORDER BY x) AS running FROM shares)
    WHERE surplus IS NOT NULL GROUP BY 1, 2)
SELECT * FROM days LEFT JOIN distances USING (request_day, feature)"""
