"""DuckDB SQL equivalents of the queries over the relational store."""

from millwright.columns import (
    IDENTIFIERS,
    LABELS,
    MEASUREMENTS,
    MODE_FLAGS,
    READING_COLUMNS,
)
from millwright.plans.common_sql import (
    RANGE_PREDICATES,
    expand_template,
    finite_or_null,
    percent,
    union,
)
from millwright.plans.intake_sql import CLEANED_LINES_CTE, build_findings_sql

_READING = expand_template("@", READING_COLUMNS)
_LABELLED = "observations JOIN failures USING (udi)"
_DETAILS = f"{_LABELLED} JOIN products USING (product_id)"
_RATE = f"""count(*) AS observations, sum(machine_failure)::BIGINT AS failures,
    {percent("sum(machine_failure)", "count(machine_failure)")} AS failure_rate_pct"""
_AVERAGES = expand_template(
    f"round(avg({finite_or_null('@')}), 3) AS avg_@", MEASUREMENTS
)

OBSERVATION_DETAILS = f"SELECT {_READING} FROM {_DETAILS}"

OVERALL_FAILURE_RATE = f"SELECT {_RATE} FROM failures"

FAILURE_RATE_BY_TYPE = (
    f"SELECT product_type, {_RATE} FROM {_DETAILS} GROUP BY product_type"
)

FAILURE_MODE_COUNTS = union(
    f"SELECT '{flag.upper()}' AS failure_mode, sum({flag})::BIGINT AS failure_count FROM failures"
    for flag in MODE_FLAGS
)

MEASUREMENTS_BY_TYPE = f"""
SELECT product_type, {_AVERAGES} FROM observations JOIN products USING (product_id) GROUP BY product_type"""

MEASUREMENTS_BY_OUTCOME = f"""
SELECT machine_failure, count(*) AS observations, {_AVERAGES} FROM {_LABELLED} GROUP BY machine_failure"""

TOP_WORN_FAILURES = f"""
SELECT udi, product_id, product_type, tool_wear_min, torque_nm, rotational_speed_rpm
FROM {_DETAILS} WHERE machine_failure = 1 ORDER BY tool_wear_min DESC NULLS LAST, udi LIMIT 20"""

FAILURE_RATE_BY_WEAR_BAND = f"""
SELECT ['0-49', '50-99', '100-149', '150-199', '200+'][least(greatest(tool_wear_min, 0) // 50, 4) + 1]
           AS wear_band, {_RATE}
FROM {_LABELLED} WHERE tool_wear_min IS NOT NULL GROUP BY wear_band"""

FAILURE_RATE_BY_OPERATING_BAND = f"""
SELECT ['low', 'mid', 'high'][1 + (torque_nm >= 30)::INT + (torque_nm >= 50)::INT] || '_torque' AS torque_band,
       ['low', 'mid', 'high'][1 + (rotational_speed_rpm >= 1400)::INT + (rotational_speed_rpm >= 1800)::INT]
           || '_speed' AS speed_band, {_RATE}
FROM {_LABELLED} WHERE isfinite(torque_nm) AND rotational_speed_rpm IS NOT NULL
GROUP BY torque_band, speed_band HAVING count(*) >= 20"""

MULTI_MODE_FAILURES = f"""
SELECT udi, product_id, {expand_template("@", MODE_FLAGS, " + ")} AS failure_mode_count, {expand_template("@", LABELS)}
FROM {_LABELLED} WHERE failure_mode_count > 1"""

FAILURE_RATE_BY_SEQUENCE_BLOCK = f"""
SELECT (udi - 1) // 1000 + 1 AS udi_block, min(udi) AS first_udi, max(udi) AS last_udi, {_RATE}
FROM {_LABELLED} GROUP BY udi_block"""

CUMULATIVE_FAILURE_RATE = f"""
SELECT *, {percent("cumulative_failures", "cumulative_observations")} AS cumulative_failure_rate_pct
FROM (SELECT udi, product_type, machine_failure,
             (sum(machine_failure) OVER so_far)::BIGINT AS cumulative_failures,
             count(*) OVER so_far AS cumulative_observations
      FROM {_DETAILS} WINDOW so_far AS (PARTITION BY product_type ORDER BY udi))"""

TYPE_FAILURE_RANKING = f"""
SELECT product_type, {_RATE},
       (dense_rank() OVER (ORDER BY avg(machine_failure) DESC NULLS LAST))::INT AS failure_rate_rank,
       {percent("sum(machine_failure)", "sum(sum(machine_failure)) OVER ()")} AS share_of_all_failures_pct
FROM {_DETAILS} GROUP BY product_type"""

LABEL_MISMATCHES = """
SELECT udi, machine_failure, greatest(twf, hdf, pwf, osf, rnf) AS largest_flag,
       CASE WHEN machine_failure > largest_flag THEN 'unexplained_failure'
            WHEN machine_failure < largest_flag THEN 'unreported_mode'
            ELSE 'incomplete' END AS kind
FROM failures WHERE (machine_failure = largest_flag) IS NOT TRUE"""

ORPHAN_ROWS = """
SELECT 'observation_without_product' AS problem, udi::VARCHAR AS row_key
FROM observations ANTI JOIN products USING (product_id)
UNION ALL SELECT 'observation_without_labels', udi::VARCHAR FROM observations ANTI JOIN failures USING (udi)
UNION ALL SELECT 'labels_without_observation', udi::VARCHAR FROM failures ANTI JOIN observations USING (udi)
UNION ALL SELECT 'product_without_observation', product_id
FROM products ANTI JOIN observations USING (product_id)"""

_CONSTRAINTS = [
    ("products", "primary_key", "product_id", "count(@) - count(DISTINCT @)"),
    ("observations", "primary_key", "udi", "count(@) - count(DISTINCT @)"),
    ("failures", "primary_key", "udi", "count(@) - count(DISTINCT @)"),
    ("observations", "unique", "product_id", "count(@) - count(DISTINCT @)"),
    ("products", "not_null", "product_type", "count(*) - count(@)"),
    ("observations", "not_null", "product_id", "count(*) - count(@)"),
    *(
        ("observations", "not_null", name, "count(*) - count(*) FILTER (isfinite(@))")
        for name in MEASUREMENTS
    ),
    *(("failures", "not_null", name, "count(*) - count(@)") for name in LABELS),
    (
        "products",
        "check",
        "product_type",
        f"count(*) FILTER (NOT {RANGE_PREDICATES['product_type']})",
    ),
    *(
        (
            "observations",
            "check",
            name,
            f"count(*) FILTER (isfinite(@) AND NOT {RANGE_PREDICATES[name]})",
        )
        for name in ("udi", *MEASUREMENTS)
    ),
    *(
        ("failures", "check", name, "count(*) FILTER (@ NOT IN (0, 1))")
        for name in LABELS
    ),
    (
        "products",
        "prefix",
        "product_id",
        "count(*) FILTER (product_id[1] <> product_type)",
    ),
    (
        "observations",
        "foreign_key",
        "product_id",
        "count(@) FILTER (@ NOT IN (SELECT @ FROM products))",
    ),
    (
        "failures",
        "foreign_key",
        "udi",
        "count(@) FILTER (@ NOT IN (SELECT @ FROM observations))",
    ),
]

STORE_CONSTRAINT_AUDIT = union(
    f"""SELECT '{table}' AS table_name, '{kind}' AS constraint_kind, '{column}' AS column_name,
               {expand_template(count_expr, [column])} AS violations FROM {table}"""
    for table, kind, column, count_expr in _CONSTRAINTS
)

BUILD_RELATIONAL_STORE = f"""
WITH judged AS (
    SELECT *, ({" AND ".join(RANGE_PREDICATES.values())} AND {expand_template("isfinite(@)", MEASUREMENTS, " AND ")}
               AND product_id[1] = product_type AND count(*) OVER (PARTITION BY product_id) = 1) IS TRUE AS sound
    FROM reading_history)
SELECT {_READING} FROM judged QUALIFY bool_and(sound) OVER (PARTITION BY batch_id)"""

_SHARED_IDS = """SELECT batch_id, 'id_in_other_batch', '@', count(*) FROM history
    WHERE @ IN (SELECT @ FROM history GROUP BY @ HAVING count(DISTINCT batch_id) > 1) GROUP BY batch_id"""

REFUSED_BATCHES = f"""
WITH history AS (SELECT * REPLACE ({expand_template(f"{finite_or_null('@')} AS @", MEASUREMENTS)}) FROM reading_history)
SELECT * EXCLUDE (severity) FROM ({build_findings_sql("batch_id", "history")}) WHERE severity = 'error'
UNION ALL {expand_template(_SHARED_IDS, IDENTIFIERS, " UNION ALL ")}"""

UPSERT_OBSERVATIONS = f"""
WITH {CLEANED_LINES_CTE},
stored AS ({OBSERVATION_DETAILS}),
incoming AS (
    SELECT * REPLACE ({expand_template("@::INT AS @", LABELS)}) FROM lines WHERE len(reasons) = 0
    QUALIFY row_number() OVER (PARTITION BY udi ORDER BY exported_at DESC, delivery_id DESC, line_no DESC) = 1)
SELECT {_READING}, if(udi IN (SELECT udi FROM stored), 'updated', 'inserted') AS origin FROM incoming
UNION ALL SELECT *, 'stored' FROM stored ANTI JOIN incoming USING (udi)"""
