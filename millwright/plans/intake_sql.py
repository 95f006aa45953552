"""DuckDB SQL equivalents of the queries over raw readings."""

from millwright.columns import (
    IDENTIFIERS,
    LABELS,
    MEASUREMENTS,
    NUMERIC_COLUMNS,
    READING_COLUMNS,
    TEXT_COLUMNS,
)
from millwright.plans.common_sql import (
    RANGE_PREDICATES,
    expand_template,
    finite_or_null,
    percent,
    strip_whitespace,
    union,
)

_TRIMMED_CELL = strip_whitespace("@")
_IS_MISSING = f"coalesce(upper({_TRIMMED_CELL}) IN ('', 'NA', 'N/A', 'NAN', 'NULL', 'NONE'), true)"
_IS_DECIMAL = rf"regexp_full_match({_TRIMMED_CELL}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
_DECIMAL_VALUE = f"TRY_CAST({_TRIMMED_CELL} AS DECIMAL(38, 18))"
_AS_ID = f"CASE WHEN {_IS_DECIMAL} AND {_DECIMAL_VALUE} = floor({_DECIMAL_VALUE}) THEN TRY_CAST({_DECIMAL_VALUE} AS BIGINT) END AS @"
_AS_TEXT = f"CASE WHEN NOT {_IS_MISSING} THEN upper({_TRIMMED_CELL}) END AS @"
_AS_NUMBER = f"CASE WHEN {_IS_DECIMAL} THEN {finite_or_null(f'TRY_CAST({_TRIMMED_CELL} AS DOUBLE)')} END AS @"
_TYPED_CELLS = f"{expand_template(_AS_ID, ['udi'])}, {expand_template(_AS_TEXT, TEXT_COLUMNS)}, {expand_template(_AS_NUMBER, MEASUREMENTS + LABELS)}"
_REJECTION_REASONS = ", ".join(
    [
        expand_template("CASE WHEN @ IS NULL THEN 'missing:@' END", READING_COLUMNS),
        *(
            f"CASE WHEN NOT ({predicate}) THEN 'range:{name}' END"
            for name, predicate in RANGE_PREDICATES.items()
        ),
        "CASE WHEN product_id[1] <> product_type THEN 'prefix_mismatch' END",
    ]
)
_READING_SELECT_LIST = expand_template("@", READING_COLUMNS)

CLEANED_LINES_CTE = f"""
typed_lines AS (SELECT delivery_id, line_no, exported_at, {_TYPED_CELLS} FROM raw_readings),
lines AS (SELECT *, list_sort(list_filter([{_REJECTION_REASONS}], lambda r: r IS NOT NULL)) AS reasons FROM typed_lines),
cleaned AS (SELECT DISTINCT {_READING_SELECT_LIST} FROM lines)"""

CLEAN_READINGS = f"WITH {CLEANED_LINES_CTE} SELECT * FROM cleaned"

QUARANTINE_READINGS = f"""
WITH {CLEANED_LINES_CTE}
SELECT DISTINCT delivery_id, line_no, udi, reasons FROM lines WHERE len(reasons) > 0"""

DATA_QUALITY_REPORT = f"""
WITH {CLEANED_LINES_CTE},
per_delivery AS (SELECT delivery_id, {_READING_SELECT_LIST}, reasons, count(*) AS copies FROM lines GROUP BY ALL)
SELECT delivery_id, sum(copies)::BIGINT AS raw_rows, count(*) AS clean_rows,
       sum({expand_template("(@ IS NULL)::INT", READING_COLUMNS, " + ")})::BIGINT AS missing_cells,
       count(*) FILTER (machine_failure = 1) AS failures,
       {percent("count(*) FILTER (machine_failure = 1)", "count(*) FILTER (machine_failure IN (0, 1))")}
           AS failure_rate_pct,
       max(len(reasons)) = 0 AND count(DISTINCT udi) = count(*) AND count(DISTINCT product_id) = count(*)
           AS validation_passed
FROM per_delivery GROUP BY delivery_id"""

_CHECKS = [
    *(
        ("missing", name, "error", f"count(*) - count({name})")
        for name in READING_COLUMNS
    ),
    (
        "duplicate_row",
        "*",
        "error",
        f"count(*) - count(DISTINCT ({_READING_SELECT_LIST}))",
    ),
    *(
        ("duplicate_id", name, "error", f"count(*) - count(DISTINCT [{name}])")
        for name in IDENTIFIERS
    ),
    *(
        ("label_domain", name, "error", f"count(*) FILTER ({name} NOT IN (0, 1))")
        for name in LABELS
    ),
    *(
        ("range", name, "error", f"count(*) FILTER (({predicate}) IS NOT TRUE)")
        for name, predicate in RANGE_PREDICATES.items()
        if name not in LABELS
    ),
    (
        "prefix_mismatch",
        "*",
        "error",
        "count(*) FILTER ((product_id[1] = product_type) IS NOT TRUE)",
    ),
    ("empty", "*", "error", "count(*) = 0"),
    ("row_count", "*", "warning", "count(*) <> 10000"),
    (
        "label_mismatch",
        "*",
        "warning",
        "count(*) FILTER ((machine_failure = greatest(twf, hdf, pwf, osf, rnf)) IS NOT TRUE)",
    ),
]
_CHECK_RESULTS = union(
    f"SELECT '{check}', '{column}', '{severity}', ({count_expr})::BIGINT, count(*) FROM cleaned"
    for check, column, severity, count_expr in _CHECKS
)

VALIDATION_REPORT = f"""
WITH {CLEANED_LINES_CTE},
checks (check_name, column_name, severity, violations, total_rows) AS ({_CHECK_RESULTS})
SELECT *, bool_and(severity = 'warning' OR violations = 0) OVER () AS passed FROM checks"""


def build_findings_sql(group_column: str, table: str) -> str:
    """Build SQL that lists the failed checks in the typed ``table``, grouped by ``group_column``."""
    return union(
        f"""SELECT {group_column}, '{check}' AS check_name, '{column}' AS column_name, '{severity}' AS severity,
                   ({count_expr})::BIGINT AS violations
            FROM {table} GROUP BY {group_column} HAVING violations > 0"""
        for check, column, severity, count_expr in _CHECKS
    )


DELIVERY_FINDINGS = f"""
WITH {CLEANED_LINES_CTE}, per_delivery AS (SELECT DISTINCT delivery_id, {_READING_SELECT_LIST} FROM lines)
{build_findings_sql("delivery_id", "per_delivery")}"""

PROCESSED_CSV_ROUND_TRIP = f"WITH {CLEANED_LINES_CTE} SELECT DISTINCT {_READING_SELECT_LIST} FROM lines WHERE len(reasons) = 0"

DUPLICATE_IDENTIFIERS = f"WITH {CLEANED_LINES_CTE} " + union(
    f"""SELECT '{id_column}' AS id_column, {id_column}::VARCHAR AS id_value, count(*) AS row_count,
               count(DISTINCT {other_id_column}) AS partner_ids, min(udi) AS first_udi, max(udi) AS last_udi
        FROM cleaned WHERE {id_column} IS NOT NULL GROUP BY {id_column} HAVING count(*) > 1"""
    for id_column, other_id_column in (("udi", "product_id"), ("product_id", "udi"))
)

BAD_CELL_VALUES = f"""
WITH cells AS (
    SELECT {_TYPED_CELLS}, {expand_template(f"{_IS_MISSING} AS @_missing", NUMERIC_COLUMNS)}
    FROM (SELECT DISTINCT * FROM raw_readings))
""" + union(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ({name}_missing) AS missing_cells,
               count(*) FILTER ({name} IS NULL AND NOT {name}_missing) AS unreadable_cells,
               count(*) FILTER (NOT ({RANGE_PREDICATES[name]})) AS invalid_cells,
               count(*) FILTER ({RANGE_PREDICATES[name]}) AS valid_cells,
               coalesce(list_sort(list(DISTINCT {name}::DOUBLE) FILTER (NOT ({RANGE_PREDICATES[name]}))), [])
                   AS invalid_values
        FROM cells"""
    for name in NUMERIC_COLUMNS
)

_UNPIVOTED_CELLS = union(
    expand_template(
        f"SELECT '@' AS column_name, CASE WHEN NOT {_IS_MISSING} THEN @ END AS cell FROM raw_readings",
        [name],
    )
    for name in READING_COLUMNS
)

COLUMN_PROFILE = f"""
WITH counted AS (SELECT column_name, cell, count(*) AS n FROM ({_UNPIVOTED_CELLS}) GROUP BY ALL)
SELECT column_name,
       coalesce(sum(n) FILTER (cell IS NOT NULL), 0)::BIGINT AS present_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS missing_count,
       {percent("missing_count", "sum(n)")} AS missing_pct,
       count(*) AS distinct_values,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(n) FILTER (cell IS NOT NULL) AS top_count
FROM counted GROUP BY column_name"""
