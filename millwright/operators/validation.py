"""Validate cleaned readings as a single dataset or per group (file, delivery, batch) in one pass."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType

from millwright.columns import (
    IDENTIFIERS,
    LABELS,
    NUMERIC_COLUMNS,
    READING_COLUMNS,
    require_columns,
)
from millwright.functions.numbers import finite, sum_or_zero
from millwright.functions.rules import (
    in_range,
    labels_agree,
    is_violated,
    prefix_matches,
)
from millwright.operators.layout import explode_records, union_all

ERROR = "error"
WARNING = "warning"

# Row count of a complete export. Any other count triggers a warning.
EXPECTED_ROWS = 10_000


class Check(NamedTuple):
    """A single check in a validation report. ``column`` is ``*`` for checks that apply to entire rows."""

    name: str
    column: str
    severity: str
    violations: Column


def check_schema(readings: DataFrame) -> None:
    """Raise ``ValueError`` if a reading column is missing or an expected numeric column has a non-numeric type."""
    require_columns(readings, READING_COLUMNS)
    schema = readings.schema
    non_numeric_columns = [
        name
        for name in NUMERIC_COLUMNS
        if not isinstance(schema[name].dataType, NumericType)
    ]
    if non_numeric_columns:
        raise ValueError(f"Columns are not numeric: {', '.join(non_numeric_columns)}")


def validate(
    readings: DataFrame,
    by: Sequence[str] = (),
    *,
    max_missing_pct: float = 0.0,
    expected_rows: int = EXPECTED_ROWS,
    compare_rows: bool = True,
    extra_checks: Sequence[Check] = (),
) -> DataFrame:
    """Run all checks on each group defined by ``by``, or on the entire DataFrame if ``by`` is empty.

    Returns one row per group with ``total_rows``, ``passed`` and ``checks``, an array of (``check_name``,
    ``column_name``, ``severity``, ``violations``) structs. Errors fail validation; warnings do not.

    Missing values count as violations only if their percentage in a column exceeds ``max_missing_pct``.
    Set ``compare_rows=False`` to skip the duplicate row check and its shuffle. Each check in
    ``extra_checks`` must use a row-level predicate that is true for violating rows.
    """
    check_schema(readings)
    schema = readings.schema
    fractional_columns = [
        name
        for name in NUMERIC_COLUMNS
        if isinstance(schema[name].dataType, FractionalType)
    ]
    row_checks = [*_build_row_checks(), *extra_checks]
    row_counts = (
        readings.withColumns({name: finite(name) for name in fractional_columns})
        .groupBy(*by)
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(check.violations).alias(f"check_{index}")
                for index, check in enumerate(row_checks)
            ),
        )
    )
    unique_keys = {name: [name] for name in IDENTIFIERS}
    if compare_rows:
        unique_keys["rows"] = [name for name in readings.columns if name not in by]
    distinct_counts = [
        readings.select(*by, *columns)
        .distinct()
        .groupBy(*by)
        .agg(F.count("*").alias(f"distinct_{name}"))
        for name, columns in unique_keys.items()
    ]
    partial_counts = union_all([row_counts, *distinct_counts])
    counts = partial_counts.groupBy(*by).agg(
        *(sum_or_zero(name).alias(name) for name in partial_counts.columns[len(by) :])
    )

    total = F.col("total_rows")
    checks = []
    for index, check in enumerate(row_checks):
        violation_count = F.col(f"check_{index}")
        if check.name == "missing":
            violation_count = F.when(
                violation_count * 100.0 > total * max_missing_pct, violation_count
            ).otherwise(0)
        checks.append(check._replace(violations=violation_count))
    checks += [
        Check(
            "duplicate_row",
            "*",
            ERROR,
            total - F.col("distinct_rows") if compare_rows else F.lit(0),
        ),
        *(
            Check("duplicate_id", name, ERROR, total - F.col(f"distinct_{name}"))
            for name in IDENTIFIERS
        ),
        Check("empty", "*", ERROR, total == 0),
        Check("row_count", "*", WARNING, total != expected_rows),
    ]
    results = counts.select(
        *by, total, F.array(*map(_as_struct, checks)).alias("checks")
    )
    return results.withColumn("passed", F.size(failed_checks(ERROR)) == 0)


def failed_checks(severity: str) -> Column:
    """Filter a validation result's ``checks`` array to entries with the given severity and at least one violation."""
    return F.filter(
        "checks", lambda check: (check.severity == severity) & (check.violations > 0)
    )


def build_check_report(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode validation results into one row per group and check, including checks with no violations."""
    return results.select(*by, F.inline("checks"), "total_rows", "passed")


def findings(results: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the validation errors and warnings for each group."""
    return results.select(*by, F.inline("checks")).filter(F.col("violations") > 0)


def find_duplicate_identifiers(readings: DataFrame) -> DataFrame:
    """Return duplicate ``udi`` and ``product_id`` values, each with a distinct count of the other identifier."""
    udi = F.col("udi")
    udi_text = F.col("udi").cast("string")
    product_id = F.col("product_id")
    exploded_ids = readings.select(
        udi,
        explode_records(
            ["id_column", "id_value", "partner"],
            [("udi", udi_text, product_id), ("product_id", product_id, udi_text)],
        ),
    )
    pair_counts = (
        exploded_ids.dropna(subset="id_value")
        .groupBy("id_column", "id_value", "partner", "udi")
        .count()
    )
    return (
        pair_counts.groupBy("id_column", "id_value")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("partner").alias("partner_ids"),
            F.min(udi).alias("first_udi"),
            F.max(udi).alias("last_udi"),
        )
        .filter(F.col("row_count") > 1)
    )


def _build_row_checks() -> list[Check]:
    """Build the row-level checks. Nulls fail range checks but not label domain checks."""
    return [
        *(Check("missing", name, ERROR, F.isnull(name)) for name in READING_COLUMNS),
        *(Check("label_domain", name, ERROR, ~in_range(name)) for name in LABELS),
        *(
            Check("range", name, ERROR, is_violated(in_range(name)))
            for name in READING_COLUMNS
            if name not in LABELS
        ),
        Check("prefix_mismatch", "*", ERROR, is_violated(prefix_matches())),
        Check("label_mismatch", "*", WARNING, is_violated(labels_agree())),
    ]


def _as_struct(check: Check) -> Column:
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.severity).alias("severity"),
        check.violations.cast("long").alias("violations"),
    )
