"""Data profiling for raw string columns, before any cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.columns import LINE_KEY, NUMERIC_COLUMNS, READING_COLUMNS
from millwright.functions.cells import is_missing
from millwright.functions.numbers import percent
from millwright.functions.rules import in_range, is_violated
from millwright.operators.cleaning import clean_cells
from millwright.operators.counting import cell_counts
from millwright.operators.layout import explode_records, fill_missing_keys


def column_profile(
    raw_df: DataFrame, columns: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Compute each column's present, missing and distinct counts and its most frequent value.

    All missing values together count as one distinct value.
    """
    counts_df = cell_counts(raw_df, columns).withColumn("missing", is_missing("cell"))
    missing, count = F.col("missing"), F.col("count")
    missing_count = F.sum(F.when(missing, count).otherwise(0))
    most_frequent = F.min(F.when(~missing, F.struct((-count).alias("rarity"), "cell")))
    profile_df = counts_df.groupBy("column_name").agg(
        (F.sum(count) - missing_count).alias("present_count"),
        missing_count.alias("missing_count"),
        percent(missing_count, F.sum(count)).alias("missing_pct"),
        (F.count_if(~missing) + F.max(missing.cast("int"))).alias("distinct_values"),
        most_frequent["cell"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )
    return fill_missing_keys(
        profile_df,
        "column_name",
        columns,
        ["present_count", "missing_count", "distinct_values"],
    )


def approx_distinct_profile(
    raw_df: DataFrame, columns: Sequence[str] = READING_COLUMNS, lg_config_k: int = 14
) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column.

    Only HyperLogLog sketches are shuffled. The standard error is 1.04 / sqrt(2 ** ``lg_config_k``), 0.8% by default.
    """
    # Hash the values first, because HLL sketches ignore empty strings.
    hashes = [F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns]
    totals_df = raw_df.agg(
        F.count("*").alias("rows"),
        F.array(*map(F.count, columns)).alias("present"),
        F.array(*(F.hll_sketch_agg(hashed, lg_config_k) for hashed in hashes)).alias(
            "sketches"
        ),
    )
    # Union each sketch with itself, because an unmerged sketch's estimate depends on insertion order.
    estimates = F.transform(
        "sketches", lambda sketch: F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    )
    row_count = F.col("rows")
    records = [
        (name, row_count, row_count - F.col("present")[i], F.col("estimates")[i])
        for i, name in enumerate(columns)
    ]
    fields = ["column_name", "row_count", "null_count", "distinct_estimate"]
    return totals_df.withColumn("estimates", estimates).select(
        explode_records(fields, records)
    )


def find_bad_cells(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``missing``, ``unreadable`` or ``invalid`` numeric cell, ignoring duplicate lines."""
    cleaned_df = clean_cells(
        lines_df.withColumns({f"raw_{name}": F.col(name) for name in NUMERIC_COLUMNS})
    )
    cells = explode_records(
        ["column_name", "cell", "value", "bad"],
        [
            (
                name,
                F.col(f"raw_{name}"),
                F.col(name).cast("double"),
                is_violated(in_range(name)),
            )
            for name in NUMERIC_COLUMNS
        ],
    )
    problem = (
        F.when(F.isnotnull("value"), "invalid")
        .when(is_missing("cell"), "missing")
        .otherwise("unreadable")
    )
    bad_cells_df = cleaned_df.select(*LINE_KEY, cells).filter("bad")
    return bad_cells_df.select(
        *LINE_KEY, "column_name", problem.alias("problem"), "value"
    ).distinct()


def summarize_bad_cells(lines_df: DataFrame) -> DataFrame:
    """Count missing, unparseable and out-of-range cells per numeric column, and list the distinct invalid values.

    Each column's invalid values are collected into one array; use ``find_bad_cells`` if they may not fit in one row.
    """
    problem, count = F.col("problem"), F.col("count")
    conditions = {
        f"{kind}_cells": problem == kind
        for kind in ("missing", "unreadable", "invalid")
    }
    summary_df = (
        find_bad_cells(lines_df)
        .groupBy("column_name", "problem", "value")
        .count()
        .groupBy("column_name")
        .agg(
            *(
                F.sum(F.when(condition, count)).alias(name)
                for name, condition in conditions.items()
            ),
            F.sort_array(F.collect_list("value")).alias("invalid_values"),
        )
    )
    line_count = lines_df.select(*LINE_KEY).distinct().select(F.count("*")).scalar()
    return fill_missing_keys(
        summary_df, "column_name", NUMERIC_COLUMNS, list(conditions)
    ).select(
        "column_name",
        *conditions,
        (line_count - sum(map(F.col, conditions))).alias("valid_cells"),
        F.coalesce("invalid_values", F.array()).alias("invalid_values"),
    )
