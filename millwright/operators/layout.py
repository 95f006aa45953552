"""Helpers for partitioning and reshaping DataFrames and formatting reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a freshly scanned table across all cores before expensive per-row work.

    Streaming DataFrames and tables that already have at least one partition per core are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Block predicate pushdown into expensive column expressions, which would evaluate them repeatedly."""
    return df.select(F.inline(F.array(F.struct("*"))))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(column_names: Sequence[str], records: Sequence[Sequence]) -> Column:
    """Expand each input row into one row per record. Record fields may be columns or literals."""
    fields = [F.lit(field) for record in records for field in record]
    return F.stack(F.lit(len(records)), *fields).alias(*column_names)


def fill_missing_keys(
    report_df: DataFrame,
    key: str,
    expected_keys: Sequence[str],
    zero_fill_columns: Sequence[str],
) -> DataFrame:
    """Return one row per expected key, with ``zero_fill_columns`` defaulting to 0. Report keys must be unique."""
    keys_df = report_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(expected_keys))).alias(key)
    )
    return keys_df.join(F.broadcast(report_df), key, "left").fillna(
        0, subset=list(zero_fill_columns)
    )
