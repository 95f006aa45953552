"""Scalable exact quantiles and moments.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead counts each value,
computes cumulative counts over range buckets, and derives the quantiles from those cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.numbers import finite
from millwright.operators.layout import alias_columns
from millwright.operators.running import running_aggregates, with_range_bucket
from millwright.sources.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame, by: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Count the occurrences of each value per group, treating non-finite values as null."""
    return materialize(df.groupBy(*by, finite(value_col).alias("value")).count())


def describe_counts(
    counts_df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics per group from ``(value, count)`` rows.

    Returns ``value_count``, ``missing_count``, ``minimum``, ``maximum``, ``mean``, ``squared_deviations``
    and one linearly interpolated quantile per entry of ``probabilities``.
    """
    value, count = F.col("value"), F.col("count")
    non_null_count = F.when(value.isNotNull(), count).otherwise(0)
    cumulative_df = running_aggregates(
        with_range_bucket(counts_df, value),
        by,
        ["value"],
        {"seen": non_null_count, "added": value * count},
    )
    mean = F.try_divide("added_overall", "seen_overall")
    is_constant = F.min(value) == F.max(value)
    return cumulative_df.groupBy(*by).agg(
        F.sum(non_null_count).alias("value_count"),
        F.sum(count - non_null_count).alias("missing_count"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        F.when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean"),
        F.when(is_constant, 0.0)
        .otherwise(F.sum(count * (value - mean) ** 2))
        .alias("squared_deviations"),
        *alias_columns(
            {
                name: _quantile(probability)
                for name, probability in probabilities.items()
            }
        ),
    )


def _quantile(probability: float) -> Column:
    position = probability * (F.col("seen_overall") - 1)
    lower = F.min(F.when(F.col("seen") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("seen") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
