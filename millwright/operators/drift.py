"""Daily feature drift against a baseline, measured by exact distances between distributions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.numbers import finite, sum_or_zero
from millwright.operators.joins import broadcast_if_small
from millwright.operators.layout import explode_records, union_all
from millwright.operators.running import (
    BUCKET_COLUMN,
    running_aggregates,
    with_range_bucket,
)
from millwright.sources.storage import materialize


def input_drift(
    baseline_df: DataFrame,
    requests_df: DataFrame,
    day_column: str,
    numeric_features: Sequence[str],
    categorical_features: Sequence[str],
) -> DataFrame:
    """Compute ``requests``, ``missing_count``, ``unseen_count`` and ``distance`` per request day and ``feature``.

    For numeric features, unseen values lie outside the baseline range and the metric is Kolmogorov-Smirnov distance.
    For categorical features, they are absent from the baseline and the metric is total variation distance. Null and
    non-finite values count only as missing. ``unseen_count`` and ``distance`` are null if either side has no
    non-missing values.
    """
    numeric_counts_df = _value_counts(
        baseline_df,
        requests_df,
        day_column,
        {name: finite(name) for name in numeric_features},
    )
    category_counts_df = _value_counts(
        baseline_df,
        requests_df,
        day_column,
        {name: F.col(name) for name in categorical_features},
    )
    return union_all(
        [
            _summarize(_numeric_cdf_differences(numeric_counts_df), F.max),
            _summarize(_category_share_differences(category_counts_df), F.sum),
        ]
    ).select(
        F.col("day").alias(day_column),
        "feature",
        "requests",
        "missing_count",
        "unseen_count",
        "distance",
    )


def _value_counts(
    baseline_df: DataFrame,
    requests_df: DataFrame,
    day_column: str,
    feature_exprs: dict[str, Column],
) -> DataFrame:
    """Count each feature value in the baseline and per day. ``present`` equals ``count``, or 0 for missing values."""
    unpivot_expr = explode_records(["feature", "value"], list(feature_exprs.items()))
    unpivoted_dfs = [
        baseline_df.select(F.lit(True).alias("in_baseline"), unpivot_expr),
        requests_df.select(
            F.lit(False).alias("in_baseline"),
            F.col(day_column).alias("day"),
            unpivot_expr,
        ),
    ]
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("in_baseline", "day", "feature", "value")
        .count()
    )
    return materialize(
        counts_df.withColumn(
            "present", F.when(F.isnull("value"), 0).otherwise(F.col("count"))
        )
    )


def _numeric_cdf_differences(counts_df: DataFrame) -> DataFrame:
    """Compute the absolute differences between the daily and baseline empirical CDFs.

    The maximum occurs at or just before a step in the daily CDF, so one cumulative baseline count serves
    all days and the baseline is never replicated per day.
    """
    baseline_count = F.when(F.col("in_baseline"), F.col("present")).otherwise(0)
    order_by = ["value", F.desc("in_baseline")]
    cumulative_df = running_aggregates(
        with_range_bucket(counts_df, F.col("value")),
        ["feature"],
        order_by,
        {"base": baseline_count},
    )
    tie_count = F.sum(baseline_count).over(
        Window.partitionBy("feature", BUCKET_COLUMN, "value")
    )
    daily_df = materialize(
        cumulative_df.withColumn("base_below", F.col("base") - tie_count).filter(
            ~F.col("in_baseline")
        )
    )
    daily_df = running_aggregates(
        daily_df, ["feature", "day"], ["value"], {"own": F.col("present")}
    )

    def cdf_difference(daily_cumulative_count: Column, baseline_column: str) -> Column:
        return F.abs(
            F.try_divide(daily_cumulative_count, "own_overall")
            - F.try_divide(baseline_column, "base_overall")
        )

    return daily_df.withColumns(
        {
            "gap": F.greatest(
                cdf_difference(F.col("own"), "base"),
                cdf_difference(F.col("own") - F.col("present"), "base_below"),
            ),
            "unseen": (F.col("base") == 0)
            | (F.col("base_below") == F.col("base_overall")),
        }
    )


def _category_share_differences(counts_df: DataFrame) -> DataFrame:
    """Compute each category's daily proportion minus its baseline proportion, clipped at 0.

    Both distributions sum to 1, so the positive differences sum to half the L1 distance (the total variation distance).
    """
    baseline_df = counts_df.filter("in_baseline")
    daily_df = counts_df.filter(~F.col("in_baseline"))

    def compute_totals(df: DataFrame, output_column: str, *group_by: str) -> DataFrame:
        return broadcast_if_small(
            materialize(
                df.groupBy(*group_by).agg(F.sum("present").alias(output_column))
            )
        )

    joined_df = (
        daily_df.join(
            baseline_df.select("feature", "value", F.col("present").alias("base")),
            ["feature", "value"],
            "left",
        )
        .fillna(0, subset=["base"])
        .join(
            compute_totals(daily_df, "own_overall", "feature", "day"),
            ["feature", "day"],
            "left",
        )
        .join(compute_totals(baseline_df, "base_overall", "feature"), "feature", "left")
    )
    share_diff = F.try_divide("present", "own_overall") - F.try_divide(
        "base", "base_overall"
    )
    return joined_df.withColumns(
        {
            "gap": F.when(share_diff < 0, 0.0).otherwise(share_diff),
            "unseen": F.col("base") == 0,
        }
    )


def _summarize(
    differences_df: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    unseen_count = sum_or_zero(F.when(F.col("unseen"), F.col("present")))
    return differences_df.groupBy("day", "feature").agg(
        F.sum("count").alias("requests"),
        F.sum(F.col("count") - F.col("present")).alias("missing_count"),
        F.when(agg_func("gap").isNotNull(), unseen_count).alias("unseen_count"),
        agg_func("gap").alias("distance"),
    )
