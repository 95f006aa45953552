"""Ranking metrics for failure scores: precision-recall and ROC curves, average precision and ROC-AUC.

All functions expect rows with a finite ``score`` and a ``label`` of 0 or 1, grouped by the ``by`` columns.
Spark's built-in evaluator interpolates the precision-recall curve and handles one model at a time; these
functions compute step-wise average precision for any number of models in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.operators.joins import broadcast_if_small
from millwright.operators.running import running_aggregates, with_range_bucket
from millwright.sources.storage import materialize

_BINS_PER_LOG_UNIT = 512


def class_counts() -> list[Column]:
    """Return aggregate expressions that count the ``positives`` and ``negatives`` in labelled rows."""
    return [
        F.sum("label").alias("positives"),
        (F.count("*") - F.sum("label")).alias("negatives"),
    ]


def score_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score. All exact metrics derive from these counts."""
    return materialize(scored_df.groupBy(*by, "score").agg(*class_counts()))


def ranked_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the cumulative ``tp`` and ``fp`` at or above each score, and its descending rank as ``point_no``."""
    return running_aggregates(
        with_range_bucket(counts_df, -F.col("score")),
        by,
        [F.desc("score")],
        {"tp": F.col("positives"), "fp": F.col("negatives"), "point_no": F.lit(1)},
    )


def ranking_aggregates() -> list[Column]:
    """Return the ``average_precision`` and ``roc_auc`` aggregate expressions for ranked counts.

    Each metric is null if a class it requires is absent.
    """
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return [
        _mean_over_positives(precision).alias("average_precision"),
        _roc_auc().alias("roc_auc"),
    ]


def ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class sizes, exact average precision and exact ROC-AUC. Tied scores share one threshold."""
    return (
        ranked_counts(score_counts(scored_df, by), by)
        .groupBy(*by)
        .agg(*_class_sizes(), *ranking_aggregates())
    )


def curve_points(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all precision-recall and ROC curve points, including an initial point with no predicted positives."""
    ranked_df = ranked_counts(score_counts(scored_df, by), by)
    point = F.struct("point_no", F.col("score").alias("threshold"), "tp", "fp")
    start_point = F.expr(
        "named_struct('point_no', 0L, 'threshold', double(null), 'tp', 0L, 'fp', 0L)"
    )
    points = F.when(F.col("point_no") == 1, F.array(start_point, point)).otherwise(
        F.array(point)
    )
    tp, fp = F.col("tp"), F.col("fp")
    return ranked_df.select(*by, "tp_overall", "fp_overall", F.inline(points)).select(
        *by,
        "point_no",
        "threshold",
        tp,
        fp,
        F.coalesce(F.try_divide(tp, tp + fp), F.lit(1.0)).alias("precision"),
        F.try_divide(tp, "tp_overall").alias("recall"),
        F.try_divide(fp, "fp_overall").alias("false_positive_rate"),
    )


def approx_ranking_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    max_ap_error: float = 0.01,
    max_auc_error: float = 0.005,
) -> DataFrame:
    """Approximate ``ranking_metrics`` within guaranteed absolute error bounds, using a histogram instead of a sort.

    Bins are log-spaced around 0 and 1, where error scores and probabilities concentrate, and the bin count
    does not grow with the row count. Only the order within a bin is unknown, which bounds the error.
    Groups whose error bound exceeds the tolerance fall back to the exact computation.
    """
    is_upper_half = F.col("score") >= 0.5
    offset = F.col("score") - is_upper_half.cast("double")
    bin_keys = [
        is_upper_half,
        F.signum(offset),
        F.floor(_BINS_PER_LOG_UNIT * F.log(F.abs(offset))),
    ]
    histogram_df = scored_df.groupBy(*by, *bin_keys).agg(
        *class_counts(),
        F.max("score").alias("top"),
        (F.min("score") < F.max("score")).alias("mixed"),
    )
    window = Window.partitionBy(*by).orderBy(F.desc("top"))
    ranked_df = histogram_df.withColumns(
        {"tp": F.sum("positives").over(window), "fp": F.sum("negatives").over(window)}
    )

    tp, fp, positives, negatives, is_mixed = map(
        F.col, ("tp", "fp", "positives", "negatives", "mixed")
    )
    max_precision = F.when(is_mixed, F.try_divide(tp, tp + fp - negatives)).otherwise(
        tp / (tp + fp)
    )
    min_precision = F.when(
        is_mixed, (tp - positives + 1) / (tp - positives + 1 + fp)
    ).otherwise(tp / (tp + fp))
    ap_error_bound = _mean_over_positives((max_precision - min_precision) / 2)
    auc_error_bound = F.try_divide(
        _mean_over_positives(F.when(is_mixed, negatives / 2)), F.sum(negatives)
    )
    estimates_df = materialize(
        ranked_df.groupBy(*by).agg(
            *_class_sizes(),
            _mean_over_positives((max_precision + min_precision) / 2).alias(
                "average_precision"
            ),
            _roc_auc().alias("roc_auc"),
            ((ap_error_bound > max_ap_error) | (auc_error_bound > max_auc_error))
            .eqNullSafe(True)
            .alias("too_coarse"),
        )
    )
    accepted_df = estimates_df.filter(~F.col("too_coarse")).drop("too_coarse")
    fallback_keys_df = estimates_df.filter("too_coarse").select(*by)
    if fallback_keys_df.isEmpty():
        return accepted_df
    fallback_df = scored_df.join(
        broadcast_if_small(fallback_keys_df), list(by), "left_semi"
    )
    return accepted_df.unionByName(ranking_metrics(fallback_df, by))


def _class_sizes() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("positives", "negatives")]


def _mean_over_positives(value: Column) -> Column:
    return F.try_divide(F.sum(F.col("positives") * value), F.sum("positives"))


def _roc_auc() -> Column:
    negatives_ranked_above = F.col("fp") - F.col("negatives") / 2
    return 1 - F.try_divide(
        _mean_over_positives(negatives_ranked_above), F.sum("negatives")
    )
