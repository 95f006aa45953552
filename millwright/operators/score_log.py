"""Operators for the model registry and the log of deployed models' scores on held-out observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.columns import MODE_FLAGS, TARGET
from millwright.functions.decisions import CRITICAL_ANOMALY, FAILURE_RISK, alert, status
from millwright.functions.numbers import finite, is_finite, ratio_or_zero
from millwright.operators.joins import lookup_join
from millwright.operators.layout import explode_records


def labelled_scores(
    scores_df: DataFrame, failures_df: DataFrame, flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Join distinct finite scores to their ``label`` and any ``flag_cols``, keeping only targets of 0 or 1.

    Scores are deduplicated before the join, so each ``udi`` appears at most once per model.
    """
    labels_df = failures_df.filter(F.col(TARGET).isin(0, 1)).select(
        "udi", F.col(TARGET).alias("label"), *flag_cols
    )
    return scores_df.filter(is_finite("score")).distinct().join(labels_df, "udi")


def with_model_details(
    scores_df: DataFrame, registry_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each model's name, kind and threshold; a non-finite threshold becomes null."""
    models_df = registry_df.withColumn("threshold", finite("threshold"))
    return lookup_join(scores_df, models_df, "model_id", spread_by=["udi"], how=how)


def threshold_decisions(scores_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Derive an alert flag and status per distinct logged score; both are null if the score or threshold is missing."""
    deduplicated_df = scores_df.select(
        "udi", "model_id", finite("score").alias("score")
    ).distinct()
    alert_flag = alert(F.col("score"), F.col("threshold"))
    alert_text = F.when(F.col("model_kind") == "detector", CRITICAL_ANOMALY).otherwise(
        FAILURE_RISK
    )
    return with_model_details(deduplicated_df, registry_df, "left").select(
        "udi",
        "model_id",
        "model_name",
        "score",
        "threshold",
        alert_flag.alias("alert"),
        status(alert_flag, alert_text).alias("status"),
    )


def recall_by_failure_mode(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute recall at ``threshold`` per group and ``failure_mode``, with ``caught`` and ``missed`` counts.

    A failure counts towards every mode whose flag is 1, or UNFLAGGED if none is set. Every mode gets a row.
    """
    mode_conditions = {flag.upper(): F.col(flag).eqNullSafe(1) for flag in MODE_FLAGS}
    mode_conditions["UNFLAGGED"] = ~F.greatest(*mode_conditions.values())
    is_failure = F.col("label") == 1
    is_alert = F.col("score") >= F.col("threshold")
    counts_df = scored_df.groupBy(*by).agg(
        *(
            F.count_if(is_failure & has_mode).alias(mode)
            for mode, has_mode in mode_conditions.items()
        ),
        *(
            F.count_if(is_failure & has_mode & is_alert).alias(f"{mode}_caught")
            for mode, has_mode in mode_conditions.items()
        ),
    )
    records = [(mode, F.col(mode), F.col(f"{mode}_caught")) for mode in mode_conditions]
    failures = F.col("failures")
    true_positives = F.col("caught")
    return counts_df.select(
        *by, explode_records(["failure_mode", "failures", "caught"], records)
    ).withColumns(
        {
            "missed": failures - true_positives,
            "recall": ratio_or_zero(true_positives, failures),
        }
    )
