"""Convert scores to alerts, and confusion matrix counts (``tp``, ``fp``, ``fn``, ``tn``) to metrics and costs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.numbers import ratio_or_zero

DEFAULT_THRESHOLD = 0.5

# User-facing status labels.
NORMAL = "Normal"
FAILURE_RISK = "Failure Risk"
CRITICAL_ANOMALY = "Critical Anomaly"

# Costs of a false negative (unplanned breakdown) and a false positive (unnecessary inspection).
MISSED_FAILURE_COST = 5000
FALSE_ALARM_COST = 100

OUTCOMES = ("tp", "fp", "fn", "tn")


def alert(score: Column, threshold: Column | float) -> Column:
    """Return 1 if the score is at or above the threshold, 0 if it is below, or null if either is null."""
    return (score >= threshold).cast("int")


def status(alert_flag: Column, alert_text: Column | str = FAILURE_RISK) -> Column:
    """Return the status label for an alert flag, or null if the flag is null."""
    return F.when(alert_flag == 1, alert_text).when(alert_flag == 0, NORMAL)


def alert_metrics() -> dict[str, Column]:
    """Compute precision, recall and F1 from the confusion matrix columns. Undefined metrics default to 0."""
    return precision_recall_f1(F.col("tp"), F.col("fp"), F.col("fn"))


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class. Undefined metrics default to 0."""
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def business_cost() -> Column:
    """Compute the total cost of false negatives and false positives from the confusion matrix columns."""
    return MISSED_FAILURE_COST * F.col("fn") + FALSE_ALARM_COST * F.col("fp")
