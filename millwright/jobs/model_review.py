"""Compare deployed models by test metrics and business cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.decisions import OUTCOMES
from millwright.operators.evaluation import scorecard
from millwright.sources.storage import materialize
from millwright.sources.versions import VersionedFolder

_MODEL_COLUMNS = ("model_id", "model_name", "model_kind")


def compare_deployed_models(scores: DataFrame, output: str) -> DataFrame:
    """Evaluate labelled test scores that include model metadata, and publish thresholds and metrics as JSON.

    Models are evaluated on different rows, so compare them by ``cost_per_row``.
    """
    metrics = materialize(
        scorecard(scores, _MODEL_COLUMNS).select(
            *_MODEL_COLUMNS,
            "threshold",
            F.col("rows").alias("test_rows"),
            *OUTCOMES,
            "precision",
            "recall",
            "f1",
            "false_negative_rate",
            "average_precision",
            "roc_auc",
            "cost",
            (F.col("cost") / F.col("rows")).alias("cost_per_row"),
        )
    )
    with VersionedFolder(scores.sparkSession, output).publishing() as version_dir:
        metrics.write.json(f"{version_dir}/metrics.json", ignoreNullFields=False)
    return metrics.drop("threshold")
