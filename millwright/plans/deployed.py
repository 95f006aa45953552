"""Queries that evaluate deployed models using their logged scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.columns import MODE_FLAGS, TARGET
from millwright.functions.numbers import is_finite
from millwright.jobs.model_review import compare_deployed_models
from millwright.operators import evaluation, ranking, score_log, thresholds
from millwright.sources.storage import new_scratch_path
from millwright.sources.tables import read_table

_MODEL = ["model_id"]
_MODEL_AND_HOLDOUT = ["model_id", "holdout"]


def threshold_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an alert flag and status for each logged score using its model's threshold."""
    scores, registry = (
        read_table(spark, data_dir, name) for name in ("model_scores", "model_registry")
    )
    return score_log.threshold_decisions(scores, registry)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's validation precision, recall and F1 at 181 thresholds."""
    scored = _read_labelled_scores(
        spark, data_dir, _is_model_kind("classifier")
    ).filter(_is_holdout("validation"))
    return thresholds.probability_sweep(scored, _MODEL)


def tuned_threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune thresholds for F1 and for cost on the validation set, then compare them with the default on the test set."""
    return thresholds.threshold_policies(
        _read_labelled_scores(spark, data_dir, _is_model_kind("classifier")), _MODEL
    )


def anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's percentile and F1-optimal thresholds from its validation errors."""
    scored = _read_labelled_scores(spark, data_dir, _is_model_kind("detector")).filter(
        _is_holdout("validation")
    )
    return thresholds.error_thresholds(scored, _MODEL)


def detector_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's validation precision, recall and F1 at 300 error thresholds."""
    scored = _read_labelled_scores(spark, data_dir, _is_model_kind("detector")).filter(
        _is_holdout("validation")
    )
    return thresholds.error_sweep(scored, _MODEL).drop("p95_threshold", "p99_threshold")


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each model that has a threshold."""
    return evaluation.per_class_report(
        _read_scores_with_thresholds(spark, data_dir), _MODEL_AND_HOLDOUT
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision and ROC-AUC for each model."""
    return ranking.ranking_metrics(
        _read_labelled_scores(spark, data_dir), _MODEL_AND_HOLDOUT
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision to within 0.01 and ROC-AUC to within 0.005 without sorting the scores."""
    return ranking.approx_ranking_metrics(
        _read_labelled_scores(spark, data_dir), _MODEL_AND_HOLDOUT
    )


def ranking_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's precision-recall and ROC curves."""
    return ranking.curve_points(
        _read_labelled_scores(spark, data_dir), _MODEL_AND_HOLDOUT
    )


def model_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers and detectors on test metrics and business cost."""
    scored = _read_scores_with_thresholds(spark, data_dir).filter(_is_holdout("test"))
    return compare_deployed_models(scored, new_scratch_path(spark, "model-comparison"))


def hybrid_alert_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert overlap and combined cost of each classifier-detector pair on the test set."""
    return evaluation.alert_overlap(
        _read_scores_with_thresholds(spark, data_dir).filter(_is_holdout("test"))
    )


def recall_by_failure_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set recall per failure mode for each model that has a threshold."""
    scores = read_table(spark, data_dir, "model_scores").filter(_is_holdout("test"))
    labelled = score_log.labelled_scores(
        scores, read_table(spark, data_dir, "failures"), MODE_FLAGS
    )
    scored = score_log.with_model_details(
        labelled, _read_models_with_thresholds(spark, data_dir)
    )
    return score_log.recall_by_failure_mode(scored, ["model_id", "model_kind"])


def anomaly_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of each detector's test errors, separately for normal and failure rows."""
    scored = _read_labelled_scores(spark, data_dir, _is_model_kind("detector")).filter(
        _is_holdout("test")
    )
    return evaluation.score_density(scored, _MODEL).withColumnRenamed("label", TARGET)


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, models: Column | None = None
) -> DataFrame:
    """Read labelled scores, optionally filtered to registered models that match the ``models`` predicate."""
    scores = read_table(spark, data_dir, "model_scores")
    if models is not None:
        registry = read_table(spark, data_dir, "model_registry").filter(models)
        scores = score_log.with_model_details(scores, registry, "left_semi")
    return score_log.labelled_scores(scores, read_table(spark, data_dir, "failures"))


def _read_scores_with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_log.with_model_details(
        _read_labelled_scores(spark, data_dir),
        _read_models_with_thresholds(spark, data_dir),
    )


def _read_models_with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry").filter(is_finite("threshold"))


def _is_model_kind(name: str) -> Column:
    return F.col("model_kind") == name


def _is_holdout(name: str) -> Column:
    return F.col("holdout") == name
