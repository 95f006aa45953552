"""Queries that train models on the reading history, compare them, and score requests with them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.columns import ALL_FEATURES, BASIC_FEATURES, MEASUREMENTS, TARGET
from millwright.functions.decisions import DEFAULT_THRESHOLD, alert
from millwright.jobs import training
from millwright.models import importance, neural, scoring, tuning
from millwright.models.artifacts import Artifact, load_artifact, publish_artifact
from millwright.models.classical import Candidate, ClassicalModel, fit_classifier
from millwright.models.examples import (
    prepare_cross_validation,
    is_test_split,
    prepare_examples,
    build_training_sets,
)
from millwright.models.forest import BinnedForest, fit_model
from millwright.operators.features import build_feature_table
from millwright.session import run_concurrently, create_small_dataframe
from millwright.sources.storage import new_scratch_path
from millwright.sources.tables import read_table


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class-balanced logistic baseline's coefficients, or no rows if either class is missing."""
    terms = []
    if (
        _read_history(spark, data_dir)
        .filter(F.col(TARGET).isin(0, 1))
        .select(TARGET)
        .distinct()
        .count()
        == 2
    ):
        lr_model = fit_logistic_baseline(spark, data_dir).fitted
        terms = [
            *zip(MEASUREMENTS, lr_model.coefficients.toArray().tolist()),
            ("intercept", lr_model.intercept),
        ]
    return create_small_dataframe(spark, terms, "term string, coefficient double")


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the training split and score all examples."""
    return _score_examples(spark, data_dir, "decision_tree")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and score all examples."""
    return _score_examples(spark, data_dir, "random_forest")


def gradient_boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training split and score all examples."""
    return _score_examples(spark, data_dir, "gradient_boosting")


def out_of_fold_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's out-of-fold failure probability from logistic regression."""
    cv_data = prepare_cross_validation(_load_examples(spark, data_dir), MEASUREMENTS)
    scores = tuning.out_of_fold_scores(cv_data, [Candidate("logistic_regression")])
    return scores.select("udi", "label", "fold", F.col("score").alias("probability"))


def cross_validated_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four untuned classifiers using five-fold cross-validation."""
    return tuning.compare_baselines(_load_examples(spark, data_dir))


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 42 hyperparameter sets across four classifiers, then refit and save the best of each."""
    results = tuning.search_settings(
        _load_examples(spark, data_dir), tuning.draw_candidates()
    )
    model_dir = new_scratch_path(spark, "tuned-models")
    publish_tasks = [
        partial(
            publish_artifact,
            spark,
            Artifact(result.model, name, DEFAULT_THRESHOLD),
            f"{model_dir}/{name}",
        )
        for name, result in results.items()
    ]
    run_concurrently(spark, publish_tasks)
    return tuning.search_report(spark, results)


def train_classical_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune four classifiers, compare them on the test split, and save the best."""
    examples = _load_examples(spark, data_dir)
    result = training.train_classical_models(examples)
    return training.evaluate_and_publish(
        result, examples, new_scratch_path(spark, "classifier")
    )["comparison"]


def compare_supervised_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics and costs of the four classical classifiers and the wide network on the same test split."""
    return training.compare_supervised_models(
        _load_examples(spark, data_dir), new_scratch_path(spark, "model-comparison")
    )


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a logistic baseline with and without the three derived features."""
    return importance.compare_feature_sets(_load_examples(spark, data_dir))


def score_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest, then score each request's failure risk."""
    forest = _fit_on_train_rows(_load_examples(spark, data_dir), "random_forest")
    path = new_scratch_path(spark, "forest")
    publish_artifact(spark, Artifact(forest, "random_forest", DEFAULT_THRESHOLD), path)
    scored = scoring.with_failure_risk(
        _read_requests(spark, data_dir), load_artifact(spark, path)
    )
    return scored.drop(*ALL_FEATURES)


def neural_topology_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five neural network topologies using cross-validation."""
    scores, _ = neural.cross_validate_networks(_load_network_examples(spark, data_dir))
    return neural.topology_results(scores)


def neural_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline network's per-epoch metrics until early stopping."""
    _, training_history = neural.fit_network(
        _load_network_examples(spark, data_dir), neural.BASELINE_NETWORK
    )
    return neural.learning_curve(spark, training_history).drop("validation_loss")


def autoencoder_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the autoencoder's per-epoch losses on healthy rows until early stopping."""
    _, training_history = neural.fit_autoencoder(
        _load_network_examples(spark, data_dir)
    )
    return neural.learning_curve(spark, training_history).drop("validation_score")


def train_neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and train a network, set its threshold, evaluate and save it, and return predictions for all examples."""
    examples = _load_network_examples(spark, data_dir)
    result = training.train_neural_classifier(examples)
    return training.evaluate_and_publish(
        result, examples, new_scratch_path(spark, "network")
    )["predictions"]


def train_anomaly_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the anomaly detector, set its threshold, evaluate and save it, and return scores for all examples."""
    examples = _load_network_examples(spark, data_dir)
    result = training.train_anomaly_detector(examples)
    return training.evaluate_and_publish(
        result, examples, new_scratch_path(spark, "detector")
    )["predictions"]


def shuffled_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance as the drop in the wide network's test average precision."""
    examples = _load_network_examples(spark, data_dir)
    model, _ = neural.fit_network(examples, neural.TOPOLOGIES["wide"])
    return importance.permutation_importance(model, examples.filter(is_test_split()))


def supervised_vs_anomaly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics and costs of the saved network and anomaly detector on the same test split."""
    examples = _load_network_examples(spark, data_dir)
    return training.compare_saved_models(examples, _save_network_and_detector(examples))


def score_neural_and_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's failure probability and anomaly score from the saved network and detector."""
    artifact_paths = _save_network_and_detector(_load_network_examples(spark, data_dir))
    scored, _ = scoring.score_with_both(
        _read_requests(spark, data_dir), *artifact_paths
    )
    output = scored.drop(*ALL_FEATURES, "failure_prediction", "model_name")
    return output.withColumnRenamed("threshold", "decision_threshold")


def fit_logistic_baseline(spark: SparkSession, data_dir: str) -> ClassicalModel:
    """Fit a class-balanced logistic regression on the five measurements of all labelled rows."""
    feature_table = build_feature_table(
        _read_history(spark, data_dir), MEASUREMENTS
    ).withColumnRenamed(TARGET, "label")
    (training_set,) = build_training_sets(feature_table, MEASUREMENTS, [F.lit(True)])
    return fit_classifier(Candidate("logistic_regression"), training_set)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_history")


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_examples(_read_history(spark, data_dir))


def _load_network_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_examples(_read_history(spark, data_dir), unlabelled_as_healthy=True)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "scoring_requests")
        .select("request_id", *ALL_FEATURES)
        .distinct()
    )


def _fit_on_train_rows(
    examples: DataFrame, model: str
) -> ClassicalModel | BinnedForest:
    (training_set,) = build_training_sets(examples, BASIC_FEATURES, [~is_test_split()])
    return fit_model(Candidate(model), training_set)


def _score_examples(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    examples = _load_examples(spark, data_dir)
    scored = _fit_on_train_rows(examples, model).score(examples)
    return scored.select(
        "udi",
        "label",
        F.when(is_test_split(), "test").otherwise("train").alias("split"),
        F.col("score").alias("probability"),
        alert(F.col("score"), DEFAULT_THRESHOLD).alias("prediction"),
    )


def _save_network_and_detector(examples: DataFrame) -> list[str]:
    spark = examples.sparkSession
    training_tasks = [
        partial(
            training.train_neural_classifier,
            examples,
            {"wide": neural.TOPOLOGIES["wide"]},
        ),
        partial(training.train_anomaly_detector, examples),
    ]
    artifact_paths = []
    for result in run_concurrently(spark, training_tasks):
        artifact_paths.append(new_scratch_path(spark, result.artifact.model_name))
        publish_artifact(spark, result.artifact, artifact_paths[-1])
    return artifact_paths
