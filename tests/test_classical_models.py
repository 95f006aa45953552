"""Tests for the Spark ML classifiers: exact optima, holdout accuracy, tuning, persistence and scoring."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from millwright.columns import BASIC_FEATURES
from millwright.models.classical import Candidate, fit_classifier
from millwright.models.examples import is_test_split, build_training_sets
from millwright.plans import modelling
from millwright.sources.tables import read_table
from tests.brute_force import average_precision, roc_auc
from tests.support import data_dir, make_reading, table

SMALL_SEARCH_GRID = [
    Candidate("logistic_regression", {"inverse_strength": 1e-6}),
    Candidate("logistic_regression", {"inverse_strength": 1}),
    Candidate("decision_tree", {"depth": 1}),
    Candidate.nearest_to(
        "decision_tree", {"depth": 6, "smallest_split": 20, "criterion": "entropy"}
    ),
    Candidate("random_forest", {"trees": 2, "depth": 6}),
    Candidate("random_forest", {"trees": 12, "depth": 6}),
    Candidate("gradient_boosting", {"trees": 1}),
    Candidate("gradient_boosting", {"trees": 6}),
]


@pytest.fixture(scope="module")
def train_rows(examples):
    return build_training_sets(examples, BASIC_FEATURES, [~is_test_split()])[0]


def test_single_class_input_returns_no_coefficients(spark, tmp_path):
    table(spark, "reading_history", [make_reading(1), make_reading(2)]).write.parquet(
        f"{tmp_path}/reading_history.parquet"
    )
    assert modelling.logistic_coefficients(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "model", ["decision_tree", "random_forest", "gradient_boosting"]
)
def test_tree_models_meet_minimum_holdout_roc_auc(spark, examples, model):
    scored_pdf = getattr(modelling, f"{model}_model")(
        spark, data_dir("sf0.01")
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert scored_pdf.udi.is_unique and len(scored_pdf) == examples.count()
    assert test_pdf.label.value_counts().equals(
        (scored_pdf.label.value_counts() / 5).round().astype(int)
    )
    assert (
        scored_pdf.probability.between(0, 1).all()
        and (scored_pdf.prediction == (scored_pdf.probability >= 0.5)).all()
    )
    assert roc_auc(test_pdf.label, test_pdf.probability) > 0.8


def test_truncated_boosted_model_matches_model_fit_with_fewer_trees(
    examples, train_rows
):
    large_model, small_model = (
        fit_classifier(Candidate("gradient_boosting", {"trees": n}), train_rows)
        for n in (4, 2)
    )
    assert (
        large_model.first_trees(2).score(examples).collect()
        == small_model.score(examples).collect()
    )


def test_truncated_forest_averages_only_retained_trees(train_rows):
    forest = fit_classifier(
        Candidate("random_forest", {"trees": 7, "depth": 4}), train_rows
    )
    trees = forest.fitted.trees[:3]
    for row in forest.first_trees(3).score(train_rows.rows).take(25):
        assert row.score == pytest.approx(
            np.mean([tree.predict(Vectors.dense(row.inputs)) for tree in trees])
        )


def test_class_weights_are_balanced(train_rows):
    weight_totals = [
        total for _, total in train_rows.rows.groupBy("label").sum("weight").collect()
    ]
    assert weight_totals == pytest.approx([train_rows.size / 2] * 2)


def test_unsupported_hyperparameters_map_to_nearest_spark_equivalents():
    requested_params = {"depth": None, "smallest_split": 5, "smallest_leaf": 2}
    assert Candidate.nearest_to("decision_tree", requested_params).settings == {
        "depth": 30,
        "smallest_leaf": 3,
    }


def test_sample_is_stratified_and_keeps_all_rows_when_under_limit(train_rows):
    class_counts = dict(train_rows.rows.groupBy("label").count().collect())
    sample_counts = dict(train_rows.sample(500).rows.groupBy("label").count().collect())
    assert sample_counts == {
        label: math.ceil(count * 500 / train_rows.size)
        for label, count in class_counts.items()
    }
    assert train_rows.sample(10**9).rows.count() == train_rows.size


def test_reloaded_forest_scores_overstrained_requests_higher(spark, odd_dir):
    requests_pdf = read_table(spark, odd_dir, "scoring_requests").distinct().toPandas()
    scored_pdf = (
        modelling.score_failure_risk(spark, odd_dir)
        .toPandas()
        .merge(requests_pdf, validate="1:1")
    )
    risk = scored_pdf.failure_probability
    is_overstrained = scored_pdf.tool_wear_min * scored_pdf.torque_nm > 11_000
    assert len(scored_pdf) == len(requests_pdf) and risk.between(0, 1).all()
    assert (
        (risk >= scored_pdf.threshold) == (scored_pdf.status == "Failure Risk")
    ).all()
    assert risk[is_overstrained].mean() > 2 * risk[~is_overstrained].mean()
