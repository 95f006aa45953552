"""End-to-end tests for the built-in model queries, evaluated on holdout data."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from millwright.columns import ALL_FEATURES
from millwright.plans import modelling
from millwright.session import run_concurrently
from millwright.sources.tables import read_table
from tests.support import data_dir

METRIC_COLUMNS = "tp fp fn tn precision recall f1 average_precision roc_auc".split()
QUERIES = (
    modelling.cross_validated_baselines,
    modelling.compare_supervised_models,
    modelling.neural_topology_comparison,
    modelling.shuffled_feature_importance,
    modelling.supervised_vs_anomaly_cost,
    modelling.score_neural_and_anomaly,
)


@pytest.fixture(scope="module")
def results(spark):
    result_dfs = run_concurrently(
        spark, [partial(query, spark, data_dir("sf0.01")) for query in QUERIES]
    )
    return {query.__name__: df.toPandas() for query, df in zip(QUERIES, result_dfs)}


def test_all_five_topologies_meet_minimum_roc_auc(results):
    pdf = results["neural_topology_comparison"]
    assert [list(layers) for layers in pdf.hidden_layers] == [
        [32],
        [64, 32],
        [128, 64, 32],
        [128, 128],
        [64, 32],
    ]
    assert (pdf.roc_auc > 0.7).all() and list(pdf.index[pdf.best]) == [
        pdf.average_precision.idxmax()
    ]


def test_permutation_importance_runs_ten_repeats_per_feature(results):
    pdf = results["shuffled_feature_importance"].set_index("feature")
    assert set(pdf.index) == set(ALL_FEATURES) and set(pdf.drops.map(len)) == {10}
    assert pdf.baseline.nunique() == 1 and pdf.importance_mean["torque_nm"] > 0.02


def test_classifier_and_detector_costs_use_same_test_set(results):
    pdf = results["supervised_vs_anomaly_cost"].set_index("model")
    assert list(pdf) == [
        "test_rows",
        "test_failures",
        "threshold",
        *METRIC_COLUMNS,
        "cost",
    ]
    assert pdf.test_rows.nunique() == 1 and (pdf.tp + pdf.fn == pdf.test_failures).all()
    assert (
        pdf.roc_auc["neural_classifier"] > 0.85
        and pdf.roc_auc["anomaly_detector"] > 0.6
    )


def test_every_request_has_failure_probability_and_anomaly_score(spark, results):
    pdf = results["score_neural_and_anomaly"]
    assert (
        len(pdf)
        == read_table(spark, data_dir("sf0.01"), "scoring_requests").distinct().count()
    )
    assert (
        (pdf.failure_probability >= pdf.decision_threshold)
        == (pdf.status == "Failure Risk")
    ).all()
    reconstruction_errors = np.square(
        np.stack(pdf.inputs) - np.stack(pdf.reconstruction)
    ).mean(axis=1)
    assert pdf.anomaly_score.to_numpy() == pytest.approx(
        reconstruction_errors, abs=1e-6
    )
