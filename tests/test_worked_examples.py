"""Tests against hand-calculated results on a small dataset. The manuals and chat messages are synthetic."""

import math
from statistics import NormalDist

import pytest

from millwright.plans.catalog import discover_queries
from tests.support import make_timestamp, make_raw_line, make_reading, write_tables

# Twenty type M observations with identical measurements (one failure) and two of type L. UDI 23 has no labels or product.
READINGS = [
    *(make_reading(udi) for udi in range(1, 20)),
    make_reading(20, machine_failure=1),
    make_reading(
        21,
        product_id="L21",
        product_type="L",
        tool_wear_min=200,
        torque_nm=60.0,
        machine_failure=1,
        twf=1,
        osf=1,
    ),
    make_reading(
        1001,
        product_id="L22",
        product_type="L",
        tool_wear_min=50,
        torque_nm=20.0,
        twf=1,
    ),
]
HISTORY = [
    make_reading(udi, batch_id=1, torque_nm=torque)
    for udi, torque in enumerate([10.0, 20.0, 30.0, 40.0, 150.0], 1)
]
# Each tuple is (holdout split, UDI, classifier score, detector score).
SCORES = [
    ("validation", 1, 0.2, 0.0),
    ("validation", 21, 0.3, 0.0),
    ("test", 2, 0.1, 1.0),
    ("test", 3, 0.6, 3.0),
    ("test", 20, 0.4, 2.0),
    ("test", 24, 0.9, 4.0),
]
PREDICTION = {"model_name": "forest", "failure_probability": 0.12345, "threshold": 0.1}
TABLES = {
    "products": READINGS,
    "observations": [*READINGS, make_reading(23, torque_nm=-1.0)],
    "failures": [*READINGS, make_reading(24, machine_failure=1, hdf=1)],
    "reading_history": HISTORY,
    "raw_readings": [
        make_raw_line(1, torque_nm="-2"),
        make_raw_line(1, torque_nm="-2"),
        make_raw_line(2, udi="1", torque_nm="n/a"),
        make_raw_line(3, torque_nm="4 Nm"),
        make_raw_line(4),
    ],
    "model_registry": [
        {
            "model_id": 1,
            "model_name": "forest",
            "model_kind": "classifier",
            "threshold": 0.5,
        },
        {
            "model_id": 2,
            "model_name": "autoencoder",
            "model_kind": "detector",
            "threshold": 2.0,
        },
    ],
    "model_scores": [
        {"udi": udi, "model_id": model_id, "holdout": holdout, "score": score}
        for holdout, udi, *scores in SCORES
        for model_id, score in enumerate(scores, 1)
    ],
    "scoring_requests": [
        {
            "request_id": 1,
            "session_id": 1,
            "requested_at": make_timestamp(1),
            "product_type": "H",
            "torque_nm": 152.0,
        },
        {"request_id": 2, "session_id": 1, "requested_at": make_timestamp(1, 9)},
    ],
    "manual_files": [
        {"file_name": "a.md", "file_text": "# HDF\nheat"},
        {"file_name": "b.md", "file_text": "# The\nheat"},
    ],
    "stop_words": [{"word": "the"}],
    "chat_messages": [
        {
            "message_id": 1,
            "session_id": 1,
            "sent_at": make_timestamp(1, 5),
            "message_text": "HDF?",
            "prediction": PREDICTION,
        },
        {
            "message_id": 2,
            "session_id": 2,
            "sent_at": make_timestamp(2),
            "message_text": "Torque  limit",
        },
        {
            "message_id": 3,
            "session_id": 2,
            "sent_at": make_timestamp(3),
            "message_text": " torque limit",
        },
    ],
}

# The first manual is indexed as "HDF HDF heat". All its terms except "heat" occur in only one of the two chunks.
RARE, TWICE = 1 + math.log(3 / 2), 1 + math.log(2)
VECTOR_NORM = math.hypot(TWICE * RARE, RARE, RARE, 1)
CONTEXT = (
    "Current project prediction (context only, not a diagnosis):\n- model: forest\n- failure probability: 12.35%\n"
    "- decision threshold: 0.100\n- project classification: Failure Risk\n- input - Type: H\n"
    "- input - Torque [Nm]: 152.0"
)
SOURCES = "Retrieved project context:\n[Source 1: HDF - HDF (a.md)]\nheat"
# Torque in HISTORY has median 30, mean 50 and variance 2600. Its interaction features cannot be computed
# for either request, and standardize the same way as torque.
HIGH = 102 / math.sqrt(2600)
FILLED = -20 / math.sqrt(2600)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked-examples"), **TABLES)


def test_anomaly_score_density_matches_gaussian_kde(spark, folder):
    bandwidth = 1.5 * math.sqrt(2) * 2**-0.2
    points = discover_queries()["anomaly_score_density"](spark, folder).collect()
    assert len(points) == 400 and max(point.x for point in points) == pytest.approx(
        3.96
    )
    for point in points:
        kernel_values = [
            NormalDist(score, bandwidth).pdf(point.x)
            for score in ((2, 4) if point.machine_failure else (1, 3))
        ]
        assert point.density == pytest.approx(sum(kernel_values) / 2)
