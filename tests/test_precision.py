"""Tests that average precision stays exact when counts are aggregated at the scores of positive (failure) rows."""

import numpy as np
import pytest

from millwright.operators.precision import average_precisions, counts_at_failures
from millwright.session import create_small_dataframe
from tests.brute_force import average_precision
from tests.support import index_by_key


def test_aggregating_at_positive_scores_preserves_exact_average_precision(spark):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 400, 3000) / 400
    groups = np.arange(3000) % 3
    labels = ((rng.random(3000) < scores / 10) & (groups < 2)).astype(int)
    rows = zip(groups.tolist(), labels.tolist(), scores.tolist())
    scored_df = create_small_dataframe(
        spark, rows, "copy_no int, label int, score double"
    )
    bucket_edges = [0.25, 0.25, 0.9]
    assert (
        counts_at_failures(scored_df, "copy_no", bucket_edges).count()
        <= labels.sum() + 9
    )
    metrics = index_by_key(
        average_precisions(scored_df, "copy_no", bucket_edges), "copy_no"
    )
    assert metrics[2][1:] == (1000, None)
    for copy_no, group_pdf in (
        scored_df.where("copy_no < 2").toPandas().groupby("copy_no")
    ):
        assert metrics[copy_no][1:] == pytest.approx(
            (1000, average_precision(group_pdf.label, group_pdf.score)), abs=1e-12
        )
