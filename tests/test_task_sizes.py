"""Tests that profiles and audits stay exact and scale task count, rather than task size, with the input."""

import pytest

from millwright import session
from millwright.operators.profiling import column_profile
from millwright.operators.store import Store, orphan_rows
from tests.support import assert_same_rows, table


@pytest.fixture
def short_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_profile_merges_arrow_batches_and_sizes_shuffle_by_cell_count(
    spark, short_batches, monkeypatch, capsys
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    raw_df = spark.range(100).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN ' na' ELSE 'L' END AS kind"
    )
    profile_df = column_profile(raw_df, ["id", "kind"])
    profile_df.explain()
    assert (
        f", {session.get_shuffle_partitions(spark, 200)}), REPARTITION_BY_NUM"
        in capsys.readouterr().out
    )
    assert session.get_shuffle_partitions(spark, 10**6) == 10**5
    assert_same_rows(
        profile_df.collect(),
        [("id", 100, 0, 0.0, 100, "0", 1), ("kind", 50, 50, 50.0, 2, "L", 50)],
    )


def test_finds_orphan_rows_with_explicitly_sized_shuffles(spark, no_broadcast, capsys):
    product_ids = ["L1", "L1", "gone", "gone", None]
    rows_by_table = {
        "products": [
            {"product_id": product_id} for product_id in ("L1", "L2", "L2", None)
        ],
        "observations": [
            {"udi": udi, "product_id": product_id}
            for udi, product_id in enumerate(product_ids, start=1)
        ],
        "failures": [{"udi": udi} for udi in range(2, 7)],
    }
    orphans_df = orphan_rows(
        Store(lambda name: table(spark, name, rows_by_table[name]))
    )
    orphans_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
    expected = [
        ("observation_without_labels", "1"),
        ("labels_without_observation", "6"),
    ]
    expected += [("observation_without_product", udi) for udi in "345"]
    expected += [
        ("product_without_observation", product_id) for product_id in ("L2", "L2", None)
    ]
    assert_same_rows(orphans_df.collect(), expected)
