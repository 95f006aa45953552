"""Tests for the store's build, upsert and reporting jobs and their versioned outputs."""

from types import SimpleNamespace

import pytest

from millwright.cli import EXIT_RUN_ERROR, main
from millwright.jobs import store as store_job
from millwright.jobs.analytics import STANDARD_REPORTS
from millwright.jobs.store import build_store, open_store, upsert_readings
from millwright.operators.store import DETAILS_VIEW, Store
from millwright.plans import store, store_sql
from millwright.sources.storage import get_checkpoint_dir
from millwright.sources.tables import conform, read_table, stream_table
from millwright.sources.versions import VersionedFolder
from tests.support import (
    index_by_key,
    make_timestamp,
    make_raw_line,
    make_reading,
    run_sql,
    table,
)

REPORT_SORT_ORDERS = {
    "failure_rate_by_type": "failure_rate_pct DESC, product_type NULLS FIRST",
    "failure_mode_counts": "failure_count DESC, failure_mode",
    "top_worn_failures": "tool_wear_min DESC, udi",
    "failure_rate_by_wear_band": "regexp_extract(wear_band, '[0-9]+')::INT",
    "failure_rate_by_operating_band": "failure_rate_pct DESC, observations DESC",
    "multi_mode_failures": "failure_mode_count DESC, udi",
    "cumulative_failure_rate": "udi LIMIT 100",
    "type_failure_ranking": "failure_rate_rank, product_type NULLS FIRST",
}


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.current()
    output.publish({"numbers": spark.range(1)})
    with pytest.raises(InterruptedError), output.publishing() as version_dir:
        spark.range(2).write.parquet(f"{version_dir}/numbers.parquet")
        raise InterruptedError
    assert output.read("numbers").count() == 1
    output.publish({"numbers": spark.range(3)})
    assert output.read("numbers").count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_readers_allow_only_optional_columns_to_be_missing(spark, tmp_path, read):
    requests_df = table(spark, "scoring_requests", [make_reading(1)])
    for missing_column in ("torque_speed", "torque_nm"):
        requests_df.drop(missing_column).write.parquet(
            f"{tmp_path}/{missing_column}/scoring_requests.parquet"
        )
    (tmp_path / "nothing_yet" / "scoring_requests.parquet").mkdir(parents=True)
    for valid_dir in ("torque_speed", "nothing_yet"):
        assert (
            read(spark, f"{tmp_path}/{valid_dir}", "scoring_requests").columns
            == requests_df.columns
        )
    with pytest.raises(ValueError, match="lacks required columns: torque_nm"):
        read(spark, f"{tmp_path}/torque_nm", "scoring_requests")


def test_invalid_row_rejects_entire_batch(spark, tmp_path):
    rows = [
        make_reading(1, batch_id=1),
        make_reading(2, batch_id=2),
        make_reading(3, batch_id=2, torque_nm=-1.0),
        make_reading(4, batch_id=3),
        make_reading(5, batch_id=4, product_id="M4"),
        make_reading(6, batch_id=5, tool_wear_min=15),
    ]
    history_df = table(spark, "reading_history", rows)
    built_store, rejected_df = build_store(
        history_df.withColumn("tool_wear_min", history_df.tool_wear_min / 10),
        str(tmp_path),
    )
    built_store.create_details_view()
    assert [row.asDict() for row in spark.table(DETAILS_VIEW).collect()] == [
        make_reading(1, tool_wear_min=1)
    ]
    assert sorted(map(tuple, rejected_df.collect())) == [
        (2, "range", "torque_nm", 1),
        (3, "id_in_other_batch", "product_id", 1),
        (4, "id_in_other_batch", "product_id", 1),
        (5, "whole_number", "tool_wear_min", 1),
    ]


def test_store_with_foreign_key_violation_is_not_published(
    spark, tmp_path, monkeypatch
):
    def conform_with_empty_products(df, name):
        return conform(df.limit(0) if name == "products" else df, name)

    monkeypatch.setattr(store_job, "conform", conform_with_empty_products)
    with pytest.raises(RuntimeError, match="foreign_key"):
        build_store(
            table(spark, "reading_history", [make_reading(1, batch_id=1)]),
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        open_store(spark, str(tmp_path))


def test_upsert_is_idempotent_and_handles_out_of_order_deliveries(spark, tmp_path):
    base_store = Store(
        lambda name: table(spark, name, [make_reading(1), make_reading(2)])
    )
    newer_rows = [
        make_raw_line(udi, delivery_id=1, exported_at=make_timestamp(5), torque_nm="55")
        for udi in (1, 3)
    ]
    older_rows = [
        make_raw_line(udi, delivery_id=2, exported_at=make_timestamp(4), torque_nm="66")
        for udi in (1, 3, 4)
    ]
    for raw_rows in (
        newer_rows,
        older_rows,
        [*older_rows, make_raw_line(2, delivery_id=3, torque_nm="-1")],
    ):
        tables = upsert_readings(
            base_store, table(spark, "raw_readings", raw_rows), str(tmp_path)
        )
    assert sorted(
        map(tuple, tables["readings"].select("udi", "torque_nm", "origin").collect())
    ) == [
        (1, 55.0, "updated"),
        (2, 40.0, "stored"),
        (3, 55.0, "inserted"),
        (4, 66.0, "inserted"),
    ]
    assert [row.reasons for row in tables["rejected"].collect()] == [
        ["range:torque_nm"]
    ]


def test_analytics_suite_previews_each_report_in_sort_order(spark, odd_dir):
    reports = index_by_key(store.run_analytics_suite(spark, odd_dir), "query_no")
    assert len(reports) == 12
    for query_no, name in enumerate(STANDARD_REPORTS, start=1):
        order_by = REPORT_SORT_ORDERS.get(name, "1 NULLS FIRST")
        _, rows = run_sql(
            f"SELECT * FROM ({getattr(store_sql, name.upper())}) ORDER BY {order_by}",
            odd_dir,
        )
        preview = [" | ".join(map(str, row)) for row in rows[:8]]
        assert tuple(reports[query_no]) == (
            query_no,
            name,
            len(rows),
            len(preview),
            preview,
        )


def test_reports_command_prints_headers_and_requires_all_tables(
    spark, odd_dir, tmp_path, capsys
):
    assert main(["reports", "--store", odd_dir, "--preview-rows", "2"]) == 0
    assert main(["reports", "--store", str(tmp_path)]) == EXIT_RUN_ERROR
    captured = capsys.readouterr()
    assert (
        "failure_mode | failure_count" in captured.out
        and "Ran 12 reports" in captured.out
    )
    assert "Table products not found" in captured.err
