"""Tests for CLI commands not covered by other test modules."""

import pytest

from millwright.cli import EXIT_RUN_ERROR, main
from millwright.plans import intake_sql, store_sql
from millwright.sources.versions import VersionedFolder
from tests.support import assert_matches_sql, data_dir


def test_quality_publishes_summary_per_delivery(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "quality",
                "--input",
                f"{odd_dir}/raw_readings.parquet",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_matches_sql(
        VersionedFolder(spark, str(tmp_path)).read("summary"),
        intake_sql.DATA_QUALITY_REPORT,
        odd_dir,
    )


def test_upsert_publishes_rejected_rows(spark, odd_dir, tmp_path):
    path_args = [
        "--input",
        f"{odd_dir}/raw_readings.parquet",
        "--store",
        odd_dir,
        "--output",
        str(tmp_path),
    ]
    assert main(["upsert", *path_args]) == 0
    rejected_df = (
        VersionedFolder(spark, str(tmp_path)).read("rejected").drop("raw_cells")
    )
    assert_matches_sql(rejected_df, intake_sql.QUARANTINE_READINGS, odd_dir)


def test_query_publishes_builtin_query_result(spark, odd_dir, tmp_path):
    assert (
        main(["query", "orphan_rows", "--input", odd_dir, "--output", str(tmp_path)])
        == 0
    )
    assert_matches_sql(
        VersionedFolder(spark, str(tmp_path)).read("orphan_rows"),
        store_sql.ORPHAN_ROWS,
        odd_dir,
    )


def test_compare_reports_models_trained_with_full_configs(spark, tmp_path, capsys):
    input_args = ["--input", f"{data_dir('sf0.001')}/reading_history.parquet"]
    for model_type in ("neural", "detector"):
        assert (
            main(
                [
                    "train",
                    model_type,
                    *input_args,
                    "--output",
                    f"{tmp_path}/{model_type}",
                ]
            )
            == 0
        )
    capsys.readouterr()
    assert (
        main(
            [
                "compare",
                *input_args,
                "--classifier",
                f"{tmp_path}/neural",
                "--detector",
                f"{tmp_path}/detector",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "neural_classifier" in stdout and "anomaly_detector" in stdout


@pytest.mark.parametrize("stream", ["score", "answer"])
def test_stream_fails_to_start_without_model_or_index(spark, odd_dir, tmp_path, stream):
    assert (
        main(["stream", stream, "--input", odd_dir, "--output", str(tmp_path)])
        == EXIT_RUN_ERROR
    )


def test_spark_error_is_not_reported_as_validation_failure(spark, tmp_path):
    (tmp_path / "broken.parquet").write_text("This file is deliberately not Parquet.")
    assert (
        main(
            [
                "quality",
                "--input",
                f"{tmp_path}/broken.parquet",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == EXIT_RUN_ERROR
    )
