"""End-to-end job for uploaded CSV files: validate them, build a new relational store and run the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.columns import READING_COLUMNS
from millwright.jobs.analytics import PREVIEW_ROWS, run_reports
from millwright.jobs.ingest import ingest_uploads
from millwright.jobs.store import build_store
from millwright.operators.cleaning import with_integer_labels
from millwright.operators.layout import union_all
from millwright.operators.reports import type_failure_ranking
from millwright.operators.validation import ERROR
from millwright.session import create_small_dataframe
from millwright.sources.csv_tables import PROCESSED_CSV, read_processed_csv
from millwright.sources.storage import exists, stage_table
from millwright.sources.tables import SCHEMAS
from millwright.sources.versions import (
    VersionedFolder,
    resolve_current_version,
    write_tables,
)


def report_on_uploads(
    files: DataFrame, output: str, preview_rows: int = PREVIEW_ROWS
) -> dict[str, DataFrame]:
    """Publish one version containing the ``processed`` uploads, the ``store`` loaded from them, and three tables.

    * ``left_out``: every error that caused a file to be rejected, with its ``stage``. A valid file is rejected at
      the store stage if it shares an id with another valid file.
    * ``reports``: the size and a preview of each standard report.
    * ``ranking``: product types ranked by failure rate, with the number of loaded ``files`` containing each.

    Returns the three tables and registers the store's joined view in the session.
    """
    spark = files.sparkSession
    with VersionedFolder(spark, output).publishing() as version_dir:
        ingested = ingest_uploads(files, f"{version_dir}/processed")
        readings = _read_processed_readings(spark, f"{version_dir}/processed")
        store, rejected = build_store(
            readings, f"{version_dir}/store", batch="file_name", keep_fractions=True
        )
        store.create_details_view()

        stage_errors = {
            "ingest": ingested.findings.filter(F.col("severity") == ERROR).drop(
                "severity"
            ),
            "store": rejected,
        }
        loaded = (
            readings.select("file_name", "product_type")
            .distinct()
            .join(rejected, "file_name", "left_anti")
        )
        files_by_type = loaded.groupBy("product_type").agg(F.count("*").alias("files"))
        tables = {
            "left_out": union_all(
                [
                    errors.withColumn("stage", F.lit(stage))
                    for stage, errors in stage_errors.items()
                ]
            ),
            "reports": run_reports(store, preview_rows),
            "ranking": files_by_type.join(type_failure_ranking(store), "product_type"),
        }
        return write_tables(spark, tables, version_dir)


def _read_processed_readings(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read and stage the published rows so the load parses them only once. Empty if no file passed validation."""
    path = f"{resolve_current_version(spark, processed_dir)}/{PROCESSED_CSV}"
    if not exists(spark, path):
        return create_small_dataframe(
            spark, [], f"file_name string, {SCHEMAS['reading_history']}"
        )
    readings = with_integer_labels(
        read_processed_csv(spark, path).select("file_name", *READING_COLUMNS)
    )
    return stage_table(readings.fillna("", subset=["file_name"]), "processed-readings")
