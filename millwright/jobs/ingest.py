"""Clean and validate uploaded CSV files, and publish only the files that pass."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.columns import READING_COLUMNS
from millwright.operators.cleaning import clean_cells
from millwright.operators.joins import lookup_join
from millwright.operators.layout import union_all
from millwright.operators.validation import (
    ERROR,
    WARNING,
    Check,
    failed_checks,
    findings,
    validate,
)
from millwright.sources.csv_tables import PROCESSED_CSV, write_processed_csv
from millwright.sources.csv_uploads import read_records, split_files
from millwright.sources.storage import materialize, stage_table
from millwright.sources.versions import VersionedFolder, write_tables


@dataclass(frozen=True)
class IngestResult:
    """Ingestion reports: ``summary`` has one row per file, ``findings`` one row per error or warning in a file."""

    summary: DataFrame
    findings: DataFrame


def ingest_uploads(
    files: DataFrame, output: str | None, partition_by_file: bool = False
) -> IngestResult:
    """Validate each ``(file_name, file_text)`` row independently, and publish the results unless ``output`` is None.

    The published version contains ``summary``, ``findings`` and, if any file passed, the processed CSV table.
    That table records each row's source file and stores unexpected columns as JSON, so uploads can be combined
    to avoid the small files problem. Set ``partition_by_file`` to partition it by source file instead.
    """
    spark = files.sparkSession
    parsed_files = materialize(split_files(files))
    records = read_records(parsed_files).drop("record_no")
    readings = stage_table(clean_cells(records).distinct(), "uploaded-readings")
    file_results = materialize(_validate_files(parsed_files, readings))
    if output is None:
        return IngestResult(
            _build_summary(file_results, written=F.lit(False)),
            _build_findings(file_results),
        )

    with VersionedFolder(spark, output).publishing() as version_dir:
        has_passed = F.col("status") == "passed"
        valid_files = file_results.filter(has_passed).select(
            "file_name", "extra_columns"
        )
        if not valid_files.isEmpty():
            path = f"{version_dir}/{PROCESSED_CSV}"
            write_processed_csv(
                _select_processed_rows(readings, valid_files),
                path,
                "file_name" if partition_by_file else None,
            )
        reports = {
            "summary": _build_summary(file_results, written=has_passed),
            "findings": _build_findings(file_results),
        }
        return IngestResult(**write_tables(spark, reports, version_dir))


def _validate_files(parsed_files: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per file with its ``status`` and, if it could be parsed, its validation result."""
    extra_checks = [
        Check("missing", "extra_columns", ERROR, F.exists("extra_cells", F.isnull)),
        Check("extra_columns", "*", WARNING, F.size("extra_cells") > 0),
    ]
    results = validate(
        readings, ["file_name"], compare_rows=False, extra_checks=extra_checks
    )
    parse_error = F.col("problem")
    raw_row_count = F.when(parse_error.isNull(), F.size("records").cast("long"))
    file_metadata = parsed_files.select(
        "file_name",
        parse_error,
        "missing_columns",
        "extra_columns",
        raw_row_count.alias("raw_rows"),
    )
    status = (
        F.when(parse_error.isin("unclosed_quote", "overlong_record"), "malformed")
        .when(parse_error.isNotNull(), parse_error)
        .when(F.col("passed"), "passed")
        .otherwise("invalid")
    )
    return file_metadata.join(results, "file_name", "left").withColumn("status", status)


def _select_processed_rows(readings: DataFrame, valid_files: DataFrame) -> DataFrame:
    extra_fields = F.arrays_zip(
        F.col("extra_columns").alias("column"), F.col("extra_cells").alias("value")
    )
    return lookup_join(readings, valid_files, "file_name", spread_by=["udi"]).select(
        *READING_COLUMNS,
        "file_name",
        F.when(F.size("extra_cells") > 0, F.to_json(extra_fields)).alias("extra_cells"),
    )


def _build_summary(file_results: DataFrame, written: Column) -> DataFrame:
    return file_results.select(
        "file_name",
        "status",
        "raw_rows",
        F.col("total_rows").alias("clean_rows"),
        F.sort_array(failed_checks(WARNING)["check_name"]).alias("warnings"),
        F.when(written, F.col("total_rows")).otherwise(0).alias("written_rows"),
    )


def _build_findings(file_results: DataFrame) -> DataFrame:
    affected_columns = F.when(
        F.col("problem") == "missing_columns", F.col("missing_columns")
    ).otherwise(F.lit(["*"]))
    parse_errors = file_results.filter(F.isnotnull("problem")).select(
        "file_name",
        F.col("problem").alias("check_name"),
        F.explode(affected_columns).alias("column_name"),
        F.lit(ERROR).alias("severity"),
        F.lit(1).alias("violations"),
    )
    return union_all([findings(file_results, ["file_name"]), parse_errors])
