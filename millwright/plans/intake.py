"""Queries over uploaded CSV files and raw readings."""

from pyspark.sql import DataFrame, SparkSession

from millwright.columns import LINE_KEY, READING_COLUMNS
from millwright.jobs import quality
from millwright.jobs.ingest import ingest_uploads
from millwright.jobs.upload_reports import report_on_uploads
from millwright.operators import cleaning, profiling, validation
from millwright.operators.layout import spread
from millwright.sources import csv_uploads
from millwright.sources.csv_tables import read_processed_csv, write_processed_csv
from millwright.sources.storage import materialize, new_scratch_path, stage_table
from millwright.sources.tables import read_table
from millwright.sources.versions import VersionedFolder


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate every uploaded file, publish those that pass, and return each file's status."""
    return ingest_uploads(
        read_table(spark, data_dir, "csv_exports"), new_scratch_path(spark, "ingest")
    ).summary


def upload_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors and warnings for each uploaded file without publishing anything."""
    return ingest_uploads(
        read_table(spark, data_dir, "csv_exports"), output=None
    ).findings


def uploads_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid uploads into a new store, run all reports, and rank product types by failure rate."""
    return report_on_uploads(
        read_table(spark, data_dir, "csv_exports"), new_scratch_path(spark, "uploads")
    )["ranking"]


def parse_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse usable uploads into records with string fields. Unusable files are reported in a separate table."""
    split_files = materialize(
        csv_uploads.split_files(read_table(spark, data_dir, "csv_exports"))
    )
    report_folder = VersionedFolder(spark, new_scratch_path(spark, "parsing"))
    report_folder.publish({"unusable_files": csv_uploads.unusable_files(split_files)})
    return csv_uploads.read_records(split_files).drop("extra_cells")


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, extra and exported index columns in each upload."""
    return csv_uploads.audit_headers(read_table(spark, data_dir, "csv_exports"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean and validate each delivery, and report whether it is ready for downstream use."""
    return quality.assess_deliveries(
        _read_raw_lines(spark, data_dir), new_scratch_path(spark, "quality")
    )["summary"]


def delivery_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors and warnings for each delivery."""
    return quality.delivery_findings(_read_raw_lines(spark, data_dir))


def processed_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated valid readings to a processed CSV table and read them back."""
    valid_lines = cleaning.filter_valid_lines(
        spread(_read_raw_lines(spark, data_dir), *LINE_KEY)
    )
    path = new_scratch_path(spark, "processed")
    write_processed_csv(
        materialize(valid_lines.select(*READING_COLUMNS).distinct()), path
    )
    return read_processed_csv(spark, path)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the raw readings without filtering out invalid values."""
    return cleaning.clean_readings(_read_raw_lines(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each check on the cleaned readings, with an overall pass/fail flag."""
    readings = stage_table(
        cleaning.clean_readings(_read_raw_lines(spark, data_dir), allow_empty=True),
        "cleaned-readings",
    )
    return validation.build_check_report(
        validation.validate(readings, compare_rows=False)
    )


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid lines to a quarantine table and return them with their rejection reasons."""
    return quality.quarantine_lines(
        _read_raw_lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    ).drop("raw_cells")


def duplicate_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers shared by multiple distinct readings."""
    readings = cleaning.clean_readings(
        _read_raw_lines(spark, data_dir), allow_empty=True
    )
    return validation.find_duplicate_identifiers(readings)


def bad_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize values lost in casting and invalid numbers for each numeric column."""
    return profiling.summarize_bad_cells(
        spread(_read_raw_lines(spark, data_dir), *LINE_KEY)
    )


def bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every missing, unparseable or out-of-range numeric cell and its source line, with no row limit."""
    return profiling.find_bad_cells(spread(_read_raw_lines(spark, data_dir), *LINE_KEY))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, distinct count and most frequent value for each raw column."""
    return profiling.column_profile(_read_raw_lines(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximate distinct count for each raw column."""
    return profiling.approx_distinct_profile(_read_raw_lines(spark, data_dir))


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_readings")
