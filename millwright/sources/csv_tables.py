"""Read and write CSV tables of readings whose files share one header: large raw exports and processed output."""

import re

from pyspark.sql import DataFrame, SparkSession

from millwright.columns import CSV_HEADERS, READING_COLUMNS, require_columns
from millwright.operators.cleaning import clean_cells, with_integer_labels
from millwright.sources.storage import require_path

# The name of the processed table within a published version.
PROCESSED_CSV = "processed.csv"

# RFC 4180: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches exported row-index headers and Spark's default names for unnamed columns.
_INDEX_COLUMN_PATTERN = re.compile(r"(unnamed:.*|_c\d+|)", re.IGNORECASE | re.DOTALL)


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Load readings as strings with canonical column names, dropping index columns but keeping other extras.

    Files are splittable across tasks unless ``multi_line`` is set to allow line breaks inside cells. The read
    fails on a mismatched header or a record with the wrong number of cells.
    """
    require_path(spark, path, "CSV input")
    raw_df = spark.read.csv(
        path, multiLine=multi_line, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    if not raw_df.columns or not raw_df.take(1):
        raise ValueError(f"CSV input holds no rows: {path}")
    header_to_column = {header: name for name, header in CSV_HEADERS.items()}
    renamed_df = raw_df.toDF(
        *(
            header_to_column.get(header.strip(), header.strip())
            for header in raw_df.columns
        )
    )
    readings = renamed_df.drop(
        *filter(_INDEX_COLUMN_PATTERN.fullmatch, renamed_df.columns)
    )
    require_columns(readings, READING_COLUMNS, f"CSV input {path}")
    return readings


def write_processed_csv(
    readings: DataFrame, path: str, partition_column: str | None = None
) -> None:
    """Write valid readings to a new CSV table with their CSV headers, optionally partitioned by a column."""
    if readings.isEmpty():
        raise ValueError("Refusing to write an empty processed table")
    writer = with_integer_labels(readings).withColumnsRenamed(CSV_HEADERS).write
    (writer.partitionBy(partition_column) if partition_column else writer).csv(
        path, **_CSV_OPTIONS
    )


def read_processed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed CSV table back as typed readings."""
    return clean_cells(read_raw_csv(spark, path, multi_line=True))
