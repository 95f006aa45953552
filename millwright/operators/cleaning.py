"""Structural cleaning of readings.

Cleaning casts and normalises values and removes exact duplicates. It never imputes, clips or filters on
values, so that validation still sees every data quality issue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.columns import LABELS, LINE_KEY, READING_COLUMNS, require_columns
from millwright.functions.cells import parse_cell
from millwright.functions.rules import violated_rules, is_valid_reading
from millwright.operators.layout import prevent_filter_pushdown, spread


def clean_cells(raw_df: DataFrame) -> DataFrame:
    """Cast and normalise the reading columns, leaving all other columns unchanged."""
    require_columns(raw_df, READING_COLUMNS)
    parsed_columns = {
        name: parse_cell(name, F.col(name).cast("string")) for name in READING_COLUMNS
    }
    return prevent_filter_pushdown(raw_df.withColumns(parsed_columns))


def clean_readings(raw_df: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Clean and deduplicate the readings. This operation is idempotent."""
    require_columns(raw_df, READING_COLUMNS)
    if not allow_empty and raw_df.isEmpty():
        raise ValueError("Cannot clean an empty data set")
    return clean_cells(
        spread(raw_df.select(*READING_COLUMNS), *READING_COLUMNS)
    ).distinct()


def filter_valid_lines(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned lines that pass validation, with integer labels. Duplicates are kept."""
    return with_integer_labels(clean_cells(raw_df).filter(is_valid_reading()))


def with_integer_labels(valid_df: DataFrame) -> DataFrame:
    """Cast the labels to integers. They must already be validated as 0 or 1."""
    return valid_df.withColumns({name: F.col(name).cast("int") for name in LABELS})


def invalid_lines(raw_df: DataFrame) -> DataFrame:
    """Return one row per line that fails validation, with its cleaned ``udi``, ``reasons`` and ``raw_cells``."""
    invalid_df = clean_cells(
        raw_df.withColumn("raw_cells", F.struct(*READING_COLUMNS))
    ).filter(~is_valid_reading())
    violations_df = invalid_df.select(
        *LINE_KEY, "udi", violated_rules().alias("reasons"), "raw_cells"
    )
    return violations_df.dropDuplicates(list(LINE_KEY))
