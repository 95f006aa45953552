"""Schemas and batch and streaming readers for the standard tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.columns import (
    DERIVED_FEATURES,
    LABELS,
    NUMERIC_FEATURES,
    READING_COLUMNS,
    require_columns,
)
from millwright.sources.storage import iter_names, require_path
from millwright.sources.versions import table_path


def _build_fields_ddl(columns: tuple[str, ...], data_type: str) -> str:
    """Build a DDL fragment for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in columns)


_FILE_SCHEMA = "file_name string, file_text string"
_PRODUCT_FIELDS = "product_id string, product_type string"
_MEASUREMENT_FIELDS = (
    "air_temperature_k double, process_temperature_k double, rotational_speed_rpm int, "
    "torque_nm double, tool_wear_min int"
)

SCHEMAS = {
    "csv_exports": _FILE_SCHEMA,
    "raw_readings": f"delivery_id long, line_no int, exported_at timestamp, {_build_fields_ddl(READING_COLUMNS, 'string')}",
    "reading_history": f"udi long, batch_id long, {_PRODUCT_FIELDS}, {_MEASUREMENT_FIELDS}, {_build_fields_ddl(LABELS, 'int')}",
    "products": _PRODUCT_FIELDS,
    "observations": f"udi long, product_id string, {_MEASUREMENT_FIELDS}",
    "failures": f"udi long, {_build_fields_ddl(LABELS, 'int')}",
    "model_registry": "model_id long, model_name string, model_kind string, threshold double",
    "model_scores": "udi long, model_id long, holdout string, score double",
    "scoring_requests": (
        "request_id long, session_id long, requested_at timestamp, product_type string, "
        + _build_fields_ddl(NUMERIC_FEATURES, "double")
    ),
    "manual_files": _FILE_SCHEMA,
    "chat_messages": (
        "message_id long, session_id long, sent_at timestamp, message_text string, "
        "prediction struct<model_name: string, failure_probability: double, threshold: double>"
    ),
    "stop_words": "word string",
}

# These columns may be missing from a stored table, in which case they are read as null.
_OPTIONAL_COLUMNS = (*DERIVED_FEATURES, "prediction")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _get_validated_path(spark, data_dir, name)
    )


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, keeping the data types stored in its Parquet files."""
    stored_df = spark.read.parquet(table_path(data_dir, name))
    require_columns(stored_df, column_names(name), f"Table {name}")
    return stored_df.select(*column_names(name))


def column_names(name: str) -> list[str]:
    """Return the column names of a standard table."""
    return StructType.fromDDL(SCHEMAS[name]).names


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a stream, including files added to its directory later."""
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    path_glob = re.sub(
        r"[^/]+\Z", r"{\g<0>}", _get_validated_path(spark, data_dir, name)
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path_glob)
    )


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a standard table's columns from ``df`` and cast them to their declared types."""
    return df.select(
        *(
            df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        )
    )


def _get_validated_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table path, raising if it is absent or lacks a required column (which would silently read as null)."""
    path = table_path(data_dir, name)
    require_path(spark, path, f"Table {name}")
    if any(not entry.startswith(("_", ".")) for entry in iter_names(spark, path)):
        required_columns = [
            column for column in column_names(name) if column not in _OPTIONAL_COLUMNS
        ]
        require_columns(spark.read.parquet(path), required_columns, f"Table {name}")
    return path
