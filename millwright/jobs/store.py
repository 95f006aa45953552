"""Build, open and update the relational store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.columns import IDENTIFIERS, LINE_KEY
from millwright.functions.numbers import finite
from millwright.operators.cleaning import invalid_lines, filter_valid_lines
from millwright.operators.joins import lookup_join
from millwright.operators.layout import spread, union_all
from millwright.operators.store import STORE_TABLES, Store, audit_key_constraints
from millwright.operators.upsert import merge_readings
from millwright.operators.validation import ERROR, Check, findings, validate
from millwright.sources.storage import require_path, write_table
from millwright.sources.tables import column_names, conform, read_as_stored
from millwright.sources.versions import (
    VersionedFolder,
    resolve_current_version,
    table_path,
    write_tables,
)


def open_store(spark: SparkSession, path: str) -> Store:
    """Open a published store or any directory containing its three tables. Raises if a table is missing."""
    store_dir = resolve_current_version(spark, path)
    for table in STORE_TABLES:
        require_path(spark, table_path(store_dir, table), f"Table {table}")
    return Store(partial(read_as_stored, spark, store_dir))


def batch_errors(
    readings: DataFrame, batch: str = "batch_id", keep_fractions: bool = False
) -> DataFrame:
    """Return the validation errors that block batches of typed readings from loading, with violation counts."""
    # Unless keep_fractions is set, speed and wear are stored as integers, which would silently truncate fractions.
    integer_checks = [
        Check(
            "whole_number",
            name,
            ERROR,
            ~finite(name).try_cast("int").eqNullSafe(finite(name)),
        )
        for name in ("rotational_speed_rpm", "tool_wear_min")
    ]
    # A duplicate row also has a duplicate udi, so a full-row comparison is unnecessary.
    results = validate(
        readings,
        [batch],
        compare_rows=False,
        extra_checks=() if keep_fractions else integer_checks,
    )
    errors = (
        findings(results, [batch]).filter(F.col("severity") == ERROR).drop("severity")
    )
    return union_all(
        [
            errors,
            *(
                _count_cross_batch_duplicates(readings, batch, name)
                for name in IDENTIFIERS
            ),
        ]
    )


def build_store(
    readings: DataFrame,
    path: str,
    batch: str = "batch_id",
    keep_fractions: bool = False,
) -> tuple[Store, DataFrame]:
    """Validate typed readings per batch and publish the valid batches as a new store.

    Returns the store and the errors of the rejected batches, which are published as ``refused_batches``.
    Nothing is published if the written tables violate a key constraint. A batch with fractional speed or wear
    is rejected unless ``keep_fractions`` is set, which preserves the input column types.
    """
    spark = readings.sparkSession
    with VersionedFolder(spark, path).publishing() as version_dir:
        rejected_batches = write_table(
            batch_errors(readings, batch, keep_fractions),
            table_path(version_dir, "refused_batches"),
        )
        valid_readings = lookup_join(
            readings,
            rejected_batches.select(batch),
            batch,
            spread_by=["udi"],
            how="left_anti",
        )
        tables = {
            table: (
                valid_readings.select(*column_names(table))
                if keep_fractions
                else conform(valid_readings, table)
            )
            for table in STORE_TABLES
        }
        store = Store(write_tables(spark, tables, version_dir).get)
        key_violations = (
            audit_key_constraints(store).filter(F.col("violations") > 0).collect()
        )
        if key_violations:
            raise RuntimeError(f"The written store violates its keys: {key_violations}")
    return store, rejected_batches


def upsert_readings(store: Store, raw_df: DataFrame, path: str) -> dict[str, DataFrame]:
    """Upsert raw lines into the table at ``path``, which is initialized from the store's joined readings.

    Publishes and returns the merged ``readings`` and this run's ``rejected`` lines. The store is not modified.
    """
    output = VersionedFolder(raw_df.sparkSession, path)
    target_df = output.read("readings") if output.published() else store.details
    lines = spread(raw_df, *LINE_KEY)
    return output.publish(
        {
            "readings": merge_readings(target_df, filter_valid_lines(lines)),
            "rejected": invalid_lines(lines),
        }
    )


def _count_cross_batch_duplicates(
    readings: DataFrame, batch: str, id_col: str
) -> DataFrame:
    """Count the rows in each batch whose id also occurs in another batch."""
    id_flags = readings.groupBy(id_col).agg(
        (F.min(batch) < F.max(batch)).alias("shared")
    )
    duplicate_ids = id_flags.filter("shared").select(id_col)
    return (
        lookup_join(
            readings,
            duplicate_ids,
            id_col,
            spread_by=[batch, *IDENTIFIERS],
            how="left_semi",
        )
        .groupBy(batch)
        .agg(F.count("*").alias("violations"))
        .withColumns(
            {"check_name": F.lit("id_in_other_batch"), "column_name": F.lit(id_col)}
        )
    )
