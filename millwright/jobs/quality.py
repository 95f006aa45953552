"""Profile, clean and validate raw deliveries, and quarantine invalid lines."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.columns import LINE_KEY, READING_COLUMNS, TARGET
from millwright.functions.numbers import percent
from millwright.operators.cleaning import clean_cells, invalid_lines
from millwright.operators.joins import lookup_join
from millwright.operators.layout import spread
from millwright.operators.profiling import column_profile
from millwright.operators.validation import (
    WARNING,
    Check,
    build_check_report,
    findings,
    validate,
)
from millwright.sources.csv_tables import PROCESSED_CSV, write_processed_csv
from millwright.sources.storage import materialize, stage_table
from millwright.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def assess_deliveries(raw_df: DataFrame, output: str) -> dict[str, DataFrame]:
    """Validate each delivery as a separate dataset and report whether it is ready for downstream use.

    Publishes and returns ``summary`` and ``findings`` per delivery, the ``profile`` of the raw columns,
    and the ``processed`` rows of the deliveries that passed. An empty processed table is never written.
    """
    readings = _deduplicate_readings(raw_df)
    failure_count = F.count_if(F.col(TARGET) == 1)
    delivery_stats = readings.groupBy("delivery_id").agg(
        F.sum("copies").alias("raw_rows"),
        F.count("*").alias("clean_rows"),
        F.sum(sum(F.isnull(name).cast("int") for name in READING_COLUMNS)).alias(
            "missing_cells"
        ),
        failure_count.alias("failures"),
        percent(failure_count, F.count_if(F.col(TARGET).isin(0, 1))).alias(
            "failure_rate_pct"
        ),
    )
    results = materialize(
        delivery_stats.join(
            validate(readings, ["delivery_id"], compare_rows=False), "delivery_id"
        )
    )
    tables = {
        "summary": results.select(
            *delivery_stats.columns, F.col("passed").alias("validation_passed")
        ),
        "findings": findings(results, ["delivery_id"]),
        "profile": column_profile(raw_df),
    }
    valid_deliveries = results.filter("passed").select("delivery_id")
    if valid_deliveries.isEmpty():
        log.warning(
            "No delivery passed validation; refusing to write an empty processed table"
        )
    else:
        tables["processed"] = lookup_join(
            readings.drop("copies"),
            valid_deliveries,
            "delivery_id",
            spread_by=READING_COLUMNS,
        )
    return VersionedFolder(raw_df.sparkSession, output).publish(tables)


def delivery_findings(raw_df: DataFrame) -> DataFrame:
    """Return only the ``findings`` of ``assess_deliveries``, without profiling or publishing."""
    return findings(
        validate(_deduplicate_readings(raw_df), ["delivery_id"], compare_rows=False),
        ["delivery_id"],
    )


def quarantine_lines(raw_df: DataFrame, output: str) -> DataFrame:
    """Publish and return the ``quarantine`` table: every invalid line with its raw cells and rejection reasons."""
    tables = {"quarantine": invalid_lines(spread(raw_df, *LINE_KEY))}
    return VersionedFolder(raw_df.sparkSession, output).publish(tables)["quarantine"]


def process_data_set(
    raw_df: DataFrame, output: str | None, max_missing_pct: float = 0.0
) -> DataFrame:
    """Clean and validate raw readings as one dataset, and return a report of all checks.

    If validation passes and ``output`` is set, the dataset is published as a processed CSV table. Extra columns
    are kept, included in deduplication, and reported as warnings.
    """
    readings = stage_table(clean_cells(raw_df).distinct(), "cleaned-readings")
    extra_columns = [name for name in readings.columns if name not in READING_COLUMNS]
    extra_checks = [
        Check("extra_column", name, WARNING, F.lit(True)) for name in extra_columns
    ]
    result = materialize(
        validate(
            readings,
            max_missing_pct=max_missing_pct,
            compare_rows=False,
            extra_checks=extra_checks,
        )
    )
    if output is not None and result.first().passed:
        with VersionedFolder(raw_df.sparkSession, output).publishing() as version_dir:
            write_processed_csv(readings, f"{version_dir}/{PROCESSED_CSV}")
    return build_check_report(result)


def _deduplicate_readings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate each delivery's cleaned readings, count their ``copies`` and stage them for multi-pass validation."""
    grouped_readings = clean_cells(spread(raw_df, *LINE_KEY)).groupBy(
        "delivery_id", *READING_COLUMNS
    )
    return stage_table(
        grouped_readings.agg(F.count("*").alias("copies")), "delivered-readings"
    )
