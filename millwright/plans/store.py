"""Queries that build, audit and report on the relational store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwright.columns import READING_COLUMNS
from millwright.jobs.analytics import run_reports
from millwright.jobs.store import batch_errors, build_store, open_store, upsert_readings
from millwright.operators import reports, store
from millwright.sources.storage import new_scratch_path
from millwright.sources.tables import read_table


def build_relational_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid history batches into a new store and return its joined view."""
    new_store, _ = build_store(
        read_table(spark, data_dir, "reading_history"), new_scratch_path(spark, "store")
    )
    return new_store.create_details_view()


def refused_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each history batch that cannot be loaded into a store."""
    return batch_errors(read_table(spark, data_dir, "reading_history"))


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid raw rows into the stored readings and return the merged result."""
    raw_df = read_table(spark, data_dir, "raw_readings")
    tables = upsert_readings(
        _open_store(spark, data_dir), raw_df, new_scratch_path(spark, "merged")
    )
    return tables["readings"].select(*READING_COLUMNS, "origin")


def run_analytics_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve standard reports and return the size and a preview of each."""
    return run_reports(open_store(spark, data_dir)).drop("column_names")


def observation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its product type and labels, and register the result as a view."""
    return _open_store(spark, data_dir).create_details_view()


def label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose target is inconsistent with their failure-mode flags."""
    return store.find_label_mismatches(read_table(spark, data_dir, "failures"))


def store_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each key, not-null and range constraint in the store."""
    return store.audit_constraints(_open_store(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the joined reports drop because their join key has no match."""
    return store.orphan_rows(_open_store(spark, data_dir))


def overall_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's observation count and overall failure rate."""
    return reports.overall_failure_rate(_open_store(spark, data_dir))


def failure_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate per product type."""
    return reports.failure_rate_by_type(_open_store(spark, data_dir))


def failure_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each failure mode is flagged."""
    return reports.failure_mode_counts(_open_store(spark, data_dir))


def measurements_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average operating conditions per product type."""
    return reports.measurements_by_type(_open_store(spark, data_dir))


def measurements_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average operating conditions of failed and healthy observations."""
    return reports.measurements_by_outcome(_open_store(spark, data_dir))


def top_worn_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty failed observations with the most tool wear."""
    return reports.top_worn_failures(_open_store(spark, data_dir))


def failure_rate_by_wear_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate per tool wear band."""
    return reports.failure_rate_by_wear_band(_open_store(spark, data_dir))


def failure_rate_by_operating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate per torque and speed band."""
    return reports.failure_rate_by_operating_band(_open_store(spark, data_dir))


def multi_mode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with more than one failure mode flagged."""
    return reports.multi_mode_failures(_open_store(spark, data_dir))


def failure_rate_by_sequence_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate per block of 1,000 consecutive IDs, which follow the source order."""
    return reports.failure_rate_by_sequence_block(_open_store(spark, data_dir))


def cumulative_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running failure rate at each observation, partitioned by product type."""
    return reports.cumulative_failure_rate(_open_store(spark, data_dir))


def type_failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product types by failure rate and report their share of all failures."""
    return reports.type_failure_ranking(_open_store(spark, data_dir))


def _open_store(spark: SparkSession, data_dir: str) -> store.Store:
    return store.Store(partial(read_table, spark, data_dir))
