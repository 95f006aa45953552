"""Streaming jobs that clean raw readings, quarantine invalid lines and track daily data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.columns import LINE_KEY, READING_COLUMNS, TARGET
from millwright.functions.dates import utc_day
from millwright.functions.numbers import percent
from millwright.functions.rules import violated_rules, is_valid_reading
from millwright.operators.cleaning import clean_cells, with_integer_labels
from millwright.streaming.runner import Batch, publish_new_rows


def start_cleaning(
    raw_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends new valid readings to ``processed`` and new invalid lines to ``quarantine``."""
    origin = F.struct(*LINE_KEY, F.struct(*READING_COLUMNS).alias("raw_cells"))
    # Only invalid lines keep their line key and raw cells, so one pass deduplicates both readings and invalid lines.
    invalid_line = F.when(~is_valid_reading(), F.col("origin")).alias("invalid_line")
    cleaned_df = clean_cells(raw_df.withColumn("origin", origin)).select(
        *READING_COLUMNS, invalid_line
    )

    def split_by_validity(batch: Batch) -> dict[str, DataFrame]:
        is_valid = F.isnull("invalid_line")
        return batch.append(
            processed=with_integer_labels(
                batch.rows.filter(is_valid).drop("invalid_line")
            ),
            quarantine=batch.rows.filter(~is_valid).select(
                "invalid_line.*", "udi", violated_rules().alias("reasons")
            ),
        )

    return publish_new_rows(cleaned_df, output, split_by_validity, every)


def start_daily_quality(
    raw_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``daily_quality`` with counts of lines, invalid lines and failures per UTC export day."""
    export_day = utc_day("exported_at")
    # The failure flag is null for invalid lines because their failure status is unknown.
    flagged_df = clean_cells(raw_df).select(
        *LINE_KEY,
        export_day.alias("export_day"),
        F.when(is_valid_reading(), F.col(TARGET) == 1).alias("failed")
    )

    def update_daily_quality(batch: Batch) -> dict[str, DataFrame]:
        counts_df = batch.rows.groupBy("export_day").agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("failed")).alias("invalid_lines"),
            F.count_if("failed").alias("failures"),
        )
        totals_df = batch.add_to_totals(counts_df, "daily_quality", "export_day")
        failure_rate = percent(
            F.col("failures"), F.col("line_count") - F.col("invalid_lines")
        )
        return {"daily_quality": totals_df.withColumn("failure_rate_pct", failure_rate)}

    return publish_new_rows(flagged_df, output, update_daily_quality, every)
