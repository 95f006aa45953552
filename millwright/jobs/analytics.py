"""Run the twelve standard reports over a store and preview each."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from millwright.operators import reports
from millwright.operators.store import Store
from millwright.session import run_concurrently, create_small_dataframe

PREVIEW_ROWS = 8
SEPARATOR = " | "

STANDARD_REPORTS: dict[str, Callable[[Store], DataFrame]] = {
    "overall_failure_rate": reports.overall_failure_rate,
    "failure_rate_by_type": reports.failure_rate_by_type,
    "failure_mode_counts": reports.failure_mode_counts,
    "measurements_by_type": reports.measurements_by_type,
    "measurements_by_outcome": reports.measurements_by_outcome,
    "top_worn_failures": reports.top_worn_failures,
    "failure_rate_by_wear_band": reports.failure_rate_by_wear_band,
    "failure_rate_by_operating_band": reports.failure_rate_by_operating_band,
    "multi_mode_failures": reports.multi_mode_failures,
    "failure_rate_by_sequence_block": reports.failure_rate_by_sequence_block,
    "cumulative_failure_rate": partial(reports.cumulative_failure_rate, first=100),
    "type_failure_ranking": reports.type_failure_ranking,
}


def run_reports(store: Store, preview_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return one row per report with its row count, ``column_names`` and first rows formatted as strings.

    The reports run concurrently. Eight of them read the labelled observations, so that join is computed once.
    """
    if preview_rows < 0:
        raise ValueError("The preview size cannot be negative")
    spark = store.observations.sparkSession
    store = store.with_shared_join()

    def summarize_report(query_no: int, name: str) -> tuple:
        report = STANDARD_REPORTS[name](store)
        head = report.take(preview_rows + 1)
        row_count = report.count() if len(head) > preview_rows else len(head)
        preview = [SEPARATOR.join(map(str, row)) for row in head[:preview_rows]]
        return query_no, name, row_count, len(preview), preview, report.columns

    summaries = run_concurrently(
        spark,
        [
            partial(summarize_report, *entry)
            for entry in enumerate(STANDARD_REPORTS, start=1)
        ],
    )
    return create_small_dataframe(
        spark,
        summaries,
        "query_no int, query_name string, result_rows long, preview_rows int, "
        "preview array<string>, column_names array<string>",
    )


def show_reports(previews: DataFrame) -> int:
    """Print the column names and preview rows from ``run_reports``, and return the number of reports."""
    results = sorted(previews.collect())
    for result in results:
        print(f"\n{result.query_no}. {result.query_name} ({result.result_rows} rows)")
        print(SEPARATOR.join(result.column_names), *result.preview, sep="\n")
    return len(results)
