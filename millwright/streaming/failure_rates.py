"""Running failure rates per product type, computed from separate observation and label streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.columns import TARGET
from millwright.operators.reports import failure_totals_by_type, with_failure_rate
from millwright.sources.storage import materialize
from millwright.streaming.runner import Batch, publish_batches


def start_failure_rates(
    observations: DataFrame,
    failures: DataFrame,
    products: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``rates``. An observation is counted once it and its labels arrive, in either order."""
    labelled_df = observations.select("udi", "product_id").join(
        failures.select("udi", TARGET), "udi"
    )

    def update_rates(batch: Batch) -> dict[str, DataFrame]:
        increments_df = failure_totals_by_type(batch.rows, products)
        totals_df = materialize(
            batch.add_to_totals(increments_df, "totals", "product_type")
        )
        return {"totals": totals_df, "rates": with_failure_rate(totals_df)}

    return publish_batches(labelled_df, output, update_rates, every)
