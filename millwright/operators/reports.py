"""The twelve standard reports over the relational store, each sorted for presentation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.columns import LABELS, MEASUREMENTS, MODE_FLAGS, TARGET
from millwright.functions.numbers import finite, is_finite, percent
from millwright.operators.running import running_aggregates, with_range_bucket
from millwright.operators.store import Store
from millwright.sources.storage import materialize

# Band name -> exclusive upper bound; the last band is unbounded.
WEAR_BANDS = {"0-49": 50, "50-99": 100, "100-149": 150, "150-199": 200, "200+": None}
TORQUE_BANDS = {"low_torque": 30, "mid_torque": 50, "high_torque": None}
SPEED_BANDS = {"low_speed": 1400, "mid_speed": 1800, "high_speed": None}


def overall_failure_rate(store: Store) -> DataFrame:
    """Compute the total observation count and overall failure rate."""
    return store.failures.agg(*_failure_rate())


def failure_rate_by_type(store: Store) -> DataFrame:
    """Compute the failure rate per product type, highest first."""
    totals_df = failure_totals_by_type(store.labelled, store.products)
    return with_failure_rate(totals_df).orderBy(
        F.desc("failure_rate_pct"), "product_type"
    )


def failure_mode_counts(store: Store) -> DataFrame:
    """Count how often each failure mode is flagged, most frequent first."""
    return flag_totals(store.failures).orderBy(F.desc("failure_count"), "failure_mode")


def measurements_by_type(store: Store) -> DataFrame:
    """Compute average measurements per product type."""
    return (
        store.typed.groupBy("product_type")
        .agg(*_average_measurements())
        .orderBy("product_type")
    )


def measurements_by_outcome(store: Store) -> DataFrame:
    """Compute average measurements for failed and healthy observations."""
    by_outcome = store.labelled.groupBy(TARGET)
    return by_outcome.agg(
        F.count("*").alias("observations"), *_average_measurements()
    ).orderBy(TARGET)


def top_worn_failures(store: Store, count: int = 20) -> DataFrame:
    """Return the ``count`` failed observations with the highest tool wear."""
    failed_df = store.join_products(store.labelled.filter(F.col(TARGET) == 1))
    report_df = failed_df.select(
        "udi",
        "product_id",
        "product_type",
        "tool_wear_min",
        "torque_nm",
        "rotational_speed_rpm",
    )
    return report_df.orderBy(F.desc("tool_wear_min"), "udi").limit(count)


def failure_rate_by_wear_band(store: Store) -> DataFrame:
    """Compute the failure rate per tool wear band, in ascending order of wear."""
    wear_df = store.labelled.filter(F.isnotnull("tool_wear_min"))
    rates_df = wear_df.groupBy(
        _assign_band("tool_wear_min", WEAR_BANDS).alias("wear_band")
    ).agg(*_failure_rate())
    return rates_df.orderBy(
        F.array_position(F.lit(list(WEAR_BANDS)), F.col("wear_band"))
    )


def failure_rate_by_operating_band(
    store: Store, min_observations: int = 20
) -> DataFrame:
    """Compute the failure rate per torque and speed band with at least ``min_observations`` rows, highest first."""
    return (
        store.labelled.filter(
            is_finite("torque_nm") & is_finite("rotational_speed_rpm")
        )
        .groupBy(
            _assign_band("torque_nm", TORQUE_BANDS).alias("torque_band"),
            _assign_band("rotational_speed_rpm", SPEED_BANDS).alias("speed_band"),
        )
        .agg(*_failure_rate())
        .filter(F.col("observations") >= min_observations)
        .orderBy(
            F.desc("failure_rate_pct"),
            F.desc("observations"),
            "torque_band",
            "speed_band",
        )
    )


def multi_mode_failures(store: Store) -> DataFrame:
    """Return the observations with more than one failure mode flagged."""
    mode_count = sum(F.col(flag).cast("long") for flag in MODE_FLAGS)
    return (
        store.labelled.filter(mode_count > 1)
        .select(
            "udi",
            "product_id",
            mode_count.try_cast("int").alias("failure_mode_count"),
            *LABELS,
        )
        .orderBy(F.desc("failure_mode_count"), "udi")
    )


def failure_rate_by_sequence_block(store: Store, block_size: int = 1000) -> DataFrame:
    """Compute the failure rate per block of consecutive IDs, in source order."""
    return (
        store.labelled.groupBy(
            F.expr(f"(udi - 1) div {block_size:d} + 1").alias("udi_block")
        )
        .agg(
            F.min("udi").alias("first_udi"),
            F.max("udi").alias("last_udi"),
            *_failure_rate(),
        )
        .orderBy("udi_block")
    )


def cumulative_failure_rate(store: Store, first: int | None = None) -> DataFrame:
    """Compute the running failure rate per product type in source order, optionally limited to ``first`` rows."""
    df = store.details.select("udi", "product_type", TARGET)
    if first is not None:
        # Running totals do not depend on later rows, so the limit can be applied before aggregating.
        df = df.orderBy("udi").limit(first)
    cumulative_df = running_aggregates(
        with_range_bucket(materialize(df), F.col("udi")),
        by=["product_type"],
        order_by=["udi"],
        values={
            "cumulative_failures": F.col(TARGET),
            "cumulative_observations": F.lit(1),
        },
    )
    failures = F.col("cumulative_failures")
    observations = F.col("cumulative_observations")
    rate = percent(failures, observations).alias("cumulative_failure_rate_pct")
    return cumulative_df.select(*df.columns, failures, observations, rate).orderBy(
        "udi"
    )


def type_failure_ranking(store: Store) -> DataFrame:
    """Rank product types by failure rate and compute each type's share of all failures."""
    # Unpartitioned windows are safe here because there is only one row per product type.
    rank_window = Window.orderBy(F.try_divide("failures", "labelled").desc())
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = failure_totals_by_type(store.labelled, store.products).withColumns(
        {
            "failure_rate_rank": F.dense_rank().over(rank_window),
            "share_of_all_failures_pct": percent(
                F.col("failures"), F.sum("failures").over(total_window)
            ),
        }
    )
    return with_failure_rate(ranked_df).orderBy("failure_rate_rank", "product_type")


def flag_totals(labelled_df: DataFrame) -> DataFrame:
    """Sum each failure-mode flag in a single scan."""
    totals_df = labelled_df.agg(
        *(F.sum(flag).alias(flag.upper()) for flag in MODE_FLAGS)
    )
    return totals_df.unpivot([], totals_df.columns, "failure_mode", "failure_count")


def failure_totals_by_type(labelled_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count ``observations``, ``failures`` and rows with a non-null target (``labelled``) per product type.

    Pre-aggregating by product reduces each hot key to one row before the join, which reuses the same shuffle.
    """
    product_totals_df = labelled_df.groupBy("product_id").agg(
        F.count("*").alias("observations"),
        F.sum(TARGET).alias("failures"),
        F.count(TARGET).alias("labelled"),
    )
    sums = (
        F.sum(name).alias(name) for name in ("observations", "failures", "labelled")
    )
    return (
        product_totals_df.join(products_df, "product_id")
        .groupBy("product_type")
        .agg(*sums)
    )


def with_failure_rate(totals_df: DataFrame) -> DataFrame:
    """Replace the ``labelled`` count with the ``failure_rate_pct`` computed from it."""
    rates_df = totals_df.withColumn(
        "labelled", percent(F.col("failures"), F.col("labelled"))
    )
    return rates_df.withColumnRenamed("labelled", "failure_rate_pct")


def _failure_rate() -> list[Column]:
    return [
        F.count("*").alias("observations"),
        F.sum(TARGET).alias("failures"),
        percent(F.sum(TARGET), F.count(TARGET)).alias("failure_rate_pct"),
    ]


def _average_measurements() -> list[Column]:
    return [
        F.round(F.avg(finite(name)), 3).alias(f"avg_{name}") for name in MEASUREMENTS
    ]


def _assign_band(column: str, bands: Mapping[str, int | None]) -> Column:
    *bounded_bands, (unbounded_band, _) = bands.items()
    return F.coalesce(
        *(F.when(F.col(column) < bound, name) for name, bound in bounded_bands),
        F.lit(unbounded_band),
    )
