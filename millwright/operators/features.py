"""Feature table construction: label filtering, derived features and target leakage checks."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.columns import (
    ALL_FEATURES,
    IDENTIFIERS,
    LABELS,
    MEASUREMENTS,
    TARGET,
    require_columns,
)
from millwright.functions.numbers import finite


def check_no_leakage(features: Iterable[str]) -> None:
    """Raise if ``features`` includes ids, the target or the failure-mode flags (known only after a failure)."""
    leaking_features = [
        name for name in features if name.lower() in (*IDENTIFIERS, *LABELS)
    ]
    if leaking_features:
        raise ValueError(
            f"Ids and labels cannot be model inputs: {', '.join(leaking_features)}"
        )


def with_derived_features(df: DataFrame) -> DataFrame:
    """Convert the measurements to finite doubles and add the three derived features.

    Existing derived values are preserved; only missing ones are computed.
    """
    require_columns(df, MEASUREMENTS)
    existing_columns = set(df.columns)
    formulas = {
        "temperature_diff_k": F.col("process_temperature_k")
        - F.col("air_temperature_k"),
        "torque_speed": F.col("torque_nm") * F.col("rotational_speed_rpm"),
        "wear_torque": F.col("tool_wear_min") * F.col("torque_nm"),
    }
    derived_columns = {
        name: F.coalesce(finite(name), formula) if name in existing_columns else formula
        for name, formula in formulas.items()
    }
    return df.withColumns({name: finite(name) for name in MEASUREMENTS}).withColumns(
        derived_columns
    )


def filter_labelled_rows(
    history_df: DataFrame, unlabelled_as_healthy: bool = False
) -> DataFrame:
    """Return the rows whose target is 0 or 1. Unlabelled rows are dropped, or optionally labelled healthy (0)."""
    require_columns(history_df, [TARGET])
    target = finite(F.col(TARGET).try_cast("double"))
    if unlabelled_as_healthy:
        target = F.coalesce(target, F.lit(0.0))
    return history_df.filter(target.isin(0, 1)).withColumn(TARGET, target.cast("int"))


def build_feature_table(
    history_df: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    unlabelled_as_healthy: bool = False,
) -> DataFrame:
    """Return the features and target of the labelled rows. ``udi`` is included only as a row identifier."""
    check_no_leakage(features)
    return with_derived_features(
        filter_labelled_rows(history_df, unlabelled_as_healthy)
    ).select("udi", *features, TARGET)
