"""Data quality rules for readings, shared by validation, quarantine, the store audit and streaming jobs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.columns import (
    LABELS,
    MODE_FLAGS,
    PRODUCT_TYPES,
    READING_COLUMNS,
    TARGET,
)
from millwright.functions.text import true_condition_names

_VALID_RANGES = {
    "udi": lambda value: value >= 1,
    "product_id": lambda value: value.rlike(r"\A[LMH][0-9]+\z"),
    "product_type": lambda value: value.isin(*PRODUCT_TYPES),
    "air_temperature_k": lambda value: value > 0,
    "process_temperature_k": lambda value: value > 0,
    "rotational_speed_rpm": lambda value: value > 0,
    "torque_nm": lambda value: value >= 0,
    "tool_wear_min": lambda value: value >= 0,
    **dict.fromkeys(LABELS, lambda value: value.isin(0, 1)),
}


def in_range(name: str, value: Column | None = None) -> Column:
    """Check the reading column ``name``, or ``value`` if given, against that column's rule. Null input gives null."""
    return _VALID_RANGES[name](F.col(name) if value is None else value)


def prefix_matches() -> Column:
    """Return whether the product id starts with the product type, or null if either is null."""
    return F.substring("product_id", 1, 1) == F.col("product_type")


def largest_flag() -> Column:
    """Return the maximum non-null failure-mode flag, which the target is expected to equal."""
    return F.greatest(*MODE_FLAGS)


def labels_agree() -> Column:
    """Return whether the target equals the maximum failure-mode flag, or null if either is null."""
    return F.col(TARGET) == largest_flag()


def is_violated(rule: Column) -> Column:
    """Return true if the rule evaluates to false or null."""
    return ~rule.eqNullSafe(True)


def is_valid_reading() -> Column:
    """Return whether a cleaned reading passes all range and prefix rules. The result is never null."""
    return reduce(and_, [*map(in_range, READING_COLUMNS), prefix_matches()]).eqNullSafe(
        True
    )


def violated_rules() -> Column:
    """Return a sorted array of the rules a cleaned reading violates, empty if the reading is valid."""
    return true_condition_names(
        {
            **{f"missing:{name}": F.isnull(name) for name in READING_COLUMNS},
            **{f"range:{name}": ~in_range(name) for name in READING_COLUMNS},
            "prefix_mismatch": ~prefix_matches(),
        }
    )
