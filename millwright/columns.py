"""Column names for machine readings and their corresponding CSV headers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Column name -> CSV header, in schema order.
CSV_HEADERS = {
    "udi": "UDI",
    "product_id": "Product ID",
    "product_type": "Type",
    "air_temperature_k": "Air temperature [K]",
    "process_temperature_k": "Process temperature [K]",
    "rotational_speed_rpm": "Rotational speed [rpm]",
    "torque_nm": "Torque [Nm]",
    "tool_wear_min": "Tool wear [min]",
    "machine_failure": "Machine failure",
    "twf": "TWF",
    "hdf": "HDF",
    "pwf": "PWF",
    "osf": "OSF",
    "rnf": "RNF",
}

READING_COLUMNS = tuple(CSV_HEADERS)
IDENTIFIERS = ("udi", "product_id")
TEXT_COLUMNS = ("product_id", "product_type")
MEASUREMENTS = (
    "air_temperature_k",
    "process_temperature_k",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
)
TARGET = "machine_failure"
# Failure modes: tool wear, heat dissipation, power, overstrain and random.
MODE_FLAGS = ("twf", "hdf", "pwf", "osf", "rnf")
LABELS = (TARGET, *MODE_FLAGS)
NUMERIC_COLUMNS = ("udi", *MEASUREMENTS, *LABELS)
PRODUCT_TYPES = ("L", "M", "H")

DERIVED_FEATURES = ("temperature_diff_k", "torque_speed", "wear_torque")
NUMERIC_FEATURES = (*MEASUREMENTS, *DERIVED_FEATURES)
BASIC_FEATURES = ("product_type", *MEASUREMENTS)
ALL_FEATURES = ("product_type", *NUMERIC_FEATURES)

# Deduplication key for raw lines.
LINE_KEY = ("delivery_id", "line_no")


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str = "Input"
) -> None:
    """Raise a ``ValueError`` listing any ``required_columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{input_name} lacks required columns: {', '.join(missing_columns)}"
        )
