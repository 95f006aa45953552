"""Upsert new and corrected readings into the stored readings.

Each merged row tracks its source line. This makes the upsert idempotent and independent of delivery order:
a late-arriving older line never overwrites a newer one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.columns import LINE_KEY, READING_COLUMNS
from millwright.operators.layout import union_all

# Sort key for selecting the latest version of a udi. Originally stored rows have nulls here, so they sort lowest.
LINE_ORDER = ("exported_at", *LINE_KEY)


def merge_readings(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the valid, cleaned lines in ``updates_df`` into stored readings or the result of a previous merge.

    ``origin`` is each row's status relative to the originally stored readings: ``stored``, ``updated`` or ``inserted``.
    """
    was_stored = (
        F.col("origin") != "inserted" if "origin" in current_df.columns else F.lit(True)
    )
    versions_df = union_all(
        [current_df.withColumn("was_stored", was_stored), updates_df]
    )
    value_cols = [name for name in READING_COLUMNS if name != "udi"]
    merged_df = versions_df.groupBy("udi").agg(
        F.max(F.struct(*LINE_ORDER, *value_cols)).alias("latest"),
        F.bool_or("was_stored").alias("was_stored"),
    )
    origin = (
        F.when(F.isnull("line_no"), "stored")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return merged_df.select("udi", "latest.*", "was_stored").select(
        *READING_COLUMNS, origin.alias("origin"), *LINE_ORDER
    )
