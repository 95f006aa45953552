"""Schema-driven feature encoding for any table, with no limit on categorical cardinality.

Categories are stored in a lookup table and joined. The output is sparse: one row per input row and feature.
"""

import json
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.columns import require_columns
from millwright.models.preparation import Preparation, fit_preparations, text_features
from millwright.operators.joins import lookup_join
from millwright.operators.layout import explode_records, union_all
from millwright.session import create_small_dataframe
from millwright.sources.storage import read_text, stage_table, write_table, write_text
from millwright.sources.versions import VersionedFolder, table_path

_STATISTICS_FILE = "statistics.json"
# monotonically_increasing_id stores the row number in this many low bits and the partition id in the bits above.
_ROW_BITS = 33


@dataclass(frozen=True)
class Encoding:
    """Imputation and scaling statistics, plus a lookup table from ``feature`` and ``category`` to ``input_no``.

    Inputs are indexed from 0: numeric features in column order, then each categorical feature's sorted categories.
    """

    preparation: Preparation
    categories: DataFrame

    def apply(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``category``, ``input_no`` and ``value`` per ``key`` and ``feature``, omitting unknown categories."""
        require_columns(df, [key, *self.preparation.features])
        numeric_stats = [
            stats for stats in self.preparation.statistics if not stats.is_text
        ]
        categorical_records = [
            (stats.feature, stats.prepared())
            for stats in self.preparation.statistics
            if stats.is_text
        ]
        row_id = F.col(key).alias("row_id")
        encoded_dfs = []
        if numeric_stats:
            numeric_records = [
                (stats.feature, index, stats.prepared())
                for index, stats in enumerate(numeric_stats)
            ]
            null_category = F.lit(None).cast("string").alias("category")
            encoded_dfs.append(
                df.select(
                    row_id,
                    null_category,
                    explode_records(["feature", "input_no", "value"], numeric_records),
                )
            )
        if categorical_records:
            join_key = F.concat_ws("\0", "feature", "category").alias("cell")
            unpivoted_df = df.select(
                row_id, explode_records(["feature", "category"], categorical_records)
            ).select("*", join_key)
            matched_df = lookup_join(
                unpivoted_df,
                self.categories.select(join_key, "input_no"),
                "cell",
                spread_by=["row_id"],
            )
            encoded_dfs.append(matched_df.withColumn("value", F.lit(1.0)))
        return union_all(encoded_dfs).select(
            F.col("row_id").alias(key), "feature", "category", "input_no", "value"
        )


def fit_encoding(df: DataFrame, key: str, path: str) -> Encoding:
    """Fit an encoding for every column except ``key`` on all rows, and publish it to ``path``."""
    spark = df.sparkSession
    features = [name for name in df.columns if name != key]
    if not features:
        raise ValueError(f"The table has no column but {key}")
    categorical_features = text_features(df, features)
    (preparation,) = fit_preparations(
        df, features, [F.lit(True)], declared=dict.fromkeys(categorical_features, ())
    )
    categories_df = _index_categories(
        df, categorical_features, first_input=preparation.width
    )
    with VersionedFolder(spark, path).publishing() as folder:
        write_text(
            spark,
            f"{folder}/{_STATISTICS_FILE}",
            json.dumps(preparation.to_records(), indent=2),
        )
        return Encoding(
            preparation, write_table(categories_df, table_path(folder, "categories"))
        )


def load_encoding(spark: SparkSession, path: str) -> Encoding:
    """Load the latest encoding published to ``path``."""
    folder = VersionedFolder(spark, path).current()
    records = json.loads(read_text(spark, f"{folder}/{_STATISTICS_FILE}"))
    preparation = Preparation.from_records(
        records, [record["feature"] for record in records]
    )
    return Encoding(preparation, spark.read.parquet(table_path(folder, "categories")))


def _index_categories(
    df: DataFrame, categorical_features: list[str], first_input: int
) -> DataFrame:
    """Index categories consecutively from ``first_input``, using a distributed sort and per-partition offsets."""
    if not categorical_features:
        return create_small_dataframe(
            df.sparkSession, [], "feature string, category string, input_no int"
        )
    categories_df = (
        df.select(
            F.posexplode(F.array(*categorical_features)).alias("place", "category")
        )
        .dropna()
        .distinct()
    )
    sorted_df = categories_df.orderBy("place", "category").withColumn(
        "id", F.monotonically_increasing_id()
    )
    sorted_df = stage_table(sorted_df, "categories").withColumn(
        "part", F.shiftright("id", _ROW_BITS)
    )
    partition_sizes = dict(sorted(sorted_df.groupBy("part").count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=first_input)
    )
    return sorted_df.join(
        F.broadcast(
            create_small_dataframe(df.sparkSession, offsets, "part long, first long")
        ),
        "part",
    ).select(
        F.lit(categorical_features)[F.col("place")].alias("feature"),
        "category",
        (F.col("first") + F.col("id") % 2**_ROW_BITS).cast("int").alias("input_no"),
    )
