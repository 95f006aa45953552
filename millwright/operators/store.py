"""The relational store: the products, observations and failures tables, their joins and integrity audits."""

from collections.abc import Callable
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.columns import LABELS, MEASUREMENTS, READING_COLUMNS, TARGET
from millwright.functions.numbers import finite, sum_or_zero
from millwright.functions.rules import (
    in_range,
    labels_agree,
    largest_flag,
    is_violated,
    prefix_matches,
)
from millwright.operators.counting import cell_counts
from millwright.operators.joins import lookup_join
from millwright.operators.layout import explode_records, union_all
from millwright.session import get_shuffle_partitions
from millwright.sources.storage import stage_table

DETAILS_VIEW = "failure_observation_details"

STORE_TABLES = ("products", "observations", "failures")

_NOT_NULL = {
    "products": ("product_type",),
    "observations": ("product_id", *MEASUREMENTS),
    "failures": LABELS,
}
_RANGE_CHECKED = {
    "products": ("product_type",),
    "observations": ("udi", *MEASUREMENTS),
    "failures": LABELS,
}
_AUDIT_COLUMNS = ("table_name", "constraint_kind", "column_name", "violations")


class Store:
    """Lazy access to the three store tables. They grow at similar rates, so none is assumed to be small.

    ``load_table`` returns a table by name and is only called for tables that are accessed.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._load = load_table

    @cached_property
    def products(self) -> DataFrame:
        """One row per ``product_id`` with its type."""
        return self._load("products")

    @cached_property
    def observations(self) -> DataFrame:
        """One row per ``udi`` with its product and measurements."""
        return self._load("observations")

    @cached_property
    def failures(self) -> DataFrame:
        """One row per ``udi`` with its labels, including healthy observations."""
        return self._load("failures")

    @cached_property
    def labelled(self) -> DataFrame:
        """Observations inner-joined to their labels."""
        return self.observations.join(self.failures, "udi")

    @cached_property
    def typed(self) -> DataFrame:
        """Observations inner-joined to products to add the product type."""
        return self.join_products(self.observations)

    @cached_property
    def details(self) -> DataFrame:
        """Denormalized readings: observations inner-joined to both products and labels."""
        return self.join_products(self.labelled).select(*READING_COLUMNS)

    def with_shared_join(self) -> "Store":
        """Return a copy of this store with ``labelled`` materialized, for jobs that reuse the join."""
        staged_store = copy(self)
        staged_store.labelled = stage_table(self.labelled, "labelled-observations")
        return staged_store

    def join_products(
        self, observations_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join observations to products, handling skew in ``product_id``."""
        return lookup_join(
            observations_df,
            self.products,
            "product_id",
            ["udi"],
            how,
            like=self.observations,
        )

    def create_details_view(self, name: str = DETAILS_VIEW) -> DataFrame:
        """Register ``details`` as the temporary view ``name`` and return it."""
        self.details.createOrReplaceTempView(name)
        return self.details


def find_label_mismatches(failures_df: DataFrame) -> DataFrame:
    """Return the rows whose target does not match their maximum failure-mode flag, with the kind of mismatch."""
    mismatch_kind = (
        F.when(labels_agree().isNull(), "incomplete")
        .when(F.col(TARGET) > largest_flag(), "unexplained_failure")
        .otherwise("unreported_mode")
    )
    mismatched_df = failures_df.filter(is_violated(labels_agree()))
    return mismatched_df.select(
        "udi", TARGET, largest_flag().alias("largest_flag"), mismatch_kind.alias("kind")
    )


def orphan_rows(store: Store) -> DataFrame:
    """Return the keys of rows that have no match in a related table.

    The partition count scales with the row count to keep task size bounded.
    """
    num_partitions = get_shuffle_partitions(
        store.products.sparkSession,
        sum(getattr(store, table).count() for table in STORE_TABLES),
    )

    def sort_merge_join(
        left_df: DataFrame, right_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        return left_df.repartition(num_partitions, key).join(
            right_df.repartition(num_partitions, key).hint("merge"), key, how
        )

    def format_orphans(df: DataFrame, problem: Column | str, key: str) -> DataFrame:
        return df.select(
            F.lit(problem).alias("problem"), F.col(key).cast("string").alias("row_key")
        )

    observed_df = store.observations.select("udi", F.lit(True).alias("observed"))
    labelled_df = store.failures.select("udi", F.lit(True).alias("labelled"))
    unmatched_udis_df = sort_merge_join(observed_df, labelled_df, "udi", "full").filter(
        F.isnull("observed") | F.isnull("labelled")
    )
    udi_problem = F.when(F.col("observed"), "observation_without_labels").otherwise(
        "labels_without_observation"
    )
    product_keys_df = store.products.select("product_id", F.lit(True).alias("known"))
    ref_counts_df = cell_counts(store.observations, ["product_id"]).select(
        F.col("cell").alias("product_id"), "count"
    )
    unmatched_products_df = sort_merge_join(
        product_keys_df, ref_counts_df, "product_id", "full"
    ).filter(F.isnull("known") | F.isnull("count"))
    staged_unmatched_df = stage_table(unmatched_products_df, "unmatched-products")
    unknown_products_df = staged_unmatched_df.filter(F.isnull("known")).select(
        "product_id"
    )
    refs_df = store.observations.select("udi", "product_id")
    dangling_refs_df = lookup_join(
        refs_df, unknown_products_df, "product_id", ["udi"], width=num_partitions
    )
    without_product_df = union_all(
        [dangling_refs_df, refs_df.filter(F.isnull("product_id"))]
    )
    return union_all(
        [
            format_orphans(without_product_df, "observation_without_product", "udi"),
            format_orphans(unmatched_udis_df, udi_problem, "udi"),
            format_orphans(
                staged_unmatched_df.filter("known"),
                "product_without_observation",
                "product_id",
            ),
        ]
    )


def audit_constraints(store: Store) -> DataFrame:
    """Count the violations of each schema constraint, since Parquet enforces none of them."""
    value_audits = [
        _audit_value_constraints(table, getattr(store, table)) for table in STORE_TABLES
    ]
    return union_all([audit_key_constraints(store), *value_audits])


def audit_key_constraints(store: Store) -> DataFrame:
    """Count primary key, unique and foreign key violations.

    Parent and child rows are counted per key instead of joined, so hot keys are pre-aggregated before the shuffle.
    """
    orphan_count = sum_or_zero(F.when(F.col("parents") == 0, F.col("children")))
    product_audit_df = _count_violations(
        _count_key_occurrences(store.products, store.observations, "product_id"),
        [
            ("products", "primary_key", "product_id", _count_duplicates("parents")),
            ("observations", "unique", "product_id", _count_duplicates("children")),
            ("observations", "foreign_key", "product_id", orphan_count),
        ],
    )
    udi_audit_df = _count_violations(
        _count_key_occurrences(store.observations, store.failures, "udi"),
        [
            ("observations", "primary_key", "udi", _count_duplicates("parents")),
            ("failures", "primary_key", "udi", _count_duplicates("children")),
            ("failures", "foreign_key", "udi", orphan_count),
        ],
    )
    return product_audit_df.unionByName(udi_audit_df)


def _audit_value_constraints(table: str, df: DataFrame) -> DataFrame:
    constraints = [
        (table, "not_null", name, F.count_if(F.isnull(name)))
        for name in _NOT_NULL[table]
    ]
    constraints += [
        (table, "check", name, F.count_if(~in_range(name)))
        for name in _RANGE_CHECKED[table]
    ]
    if table == "products":
        constraints.append(
            (table, "prefix", "product_id", F.count_if(~prefix_matches()))
        )
    finite_measurements = {
        name: finite(name) for name in df.columns if name in MEASUREMENTS
    }
    return _count_violations(df.withColumns(finite_measurements), constraints)


def _count_key_occurrences(
    parent_df: DataFrame, child_df: DataFrame, key: str
) -> DataFrame:
    keys_df = union_all(
        [
            parent_df.select(key, F.lit(1).alias("parent")),
            child_df.select(key, F.lit(1).alias("child")),
        ]
    )
    counts = F.count("parent").alias("parents"), F.count("child").alias("children")
    return keys_df.dropna(subset=key).groupBy(key).agg(*counts)


def _count_duplicates(count_col: str) -> Column:
    return sum_or_zero(F.greatest(F.col(count_col) - 1, F.lit(0)))


def _count_violations(
    df: DataFrame, constraints: list[tuple[str, str, str, Column]]
) -> DataFrame:
    counts_df = df.agg(F.array(*(count for *_, count in constraints)).alias("counts"))
    records = [
        (*names, F.col("counts")[index])
        for index, (*names, _) in enumerate(constraints)
    ]
    return counts_df.select(explode_records(_AUDIT_COLUMNS, records))
