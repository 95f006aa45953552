"""Corpus table access, and the handling of duplicate and malformed rows shared by all corpus operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.joins import BROADCAST_ROW_LIMIT
from millwright.sources.storage import stage_table
from millwright.sources.versions import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(
    df: DataFrame,
    key: str = "doc_id",
    content_col: str = "text",
    max_broadcast_ids: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    The id column is scanned first. If at most ``max_broadcast_ids`` ids are duplicated, only their rows are
    shuffled; otherwise all rows are, with the same result. The selected rows are staged to avoid recomputation.
    """
    df = df.filter(F.isnotnull(key))
    duplicate_ids = df.groupBy(key).count().filter("count > 1").select(key)
    if (num_duplicate_ids := duplicate_ids.count()) == 0:
        return df
    if num_duplicate_ids > max_broadcast_ids:
        return _keep_max_row_per_key(df, key, content_col)
    duplicate_ids = F.broadcast(stage_table(duplicate_ids, "repeated-ids"))
    unique, duplicates = (
        df.join(duplicate_ids, df[key] == duplicate_ids[key], how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(_keep_max_row_per_key(duplicates, key, content_col))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text``, so other input columns cannot collide with intermediate ones."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold`` out of ``num_folds``, assigned deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _keep_max_row_per_key(df: DataFrame, key: str, content_col: str) -> DataFrame:
    """Stage the row with the greatest ``content_col`` per ``key``, breaking ties by a hash of the whole row."""
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(content_col, F.md5(F.to_json(row)))).alias("row")
    return stage_table(
        df.groupBy(key).agg(max_row).select("row"), "chosen-rows"
    ).select("row.*")
