"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every stage drops
rows with a null ``doc_id``, deduplicates by ``doc_id`` (keeping the maximum text), drops columns outside the
``documents`` schema, reads texts of any length without truncation, and returns an empty table for empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_id, read_corpus_table
from millwright.llm.decontamination import find_contamination
from millwright.llm.language_id import filter_by_language_score
from millwright.llm.packing import assemble_sequences, pack_pieces
from millwright.llm.queries import (
    packing_manifest,
    standard_language_model,
    tokenize_documents,
    remove_boilerplate,
)
from millwright.llm.simhash import simhash_groups
from millwright.operators.joins import broadcast_if_small
from millwright.operators.layout import spread
from millwright.session import create_session
from millwright.sources.storage import stage_table
from millwright.sources.versions import VersionedFolder

# A document's language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language score or an undetermined language, such as null and empty texts."""
    docs = _prepare_documents(docs)
    return filter_by_language_score(
        docs, standard_language_model(docs), MIN_LANGUAGE_SCORE
    ).select(*DOCUMENT_COLUMNS)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines and update ``n_chars``. Documents are kept even if their text is null or becomes empty."""
    n_chars = F.when(F.size("dropped_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        remove_boilerplate(_prepare_documents(docs))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each SimHash group. Null and blank texts form one group."""
    docs = _prepare_documents(docs)
    return _exclude_rejected(
        docs, simhash_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark phrase. Null and empty texts are treated as uncontaminated."""
    docs = _prepare_documents(docs)
    return _exclude_rejected(
        docs,
        find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark")).filter(
            "n_hit > 0"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to each document chunk. A null or empty text yields only the end token."""
    return packing_manifest(_prepare_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is staged as Parquet in the shared directory and read back."""
    return _apply(STAGES, spark, sf_dir)


def publish(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Publish the filtered ``documents`` and the packed ``sequences`` with their token ids, ready for training."""
    docs = _apply(STAGES[:-1], spark, sf_dir)
    sequences = assemble_sequences(pack_pieces(tokenize_documents(docs)))
    return VersionedFolder(spark, output).publish(
        {"documents": docs, "sequences": sequences}
    )


def _apply(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(spread(docs.select(*DOCUMENT_COLUMNS), "doc_id"))


def _exclude_rejected(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    rejected_ids = stage_table(rejected_docs.select("doc_id"), "rejected-ids")
    return docs.join(broadcast_if_small(rejected_ids), "doc_id", "left_anti")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=publish.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True)
    arguments = parser.parse_args()
    for table, rows in publish(
        create_session(), arguments.input, arguments.output
    ).items():
        print(f"Published {rows.count()} {table}")
