"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over a full table with production settings.

Texts, spans and token ids are returned as digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import in_fold, read_corpus_table
from millwright.llm.decontamination import find_contamination
from millwright.llm.embedding_dedup import group_similar_embeddings
from millwright.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from millwright.llm.line_dedup import drop_repeated_lines
from millwright.llm.lm_scoring import score_documents
from millwright.llm.packing import pack_pieces
from millwright.llm.secret_scan import PATTERN_DETECTORS, scan_secrets
from millwright.llm.simhash import simhash_groups
from millwright.llm.substring_dedup import remove_repeated_passages
from millwright.llm.tokenizing import tokenize_into_pieces, tokenizer_path
from millwright.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from millwright.operators.layout import explode_records, spread

TOKENIZER_FILE = "word_bpe_49k.json"

# Standard URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over four-word shingles and its group within Hamming distance 4."""
    groups = simhash_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 2,048-token sequences."""
    return packing_manifest(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under GRU and unigram models trained with a one-seventh holdout."""
    is_holdout = in_fold(7, 2)
    scores = score_documents(_read_documents(spark, data_dir), learn_from=~is_holdout)
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and group at cosine similarity >= 0.95, and whether it is retained."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def url_filter_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under the standard URL rules. Pages that match no rule are allowed."""
    rules = spark.range(1, numPartitions=1).select(
        explode_records(("host", "path", "verdict"), URL_RULES)
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    matches = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = _read_documents(spark, data_dir)
    predictions = identify_languages(documents, standard_language_model(documents))
    return predictions.select(
        "doc_id", _held_out_of_language_model().alias("held_out"), "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after line deduplication.

    Long lines shared by at least five documents are kept only in the one with the largest id.
    """
    return remove_boilerplate(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        _sha256(F.col("text")).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 13-word window that also occurs in an earlier document."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per pattern detector, a digest of their spans, and all spans as text."""
    pattern_kinds = [detector.kind for detector in PATTERN_DETECTORS]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda span: F.concat_ws(":", span.kind, span.start, span.stop),
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        _sha256(format_spans(filter_findings(*pattern_kinds))).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def standard_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a language identification model on three quarters of the labelled documents."""
    return fit_language_model(documents.filter(~_held_out_of_language_model()))


def remove_boilerplate(documents: DataFrame) -> DataFrame:
    """Deduplicate repeated lines, keeping them only in the document with the largest id."""
    return drop_repeated_lines(documents, keep_in="largest_id")


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Split documents into pieces of token ids using the standard tokenizer, which never merges across whitespace."""
    return tokenize_into_pieces(documents, tokenizer_path(TOKENIZER_FILE), by_word=True)


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, keeping a CRC-32 of each piece's ids instead of the ids."""
    return pack_pieces(
        tokenize_documents(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def _held_out_of_language_model() -> Column:
    return in_fold(4, 2)


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
