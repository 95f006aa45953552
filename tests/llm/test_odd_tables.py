"""Edge-case tests for operators and pipeline stages: empty tables, null or duplicate IDs and column name collisions."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millwright.llm import queries
from millwright.llm.corpus import deduplicate_by_id
from millwright.llm.decontamination import find_contamination
from millwright.llm.embedding_dedup import group_similar_embeddings
from millwright.llm.language_id import fit_language_model, identify_languages
from millwright.llm.line_dedup import drop_repeated_lines
from millwright.llm.lm_scoring import score_documents
from millwright.llm.secret_scan import scan_secrets
from millwright.llm.simhash import simhash_groups
from millwright.llm.substring_dedup import remove_repeated_passages
from millwright.llm.url_filter import apply_url_rules
from millwright.session import run_concurrently, create_small_dataframe

COLLIDING_COLUMNS = (
    "count row key hash node other block cell fingerprint component_id score lang_pred n_lines dropped_lines removed "
    "n_words spans start length piece offset rank symbols matches host path rule token verdict digest kept _salt a.b"
).split()


def as_pages(df):
    return df.withColumnsRenamed({"doc_id": "page_id", "text": "url"})


def as_vectors(df):
    return df.withColumnRenamed("doc_id", "vec_id").withColumn(
        "embedding", F.array(F.length("text").cast("float"))
    )


OPERATORS = {
    "simhash": simhash_groups,
    "packing": queries.packing_manifest,
    "scoring": score_documents,
    "vectors": lambda df: group_similar_embeddings(as_vectors(df)),
    "urls": lambda df: apply_url_rules(
        as_pages(df), df.selectExpr("lang host", "source path", "'block' verdict")
    ),
    "contamination": lambda df: find_contamination(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "languages": lambda df: identify_languages(df, fit_language_model(df)),
    "lines": drop_repeated_lines,
    "passages": remove_repeated_passages,
    "secrets": scan_secrets,
}


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Return documents with a null ID, a duplicate row, conflicting texts per ID, nulls and deliberately invalid UTF-8."""
    documents = [
        (None, b"no id"),
        (1, b"twice"),
        (1, b"twice"),
        (2, b"lesser"),
        (2, b"more"),
        (3, None),
        (4, b"a \xff b"),
    ]
    df = create_small_dataframe(
        spark, documents, "doc_id long, text binary"
    ).selectExpr(
        "doc_id",
        "string(text) text",
        "IF(doc_id < 3, 'en', NULL) lang",
        "string(NULL) source",
        "bigint(NULL) n_chars",
    )
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in COLLIDING_COLUMNS}
    ).coalesce(1)


def collect_all(transforms: dict, df) -> dict:
    actions = [
        lambda transform=transform: transform(df).collect()
        for transform in transforms.values()
    ]
    return dict(zip(transforms, run_concurrently(df.sparkSession, actions)))


@pytest.mark.parametrize("max_broadcast_ids", [1, 2])
def test_deduplicate_by_id_keeps_max_text_without_recomputing(
    odd_rows, capsys, max_broadcast_ids
):
    df = odd_rows.select(F.lit(0).alias("first"), "*")
    deduped_df = deduplicate_by_id(df, max_broadcast_ids=max_broadcast_ids)
    assert sorted(
        deduped_df.filter("doc_id < 4").select("doc_id", "text").collect()
    ) == [(1, "twice"), (2, "more"), (3, None)]
    deduped_df.explain()
    assert deduped_df.dtypes == df.dtypes and "Aggregate" not in capsys.readouterr().out


def test_operators_return_one_row_per_id_despite_column_name_collisions(odd_rows):
    results = collect_all(OPERATORS, odd_rows)
    assert [row.lang_pred for row in results.pop("languages")] == ["en"] * 5 + [
        "und",
        "en",
    ]
    ids_by_operator = {
        name: sorted(row[0] for row in rows) for name, rows in results.items()
    }
    assert ids_by_operator == dict.fromkeys(results, [1, 2, 3, 4])
    assert all(
        (row.key, row.n_lines, row.dropped_lines) == ({"key": 1}, 1, [])
        for row in results["lines"]
    )
    assert sorted(row.n_words for row in results["passages"]) == [0, 1, 1, 3]
