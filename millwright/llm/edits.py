"""Apply per-document text removals to a corpus without shuffling the unedited documents."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.bloom import build_bloom_filter
from millwright.llm.corpus import sanitized_text
from millwright.operators.layout import union_all


def apply_edits(
    documents: DataFrame,
    edits: DataFrame,
    edits_col: str,
    edit_fn: Callable[[str, list], str],
) -> DataFrame:
    """Join the ``edits_col`` array of the materialized ``edits`` table on ``doc_id`` and apply ``edit_fn`` to matches.

    A Bloom filter of the edited ids lets nearly all unedited documents bypass the join. They get an empty array.
    """
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    might_contain = build_bloom_filter(edits.select(id_hash.alias("hash")), "once")

    @F.arrow_udf("boolean")
    def might_have_edits(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(hashes.to_numpy()))

    @F.arrow_udf("string")
    def edit_texts(texts: pa.Array, doc_edits: pa.Array) -> pa.Array:
        results = (
            edit_fn(text.as_py(), edit.as_py()) if edit.is_valid else None
            for text, edit in zip(texts, doc_edits)
        )
        return pa.array(results, pa.string())

    # Edits grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    edited = documents.filter(might_have_edits(id_hash)).join(
        edits.hint("shuffle_hash"), "doc_id", "left"
    )
    edited = edited.withColumn(
        "text", F.coalesce(edit_texts(sanitized_text(), edits_col), "text")
    )
    unedited = documents.filter(~might_have_edits(id_hash))
    return union_all([unedited, edited]).withColumn(
        edits_col, F.coalesce(edits_col, F.array())
    )
