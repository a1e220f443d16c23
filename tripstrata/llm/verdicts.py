"""Apply an operator's keep or drop decisions to a corpus, preserving all columns.

Operators identify rows by `doc_id`. Here it is replaced with a composite key of the id and the text hash,
so that rows with a null or duplicate id are not affected by a decision about a different text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64

from tripstrata.llm.batches import sanitize_text
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.workspace import materialize


def keyed(documents: DataFrame) -> DataFrame:
    """Replace `doc_id` with a non-null composite key that distinguishes texts and sorts by the original id."""
    return documents.withColumn("doc_id", _document_key())


def drop_rejected_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of `documents` whose composite key matches a `doc_id` in `rejected`."""
    return _join_on_document_key(documents, rejected, "left_anti").select("row.*")


def select_unique_documents(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one document per composite `doc_id` in `selected`. Duplicates are pre-aggregated before the shuffle."""
    canonical_row = min_by("row", xxhash64(to_json("row")))
    return (
        _join_on_document_key(documents, selected, "left_semi")
        .groupBy("key")
        .agg(canonical_row.alias("row"))
        .select("row.*")
    )


def _join_on_document_key(
    documents: DataFrame, decisions: DataFrame, how: str
) -> DataFrame:
    keys = materialize(decisions.select(col("doc_id").alias("key")).distinct(), "keys")
    return documents.select(
        _document_key().alias("key"), struct("*").alias("row")
    ).join(broadcast_if_small(keys), "key", how)


def _document_key() -> Column:
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )
