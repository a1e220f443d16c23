"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), evaluates every row of `docs`, and reads only auxiliary tables from the
data directory. The first four are filters: they return the retained rows unchanged, with all columns regardless
of name. Rows are keyed by id and text together, so null and duplicate ids are handled like any other.
Text is never truncated, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tripstrata.llm.decontamination import drop_contaminated_documents
from tripstrata.llm.language_id import identify_languages
from tripstrata.llm.language_profiles import fit_language_profiles
from tripstrata.llm.packing import split_into_chunks, pack_chunks
from tripstrata.llm.quality_rules import drop_rejected, fit_quality_rules
from tripstrata.llm.queries import default_tokenizer
from tripstrata.llm.simhash import simhash_groups
from tripstrata.llm.tables import read_table
from tripstrata.llm.verdicts import (
    keyed,
    select_unique_documents,
    drop_rejected_documents,
)
from tripstrata.workspace import materialize, materialize_summary


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short or repetitive, or that fail the quality rules fitted on `labels`."""
    return drop_rejected(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents that are likely to be in a corpus language. A null `lang` or `source` is allowed."""
    predictions = identify_languages(
        keyed(docs),
        fit_language_profiles(docs),
        declared=col("lang"),
        address=col("source"),
    )
    return drop_rejected_documents(docs, predictions.filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group, keeping a single copy of the row with the smallest id (nulls last)."""
    groups = simhash_groups(keyed(docs), shingle_words=4, max_distance=4)
    row_counts = groups.groupBy("doc_id", "component_id").count()
    is_canonical = col("doc_id") == col("component_id")
    has_duplicates = col("count") > 1
    duplicates = materialize_summary(
        row_counts.filter(~is_canonical | has_duplicates), "duplicates", docs
    )
    return drop_rejected_documents(docs, duplicates).union(
        select_unique_documents(docs, duplicates.filter(is_canonical))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Empty documents never match."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token `ids`, their checksum and its position in a 2,048-token sequence."""
    chunks = split_into_chunks(docs, default_tokenizer(), end_id=0)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
