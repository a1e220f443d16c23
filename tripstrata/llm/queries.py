"""Queries that run each operator with production parameters on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from tripstrata.llm.decontamination import find_leaks, flag_leaks
from tripstrata.llm.html_extraction import extract_main_text
from tripstrata.llm.language_id import identify_languages, markup_language
from tripstrata.llm.language_model import (
    encode_corpus,
    score_corpus,
    train_language_model,
)
from tripstrata.llm.language_profiles import fit_language_profiles
from tripstrata.llm.packing import split_into_chunks, pack_chunks
from tripstrata.llm.quality_classifier import fit_quality_model, score_quality
from tripstrata.llm.quality_rules import apply_rules, fit_quality_rules
from tripstrata.llm.simhash import simhash_groups
from tripstrata.llm.tables import read_table
from tripstrata.llm.token_store import read_token_store, write_token_store
from tripstrata.workspace import create_scratch_dir


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stored_token_ids(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip all documents through a token store and return each one's offset, token count and checksum."""
    store_dir = create_scratch_dir(spark, "token-store")
    write_token_store(
        read_table(spark, sf_dir, "documents"),
        store_dir,
        tokenizer_path or default_tokenizer(),
        end_id=2,
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language, using `lang` as the declared language tag and `source` as the host."""
    documents = read_table(spark, sf_dir, "documents")
    return identify_languages(
        documents,
        fit_language_profiles(documents),
        declared=col("lang"),
        address=col("source"),
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each page's language from its main text, markup and URL, using profiles fitted on the documents."""
    pages = read_table(spark, sf_dir, "pages").withColumn(
        "declared", markup_language(col("html"))
    )
    texts = extract_main_text(
        pages, keep=["page_id", "url", "declared"]
    ).withColumnRenamed("page_id", "doc_id")
    profiles = fit_language_profiles(read_table(spark, sf_dir, "documents"))
    languages = identify_languages(
        texts, profiles, declared=col("declared"), address=col("url")
    )
    return languages.withColumnRenamed("doc_id", "page_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding one of four folds out of training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_quality_model(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int")
    scores = score_quality(documents, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    documents = read_table(spark, sf_dir, "documents")
    return apply_rules(
        documents, fit_quality_rules(documents, read_table(spark, sf_dir, "labels"))
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus with one of five folds held out."""
    corpus = encode_corpus(
        read_table(spark, sf_dir, "documents"), training=_assign_fold(5) != 1
    )
    model = train_language_model(corpus)
    return score_corpus(corpus, model).select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    documents = read_table(spark, sf_dir, "documents")
    return flag_leaks(
        documents, find_leaks(documents, read_table(spark, sf_dir, "benchmark"))
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = split_into_chunks(
        read_table(spark, sf_dir, "documents"),
        tokenizer_path or default_tokenizer(),
        end_id=0,
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of `doc_id` cast to string. A null id is treated as an empty string."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % n_folds
