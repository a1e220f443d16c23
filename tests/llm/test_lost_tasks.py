"""Test that operators that persist task output return the same results when tasks fail and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.llm.corpus import prose, table
from tripstrata.llm.language_model import (
    encode_corpus,
    score_corpus,
    train_language_model,
)
from tripstrata.llm.packing import split_into_chunks, pack_chunks
from tripstrata.llm.queries import default_tokenizer
from tripstrata.llm.simhash import simhash_groups
from tripstrata.llm.token_store import read_token_store, write_token_store
from tripstrata.workspace import create_scratch_dir


def stored_tokens(documents):
    store_dir = create_scratch_dir(documents.sparkSession, "store")
    write_token_store(documents, store_dir, default_tokenizer(), 2)
    return read_token_store(documents.sparkSession, store_dir)


def packed(documents):
    return pack_chunks(split_into_chunks(documents, default_tokenizer(), 0, 128), 128)


def likelihoods(documents):
    corpus = encode_corpus(documents, col("doc_id") > 9)
    return score_corpus(corpus, train_language_model(corpus, passes=2))


@pytest.mark.parametrize(
    "operator", [stored_tokens, packed, likelihoods, simhash_groups]
)
def test_task_retries_are_idempotent(spark, monkeypatch, operator):
    documents = table(
        spark, "documents", [(doc_id, prose(doc_id % 50, 60)) for doc_id in range(60)]
    ).coalesce(2)
    expected = operator(documents).collect()
    original_map_in_arrow = type(documents).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost by the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(documents), "mapInArrow", flaky_map_in_arrow)
    assert_same_rows(operator(documents), expected)
