"""Test the built-in queries against their reference SQL and on edge-case and empty tables."""

from importlib import resources

import duckdb
import pytest
from pyspark.sql.functions import concat, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, prose, write_corpus_tables
from tests.plans import assert_plan_scales
from tripstrata.llm import queries

QUERIES = [
    queries.stored_token_ids,
    queries.document_languages,
    queries.page_languages,
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.contaminated_documents,
    queries.packed_pieces,
    queries.page_texts,
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus_tables(
        tmp_path_factory.mktemp("odd"), documents=make_edge_case_documents()
    )


@pytest.fixture(scope="module")
def damaged_and_mended(spark, tmp_path_factory) -> list[str]:
    """Return two synthetic data directories: one with invalid UTF-8 bytes and one with U+FFFD in their place."""
    data_dirs = []
    for suffix in (b"caf\xe9 \xff", "caf\ufffd \ufffd".encode()):
        data_dir = write_corpus_tables(
            tmp_path_factory.mktemp("bytes"), labels=[(0, 1)], benchmark=[(1, prose(1))]
        )
        text = concat(
            lit(f"{prose(1)} ".encode() + suffix).cast("string"), lit(" "), "id"
        )
        df = spark.range(2).withColumns(
            {"text": text, "lang": lit("en"), "source": lit("a")}
        )
        df.withColumnRenamed("id", "doc_id").write.parquet(
            f"{data_dir}/documents.parquet", "overwrite"
        )
        pages = df.select("id", "source", "text").toDF("page_id", "url", "html")
        pages.write.parquet(f"{data_dir}/pages.parquet", "overwrite")
        data_dirs.append(data_dir)
    return data_dirs


@pytest.mark.parametrize("query", QUERIES)
def test_invalid_bytes_are_read_as_replacement_characters(
    spark, damaged_and_mended, query
):
    assert_same_rows(*(query(spark, data_dir) for data_dir in damaged_and_mended))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    result = query(spark, write_corpus_tables(tmp_path))
    assert_plan_scales(result)
    assert result.collect() == []


@pytest.mark.parametrize("tables", ["city", "odd_corpus"])
@pytest.mark.parametrize(
    "query, name",
    [
        (queries.quality_verdicts, "text_statistics"),
        (queries.language_model_scores, "word_count_scores"),
    ],
)
def test_exact_columns_match_reference_sql(spark, request, query, name, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            (resources.files("tripstrata.llm") / "sql" / f"{name}.sql").read_text()
        )
        assert_same_rows(
            query(spark, data_dir).select(*expected.columns), expected.fetchall()
        )
