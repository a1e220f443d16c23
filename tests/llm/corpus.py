"""Helpers for building small test corpora. All texts, languages and labels are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
SYLLABLES = {
    "en": "the ing wh sh ly ea ght ow ith ack".split(),
    "de": "sch ung keit ü ä tz pf ein ver zw".split(),
    "fr": "eau é è ç oi que ment aux ê ll".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score kept key row count rank length salt lot fingerprint component_id quality language host declared training "
    "block ids offset sequence_id start section system tokens item_id cell shard n_words a.b".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO\tthree",
    "ÉCOLE ΟΔΟΣ İstanbul é ́x no break wide \x1c\x85 😀 漢字",
    "it's <|endoftext|> a\x01b \x01 \x00 12,345",
    "same line\nsame line\n \n \nsame line \r\n#*$%&|<> same line",
    "a a a a",
    "a b c d e",
]


def prose(seed: int, words: int = 120, language: str = "en") -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    generated_words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(words)
    ]
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in generated_words
    ).strip()


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    corrupt = [
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
    ][seed % 3]
    return " ".join(map(corrupt, prose(seed, words).split()))


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows with unusual and very long texts, duplicate texts and rows, and null and extreme ids."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(1)),
        (21, prose(1)),
        (22, prose(2)),
        (22, prose(2)),
    ]
    return [
        *rows,
        (23, prose(3, 30_000)),
        (None, prose(4)),
        (-(2**63), prose(5)),
        (2**63 - 1, prose(6)),
    ]


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, padding missing fields with nulls and adding columns to expose name collisions."""
    df = spark.createDataFrame(_to_arrow_table(name, rows))
    return df.select(
        "*",
        *(
            lit("clash").alias(column)
            for column in CONFLICTING_COLUMN_NAMES
            if column not in df.columns
        ),
    )


def write_corpus_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
