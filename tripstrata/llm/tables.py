"""Read the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following Parquet tables, including any additional columns in its files:

    documents       doc_id, text, lang, source
    labels          doc_id, quality
    benchmark       item_id, text
    pages           page_id, url, html
    conversations   conv_id, turn, role, text
    """
    return spark.read.parquet(table_path(data_dir, name))
