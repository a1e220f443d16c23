"""Deterministic, size-bounded sampling for model training, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.workspace import materialize

_HASH_RANGE = 2**52


def bounded_sample(df: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """Sample at most `size` rows, taking those with the lowest hash of `key`."""
    return (
        df.filter(_oversample_predicate(key, size, lit(df.count())))
        .orderBy(_sampling_hash(key), *df.columns)
        .limit(size)
    )


def stratified_sample(
    df: DataFrame, size: int, stratum: str, key: str = "doc_id"
) -> DataFrame:
    """Sample at most `size` (`key`, `stratum`) pairs, round-robin across the non-null strata.

    A rare stratum contributes as many rows as a common one, or all of its rows, regardless of table size.
    """
    df = df.select(key, stratum)
    counts = broadcast_if_small(materialize(df.groupBy(stratum).count(), "strata"))
    candidates = df.join(counts, stratum).filter(
        _oversample_predicate(key, size, col("count"))
    )
    rank = row_number().over(
        Window.partitionBy(stratum).orderBy(_sampling_hash(key), key)
    )
    return (
        candidates.distinct()
        .withColumn("turn", rank)
        .orderBy("turn", stratum)
        .limit(size)
        .select(key, stratum)
    )


def _sampling_hash(key: str) -> Column:
    return pmod(xxhash64(key), lit(_HASH_RANGE))


def _oversample_predicate(key: str, size: int, n_rows: Column) -> Column:
    """Return a filter for about 2 * `size` of `n_rows` rows, so total task output does not grow with task count."""
    return _sampling_hash(key) / _HASH_RANGE * n_rows < 2 * size + 100
