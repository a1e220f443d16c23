"""Spark session configuration. The CLI builds its own session, but library functions work with any session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of each column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state holds years of aggregates, so use RocksDB to keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}
_FILE_OPEN_COST = "spark.sql.files.openCostInBytes"
_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
# Input size limits for small tasks, for file scans and shuffle reads respectively.
_SMALL_TASK_BYTES = {
    _SPLIT_BYTES: 32 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
# Rows are several times larger in a shuffle than in Parquet.
_PARTITIONS_PER_SPLIT = 8

# Reference counts of active `_default_conf` contexts per session and config key.
_open_blocks = Counter()
_open_blocks_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resources and storage access come from spark-submit or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def balanced_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost to balance tasks by actual file size, unless already configured.

    By default, Spark adds a 4 MB open cost to each file. With many small files, this packs the large files
    of a skewed partition into a few tasks, which become stragglers in jobs that rewrite every row.
    """
    with _default_conf(spark, _FILE_OPEN_COST, "128k"):
        yield


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers to skip the pre-write sort, unless already configured.

    By default, Spark sorts a task's rows by output partition. The sort buffers them uncompressed, at over ten times
    their size on disk, and may spill. A task that has opened 32 files falls back to sorting its remaining rows.
    """
    with _default_conf(spark, _OPEN_WRITERS, "32"):
        yield


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit input splits to 32 MB, unless the split size is already configured.

    Bad timestamps or many small files can push a task past its open writer limit, forcing a fallback sort.
    Sorting a small split takes about half a gigabyte, whereas a default-sized split would spill.
    """
    with _default_conf(spark, _SPLIT_BYTES, str(_SMALL_TASK_BYTES[_SPLIT_BYTES])):
        yield


@contextmanager
def bounded_splits(spark: SparkSession) -> Iterator[None]:
    """Limit input splits like `small_splits`, but also override a larger configured split size.

    Use this for jobs where the number of output partitions per task depends on the data. A split size
    tuned for scans would let the per-task sort grow with the table.
    """
    max_bytes = _SMALL_TASK_BYTES[_SPLIT_BYTES]
    with small_splits(spark), _override_conf(
        spark,
        (
            {_SPLIT_BYTES: max_bytes}
            if _get_conf_bytes(spark, _SPLIT_BYTES) > max_bytes
            else {}
        ),
    ):
        yield


@contextmanager
def state_store_count(spark: SparkSession, stores: int | None) -> Iterator[None]:
    """Set the number of state stores for streams first started in this context. It cannot be changed later.

    If `stores` is None, Spark creates one per shuffle partition. That count is tuned for shuffling trips,
    and every store adds a commit to each micro-batch, however little state it holds.
    """
    with _override_conf(spark, {} if stores is None else {_SHUFFLE_PARTITIONS: stores}):
        yield


@contextmanager
def small_tasks(source: DataFrame) -> Iterator[None]:
    """Temporarily cap task input sizes and scale the shuffle partition count with the size of `source`.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count. That is
    too coarse for aggregations with nearly one group per row, whose hash tables take over ten times those bytes.
    """
    spark = source.sparkSession
    size_limits = {
        key: min(max_bytes, _get_conf_bytes(spark, key))
        for key, max_bytes in _SMALL_TASK_BYTES.items()
    }
    with _override_conf(spark, size_limits):
        min_partitions = _PARTITIONS_PER_SPLIT * source.rdd.getNumPartitions()
        with _override_conf(
            spark,
            {
                _SHUFFLE_PARTITIONS: max(
                    min_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS))
                )
            },
        ):
            yield


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _default_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless the session already configures it.

    Contexts may overlap across threads, so the value stays set until the last one exits. A write planned
    without a sort would fail if the concurrent writers setting were unset before it ran.
    """
    refcount_key = spark._jsparkSession, key
    with _open_blocks_lock:
        use_default = refcount_key in _open_blocks or spark.conf.get(key, None) is None
        if use_default:
            spark.conf.set(key, value)
            _open_blocks[refcount_key] += 1
    try:
        yield
    finally:
        if use_default:
            with _open_blocks_lock:
                _open_blocks[refcount_key] -= 1
                if not _open_blocks[refcount_key]:
                    del _open_blocks[refcount_key]
                    spark.conf.unset(key)
