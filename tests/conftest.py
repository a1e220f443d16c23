import os
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.rows import ZONES, make_edge_case_tables, write_file, write_tables
from tripstrata.schema import ZONE_SCHEMA

pytest.register_assert_rewrite("tests.compare", "tests.plans")


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries and deliberately risky defaults: a DST time zone and dynamic overwrites."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def city() -> str:
    """Return a data directory with three months of realistic trips."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["city", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def zones(spark, tmp_path):
    """Return the synthetic zone dimension, read from a Parquet file."""
    return spark.read.parquet(
        write_file(tmp_path / "given" / "zones.parquet", ZONES, ZONE_SCHEMA)
    )


@pytest.fixture
def setting(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during a test, including writes to scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def stop_in(monkeypatch):
    """Return a context manager that patches `target` to run `side_effect` and then raise, and expects that failure."""

    @contextmanager
    def inject_failure(target: str, side_effect=lambda *args: None):
        def fail(*args, **_):
            side_effect(*args)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, fail)
            yield

    return inject_failure
