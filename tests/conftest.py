"""Shared pytest fixtures: the Spark session, test helpers and sample archives."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from starmart.session import get_spark_session
from tests import awkward, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This time zone has DST transitions at midnight, which exposes unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny plans once each, so the JVM's optimizing compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = get_spark_session("starmart-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Return a function that lists the physical plans of DataFrames written so far that have the given columns."""
    dataframe_cls, writes = type(spark.range(0)), []
    get_writer = dataframe_cls.write.fget

    def record_write(df):
        writes.append(
            (set(df.columns), df._jdf.queryExecution().executedPlan().toString())
        )
        return get_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_write))
    return lambda *columns: [
        plan for written_columns, plan in writes if written_columns.issuperset(columns)
    ]


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that measures the shuffle bytes written by the session while a callable runs."""
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter("shuffleBytesWritten")

    def measure_shuffle_bytes(action):
        bytes_before = counter.getCount()
        action()
        return counter.getCount() - bytes_before

    return measure_shuffle_bytes


@pytest.fixture(scope="session")
def supplied_dir():
    """Return the path to a sample archive with about 64,000 count rows spanning ten years."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small archive of edge cases: ties, duplicates, nulls and malformed values."""
    archive_dir = tmp_path_factory.mktemp("awkward")
    datasets = (
        awkward.counts(),
        awkward.weather_lines(),
        awkward.make_landing_files(),
        awkward.counter_hours(),
    )
    return samples.write_archive(archive_dir, *datasets)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an archive that contains only the code lookup tables."""
    return samples.write_archive(tmp_path_factory.mktemp("empty"))
