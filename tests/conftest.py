"""Fixtures shared by all tests."""

import pytest

from courtside.plans.loading.load import load_league
from courtside.session import build_session
from courtside.sources.csv_files import csv_sources
from courtside.sources.warehouse import CatalogDatabase
from tests import mini_league, odd_league
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks once to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Use only the fast C1 JIT compiler: C2 optimization does not pay off for thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def database(spark):
    return CatalogDatabase.temporary(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_league.write_tables(
        tmp_path_factory.mktemp("odd"), odd_league.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_league.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the realistic sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def mini_dir(tmp_path_factory):
    return mini_league.write_files(tmp_path_factory.mktemp("mini"))


@pytest.fixture(scope="session")
def mini_sources(spark, mini_dir):
    return csv_sources(spark, mini_dir)


@pytest.fixture(scope="session")
def mini_database(spark, mini_dir):
    """Return a shared database loaded with the mini league. Tests must not modify it."""
    load_league(spark, mini_dir, "mini")
    return CatalogDatabase(spark, "mini")
