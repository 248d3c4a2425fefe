"""Shared fixtures: the SparkSession, sample tables and edge-case tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.awkward import write_edge_case_tables
from triagekit.session import build_session


def pytest_collection_finish(session):
    if "TEST_DATA_DIR" not in os.environ and any(
        "sample_data" in test.fixturenames for test in session.items
    ):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone has a DST gap on 9 March 2025, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster with the optimizing JIT compiler (C2) disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def setting(spark):
    """Yield a function that sets Spark config values for one test; the keys are unset on teardown."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
