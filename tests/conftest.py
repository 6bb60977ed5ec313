import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from cardloom.session import build_session, session_settings
from cardloom.workspace import SMALL_TABLE_CONF_KEY
from tests import odd_tables

pytest.register_assert_rewrite("tests.support")

# Disable Hypothesis timing checks: Spark competes for the same machine, so timings are unreliable.
hypothesis_settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
hypothesis_settings.load_profile("untimed")


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler, whose overhead outweighs its benefit on small test tables.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.generate_tables(small_dir).items():
        odd_tables.write_rows(folder / f"{name}.parquet", name, rows, like=small_dir)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    folder = tmp_path_factory.mktemp("empty")
    for name in odd_tables.generate_tables(small_dir):
        odd_tables.write_rows(folder / f"{name}.parquet", name, [], like=small_dir)
    return str(folder)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark):
    """Treat every table as large by disabling broadcast joins and AQE partition coalescing."""
    settings = {
        SMALL_TABLE_CONF_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
