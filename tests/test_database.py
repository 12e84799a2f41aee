"""Test JDBC publishing against the embedded database bundled with Spark."""

from __future__ import annotations

import pytest

from tests.support import make_table_df
from tickmart.jobs.load import load_calendar
from tickmart.schema import DIM_SECTOR
from tickmart.sources.database import SETTINGS_PREFIX, get_jdbc_config, trial_database

NAMES = ['O\'Neil "x"  ', "", None, "😀é"]


@pytest.fixture
def database(spark):
    with trial_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture
def sectors(spark):
    return make_table_df(spark, DIM_SECTOR, [{"sector_name": name} for name in NAMES])


def test_jdbc_config_is_read_from_session_and_repr_hides_password(spark):
    assert get_jdbc_config(spark) is None
    session = spark.newSession()
    # The URL and password are dummy values.
    session.conf.set(f"{SETTINGS_PREFIX}url", "jdbc:example://nowhere.invalid")
    session.conf.set(f"{SETTINGS_PREFIX}password", "made-up")
    jdbc_config = get_jdbc_config(session)
    assert (jdbc_config.url, jdbc_config.properties) == (
        "jdbc:example://nowhere.invalid",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(jdbc_config)
