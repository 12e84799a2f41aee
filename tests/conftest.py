from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from tickmart.session import build_session
from tickmart.sources.warehouse import Warehouse

# The suite runs thousands of tiny jobs, which finish before the optimizing JIT compiler or a large heap would pay off.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-Xms2g",
    "-Xmn768m",
]


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast joins and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def background():
    pool = ThreadPoolExecutor(5)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
