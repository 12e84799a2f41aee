"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from posixpath import normpath
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickmart.session import changed_settings, is_local

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Writes a DataFrame to a table and returns a DataFrame that reads from it.
MaterializeFn = Callable[[DataFrame], DataFrame]


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name a shared one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if f"{normpath(urlparse(configured_dir).path).rstrip('/')}/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickmart-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating the lineage."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL ``aggregates`` to ``rows`` as observed metrics, computed during the next action."""
    observation = Observation()
    return (
        rows.observe(
            observation,
            *[F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()],
        ),
        observation,
    )


def materialize_measured(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute SQL ``aggregates`` over them in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


def _write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a Parquet table, clean up the upstream shuffle files, and return the table.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    return _write_and_reread(rows, scratch_folder(rows.sparkSession, "table"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like ``materialize_to_parquet`` that writes to a scratch directory deleted on exit."""
    scratch_dir = scratch_folder(spark, "working")
    try:
        yield lambda rows: _write_and_reread(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
