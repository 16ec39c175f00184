"""Intermediate results kept as tables in the shared work folder, so that lost executors cost no rework."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradecast.session import run_folder, write_snapshot


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _stored(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return write_snapshot(df, path)
    finally:
        if before is None:
            conf.unset(_FREE_SHUFFLES)
        else:
            conf.set(_FREE_SHUFFLES, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under the session's checkpoint folder and reads it from there.

    The shuffle files of the write are freed at its end, since the stored table replaces them.
    """
    return _stored(df, f"{run_folder(df.sparkSession, 'llm')}/{name}")


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like ``saved``, for tables that are read inside only: their new folder is removed at the end."""
    folder = run_folder(spark, "llm")
    try:
        yield lambda df, name: _stored(df, f"{folder}/{name}")
    finally:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs started inside give Python at most ``rows`` rows at once, which bounds the memory that long rows take."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    spark.conf.set(name, str(min(before, rows) if before > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, str(before))
