"""Typed scans of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradecast import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``location`` with its declared schema.

    Parquet keeps filters and column pruning at the scan, so callers select
    and filter freely without reading whole rows.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


class Tables:
    """Lazy accessors for every stored table in one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.location, name)
        raise AttributeError(name)
