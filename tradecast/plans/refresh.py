"""Incremental refresh of the stored daily series."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast.operators.series import SERIES_KEYS, daily_sales_series, join_keys, with_series_key

KEYS = [*SERIES_KEYS, "sale_date"]


def places_of(sales: DataFrame) -> DataFrame:
    """The series and day that each sale counts for, by sale id."""
    return with_series_key(sales).select("id", *KEYS)


def refresh_daily_series(stored: DataFrame, places: DataFrame, sales: DataFrame, cutoff: Column, folder: str) -> DataFrame:
    """Bring the stored daily series up to date with the ledger, recomputing only days that changed.

    ``places`` is ``places_of`` the ledger that ``stored`` was made from. It tells which day a sale counted for
    before it was moved or deleted, so that day is recomputed as well as the new one. Rows count as changed when
    they were created or updated at or after ``cutoff``, or lack a time stamp. The new series and places
    and the next cutoff are written under ``folder``.
    """
    changed = sales.filter((F.col("created_at") >= cutoff) | (F.col("updated_at") >= cutoff)
                           | F.col("created_at").isNull() | F.col("updated_at").isNull())
    new_places = places_of(changed)
    moved = places.join(changed.select("id"), "id", "left_semi")
    deleted = places.join(sales.select("id"), "id", "left_anti")
    new_places.unionByName(moved).unionByName(deleted).select(KEYS).distinct().write.parquet(f"{folder}/touched_days")
    spark = sales.sparkSession
    touched = spark.read.parquet(f"{folder}/touched_days")
    recomputed = daily_sales_series(join_keys(with_series_key(sales), touched, KEYS, "left_semi").drop("market_key"))
    join_keys(stored, touched, KEYS, "left_anti").unionByName(recomputed).write.parquet(f"{folder}/daily_series")
    (places.join(changed.select("id"), "id", "left_anti").join(sales.select("id"), "id", "left_semi")
     .unionByName(new_places).write.parquet(f"{folder}/places"))
    next_cutoff = sales.agg(F.max(F.greatest("created_at", "updated_at"))).first()[0]
    spark.createDataFrame([(json.dumps({"cutoff": str(next_cutoff)}),)], "value string").coalesce(1).write.text(
        f"{folder}/next_cutoff")
    return spark.read.parquet(f"{folder}/daily_series")
