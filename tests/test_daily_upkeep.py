"""The daily series stays equal to a recompute, and gaps are filled across the ranges of a long series."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from tradecast.operators import series
from tradecast.plans.refresh import places_of, refresh_daily_series
from tradecast.session import work_root
from tradecast.sources.tables import Tables


def test_refresh_after_moves_and_deletes(spark, sf0001, tmp_path):
    before = Tables(spark, sf0001).sugar_sales
    cutoff = F.lit("2030-01-01").cast("timestamp")
    turn = F.pmod("id", F.lit(9))
    after = (before.where(turn != 0)
             .withColumns({"updated_at": F.when(turn < 4, cutoff).otherwise(F.col("updated_at")),
                           "sale_date": F.when(turn == 1, F.date_add("sale_date", 3)).otherwise(F.col("sale_date")),
                           "product_type": F.when(turn == 2, None).otherwise(F.col("product_type")),
                           "quantity_kg": F.when(turn == 3, 1).otherwise(F.col("quantity_kg")).cast("decimal(10,2)")}))
    after.write.parquet(f"{tmp_path}/after")
    after = spark.read.parquet(f"{tmp_path}/after")
    folder = f"{tmp_path}/run"
    got = refresh_daily_series(series.daily_sales_series(before), places_of(before), after, cutoff, folder)
    want = series.daily_sales_series(after)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    places = spark.read.parquet(f"{folder}/places")
    assert places.exceptAll(places_of(after)).count() == 0 and places.count() == after.count()


def test_fill_over_ranges(spark):
    work_root(spark)
    rng = random.Random(2)
    value = lambda: None if rng.random() < 0.7 else float(rng.randrange(5))
    rows = [("m", rng.choice(["hot"] * 9 + [None]), rng.choice([None] + [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(40)]),
             value(), value()) for _ in range(3000)]
    rows += [("m", "late", dt.date(2026, 1, i), None, None if i < 5 else 2.0) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "market_key string, product_type string, date date, quantity double, price double")
    got = series.clean_series(df).toPandas()
    plain = pd.DataFrame(rows, columns=df.columns).dropna(subset="date").drop_duplicates()
    for product, own in plain.groupby("product_type", dropna=False):
        own = own.sort_values(["date", "quantity", "price"], na_position="first").ffill()
        found = got[got.product_type.isna() if pd.isna(product) else got.product_type == product].sort_values("position")
        assert found.position.tolist() == list(range(len(own)))
        for c in ("date", "quantity", "price"):
            assert found[c].astype(object).where(found[c].notna(), None).tolist() == own[c].astype(object).where(own[c].notna(), None).tolist()
