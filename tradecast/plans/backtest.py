"""Weekly as-of back-test of every series against what was later sold."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.functions.columns import market_key
from tradecast.functions.rules import floored_demand
from tradecast.operators.serving import LOOKBACK_DAYS, MIN_REAL_DAYS, _bucket, features_from_history
from tradecast.session import run_folder, write_snapshot


def targets(spark, start, end, step_days: int) -> DataFrame:
    s = _dt.date.fromisoformat(str(start))
    e = _dt.date.fromisoformat(str(end))
    return spark.createDataFrame([(s + _dt.timedelta(days=i),) for i in range(0, (e - s).days + 1, step_days)],
                                 "target_date date")


def backtest(sales: DataFrame, scorer, start, end, step_days: int = 7, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Forecast each (series, target) from rows sold and recorded before the target.

    The ledger is reduced to (series, sale day, recording day) totals, which
    are range-joined to the targets through 400-day buckets; history for a
    target only counts rows recorded before it.
    """
    spark = sales.sparkSession
    keyed = sales.withColumn("market_key", market_key())
    days = (keyed.groupBy("market_key", "product_type", "sale_date", F.to_date("created_at").alias("known"))
            .agg(F.sum("quantity_kg").alias("q"), F.sum("price_per_kg").alias("ps"),
                 F.count("price_per_kg").alias("pn"))
            .withColumn("_db", _bucket(F.col("sale_date"), lookback)))
    series = keyed.select("market_key", "product_type").distinct()
    req = (series.crossJoin(F.broadcast(targets(spark, start, end, step_days)))
           .withColumn("request_id", F.xxhash64("market_key", "product_type", "target_date"))
           .withColumn("_b", F.explode(F.array_distinct(F.array(
               _bucket(F.date_sub("target_date", lookback), lookback), _bucket(F.date_sub("target_date", 1), lookback))))))
    r = req.select("request_id", "target_date", F.col("market_key").alias("_mk"), F.col("product_type").alias("_pk"),
                   "_b")
    cond = [r._mk.eqNullSafe(days.market_key), r._pk.eqNullSafe(days.product_type), r._b == days._db,
            days.sale_date >= F.date_sub(r.target_date, lookback), days.sale_date < r.target_date,
            days.known < r.target_date]
    hist = (r.join(days, cond)
            .groupBy("request_id", "target_date", F.col("sale_date").alias("date"))
            .agg(F.sum("q").cast("double").alias("qty"), (F.sum("ps").cast("double") / F.sum("pn")).alias("price")))
    feats = features_from_history(hist).drop("target_date").filter(F.col("real_days") >= MIN_REAL_DAYS)
    feats = feats.withColumn("price", F.col("_last_price")).withColumn("price_change", F.lit(0.0))
    # Stored, since both the scores and the result need them.
    feats = write_snapshot(feats, f"{run_folder(spark, 'backtest')}/features")
    scored = scorer(feats)
    keys = req.select("request_id", "market_key", "product_type", "target_date").distinct()
    actual = keyed.groupBy(F.col("market_key").alias("_am"), F.col("product_type").alias("_ap"),
                           F.col("sale_date").alias("_ad")).agg(F.sum("quantity_kg").alias("_actual"))
    out = (feats.select("request_id", "real_days").join(scored, "request_id").join(keys, "request_id")
           .join(actual, [F.col("market_key").eqNullSafe(F.col("_am")), F.col("product_type").eqNullSafe(F.col("_ap")),
                          F.col("target_date") == F.col("_ad")], "left"))
    return out.select("market_key", "product_type", "target_date", F.col("real_days").cast("int"),
                      floored_demand(F.col("raw")).alias("predicted_demand"),
                      F.coalesce(F.col("_actual"), F.lit(0)).cast("decimal(20,2)").alias("actual"))
