"""Forecasts for JSON payloads that carry their own history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.functions.rules import confidence, interval
from tradecast.operators.serving import SERVING_COLUMNS, features_from_history, price_move
from tradecast.sources.payloads import payload_history

MIN_REAL_DAYS = 3


def answer(typed: DataFrame, scorer, features: list[str]) -> DataFrame:
    """Status, data-quality counts, confidence, features and demand of every payload.

    History is filled from its first day to the day before the target with
    no look-back limit; demand is max(0, model output) rounded half-even.
    """
    hist = payload_history(typed)
    feats = features_from_history(hist).drop("target_date").withColumnRenamed("request_id", "payload_id")
    j = typed.select("payload_id", F.col("status").alias("_read"), "price", "is_holiday", "is_festive").join(
        feats, "payload_id", "left")
    real = F.coalesce(F.col("real_days"), F.lit(0))
    status = (F.when(F.col("_read") != "ok", F.col("_read"))
              .when(real < MIN_REAL_DAYS, "insufficient_history")
              .otherwise("ok"))
    j = j.withColumn("status", status)
    ok = F.col("status") == "ok"
    last = F.col("_last_price")
    j = j.withColumn("price_change", price_move(F.col("price"), last))
    j = j.withColumn("confidence", F.when(ok, confidence(F.col("real_days"), F.col("span_days"),
                                                        F.col("filled_days"))))
    scored = scorer(j.filter(ok).withColumnRenamed("payload_id", "request_id")).withColumnRenamed(
        "request_id", "payload_id")
    out = j.join(scored, "payload_id", "left")
    demand = F.when(ok, F.bround(F.greatest(F.lit(0.0), F.col("raw")), 2))
    out = out.withColumn("predicted_demand", demand)
    lower, upper = interval(F.col("predicted_demand").cast("decimal(10,2)"), F.col("confidence"))
    keep = [c for c in dict.fromkeys([*SERVING_COLUMNS, *features]) if c in out.columns]
    return out.select("payload_id", "status", F.when(F.col("_read") == "ok", real).cast("int").alias("real_days"),
                      F.col("span_days").cast("int"), F.col("filled_days").cast("int"),
                      F.col("confidence").cast("int"), "predicted_demand",
                      lower.alias("lower_bound"), upper.alias("upper_bound"), *keep)


def result_json(answered: DataFrame, features: list[str]) -> DataFrame:
    """The nested result per payload: bounds, features used (4 dp) and data quality."""
    used = F.create_map(*[x for c in features for x in (F.lit(c), F.round(F.col(c).cast("double"), 4))])
    ok = F.col("status") == "ok"
    return answered.select(
        "payload_id", "status", "predicted_demand", "lower_bound", "upper_bound", "confidence",
        F.when(ok, used).alias("features_used"),
        F.struct(F.col("real_days").alias("real_days"), F.col("span_days").alias("span_days"),
                 F.col("filled_days").alias("filled_days")).alias("data_quality"))
