"""The weekly order plan: what every market will sell in the coming week, and what to order for it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.functions.columns import market_key
from tradecast.functions.rules import SAFETY_BUFFER
from tradecast.operators.series import SERIES_KEYS, join_keys
from tradecast.operators.serving import LOOKBACK_DAYS, series_days
from tradecast.plans.forecast import forecast
from tradecast.session import write_snapshot

DAYS_AHEAD = 7


def _own_days(sales: DataFrame) -> DataFrame:
    """Daily totals of each series by ``series``, one text for both keys, so that a null market or product has its own history."""
    days = series_days(sales, every_product=False)
    return days.select(F.to_json(F.struct("market_key", "pkey")).alias("series"), *days.columns)


def week_requests(sales: DataFrame, as_of: dt.date, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """A forecast request for each of the next days, for every series sold in the look-back before ``as_of``.

    The price is the mean of the series' last day with sales.
    """
    days = _own_days(sales.where(F.col("sale_date").between(F.lit(as_of - dt.timedelta(days=LOOKBACK_DAYS)),
                                                            F.lit(as_of - dt.timedelta(days=1)))))
    last = days.groupBy("series", "market_key", "pkey").agg(F.max_by(F.struct("ps", "pn"), "sale_date").alias("last"))
    target = F.explode(F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=days_ahead - 1))))
    return last.select(
        F.monotonically_increasing_id().alias("series_no"), "series", "market_key", F.col("pkey").alias("product_type"),
        F.when(F.col("last.pn") > 0, F.col("last.ps").cast("double") / F.col("last.pn")).alias("price")).select(
        (F.col("series_no") * days_ahead).alias("first_id"), "*", target.alias("target_date")).select(
        (F.col("first_id") + F.date_diff("target_date", F.lit(as_of))).alias("request_id"), "series", *SERIES_KEYS, "target_date",
        "price", F.lit(1).alias("prev_sales"), F.lit("dry").alias("season"), F.lit(False).alias("is_holiday"),
        F.lit(False).alias("is_festive"), F.lit(None).cast("decimal(10,2)").alias("current_stock"))


def stock_on_hand(recommendations: DataFrame, predictions: DataFrame) -> DataFrame:
    """The stock last entered for each market and product: that of the newest recommendation with stock above 0."""
    of = predictions.select(F.col("id").alias("prediction_id"), market_key().alias("market_key"), "product_type")
    return (recommendations.where("current_stock > 0").select("id", "prediction_id", "current_stock", "created_at")
            .join(of, "prediction_id").groupBy(*SERIES_KEYS)
            .agg(F.max_by("current_stock", F.struct("created_at", "id")).alias("current_stock")))


def weekly_order_plan(sales: DataFrame, predictions: DataFrame, recommendations: DataFrame, as_of: dt.date, scorer,
                      model_name: str, folder: str) -> DataFrame:
    """Expected demand, stock on hand and the quantity to order, for every series sold lately.

    Days whose forecast isn't ok, for lack of history or price, count for nothing; a series without
    any has null demand and no order.
    """
    requests = write_snapshot(week_requests(sales, as_of), f"{folder}/requests")
    history = _own_days(sales.where(F.col("sale_date") < F.lit(as_of))).withColumns({"market_key": F.col("series"), "pkey": F.lit("")})
    asked = requests.withColumns({"market_location": F.col("series"), "product_type": F.lit("")})
    answered = forecast(asked, sales, scorer, model_name, days=history.drop("series"), series_key=F.col("market_location"))
    week = (requests.join(answered.select("request_id", "predicted_demand"), "request_id").groupBy(*SERIES_KEYS)
            .agg(F.count("predicted_demand").cast("int").alias("ok_days"), F.sum("predicted_demand").alias("demand_kg")))
    plan = join_keys(week, stock_on_hand(recommendations, predictions), how="left")
    recommended = F.round(F.col("demand_kg") * F.lit(1 + SAFETY_BUFFER).cast("decimal(3,2)"), 2).cast("decimal(20,2)")
    missing = recommended - F.coalesce("current_stock", F.lit(0).cast("decimal(10,2)"))
    return plan.select(*SERIES_KEYS, "ok_days", F.col("demand_kg").cast("decimal(20,2)"), "current_stock",
                       recommended.alias("recommended_kg"),
                       F.when(missing.isNotNull(), F.greatest(missing, F.lit(0))).cast("decimal(20,2)").alias("order_kg"))
