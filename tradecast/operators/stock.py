"""Stock advice over stored forecasts and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradecast.functions.columns import market_key, month_start
from tradecast.functions.rules import (
    DEMAND_FLOOR, OVERSTOCK_RATIO, demand_band, interval, stand_in_model, stock_advice, stock_position)
from tradecast.operators.series import SERIES_KEYS, series_window


def replan(preds: DataFrame, recs: DataFrame) -> DataFrame:
    """Recompute interval and advice for every recommendation whose forecast exists."""
    p = preds.select(F.col("id").alias("prediction_id"), F.col("predicted_demand").alias("_d"),
                     F.col("confidence_level").alias("_c"))
    j = recs.select(F.col("id").alias("recommendation_id"), "prediction_id", "current_stock").join(
        p, "prediction_id", "inner")
    lower, upper = interval(F.col("_d"), F.col("_c"))
    advice = stock_advice(F.col("_d"), F.col("current_stock"))
    return j.select("recommendation_id", "prediction_id", lower.alias("lower_bound"), upper.alias("upper_bound"),
                    advice["recommended_stock"].alias("recommended_stock"), advice["risk_level"].alias("risk_level"),
                    advice["shortage_alert"].alias("shortage_alert"),
                    advice["overstock_warning"].alias("overstock_warning"),
                    advice["action_required"].alias("action_required"))


def positions(recs: DataFrame) -> DataFrame:
    """Stock gap, shortage or surplus and capped coverage of every recommendation."""
    pos = stock_position(F.col("recommended_stock"), F.col("current_stock"))
    return recs.select("id", pos["stock_gap"].alias("stock_gap"), pos["position"].alias("position"),
                       pos["coverage_pct"].alias("coverage_pct"))


def bands(preds: DataFrame) -> DataFrame:
    """Stock action band of every stored forecast."""
    return preds.select("id", demand_band(F.col("predicted_demand")).alias("band"))


def turnover_by_market(sales: DataFrame, recs: DataFrame, preds: DataFrame) -> DataFrame:
    """Monthly sales of each market against the stock recommended for it.

    Only the newest advice for a forecast counts. Advice for days up to the last sale is compared with what
    was sold that day: more than the stock is understocked, less than 1/1.3 of it overstocked.
    """
    newest = recs.groupBy("prediction_id").agg(
        F.max_by("recommended_stock", F.struct("created_at", "id")).alias("recommended_stock"))
    advised = (preds.where("market_location is not null")
               .select(F.col("id").alias("prediction_id"), market_key().alias("market_key"), "product_type", "target_date")
               .join(newest, "prediction_id"))
    daily = (sales.where("market_location is not null").groupBy(market_key().alias("market_key"), "product_type", "sale_date")
             .agg(F.sum("quantity_kg").alias("kg")))
    # A forecast without a product is for all of them.
    days = daily.where("product_type is not null").unionByName(
        daily.groupBy("market_key", F.lit(None).cast("string").alias("product_type"), "sale_date").agg(F.sum("kg").alias("kg")))
    d = days.select(F.col("market_key").alias("m"), F.col("product_type").alias("p"), "sale_date", "kg")
    last = sales.agg(F.max("sale_date").alias("last"))
    judged = (advised.join(d, (F.col("market_key") == F.col("m")) & F.col("product_type").eqNullSafe(F.col("p"))
                           & (F.col("target_date") == F.col("sale_date")), "left").crossJoin(F.broadcast(last)))
    sold, stock, past = F.coalesce("kg", F.lit(0)), F.col("recommended_stock"), F.col("target_date") <= F.col("last")
    keys = ["market_key", "month"]
    advice = judged.groupBy("market_key", month_start("target_date").alias("month")).agg(
        F.count(F.lit(1)).alias("recommendations"), F.avg(stock.cast("double")).alias("avg_recommended"),
        F.count_if(past & (stock < sold)).alias("understocked"),
        F.count_if(past & (stock > F.lit(OVERSTOCK_RATIO).cast("decimal(3,2)") * sold)).alias("overstocked"))
    monthly = daily.groupBy("market_key", month_start("sale_date").alias("month")).agg(F.sum("kg").alias("total"))
    total = F.coalesce("total", F.lit(0)).cast("decimal(20,2)")
    none = F.lit(0).cast("bigint")
    return monthly.join(advice, keys, "full").select(
        *keys, total.alias("total_sales"), F.coalesce("recommendations", none).alias("recommendations"), "avg_recommended",
        F.when(F.col("avg_recommended") != 0, total.cast("double") / F.col("avg_recommended")).alias("turnover"),
        F.coalesce("understocked", none).alias("understocked"), F.coalesce("overstocked", none).alias("overstocked"))


def transfer_plan(recs: DataFrame, preds: DataFrame) -> DataFrame:
    """How much each short market gets from which market with a surplus, and what must be ordered (no giving market).

    Shortages and surpluses of a product are laid end to end, each largest first. Every stretch between two ends belongs to
    one shortage and one surplus, so the plan has no more rows than there are markets, and no pairs are formed.
    """
    of = (preds.where("market_location is not null and product_type is not null")
          .select(F.col("id").alias("prediction_id"), market_key().alias("market"), "product_type"))
    newest = (recs.where("current_stock > 0").join(of, "prediction_id").groupBy("product_type", "market")
              .agg(F.max_by(F.col("recommended_stock") - F.col("current_stock"), F.struct("created_at", "id")).alias("gap")))
    kg = F.abs("gap").cast("decimal(20,2)")
    short = F.col("gap") > 0
    line = Window.partitionBy("product_type", "short").orderBy(F.desc("kg"), "market").rowsBetween(Window.unboundedPreceding, 0)
    ends = (newest.where("gap <> 0").select("product_type", "market", short.alias("short"), kg.alias("kg"))
            .withColumn("end", F.sum("kg").over(line)).groupBy("product_type", "end")
            .agg(F.max(F.when(F.col("short"), F.col("market"))).alias("to"), F.max(F.when(~F.col("short"), F.col("market"))).alias("from")))
    along = Window.partitionBy("product_type").orderBy("end")
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    return ends.select(
        "product_type", F.first("from", ignorenulls=True).over(onward).alias("from_market"),
        F.first("to", ignorenulls=True).over(onward).alias("to_market"),
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).cast("decimal(20,2)").alias("kg"),
    ).where("to_market is not null")


BUFFERS = (0, 5, 10, 15, 20, 25, 30)


def replay_buffers(features: DataFrame, buffers=BUFFERS) -> DataFrame:
    """What each series would have sold and missed had stock been filled up to the forecast plus a buffer on every sale day.

    ``features`` are training features. Stock left after a day is ``max(0, max(stock, level) - qty)``. With all
    quantities up to that day added, this is a running maximum, so one window plays every buffer through.
    """
    exact = "decimal(30,8)"
    w = series_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    demand = F.greatest(F.lit(float(DEMAND_FLOOR)), stand_in_model(F.col("lag_1"), F.col("roll_7"), F.col("ema"), F.lit(0)))
    days = features.where("market_key is not null").select(
        *SERIES_KEYS, "sale_date", F.col("qty").cast(exact).alias("qty"), demand.alias("demand"))
    days = days.withColumn("past", F.coalesce(F.sum("qty").over(before), F.lit(0)).cast(exact))
    level = {b: (F.lit(1 + b / 100) * F.col("demand")).cast(exact) for b in buffers}
    # Without stock, the sum of stock and past quantities is that of the quantities alone.
    reached = {b: F.max(F.greatest(F.col("past") + F.col("qty"), F.col("past") + level[b])).over(before) for b in buffers}
    plays = F.array(*[F.struct(F.lit(b).cast("int").alias("buffer"), level[b].alias("level"),
                               F.coalesce(reached[b] - F.col("past"), F.lit(0)).cast(exact).alias("carried")) for b in buffers])
    played = days.withColumn("plays", plays).select(*SERIES_KEYS, "qty", F.explode("plays").alias("p")).select(
        *SERIES_KEYS, "p.buffer", "qty", "p.carried", F.greatest("p.level", "p.carried").alias("stock"))
    sold = F.least("stock", "qty")
    total = lambda c: F.sum(c).cast("double")
    return played.groupBy(*SERIES_KEYS, "buffer").agg(
        F.count(F.lit(1)).alias("days"), total(F.col("stock") - F.col("carried")).alias("ordered_kg"), total(sold).alias("sold_kg"),
        total(F.col("qty") - sold).alias("lost_kg"), F.count_if(F.col("qty") - sold >= 0.005).alias("short_days"),
        (total(F.col("stock") - sold) / F.count(F.lit(1))).alias("mean_left"))
