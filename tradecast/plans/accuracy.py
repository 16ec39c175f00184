"""Back-filling actual demand of past forecasts and tracking their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradecast.functions.columns import market_key


def _daily_rollups(sales: DataFrame) -> DataFrame:
    """Daily quantity per (market, product), per market, per product and overall.

    ``all_m`` / ``all_p`` mark rows summed over every market / product. All
    four come from one small daily aggregate of the ledger.
    """
    base = (sales.withColumn("mk", market_key())
            .groupBy("mk", F.col("product_type").alias("pk"), "sale_date").agg(F.sum("quantity_kg").alias("q")))
    per = base.select("mk", "pk", F.lit(False).alias("all_m"), F.lit(False).alias("all_p"), "sale_date", "q")
    by_market = (base.groupBy("mk", "sale_date").agg(F.sum("q").alias("q"))
                 .select("mk", F.lit(None).cast("string").alias("pk"), F.lit(False).alias("all_m"),
                         F.lit(True).alias("all_p"), "sale_date", "q"))
    by_product = (base.groupBy("pk", "sale_date").agg(F.sum("q").alias("q"))
                  .select(F.lit(None).cast("string").alias("mk"), "pk", F.lit(True).alias("all_m"),
                          F.lit(False).alias("all_p"), "sale_date", "q"))
    overall = (base.groupBy("sale_date").agg(F.sum("q").alias("q"))
               .select(F.lit(None).cast("string").alias("mk"), F.lit(None).cast("string").alias("pk"),
                       F.lit(True).alias("all_m"), F.lit(True).alias("all_p"), "sale_date", "q"))
    return per.unionByName(by_market).unionByName(by_product).unionByName(overall)


def backfill(preds: DataFrame, sales: DataFrame, as_of, carried: tuple[str, ...] = ()) -> DataFrame:
    """Actual demand and accuracy score of every forecast with target_date before ``as_of``.

    A null market or product on the forecast matches every value; no sales
    means 0 and a null score. ``carried`` columns of the forecast are kept.
    """
    due = (preds.filter(F.col("target_date") < F.lit(as_of).cast("date"))
           .select("id", "target_date", "predicted_demand", "model_used", *carried,
                   market_key().alias("_mk"), F.col("product_type").alias("_pk"),
                   F.col("market_location").isNull().alias("_am"), F.col("product_type").isNull().alias("_ap")))
    days = _daily_rollups(sales)
    cond = [due._mk.eqNullSafe(days.mk), due._pk.eqNullSafe(days.pk), due._am == days.all_m,
            due._ap == days.all_p, due.target_date == days.sale_date]
    j = due.join(days, cond, "left")
    actual = F.coalesce(F.col("q"), F.lit(0)).cast("decimal(20,2)")
    d = F.col("predicted_demand")
    score = F.greatest(F.lit(0), F.lit(100) * (F.lit(1) - F.abs(d - actual) / actual))
    return j.select("id", "target_date", "model_used", "predicted_demand", *carried, actual.alias("actual_demand"),
                    F.when(actual != 0, F.round(score, 2)).cast("decimal(5,2)").alias("accuracy_score"))


def merge_backfill(preds: DataFrame, filled: DataFrame) -> DataFrame:
    """The predictions table with actual demand and accuracy filled where known."""
    f = filled.select(F.col("id").alias("_id"), F.col("actual_demand").alias("_a"),
                      F.col("accuracy_score").alias("_s"))
    j = preds.join(f, preds.id == f._id, "left")
    cols = []
    for c in preds.columns:
        if c == "actual_demand":
            cols.append(F.coalesce(F.col("_a").try_cast("decimal(10,2)"), preds[c]).alias(c))
        elif c == "accuracy_score":
            cols.append(F.coalesce(F.col("_s"), preds[c]).alias(c))
        else:
            cols.append(preds[c])
    return j.select(*cols)


def by_month(filled: DataFrame) -> DataFrame:
    """Forecast error per target month and model: n, MAE, RMSE, bias and R²."""
    p = F.col("predicted_demand").cast("double")
    a = F.col("actual_demand").cast("double")
    g = (filled.groupBy(F.trunc("target_date", "month").alias("month"), "model_used")
         .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(p - a)).alias("mae"),
              F.sqrt(F.avg((p - a) * (p - a))).alias("rmse"), F.avg(p - a).alias("bias"),
              F.sum((a - p) * (a - p)).alias("_sse"), F.var_pop(a).alias("_var")))
    sst = F.col("_var") * F.col("n")
    return g.select("month", "model_used", "n", "mae", "rmse", "bias",
                    F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def drift_alerts(filled: DataFrame, months: int = 6, factor: float = 1.25) -> DataFrame:
    """Months in which a model's error is more than ``factor`` times that of its ``months`` months before.

    Every forecast weighs alike. Later months never change an alert.
    """
    error = (F.col("predicted_demand") - F.col("actual_demand")).cast("double")
    monthly = (filled.groupBy("model_used", F.trunc("target_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("squares")))
    # One row for each month of a model.
    before = (Window.partitionBy("model_used").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-months, -1))
    return monthly.select(
        "model_used", "month", "n", F.sqrt(F.col("squares") / F.col("n")).alias("rmse"),
        F.sqrt(F.sum("squares").over(before) / F.sum("n").over(before)).alias("trailing_rmse")
    ).where(F.col("rmse") > F.lit(factor) * F.col("trailing_rmse"))


def interval_hits(filled: DataFrame) -> DataFrame:
    """How often actual demand fell inside the forecast interval, for each confidence level."""
    lower, upper, actual = F.col("lower_bound"), F.col("upper_bound"), F.col("actual_demand")
    missing = lower.isNull() | upper.isNull()
    counts = filled.groupBy("confidence_level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(missing).alias("no_interval"),
        F.count_if(~missing & actual.between(lower, upper)).alias("inside"),
        F.count_if(~missing & (actual < lower)).alias("below"),
        F.count_if(~missing & (actual >= lower) & (actual > upper)).alias("above"))
    judged = F.col("n") - F.col("no_interval")
    return counts.withColumn("hit_pct", F.when(judged > 0, F.lit(100.0) * F.col("inside") / judged))
