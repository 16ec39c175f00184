"""Figures of saved reports, for any period, from one small table of days.

Totals come from running sums: those up to a period's end less those before its start.
The highest and lowest day come from a table of extremes over runs of 1, 2, 4 and so on
days: two runs of the same length, which may overlap, cover any period. So a report looks up four
days, however long its period is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradecast.functions.columns import revenue
from tradecast.session import write_snapshot

SUMS = ["quantity", "revenue", "scores", "scored"]


def day_table(sales: DataFrame, accuracy: DataFrame, folder: str) -> DataFrame:
    """One row for each day with sales or scored forecasts, in order, with running sums and extremes.

    ``accuracy`` has ``target_date`` and ``accuracy_score``. The table has at most as many rows as the
    calendar has days, so ordering it takes one small task.
    """
    sold = sales.where("sale_date is not null").groupBy(F.col("sale_date").alias("day")).agg(
        F.sum("quantity_kg").alias("quantity"), F.sum(revenue()).alias("revenue"))
    scored = accuracy.where("accuracy_score is not null").groupBy(F.col("target_date").alias("day")).agg(
        F.sum("accuracy_score").alias("scores"), F.count("accuracy_score").alias("scored"))
    daily = write_snapshot(sold.join(scored, "day", "full"), f"{folder}/days")
    order = Window.orderBy("day")
    days = daily.withColumns({
        "place": F.row_number().over(order), "next_day": F.lead("day").over(order),
        **{f"{c}_to": F.coalesce(F.sum(c).over(order), F.lit(0)) for c in SUMS},
        # Ties go to the earliest day.
        "high_0": F.when(F.col("quantity").isNotNull(), F.struct("quantity", (-F.unix_date("day")).alias("n"))),
        "low_0": F.when(F.col("quantity").isNotNull(), F.struct("quantity", F.unix_date("day").alias("n")))})
    levels = max(1, daily.count()).bit_length()
    for k in range(1, levels):
        half = 1 << (k - 1)
        days = days.withColumns({f"high_{k}": F.greatest(f"high_{k - 1}", F.lead(f"high_{k - 1}", half).over(order)),
                                 f"low_{k}": F.least(f"low_{k - 1}", F.lead(f"low_{k - 1}", half).over(order))})
    return write_snapshot(days.select(
        "place", "day", "next_day", *[f"{c}_to" for c in SUMS],
        F.array(*[f"high_{k}" for k in range(levels)]).alias("high"), F.array(*[f"low_{k}" for k in range(levels)]).alias("low")),
        f"{folder}/day_extremes")


def period_figures(periods: DataFrame, days: DataFrame) -> DataFrame:
    """``periods`` (id, period_start, period_end) with totals, highest and lowest day and mean accuracy.

    Both ends belong to the period. One that ends before it starts, or lacks an end, holds nothing.
    """
    # For every date the latest day of the table that is not after it.
    dates = days.select("place", *[f"{c}_to" for c in SUMS], F.explode(
        F.sequence("day", F.coalesce(F.date_sub("next_day", 1), "day"))).alias("date"))
    last = days.agg(F.max("day").alias("last_day"))

    def upto(name: str) -> DataFrame:
        return dates.select(F.col("date").alias(f"{name}_date"), F.struct("place", *[f"{c}_to" for c in SUMS]).alias(name))

    found = (periods.crossJoin(F.broadcast(last))
             .withColumns({"before_date": F.least(F.date_sub("period_start", 1), "last_day"),
                           "through_date": F.when(F.col("period_start").isNotNull(), F.when(F.col("period_end").isNotNull(),
                                                                                            F.least("period_end", "last_day")))})
             .join(upto("before"), "before_date", "left").join(upto("through"), "through_date", "left"))
    start, end = F.coalesce("before.place", F.lit(0)), F.coalesce("through.place", F.lit(0))
    found = found.withColumns({"n": F.greatest(end - start, F.lit(0)), "first": start + 1})
    found = found.withColumn("level", F.length(F.bin("n")).cast("int") - 1).withColumn(
        "second", F.col("through.place") - F.pow(F.lit(2.0), "level").cast("int") + 1)
    for side in ("first", "second"):
        runs = days.select(F.col("place").alias(side), F.struct("high", "low").alias(f"{side}_run"))
        found = found.join(runs, side, "left")

    def extreme(best, name: str):
        return F.when(F.col("n") > 0, best(*[F.get(F.col(f"{side}_run.{name}"), F.col("level")) for side in ("first", "second")]))

    def total(name: str):
        return F.when(F.col("n") > 0, F.col(f"through.{name}_to") - F.coalesce(f"before.{name}_to", F.lit(0))).otherwise(0)

    found = found.withColumns({"high": extreme(F.greatest, "high"), "low": extreme(F.least, "low")})
    return found.select("id", total("quantity").cast("decimal(24,2)").alias("ledger_sales"),
                        total("revenue").cast("decimal(28,2)").alias("ledger_revenue"),
                        F.date_from_unix_date(-F.col("high.n")).alias("peak_demand_date"),
                        F.col("high.quantity").cast("decimal(20,2)").alias("peak_demand_qty"),
                        F.date_from_unix_date("low.n").alias("low_demand_date"),
                        F.col("low.quantity").cast("decimal(20,2)").alias("low_demand_qty"),
                        F.when(total("scored") > 0, total("scores").cast("double") / total("scored"))
                        .alias("avg_prediction_accuracy"))


FILLED = ["peak_demand_date", "peak_demand_qty", "low_demand_date", "low_demand_qty", "avg_prediction_accuracy"]


def complete_reports(reports: DataFrame, sales: DataFrame, accuracy: DataFrame, folder: str) -> DataFrame:
    """Write ``saved_reports`` with its peak, low and accuracy columns filled, and compare its totals with the ledger.

    A figure too large for its stored column stays empty there; the returned one is whole.
    """
    days = day_table(sales, accuracy, folder)
    figures = write_snapshot(period_figures(reports.select("id", "period_start", "period_end"), days), f"{folder}/figures")
    found = figures.select("id", *[F.col(c).alias(f"new_{c}") for c in FILLED])
    (reports.join(found, "id", "left")
     .select(*[F.col(f"new_{c}").try_cast(reports.schema[c].dataType).alias(c) if c in FILLED else F.col(c) for c in reports.columns])
     .write.parquet(f"{folder}/saved_reports"))
    return reports.select("id", "total_sales", "total_revenue").join(figures, "id").select(
        "id", "ledger_sales", "ledger_revenue", (F.col("total_sales") - F.col("ledger_sales")).cast("decimal(24,2)").alias("sales_diff"),
        (F.col("total_revenue") - F.col("ledger_revenue")).cast("decimal(28,2)").alias("revenue_diff"), *FILLED)
