"""What recent months will total once sales that are entered late have arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecast.functions.columns import month_start


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def estimate_recent_months(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Recorded and expected quantity of every month before ``as_of``, the first day of a month.

    Older months show by how much a month grows from one month after its sales to the next; a young month
    is raised by all the growth still ahead of it. After one aggregate by month and delay, all steps
    work on rows whose number the calendar bounds.
    """
    end = F.lit(as_of).cast("date")
    entered = F.coalesce(F.col("created_at").cast("date"), F.col("sale_date"))
    known = sales.where((F.col("sale_date") < end) & (entered < end))
    delay = F.greatest(_month_number(entered) - _month_number(F.col("sale_date")), F.lit(0))
    base = (known.groupBy(month_start().alias("month"), delay.alias("delay")).agg(F.sum("quantity_kg").alias("kg"))
            .withColumn("age", _month_number(end) - 1 - _month_number(F.col("month"))))
    # A cell counts towards the quantity after k months for k from its delay, and towards that one month later for k from
    # one less, both while the month is older than k. Steps up and down at those ends sum to the totals of every k.
    kg, none = F.col("kg"), F.lit(0).cast("decimal(20,2)")
    sooner = F.greatest(F.col("delay") - 1, F.lit(0))
    step = lambda k, now, later: F.struct(k.alias("age"), now.cast("decimal(30,2)").alias("now"), later.cast("decimal(30,2)").alias("later"))
    steps = F.array(step(F.col("delay"), kg, none), step(sooner, none, kg), step(F.col("age"), -kg, -kg))
    through = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    grown = (base.where(sooner < F.col("age")).select(F.explode(steps).alias("s")).groupBy("s.age")
             .agg(F.sum("s.now").alias("now"), F.sum("s.later").alias("later"))
             .select("age", F.sum("now").over(through).alias("now"), F.sum("later").over(through).alias("later"))
             .select("age", F.when(F.col("now") != 0, F.col("later").cast("double") / F.col("now").cast("double"))
                     .otherwise(1.0).alias("growth")))
    months = base.groupBy("month", "age").agg(F.sum("kg").cast("decimal(20,2)").alias("recorded"))
    ahead = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    rated = months.join(grown, "age", "full").withColumn("factor", F.product(F.coalesce("growth", F.lit(1.0))).over(ahead))
    return rated.where("month is not null").select(
        "month", F.col("age").cast("int").alias("age"), "recorded", "factor",
        (F.col("recorded").cast("double") * F.col("factor")).alias("estimated"))
