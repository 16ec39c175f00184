"""Ledger reports: monthly, yearly, rolling, seasonal and weekly.

Every monthly or yearly report derives from one aggregate of the ledger by
(keys, month, season). That aggregate holds sums, counts, minima and maxima;
it is at most keys x months x seasons rows however large the ledger grows,
so all later steps (peaks, shares, growth, totals) run on a small table and
the ledger is scanned and shuffled once, after a map-side partial aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradecast.functions.columns import mean_of, month_start, pct_change, revenue
from tradecast.schemas import SEASONS

DEFAULT_SEASON = "dry"


def year_filter(sales: DataFrame, year) -> DataFrame:
    """Rows of one calendar year, or all rows for ``'all'`` / ``None``.

    Written as a date range so Parquet row groups outside the year are skipped.
    """
    if year is None or str(year).lower() == "all":
        return sales
    y = int(year)
    return sales.filter(F.col("sale_date").between(F.lit(_dt.date(y, 1, 1)), F.lit(_dt.date(y, 12, 31))))


def month_season_base(sales: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The shared aggregate: one row per (keys, month, season)."""
    return (
        sales.select(*keys, month_start("sale_date").alias("month"), "season",
                     "quantity_kg", "price_per_kg", revenue().alias("revenue"))
        .groupBy(*keys, "month", "season")
        .agg(
            F.sum("quantity_kg").alias("total_sales"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("price_per_kg").alias("price_sum"),
            F.count("price_per_kg").alias("price_count"),
            F.count(F.lit(1)).alias("record_count"),
            F.max("quantity_kg").alias("peak_sales"),
            F.min("quantity_kg").alias("low_sales"),
        )
    )


def roll_months(base: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Collapse the season level of the base: one row per (keys, month).

    ``season`` is the value with the most rows in the month, ties to the
    alphabetically first; ``''`` is a value, null is not. A month without any
    season value gets the default season.
    """
    return (
        base.groupBy(*keys, "month")
        .agg(
            F.sum("total_sales").alias("total_sales"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("price_sum").alias("price_sum"),
            F.sum("price_count").alias("price_count"),
            F.sum("record_count").alias("record_count"),
            F.max("peak_sales").alias("peak_sales"),
            F.min("low_sales").alias("low_sales"),
            F.min(F.when(F.col("season").isNotNull(),
                         F.struct((-F.col("record_count")).alias("n"), F.col("season").alias("s"))))
            .alias("_dominant"),
        )
        .withColumn("season", F.coalesce(F.col("_dominant.s"), F.lit(DEFAULT_SEASON)))
        .drop("_dominant")
    )


def _money(df: DataFrame) -> DataFrame:
    return (df.withColumn("total_sales", F.col("total_sales").cast("decimal(20,2)"))
              .withColumn("total_revenue", F.col("total_revenue").cast("decimal(22,2)")))


def market_product_monthly(sales: DataFrame) -> DataFrame:
    """Monthly aggregate per market and product as stored (no key folding)."""
    keys = ("market_location", "product_type")
    monthly = roll_months(month_season_base(sales, keys), keys)
    return _money(monthly).select(
        *keys, "month", "total_sales", "total_revenue",
        F.col("price_sum").cast("decimal(20,2)").alias("price_sum"),
        F.col("record_count").cast("bigint").alias("record_count"),
        "peak_sales", "low_sales", "season",
    )


def flag_peak(monthly: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``peak`` is true for every month equal to the maximum total, if that is above 0."""
    top = monthly.groupBy(*keys).agg(F.max("total_sales").alias("_max"))
    joined = monthly.join(F.broadcast(top), list(keys), "left") if keys else monthly.crossJoin(F.broadcast(top))
    return (joined.withColumn("peak", F.coalesce((F.col("_max") > 0) & (F.col("total_sales") == F.col("_max")),
                                                   F.lit(False)))
            .drop("_max"))


def monthly_sales_report(sales: DataFrame, year="all") -> DataFrame:
    """One row per calendar month with sales, for one year or for all years."""
    monthly = roll_months(month_season_base(year_filter(sales, year)))
    out = flag_peak(_money(monthly))
    return out.select(
        F.date_format("month", "yyyy-MM").alias("period"),
        F.date_format("month", "MMM yyyy").alias("label"),
        "total_sales", "total_revenue",
        mean_of(F.col("price_sum"), F.col("price_count")).alias("avg_price"),
        "peak_sales", "low_sales",
        F.col("record_count").cast("bigint").alias("record_count"),
        "season", "peak",
    )


def monthly_report_view(sales: DataFrame, year="all", start=None, end=None) -> DataFrame:
    """Monthly report trimmed to months whose first day is in [start, end].

    Peaks are flagged before trimming; month-over-month change compares with
    the previous kept month; the share is of the kept total; a ``TOTAL`` row
    follows with the mean of the kept months' mean prices.
    """
    report = monthly_sales_report(sales, year).withColumn("_month", F.to_date(F.concat("period", F.lit("-01"))))
    if start is not None:
        report = report.filter(F.col("_month") >= F.lit(start).cast("date"))
    if end is not None:
        report = report.filter(F.col("_month") <= F.lit(end).cast("date"))
    # At most twelve months a year: a single ordered window is bounded.
    w = Window.orderBy("_month")
    total = report.agg(F.sum("total_sales").alias("_sum"), F.sum("total_revenue").alias("_rev"),
                       F.avg("avg_price").alias("_price"))
    rows = (
        report.crossJoin(F.broadcast(total))
        .withColumn("mom_pct", pct_change(F.col("total_sales"), F.lag("total_sales").over(w)))
        .withColumn("share_pct", F.when(F.col("_sum") != 0,
                                        F.round(F.col("total_sales").cast("double") * 100.0
                                                / F.col("_sum").cast("double"), 1)).otherwise(F.lit(0.0)))
        .select("period", "total_sales", "total_revenue", "avg_price", "peak", "mom_pct", "share_pct")
    )
    totals = total.select(
        F.lit("TOTAL").alias("period"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(20,2)").alias("total_sales"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.col("_price").alias("avg_price"),
        F.lit(False).alias("peak"),
        F.lit(None).cast("double").alias("mom_pct"),
        F.when(F.coalesce(F.col("_sum"), F.lit(0)) != 0, F.lit(100.0)).otherwise(F.lit(0.0)).alias("share_pct"),
    )
    return rows.unionByName(totals)


def yearly_sales_report(sales: DataFrame) -> DataFrame:
    """Per-year totals with the peak month and year-over-year change."""
    monthly = roll_months(month_season_base(sales))
    yearly = (
        monthly.groupBy(F.year("month").alias("year"))
        .agg(
            F.sum("total_sales").alias("total_sales"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("price_sum").alias("price_sum"),
            F.sum("price_count").alias("price_count"),
            F.sum("record_count").alias("record_count"),
            F.min(F.struct((-F.col("total_sales")).alias("n"), F.col("month").alias("m"))).alias("_peak"),
        )
    )
    # One row per year: a single ordered window is bounded.
    w = Window.orderBy("year")
    return _money(yearly).select(
        F.col("year").cast("int").alias("year"),
        "total_sales", "total_revenue",
        mean_of(F.col("price_sum"), F.col("price_count")).alias("avg_price"),
        F.col("record_count").cast("bigint").alias("record_count"),
        F.date_format("_peak.m", "MMM").alias("peak_month"),
        (-F.col("_peak.n")).cast("decimal(20,2)").alias("peak_qty"),
        pct_change(F.col("total_sales"), F.lag("total_sales").over(w)).alias("yoy_sales_pct"),
        pct_change(F.col("total_revenue"), F.lag("total_revenue").over(w)).alias("yoy_revenue_pct"),
    )


def years_on_record(sales: DataFrame) -> DataFrame:
    """Distinct sale years, rank 1 for the latest."""
    years = sales.select(F.year("sale_date").alias("year")).distinct()
    return years.select(F.col("year").cast("int"),
                        F.row_number().over(Window.orderBy(F.col("year").desc())).cast("int").alias("rank"))


def rolling_twelve_month_summary(sales: DataFrame, months: int = 12) -> DataFrame:
    """The twelve calendar months ending at the latest sale against the twelve before.

    Both windows are sums of whole months of the shared aggregate, because the
    current window ends at the latest sale: no month after it has rows.
    """
    monthly = roll_months(month_season_base(sales))
    latest = sales.agg(F.max("sale_date").alias("L"))
    anchored = (
        monthly.crossJoin(F.broadcast(latest))
        .withColumn("_start", F.add_months(F.trunc("L", "month"), -(months - 1)))
        .withColumn("_prev", F.add_months(F.col("_start"), -months))
        .withColumn("_cur", F.col("month") >= F.col("_start"))
        .withColumn("_old", (F.col("month") >= F.col("_prev")) & (F.col("month") < F.col("_start")))
    )

    def window_sum(flag, c):
        return F.sum(F.when(F.col(flag), F.col(c)))

    agg = anchored.agg(
        window_sum("_cur", "total_sales").alias("cs"), window_sum("_old", "total_sales").alias("ps"),
        window_sum("_cur", "total_revenue").alias("cr"), window_sum("_old", "total_revenue").alias("pr"),
        window_sum("_cur", "price_sum").alias("cp"), window_sum("_old", "price_sum").alias("pp"),
        window_sum("_cur", "price_count").alias("cn"), window_sum("_old", "price_count").alias("pn"),
        F.min(F.when(F.col("_cur"), F.struct((-F.col("total_sales")).alias("n"), F.col("month").alias("m"))))
        .alias("_peak"),
    )
    latest_info = latest.select(
        "L", F.add_months(F.trunc("L", "month"), -(months - 1)).alias("_start"))
    row = latest_info.crossJoin(agg)
    cur_price = F.coalesce(mean_of(F.col("cp"), F.col("cn")), F.lit(0.0))
    prev_price = F.coalesce(mean_of(F.col("pp"), F.col("pn")), F.lit(0.0))
    has = F.col("L").isNotNull()

    def growth(cur, prev):
        return F.when(has, F.round(pct_change(cur, prev), 1))

    return row.select(
        has.alias("has_data"),
        F.when(has, F.concat(F.date_format("_start", "MMM yyyy"), F.lit(" - "),
                             F.date_format("L", "MMM yyyy"))).alias("window_label"),
        F.when(has, F.coalesce(F.col("cs"), F.lit(0))).cast("decimal(20,2)").alias("total_sales"),
        F.when(has, F.coalesce(F.col("cr"), F.lit(0))).cast("decimal(22,2)").alias("total_revenue"),
        F.when(has, cur_price).alias("avg_price"),
        F.when(has, F.date_format("_peak.m", "MMM yyyy")).alias("peak_label"),
        F.when(has, -F.col("_peak.n")).cast("decimal(20,2)").alias("peak_qty"),
        growth(F.coalesce(F.col("cs"), F.lit(0)), F.coalesce(F.col("ps"), F.lit(0))).alias("sales_growth_pct"),
        growth(F.coalesce(F.col("cr"), F.lit(0)), F.coalesce(F.col("pr"), F.lit(0))).alias("revenue_growth_pct"),
        growth(cur_price, prev_price).alias("price_growth_pct"),
    )


def season_breakdown(sales: DataFrame) -> DataFrame:
    """All-time quantity in each of the four seasons, zero-filled, with whole-percent shares."""
    per = (sales.filter(F.col("season").isin(SEASONS))
           .groupBy("season").agg(F.sum("quantity_kg").alias("q")))
    seasons = sales.sparkSession.createDataFrame([(s, i) for i, s in enumerate(SEASONS)], "season string, _o int")
    filled = seasons.join(F.broadcast(per), "season", "left").withColumn(
        "quantity", F.coalesce(F.col("q"), F.lit(0)).cast("decimal(20,2)"))
    total = filled.agg(F.sum("quantity").alias("_t"))
    return (filled.crossJoin(total)
            .select("season", "quantity",
                    F.when(F.col("_t") != 0, F.round(F.col("quantity") * 100 / F.col("_t"), 0))
                    .cast("int").alias("share_pct"), "_o")
            .orderBy("_o").drop("_o"))


def weekly_sales_summary(sales: DataFrame) -> DataFrame:
    """Weekly totals per market (as stored) with the change against the previous calendar week."""
    weekly = (
        sales.groupBy("market_location", F.date_trunc("week", "sale_date").cast("date").alias("week"))
        .agg(F.sum("quantity_kg").alias("total_sales"), F.count(F.lit(1)).alias("record_count"),
             F.sum("price_per_kg").alias("_ps"), F.count("price_per_kg").alias("_pn"))
    )
    prev = weekly.select(F.col("market_location").alias("_pm"), F.date_add("week", 7).alias("_pw"),
                         F.col("total_sales").alias("_prev"))
    return (
        weekly.join(prev, [F.col("market_location").eqNullSafe(F.col("_pm")), F.col("week") == F.col("_pw")],
                    "left")
        .select("market_location", "week",
                F.col("total_sales").cast("decimal(20,2)").alias("total_sales"),
                F.col("record_count").cast("bigint").alias("record_count"),
                mean_of(F.col("_ps"), F.col("_pn")).alias("avg_price"),
                pct_change(F.col("total_sales"), F.col("_prev")).alias("wow_pct"))
    )


def daily_totals(sales: DataFrame) -> DataFrame:
    """Summed quantity per sale date over the whole ledger."""
    return sales.groupBy("sale_date").agg(F.sum("quantity_kg").alias("qty"))


def peak_low_day_report(sales: DataFrame) -> DataFrame:
    """Per month, the highest and the lowest daily total (ties to the earliest day)."""
    days = daily_totals(sales)
    return (
        days.groupBy(month_start("sale_date").alias("month"))
        .agg(F.min(F.struct((-F.col("qty")).alias("q"), F.col("sale_date").alias("d"))).alias("_hi"),
             F.min(F.struct(F.col("qty").alias("q"), F.col("sale_date").alias("d"))).alias("_lo"))
        .select("month",
                F.col("_hi.d").alias("peak_demand_date"),
                (-F.col("_hi.q")).cast("decimal(20,2)").alias("peak_demand_qty"),
                F.col("_lo.d").alias("low_demand_date"),
                F.col("_lo.q").cast("decimal(20,2)").alias("low_demand_qty"))
    )


def peak_month(sales: DataFrame, start, end) -> DataFrame:
    """The month with the largest total within [start, end], ties to the earliest."""
    rows = sales.filter(F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    monthly = rows.groupBy(month_start("sale_date").alias("month")).agg(F.sum("quantity_kg").alias("q"))
    return monthly.agg(F.min(F.struct((-F.col("q")).alias("n"), F.col("month").alias("m"))).alias("p")).select(
        F.col("p.m").alias("month"), (-F.col("p.n")).alias("total_sales"))
