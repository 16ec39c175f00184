"""Daily series and their time-series transforms.

A series is all ledger rows of one (market_key, product_type). The ledger is
first reduced to one row per series and day (a partial + final aggregate),
so every window below partitions a table whose partitions are bounded by
the number of calendar days, not by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecast.functions.calendar import calendar_features
from tradecast.functions.columns import market_key, mean_of

SERIES_KEYS = ("market_key", "product_type")
LAGS = (1, 7, 14, 30, 60, 90)
ROLLING = (3, 7, 14)
EMA_SPAN = 14


def ema_ratio(span: int = EMA_SPAN) -> float:
    """Decay of the adjusted exponential mean: 1 - 2 / (span + 1)."""
    return 1.0 - 2.0 / (span + 1.0)


def join_keys(left: DataFrame, right: DataFrame, keys=SERIES_KEYS, how: str = "inner") -> DataFrame:
    """Join on series keys where null equals null (a null market or product is a series of its own)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_series_key(sales: DataFrame) -> DataFrame:
    return sales.withColumn("market_key", market_key("market_location"))


def daily_sales_series(sales: DataFrame) -> DataFrame:
    """One row per (market_key, product_type, sale_date): qty sum, mean price, row count."""
    return (
        with_series_key(sales)
        .groupBy(*SERIES_KEYS, "sale_date")
        .agg(F.sum("quantity_kg").alias("qty"),
             F.sum("price_per_kg").alias("_ps"), F.count("price_per_kg").alias("_pn"),
             F.count(F.lit(1)).alias("sales"))
        .select(*SERIES_KEYS, "sale_date", F.col("qty").cast("decimal(20,2)").alias("qty"),
                mean_of(F.col("_ps"), F.col("_pn")).alias("price"), F.col("sales").cast("bigint"))
    )


def daily_doubles(sales: DataFrame) -> DataFrame:
    """The daily series with qty and price as doubles, the modelling form."""
    return daily_sales_series(sales).select(
        *SERIES_KEYS, "sale_date", F.col("qty").cast("double").alias("qty"), "price")


def series_window(keys=SERIES_KEYS, order: str = "sale_date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def fill_daily_calendar(daily: DataFrame, end, keys=SERIES_KEYS, date_col: str = "sale_date") -> DataFrame:
    """One row per calendar day from each series' first day to ``end``.

    A day without sales carries the qty and price of the latest earlier day
    with sales (never zero) and is flagged ``is_filled``. Each real day
    expands to the run of days up to the next real day, so no per-series
    calendar table is built and joined.
    """
    end_lit = F.lit(end).cast("date")
    w = Window.partitionBy(*keys).orderBy(date_col)
    runs = (
        daily.filter(F.col(date_col) <= end_lit)
        .withColumn("_next", F.lead(date_col).over(w))
        .withColumn("_last", F.coalesce(F.date_sub("_next", 1), end_lit))
    )
    return runs.select(
        *keys,
        F.explode(F.sequence(F.col(date_col), F.col("_last"))).alias("day"),
        date_col, "qty", "price",
    ).select(*keys, "day", "qty", "price", (F.col("day") != F.col(date_col)).alias("is_filled"))


EMA_BLOCK = 512


def with_ema(daily: DataFrame, keys=SERIES_KEYS, span: int = EMA_SPAN, position: str = "trend") -> DataFrame:
    """Adds ``ema``: the adjusted exponential mean of all previous rows, ``sum(r^i q[t-1-i]) / sum(r^i)``.

    Rows are taken in blocks. Inside a block, a running sum with weights counted from the
    block's start gives every row its sum at the same cost, and the sum at the end of the block before
    is carried on. Rows further back weigh under r^512, about 1e-32, which a double cannot show.
    Missing quantities count in neither sum.
    """
    r = F.lit(ema_ratio(span))
    w = series_window(keys)
    offset = F.col(position) % EMA_BLOCK
    inside = Window.partitionBy(*keys, "_block").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    growing = F.pow(r, -offset)
    known = F.col("qty").isNotNull()
    sums = {"_num": F.when(known, F.col("qty") * growing).otherwise(0.0), "_den": F.when(known, growing).otherwise(0.0)}
    out = daily.withColumn("_block", F.floor(F.col(position) / EMA_BLOCK))
    out = out.withColumns({c: F.pow(r, offset) * F.sum(v).over(inside) for c, v in sums.items()})
    ends = F.when(offset == EMA_BLOCK - 1, F.struct("_num", "_den"))
    out = out.withColumn("_carry", F.last(ends, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    whole = {c: F.col(c) + F.pow(r, offset + 1) * F.coalesce(F.col(f"_carry.{c}"), F.lit(0.0)) for c in sums}
    out = out.withColumns(whole).withColumns({c: F.lag(c).over(w) for c in sums})
    return out.withColumn("ema", F.when(F.col("_den") > 0, F.col("_num") / F.col("_den"))).drop("_block", "_carry", *sums)


def training_features(daily: DataFrame, keys=SERIES_KEYS, lags=LAGS, windows=ROLLING,
                      span: int = EMA_SPAN, drop_incomplete: bool = True, richer: bool = False) -> DataFrame:
    """The 22 row-based features of each series day; qty is the target.

    With ``richer``, those of ``RICHER`` as well: more lags, deviations of the last rows, and their mean price.

    Lags and trailing means count rows, not days. Rows with any null feature
    (at least the first max(lags) of each series) are dropped.
    """
    w = series_window(keys)
    q = F.col("qty")
    daily = daily.withColumn("trend", (F.row_number().over(w) - 1).cast("int"))
    cols = {f"lag_{k}": F.lag(q, k).over(w) for k in lags}
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        cols[f"roll_{n}"] = F.when(F.count(q).over(frame) == n, F.avg(q).over(frame))
    if richer:
        cols |= {f"lag_{k}": F.lag(q, k).over(w) for k in (2, 3)}
        for n in windows:
            frame = w.rowsBetween(-n, -1)
            cols[f"std_{n}"] = F.when(F.count(q).over(frame) == n, F.stddev_samp(q).over(frame))
        frame = w.rowsBetween(-7, -1)
        cols["price_ma7"] = F.when(F.count("price").over(frame) == 7, F.avg("price").over(frame))
    prev_price = F.lag("price", 1).over(w)
    cols["_prev_price"] = prev_price
    out = with_ema(daily.withColumns(cols), keys, span)
    out = out.withColumn("momentum", F.col("lag_1") - F.col("lag_7")).withColumn(
        "price_change", F.when(F.col("_prev_price") != 0, F.col("price") / F.col("_prev_price") - 1.0)
    ).drop("_prev_price")
    out = calendar_features(out, "sale_date")
    ordered = [*keys, "sale_date", "qty", "price",
               *[f"lag_{k}" for k in lags], *[f"roll_{n}" for n in windows],
               "ema", "momentum", "price_change", "month", "day_of_week", "week_of_year", "quarter",
               "is_weekend", "month_sin", "month_cos", "day_of_week_sin", "day_of_week_cos", "trend", *(RICHER if richer else [])]
    out = out.select(*ordered)
    if drop_incomplete:
        out = out.dropna(subset=[c for c in ordered if c not in keys])
    return out


FEATURES = [*[f"lag_{k}" for k in LAGS], *[f"roll_{n}" for n in ROLLING], "ema", "momentum",
            "price_change", "month", "day_of_week", "week_of_year", "quarter", "is_weekend",
            "month_sin", "month_cos", "day_of_week_sin", "day_of_week_cos", "trend"]
RICHER = ["lag_2", "lag_3", *[f"std_{n}" for n in ROLLING], "price_ma7"]


def chronological_split(daily: DataFrame, ratio: float = 0.8, keys=SERIES_KEYS) -> DataFrame:
    """Position of each row in its series and whether it is in the first ``ratio`` (train)."""
    w = series_window(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return (daily.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("_n", n)
            .withColumn("part", F.when(F.col("position") < F.floor(F.col("_n") * F.lit(ratio)), "train")
                        .otherwise("test"))
            .drop("_n"))


def expanding_folds(train: DataFrame, n_splits: int = 5, keys=SERIES_KEYS) -> DataFrame:
    """Time-ordered folds over positions 0..n-1 of each series' train rows.

    With t = n // (n_splits + 1), fold i validates on the t positions from
    n - (n_splits - i) t and trains on every earlier position.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    sized = train.withColumn("_n", n).withColumn("_t", F.floor(F.col("_n") / (n_splits + 1)))
    folded = (sized.filter(F.col("_t") > 0)
              .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
              .withColumn("_start", F.col("_n") - (F.lit(n_splits) - F.col("fold")) * F.col("_t")))
    return (folded
            .withColumn("role", F.when(F.col("position") < F.col("_start"), "train")
                        .when(F.col("position") < F.col("_start") + F.col("_t"), "validate"))
            .filter(F.col("role").isNotNull())
            .drop("_n", "_t", "_start")
            .withColumn("fold", F.col("fold").cast("int")))


def iqr_bounds(train: DataFrame, k: float = 1.5, keys=SERIES_KEYS, value: str = "qty") -> DataFrame:
    """Per series Q1, Q3 (linear interpolation) and the ``k``-IQR bounds."""
    return (train.groupBy(*keys)
            .agg(F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
            .select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
            .withColumn("lower", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")))
            .withColumn("upper", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))))


def remove_outliers(train: DataFrame, bounds: DataFrame, keys=SERIES_KEYS, value: str = "qty") -> DataFrame:
    """Train rows within their series' bounds, inclusive."""
    return (join_keys(train, bounds.select(*keys, "lower", "upper"), keys)
            .filter(F.col(value).between(F.col("lower"), F.col("upper")))
            .drop("lower", "upper"))


def iqr_outlier_filter(daily: DataFrame, k: float = 1.5, ratio: float = 0.8) -> DataFrame:
    """Bounds from each series' train rows and the count of train rows kept and removed."""
    split = chronological_split(daily, ratio).filter(F.col("part") == "train")
    bounds = iqr_bounds(split, k)
    flagged = join_keys(split, bounds).withColumn(
        "_keep", F.col("qty").between(F.col("lower"), F.col("upper")))
    return (flagged.groupBy(*SERIES_KEYS, "q1", "q3", "lower", "upper")
            .agg(F.count_if("_keep").alias("kept"), F.count_if(~F.col("_keep")).alias("removed")))


def box_summary(daily: DataFrame, k: float = 1.5, ratio: float = 0.8) -> DataFrame:
    """Box-plot numbers of each series' train rows before and after outlier removal."""
    train = chronological_split(daily, ratio).filter(F.col("part") == "train")
    bounds = iqr_bounds(train, k)
    kept = remove_outliers(train, bounds)
    stages = (train.select(*SERIES_KEYS, "qty", F.lit("before").alias("stage"))
              .unionByName(kept.select(*SERIES_KEYS, "qty", F.lit("after").alias("stage"))))
    keys = [*SERIES_KEYS, "stage"]
    quart = (stages.groupBy(*keys)
             .agg(F.percentile("qty", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
             .select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3"))
             .withColumn("_lo", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")))
             .withColumn("_hi", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))))
    return (join_keys(stages, quart, keys)
            .groupBy(*keys, "q1", "median", "q3")
            .agg(F.min(F.when(F.col("qty") >= F.col("_lo"), F.col("qty"))).alias("whisker_low"),
                 F.max(F.when(F.col("qty") <= F.col("_hi"), F.col("qty"))).alias("whisker_high"),
                 F.count_if((F.col("qty") < F.col("_lo")) | (F.col("qty") > F.col("_hi"))).alias("outliers")))


def quantity_histogram(daily: DataFrame, bins: int = 30, keys=SERIES_KEYS, value: str = "qty") -> DataFrame:
    """Equal-width histogram per series from min to max, last bin closed, zero-filled."""
    v = F.col(value).cast("double")
    ranges = daily.groupBy(*keys).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = (join_keys(daily, ranges, keys)
              .withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
                          .otherwise(F.least(F.floor((v - F.col("_lo")) / w), F.lit(bins - 1)).cast("int")))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("_c")))
    grid = ranges.crossJoin(F.broadcast(daily.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))))
    return (join_keys(grid, binned, [*keys, "bin"], "left")
            .select(*keys, "bin",
                    (F.col("_lo") + F.col("bin") * w).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("count")))


def price_move_alerts(daily: DataFrame, threshold: float = 0.02, keys=SERIES_KEYS) -> DataFrame:
    """Days whose mean price moved more than ``threshold`` against the previous sale day."""
    w = series_window(keys)
    moved = (daily.withColumn("previous_date", F.lag("sale_date").over(w))
             .withColumn("previous_price", F.lag("price").over(w))
             .withColumn("change", F.when(F.col("previous_price") != 0,
                                          F.col("price") / F.col("previous_price") - 1.0)))
    return (moved.filter(F.abs("change") > threshold)
            .select(*keys, "sale_date", "previous_date", "previous_price", "price", "change",
                    F.when(F.col("change") > 0, "up").otherwise("down").alias("direction")))


def clean_series(df: DataFrame, keys=SERIES_KEYS, date: str = "date", required=("date", "quantity", "price"),
                 ) -> DataFrame:
    """Validate, de-duplicate, order and forward-fill a training table.

    A missing required column raises. Null dates drop the row; rows equal in
    every column are kept once; rows are ordered by date and then every other
    column ascending; each null takes the latest earlier non-null value of its
    column within the series (leading nulls stay). ``position`` is 0-based.

    Rows are sorted into ranges of about equal size and filled inside each; then the last
    known values go on to the next range of the series. So a series with much of
    the table is spread over many tasks.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"training table lacks required columns: {missing}")
    others = [c for c in df.columns if c not in keys and c != date]
    order = [F.col(date).asc(), *[F.col(c).asc_nulls_first() for c in others]]
    rows = df.filter(F.col(date).isNotNull()).dropDuplicates()
    # The ranges are stored, so that a row never changes its range when a task is repeated.
    ranged = rows.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy(*keys, "_range").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ranged.select(*keys, "_range", date, F.row_number().over(w).alias("_row"),
                           *[F.last(F.col(c), ignorenulls=True).over(running).alias(c) for c in others])
    # One row for each range of a series: how many rows it has, and its last known values.
    ends = filled.groupBy(*keys, "_range").agg(
        F.max("_row").alias("_rows"), *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_row"))).alias(c) for c in others])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                          *[F.last(F.col(c), ignorenulls=True).over(before).alias(f"_last_{c}") for c in others])
    return join_keys(filled, carried, (*keys, "_range")).select(
        *keys, date, *[F.coalesce(F.col(c), F.col(f"_last_{c}")).alias(c) for c in others],
        (F.col("_before") + F.col("_row") - 1).cast("int").alias("position"))
