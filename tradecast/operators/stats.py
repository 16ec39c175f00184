"""Profiles, correlations, quantiles and repeat detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradecast.functions.columns import market_key

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


SKETCH_ACCURACY = 10_000
COLLECTED_VALUES = 20_000


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    collected: int = COLLECTED_VALUES) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns, with linear interpolation between closest ranks; None without values.

    A sketch brackets each wanted rank, and one scan counts the values below the bracket and inside it.
    This repeats within the brackets until each holds one distinct value, or at most ``collected`` rows, which then
    reach the driver as values with counts. All columns share every scan. Nothing is sorted
    as a whole, and rows with equal values are counted where they lie.
    """
    values = {c: F.col(c).cast("double") for c in columns}
    sizes = df.agg(*[F.count(v).alias(c) for c, v in values.items()], *[F.min(v).alias(f"{c}_low") for c, v in values.items()],
                   *[F.max(v).alias(f"{c}_high") for c, v in values.items()]).first().asDict()
    wanted = {(c, p): p * (sizes[c] - 1) for c in columns for p in probs if sizes[c]}
    # low, high, values below low, values from low to high
    brackets = {t: (sizes[f"{t[0]}_low"], sizes[f"{t[0]}_high"], 0, sizes[t[0]]) for t in wanted}
    while wide := {t: b for t, b in brackets.items() if b[0] < b[1] and b[3] > collected}:
        shares = {}
        for i, (t, (low, high, below, inside)) in enumerate(wide.items()):
            share = [(wanted[t] - below) / inside - 2 / SKETCH_ACCURACY, (wanted[t] - below + 1) / inside + 2 / SKETCH_ACCURACY]
            v = values[t[0]]
            shares[t] = F.percentile_approx(F.when(v.between(low, high), v), [min(1.0, max(0.0, s)) for s in share],
                                            SKETCH_ACCURACY).alias(str(i))
        found = dict(zip(wide, df.agg(*shares.values()).first(), strict=True))
        counts = df.agg(*[c for t, (low, high) in found.items() for v in [values[t[0]]]
                          for c in (F.count_if(v < low), F.count_if(v.between(low, high)))]).first()
        for i, (t, (low, high)) in enumerate(found.items()):
            below, inside = counts[2 * i], counts[2 * i + 1]
            old_low, old_high, old_below, old_inside = wide[t]
            first, last = math.floor(wanted[t]), math.ceil(wanted[t])
            if below <= first and last < below + inside and inside < old_inside:
                brackets[t] = (low, high, below, inside)
            elif last < below:
                brackets[t] = (old_low, math.nextafter(low, -math.inf), old_below, below - old_below)
            elif first >= below + inside:
                brackets[t] = (math.nextafter(high, math.inf), old_high, below + inside, old_below + old_inside - below - inside)
            else:
                # The two ranks lie on both sides of an edge, or the bracket holds few distinct values.
                brackets[t] = (old_low, old_high, old_below, old_inside)
                collected = max(collected, old_inside)
    open_ = [t for t, b in brackets.items() if b[0] < b[1]]
    lists = {t: [] for t in open_}
    if open_:
        tagged = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.when(values[t[0]].between(*brackets[t][:2]), values[t[0]])
                                              .alias("v")) for i, t in enumerate(open_)]))
        for r in (df.select(tagged.alias("t")).where("t.v is not null").groupBy("t.i", "t.v").count().orderBy("i", "v").collect()):
            lists[open_[r["i"]]].append((r["v"], r["count"]))

    def at(target, rank: int) -> float:
        low, _, below, _ = brackets[target]
        for value, n in lists.get(target, []):
            below += n
            if rank < below:
                return value
        return low

    def quantile(target) -> float | None:
        if target not in wanted:
            return None
        rank = wanted[target]
        low, high = at(target, math.floor(rank)), at(target, math.ceil(rank))
        return low + (rank - math.floor(rank)) * (high - low)

    return {c: [quantile((c, p)) for p in probs] for c in columns}


def data_profile(df: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """One row per column: row and column counts, nulls and numeric summaries.

    Counts, means and deviations come from a single aggregate; quartiles are
    exact (``exact_quantiles``).
    """
    spark = df.sparkSession
    cols = df.columns
    if numeric is None:
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        exprs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
    for c in numeric:
        v = F.col(c).cast("double")
        exprs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                  F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    stats = df.agg(*exprs).first().asDict()
    quartiles = exact_quantiles(df, numeric, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        rec = {"column_name": c, "rows": stats["_rows"], "columns": len(cols), "nulls": stats[f"{c}__nulls"],
               "count": None, "mean": None, "std": None, "min": None, "p25": None, "p50": None, "p75": None,
               "max": None}
        if c in numeric:
            q = quartiles[c]
            std = stats[f"{c}__std"]
            rec.update({"count": stats[f"{c}__count"], "mean": stats[f"{c}__mean"],
                        "std": None if std is None or (isinstance(std, float) and math.isnan(std)) else std,
                        "min": stats[f"{c}__min"], "p25": q[0], "p50": q[1], "p75": q[2],
                        "max": stats[f"{c}__max"]})
        rows.append(rec)
    schema = ("column_name string, rows bigint, columns int, nulls bigint, count bigint, mean double, "
              "std double, min double, p25 double, p50 double, p75 double, max double")
    return spark.createDataFrame(rows, schema)


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``.

    Complete rows go through MLlib's distributed correlation (one tree
    aggregate of the Gram matrix, bounded by the number of columns). Columns
    with missing values are correlated pairwise over the rows where both are
    present. Null when either deviation is 0 or fewer than two rows; the
    diagonal is 1 otherwise.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    spark = df.sparkSession
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first().asDict()
    if any(nulls.values()):
        return _pairwise_correlations(df, columns)
    vec = VectorAssembler(inputCols=columns, outputCol="_v").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns]))
    n = vec.count()
    out = []
    if n >= 2:
        matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
        std = vec.select(Summarizer.std(F.col("_v")).alias("s")).first()["s"].toArray()
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            value = None
            if n >= 2 and std[i] > 0 and std[j] > 0:
                value = 1.0 if i == j else float(matrix[i][j])
                if math.isnan(value):
                    value = None
            out.append((a, b, value))
    return spark.createDataFrame(out, "a string, b string, corr double")


def _pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    entries = F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y")) for a, b in pairs]))
    long = df.select(entries.alias("e")).select("e.a", "e.b", "e.x", "e.y").filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("a", "b").agg(F.corr("x", "y").alias("_r"), F.stddev_samp("x").alias("_sx"),
                                     F.stddev_samp("y").alias("_sy"), F.count(F.lit(1)).alias("_n"))
    ok = (F.col("_n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    value = F.when(ok, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.col("_r")))
    half = agg.select("a", "b", value.alias("corr"))
    mirror = half.filter(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "corr")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "a string")
    grid = names.crossJoin(names.withColumnRenamed("a", "b"))
    return grid.join(half.unionByName(mirror), ["a", "b"], "left")


def approx_series_quartiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of single-sale quantity per market.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a market holding a third of the ledger costs no more memory
    than a small one. Rank error is at most n / accuracy.
    """
    q = F.col("quantity_kg").cast("double")
    return (sales.withColumn("market_key", market_key())
            .groupBy("market_key")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(q, [0.25, 0.5, 0.75], accuracy).alias("_q"))
            .select("market_key", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


REPEAT_FIELDS = ["sale_date", "quantity_kg", "price_per_kg", "market_location", "product_type",
                 "supplier_name", "season", "is_holiday", "recorded_by"]


def find_repeated_sales(sales: DataFrame, fields=REPEAT_FIELDS) -> DataFrame:
    """Ledger rows that share every business field with another row (null equals null).

    Groups are counted with a partial (map-side) aggregate over the fields,
    then joined back to their rows with null-safe keys; a group holding a
    large share of the ledger is split by adaptive skew-join handling rather
    than gathered into one window partition.
    """
    groups = (sales.groupBy(*fields)
              .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("group_id"))
              .filter(F.col("copies") >= 2))
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in fields], "copies", "group_id")
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in fields]
    return (sales.select("id", *fields).join(g, cond, "inner")
            .select("id", "group_id", F.col("copies").cast("bigint"), (F.col("id") == F.col("group_id")).alias("first")))
