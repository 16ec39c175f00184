"""Approximate quartiles keep their rank promise; exact quantiles and profiles match pandas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradecast import jobs
from tradecast.operators import stats
from tradecast.sources.tables import Tables


def test_approx_quartiles_rank_error(spark, sf001):
    got = {r.market_key: r for r in jobs.approx_series_quartiles(spark, sf001).collect()}
    sales = Tables(spark, sf001).sugar_sales.select(
        F.lower(F.trim("market_location")).alias("k"), F.col("quantity_kg").cast("double").alias("q")).toPandas()
    for key, grp in sales.groupby("k"):
        q = np.sort(grp.q.to_numpy())
        r = got[key]
        assert r.n == len(q)
        assert q[0] <= r.p25 <= r.p50 <= r.p75 <= q[-1]
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = np.searchsorted(q, v, side="left")
            hi = np.searchsorted(q, v, side="right")
            target = p * len(q)
            assert lo - 0.01 * len(q) - 1 <= target <= hi + 0.01 * len(q) + 1


def test_exact_quantiles_match_numpy(spark):
    values = [float(x) for x in np.random.default_rng(5).normal(size=1001)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").repartition(7)
    got = stats.exact_quantiles(df, ["v"], [0.25, 0.5, 0.75])["v"]
    assert got == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])), rel=1e-12)


@pytest.mark.parametrize("collected", [1, 40, 5000])
def test_quantiles_narrow_down_to_few_values(spark, collected):
    rng = np.random.default_rng(collected)
    columns = {"even": rng.normal(size=30_000), "hot": np.where(rng.random(30_000) < 0.6, 7.0, rng.integers(0, 15, 30_000)),
               "two": np.repeat([1.0, 2.0], 15_000), "one": np.full(30_000, 3.0)}
    df = spark.createDataFrame(list(zip(*[c.tolist() for c in columns.values()], [None] * 30_000, strict=True)),
                               ", ".join(f"{c} double" for c in [*columns, "none"]))
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = stats.exact_quantiles(df, [*columns, "none"], probs, collected)
    for name, values in columns.items():
        assert got[name] == pytest.approx(list(np.quantile(values, probs)), rel=1e-12), name
    assert got["none"] == [None] * 5


def test_profile_matches_pandas(spark, sf0001):
    got = {r.column_name: r for r in jobs.data_profile(spark, sf0001).collect()}
    pdf = Tables(spark, sf0001).sugar_sales.toPandas()
    q = pdf.quantity_kg.astype(float)
    r = got["quantity_kg"]
    assert (r.rows, r.columns, r.nulls, r["count"]) == (len(pdf), 13, 0, len(pdf))
    assert r.mean == pytest.approx(q.mean()) and r.std == pytest.approx(q.std())
    assert (r.p25, r.p50, r.p75) == pytest.approx(tuple(q.quantile([0.25, 0.5, 0.75])))
    assert got["notes"].nulls == int(pdf.notes.isna().sum())
