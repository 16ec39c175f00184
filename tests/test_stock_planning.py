"""Buffers played through and holdout advice, against plain loops."""

import math
import random

import pytest

from tradecast import jobs
from tradecast.operators import curation, series
from tradecast.sources.tables import Tables


def test_buffers_match_a_day_by_day_replay(spark, odd):
    got = {(r.market_key, r.product_type, r.buffer): r for r in jobs.tune_safety_buffer(spark, odd).collect()}
    rows = series.training_features(series.daily_doubles(Tables(spark, odd).sugar_sales)).where("market_key is not null").collect()
    days = {}
    for r in sorted(rows, key=lambda r: r.sale_date):
        days.setdefault((r.market_key, r.product_type), []).append(r)
    assert days and set(got) == {(*s, b) for s in days for b in (0, 5, 10, 15, 20, 25, 30)}
    for (market, product, buffer), r in got.items():
        stock = ordered = sold = lost = left = 0.0
        short = 0
        for d in days[market, product]:
            level = (1 + buffer / 100) * max(100, 0.5 * d.lag_1 + 0.25 * d.roll_7 + 0.25 * d.ema)
            ordered += max(0.0, level - stock)
            stock = max(stock, level)
            out = min(stock, d.qty)
            stock, sold, lost, short = stock - out, sold + out, lost + d.qty - out, short + (d.qty - out >= 0.005)
            left += stock
        n = len(days[market, product])
        assert (r.days, r.short_days) == (n, short)
        for a, b in ((r.ordered_kg, ordered), (r.sold_kg, sold), (r.lost_kg, lost), (r.mean_left, left / n)):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-4)


def test_holdout_advice(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "_model_home", lambda spark, location: str(tmp_path))
    got = jobs.holdout_stock_advice(spark, sf0001).collect()
    table = jobs.training.training_table(series.daily_doubles(Tables(spark, sf0001).sugar_sales)).where("side = 'test'")
    model = jobs.training.load_model(spark, f"{tmp_path}/current")[0]
    own = {}
    for r in sorted(model.transform(table).collect(), key=lambda r: r.sale_date):
        own.setdefault((r.market_key, r.product_type), []).append(r)
    assert got and {(r.market_key, r.product_type) for r in got} == set(own)
    for r in got:
        days = own[r.market_key, r.product_type]
        gaps = [1.15 * max(d.prediction, 100) - d.qty for d in days]
        first = days[0].prediction
        assert (r.first_date, r.first_price, r.days) == (days[0].sale_date, days[0].price, len(days))
        assert r.covered_days == sum(g >= 0 for g in gaps)
        assert math.isclose(r.short_kg, -sum(g for g in gaps if g < 0), abs_tol=1e-6)
        assert math.isclose(r.left_kg, sum(g for g in gaps if g > 0), abs_tol=1e-6)
        assert r.band == ("Increase stock" if first >= 140 else "Maintain stock" if first >= 90 else "Reduce stock")


def test_clean_sales_are_final(spark, odd):
    sales = Tables(spark, odd).sugar_sales
    judged = curation.judge_sales(sales)
    again = curation.judge_sales(judged.where("verdict = 'clean'").select(sales.columns))
    assert judged.count() == sales.count()
    assert again.where("verdict in ('repeat', 'empty')").count() == 0


def test_sales_stay_in_place_while_judged(spark, odd):
    judged = curation.judge_sales(Tables(spark, odd).sugar_sales)
    assert "Exchange hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n", [1, 2, 3, 4, 501])
def test_group_medians(spark, n):
    rng = random.Random(n)
    rows = [(g, str(round(rng.choice([rng.uniform(-9, 9), rng.uniform(0, 10**6), 5]), 2))) for g in ("a", None) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, v string").selectExpr("g", "cast(v as decimal(10,2)) v")
    want = {g: sorted(round(float(v) * 100) for k, v in rows if k == g) for g in ("a", None)}
    got = {r.g: float(r.median_v) for r in curation.group_medians(df, ["g"], ["v"]).collect()}
    assert got == {g: (v[(n - 1) // 2] + v[n // 2]) / 200 for g, v in want.items()}
