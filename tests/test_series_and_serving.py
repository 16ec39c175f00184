"""Series transforms and serving features against hand-worked values and a brute-force pandas version."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradecast.operators import reports, series
from tradecast.schemas import SUGAR_SALES

# A small seed ledger: (month, days, quantities, prices, season), one market, product and owner.
SEED = [
    ("2025-06", (1, 8, 15), (4500, 4200, 5100), ("1.85", "1.85", "1.80"), "dry"),
    ("2025-07", (1, 15), (4800, 5300), ("1.80", "1.75"), "dry"),
    ("2025-08", (1, 15), (5600, 6200), ("1.75", "1.70"), "harvest"),
    ("2025-09", (1, 15), (6800, 7200), ("1.70", "1.65"), "harvest"),
    ("2025-10", (1, 15), (7500, 6900), ("1.65", "1.70"), "harvest"),
    ("2025-11", (1, 15), (6400, 5800), ("1.75", "1.80"), "wet"),
    ("2025-12", (1, 15), (7800, 8500), ("1.80", "1.85"), "wet"),
    ("2026-01", (1, 15), (7200, 6500), ("1.85", "1.90"), "wet"),
    ("2026-02", (1, 15), (5900, 5400), ("1.90", "1.95"), "wet"),
    ("2026-03", (1, 15), (5100, 4800), ("1.95", "2.00"), "planting"),
    ("2026-04", (1, 15), (4600, 4400), ("2.00", "2.05"), "planting"),
    ("2026-05", (1, 15), (4900, 5200), ("2.05", "2.00"), "dry"),
]


def seed_sales(spark):
    rows, i = [], 0
    for month, days, qs, ps, season in SEED:
        y, m = map(int, month.split("-"))
        for d, q, p in zip(days, qs, ps):
            i += 1
            t = dt.datetime(y, m, d, 9)
            rows.append((i, dt.date(y, m, d), Decimal(q), Decimal(p), "Mbeya Central Market", "brown", "S", season,
                         False, None, 1, t, t))
    return spark.createDataFrame(rows, SUGAR_SALES)


def test_seed_monthly_report(spark):
    got = {r.period: r for r in reports.monthly_sales_report(seed_sales(spark)).collect()}
    assert got["2025-06"].total_sales == Decimal("13800.00")
    assert got["2025-06"].total_revenue == Decimal("25275.00")
    assert got["2025-06"].avg_price == pytest.approx(1.833333, abs=1e-6)
    assert got["2025-12"].peak and sum(r.peak for r in got.values()) == 1
    assert got["2025-08"].season == "harvest" and got["2025-06"].label == "Jun 2025"


def test_seed_yearly_and_seasons(spark):
    sales = seed_sales(spark)
    y = {r.year: r for r in reports.yearly_sales_report(sales).collect()}
    assert (y[2025].total_sales, y[2025].total_revenue, y[2025].record_count, y[2025].peak_month,
            y[2025].peak_qty) == (Decimal("92600.00"), Decimal("162480.00"), 15, "Dec", Decimal("16300.00"))
    assert y[2025].avg_price == pytest.approx(1.76)
    assert (y[2026].total_sales, y[2026].peak_month, y[2026].peak_qty) == (Decimal("54000.00"), "Jan",
                                                                           Decimal("13700.00"))
    s = {r.season: (r.quantity, r.share_pct) for r in reports.season_breakdown(sales).collect()}
    assert s == {"dry": (Decimal("34000.00"), 23), "wet": (Decimal("53500.00"), 36),
                 "harvest": (Decimal("40200.00"), 27), "planting": (Decimal("18900.00"), 13)}


def test_seed_rolling_summary(spark):
    r = reports.rolling_twelve_month_summary(seed_sales(spark)).first()
    assert r.has_data and r.window_label == "Jun 2025 - May 2026"
    assert (r.total_sales, r.total_revenue, r.peak_label) == (Decimal("146600.00"), Decimal("268100.00"), "Dec 2025")
    assert r.avg_price == pytest.approx(1.842, abs=1e-3) and r.sales_growth_pct is None


def test_rolling_summary_empty(spark):
    r = reports.rolling_twelve_month_summary(spark.createDataFrame([], SUGAR_SALES)).collect()
    assert len(r) == 1 and r[0].has_data is False and r[0].total_sales is None


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, market_location string, product_type string, "
                                       "target_date date, price decimal(10,2), is_holiday boolean")


def _ledger(spark, rows):
    out = []
    for i, (d, q) in enumerate(rows, start=1):
        t = dt.datetime.combine(d, dt.time(8))
        out.append((i, d, Decimal(str(q)), Decimal("1.00"), "M", "brown", "", "dry", False, None, 1, t, t))
    return spark.createDataFrame(out, SUGAR_SALES)


def test_ema_of_previous_values(spark):
    sales = _ledger(spark, [(dt.date(2026, 1, d), q) for d, q in [(1, 10), (2, 20), (3, 30), (4, 40)]])
    feats = series.training_features(series.daily_doubles(sales), drop_incomplete=False)
    last = feats.orderBy(F.col("sale_date").desc()).first()
    assert last.ema == pytest.approx(20.950764, abs=1e-6)


def brute_force_serving(ledger: pd.DataFrame, target: dt.date, price: float):
    """Fill the calendar in pandas and read every feature off it, the slow and obvious way."""
    lo = target - dt.timedelta(days=400)
    h = ledger[(ledger.date >= lo) & (ledger.date < target)].groupby("date").agg(q=("q", "sum"), p=("p", "mean"))
    if len(h) < 3:
        return None
    days = pd.date_range(h.index.min(), target - dt.timedelta(days=1), freq="D").date
    filled = h.reindex(days).ffill()
    q = filled.q.to_numpy()
    span = len(days)
    out = {"real_days": len(h), "span_days": span, "filled_days": span - len(h)}
    for k in (1, 7, 14, 30, 60, 90):
        out[f"lag_{k}"] = q[span - k] if k <= span else q[0]
    for n in (3, 7, 14):
        out[f"roll_{n}"] = q[-min(n, span):].mean()
    r = 13 / 15
    w = r ** np.arange(span)
    out["ema"] = float((q[::-1] * w).sum() / w.sum())
    last_price = filled.p.to_numpy()[-1]
    out["price_change"] = 0.0 if last_price == 0 else (price - last_price) / last_price
    return out


def test_training_features_match_pandas(spark):
    rnd = random.Random(3)
    rows = sorted({dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randrange(600)) for _ in range(250)})
    data = [(d, float(rnd.randrange(1, 500))) for d in rows]
    sales = _ledger(spark, data)
    got = series.training_features(series.daily_doubles(sales)).orderBy("sale_date").toPandas()
    pdf = pd.DataFrame(data, columns=["date", "qty"])
    pdf["lag_7"] = pdf.qty.shift(7)
    pdf["roll_14"] = pdf.qty.shift(1).rolling(14).mean()
    pdf["ema"] = pdf.qty.ewm(span=14, adjust=True).mean().shift(1)
    pdf = pdf.dropna().iloc[len(pdf.dropna()) - len(got):]
    assert len(got) == len(pdf) == len(rows) - 90
    np.testing.assert_allclose(got.lag_7.to_numpy(), pdf.lag_7.to_numpy())
    np.testing.assert_allclose(got.roll_14.to_numpy(), pdf.roll_14.to_numpy(), rtol=1e-12)
    np.testing.assert_allclose(got.ema.to_numpy(), pdf.ema.to_numpy(), rtol=1e-12)
    assert got.trend.iloc[0] == 90
