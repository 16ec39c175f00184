"""Report figures equal those found by going through every sale of every period."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from tradecast import jobs
from tradecast.plans import accuracy
from tradecast.plans.report_figures import day_table, period_figures
from tradecast.sources.tables import Tables

CENT = Decimal("0.01")


def plain(start, end, sales, scores):
    inside = lambda d: d is not None and start is not None and end is not None and start <= d <= end
    own, by_day = [s for s in sales if inside(s[0])], {}
    for day, q, _ in own:
        by_day[day] = by_day.get(day, 0) + q
    high = min(by_day, key=lambda d: (-by_day[d], d), default=None)
    low = min(by_day, key=lambda d: (by_day[d], d), default=None)
    marks = [s for d, s in scores if s is not None and inside(d)]
    return (sum(q for _, q, _ in own), sum((q * p).quantize(CENT, "ROUND_HALF_UP") for _, q, p in own), high, by_day.get(high),
            low, by_day.get(low), pytest.approx(float(sum(marks)) / len(marks)) if marks else None)


@pytest.mark.parametrize("days", [0, 1, 5, 70])
def test_any_period(spark, tmp_path, days):
    rng, first = random.Random(days), dt.date(2024, 1, 30)
    day = lambda n: first + dt.timedelta(days=n)
    sales = [(day(3 * rng.randrange(days)), Decimal(rng.randrange(1, 9)), Decimal(rng.randrange(900)) / 100)
             for _ in range(4 * days)]
    scores = [(day(rng.randrange(-9, 90)), rng.choice([None, Decimal("40.25"), Decimal(90)])) for _ in range(days)]
    periods = [(i, day(rng.randrange(-12, 220)), day(rng.randrange(-12, 220))) for i in range(300)]
    periods += [(300, None, day(5)), (301, day(1), None), (302, day(0), day(0))]
    table = day_table(spark.createDataFrame(sales, "sale_date date, quantity_kg decimal(10,2), price_per_kg decimal(10,2)"),
                      spark.createDataFrame(scores, "target_date date, accuracy_score decimal(5,2)"), str(tmp_path))
    got = {r[0]: tuple(r)[1:] for r in period_figures(
        spark.createDataFrame(periods, "id long, period_start date, period_end date"), table).collect()}
    assert len(got) == len(periods)
    for i, start, end in periods:
        assert got[i] == plain(start, end, sales, scores), (start, end)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_reports(spark, scale, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, job: str(tmp_path))
    location = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    t = Tables(spark, location)
    rows = t.sugar_sales.select("sale_date", "quantity_kg", "price_per_kg").where("quantity_kg is not null").collect()
    last = max(r[0] for r in t.sugar_sales.select("sale_date").collect() if r[0])
    scores = [(r.target_date, r.accuracy_score) for r in
              accuracy.backfill(t.demand_predictions, t.sugar_sales, last + dt.timedelta(days=1)).collect()]
    sales = [(d, q, p or Decimal(0)) for d, q, p in rows]
    got = {r["id"]: r for r in jobs.complete_saved_reports(spark, location).collect()}
    stored = {r["id"]: r for r in spark.read.parquet(f"{tmp_path}/saved_reports").collect()}
    for report in t.saved_reports.collect():
        want, row = plain(report.period_start, report.period_end, sales, scores), got[report.id]
        assert (row.ledger_sales, row.ledger_revenue, *tuple(row)[5:]) == want
        assert row.sales_diff == (None if report.total_sales is None else report.total_sales - want[0])
        assert stored[report.id].peak_demand_date == want[2] and stored[report.id].report_name == report.report_name
