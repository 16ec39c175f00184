"""Ledger edits against a one-at-a-time replay, and import idempotency."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradecast import jobs, schemas
from tradecast.operators import ledger
from tradecast.schemas import BUSINESS_FIELDS, LEDGER_COLUMNS
from tradecast.sources.tables import Tables


def replay(sales, edits, users):
    """Apply edits one by one in edit_id order, the obvious way."""
    admins = {u["id"] for u in users if u["role"] == "admin"}
    rows = {r["id"]: r.asDict() for r in sales}
    outcome = {}
    for e in sorted(edits, key=lambda e: e["edit_id"]):
        row = rows.get(e["sale_id"])
        if row is None:
            outcome[e["edit_id"]] = "not_found"
        elif not (e["requested_by"] in admins or e["requested_by"] == row["recorded_by"]):
            outcome[e["edit_id"]] = "not_allowed"
        else:
            outcome[e["edit_id"]] = "applied"
            if e["action"] == "delete":
                del rows[e["sale_id"]]
            else:
                for c in BUSINESS_FIELDS:
                    row[c] = e[c]
                row["updated_at"] = e["requested_at"]
    return rows, outcome


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_edits_match_replay(spark, scale):
    import os

    loc = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    t = Tables(spark, loc)
    want_rows, want_outcome = replay(t.sugar_sales.collect(), t.ledger_edits.collect(), t.app_users.collect())
    got = {r["id"]: r.asDict() for r in jobs.apply_ledger_edits(spark, loc).collect()}
    assert set(got) == set(want_rows)
    for i, row in want_rows.items():
        assert tuple(got[i][c] for c in LEDGER_COLUMNS) == tuple(row[c] for c in LEDGER_COLUMNS), i
    outcomes = ledger.edit_outcomes(t.sugar_sales, t.ledger_edits, t.app_users)
    assert {r.edit_id: r.outcome for r in outcomes.collect()} == want_outcome


def test_import_rerun_appends_once(spark, sf0001, tmp_path):
    from tradecast.plans.importing import append_imports

    t = Tables(spark, sf0001)
    parsed = ledger.parse_import_lines(t.import_lines)
    first = tmp_path / "first"
    append_imports(t.sugar_sales, t.user_notifications, parsed, f"file://{first}")
    after = spark.read.parquet(f"file://{first}/sugar_sales")
    second = tmp_path / "second"
    append_imports(after, spark.read.parquet(f"file://{first}/user_notifications"), parsed, f"file://{second}")
    again = spark.read.parquet(f"file://{second}/sugar_sales")
    ok = parsed.filter(F.col("status") == "ok").count()
    assert after.count() == t.sugar_sales.count() + ok
    assert again.count() == after.count()
    notes = spark.read.parquet(f"file://{first}/user_notifications")
    new = notes.filter(F.col("title") == "CSV Import Complete").join(
        t.user_notifications.select("id"), "id", "left_anti")
    uploads = parsed.filter(F.col("status") == "ok").select("upload_id").distinct().count()
    assert new.count() == uploads


def test_uploads_with_large_numbers(spark):
    lines = [(5_000_000_000, "f", n, "2026-01-02,5,7.50,M,brown", 3, dt.datetime(2026, 1, 3)) for n in (1, 2, 3)]
    lines += [(5_000_000_001, *row[1:]) for row in lines]
    parsed = ledger.parse_import_lines(spark.createDataFrame(lines, schemas.IMPORT_LINES))
    rows, notices = ledger.imported_rows(parsed), ledger.import_notices(parsed)
    assert rows.select("id").distinct().count() == 4 and notices.select("id").distinct().count() == 2


def test_totals_too_large_for_saved_reports(spark):
    requests = spark.createDataFrame([(1, Decimal("5.00"), Decimal("1100741541650.00")), (2, None, Decimal("7.00"))],
                                     "request_no int, total_sales decimal(22,2), total_revenue decimal(28,2)")
    existing = spark.createDataFrame([(40,)], "id long")
    got = {r.id: (r.total_sales, r.total_revenue, r.avg_price) for r in ledger.save_reports(existing, requests, 3, "2026-01-02").collect()}
    assert got == {41: (5, None, 0), 42: (0, 7, 0)}
    assert [tuple(r) for r in ledger.oversized_totals(requests).collect()] == [(1, 5, Decimal("1100741541650.00"))]


def test_requests_by_recommendation_are_not_shuffled_again(spark):
    recs = spark.createDataFrame([(1, 10, False, None), (2, 20, False, None)],
                                 "id long, prediction_id long, is_acknowledged boolean, acknowledged_at timestamp")
    preds = spark.createDataFrame([(10, 7), (20, 8)], "id long, predicted_by long")
    users = spark.createDataFrame([(7, "trader"), (8, "trader")], "id long, role string")
    at = dt.datetime(2026, 1, 3)
    requests = spark.createDataFrame([(1, 7, at), (2, 7, at), (3, 7, at)], "recommendation_id long, viewer_id long, at timestamp")
    requests = requests.repartition("recommendation_id")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = ledger.acknowledge(recs, preds, users, requests)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert {r.id: r.is_acknowledged for r in new.collect()} == {1: True, 2: False}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "hashpartitioning(recommendation_id" in plan and "hashpartitioning(viewer_id" not in plan
    assert "ShuffledHashJoin [recommendation_id" in plan
