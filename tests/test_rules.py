"""Business rules, receipt patterns and CSV parsing on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradecast.functions import rules
from tradecast.operators import ledger, receipts


def _one(spark, exprs, schema, row):
    return spark.createDataFrame([row], schema).select(*exprs).first()


@pytest.mark.parametrize("stock,risk,shortage,over,action", [
    (None, "low", False, False, "Stock levels are adequate."),
    ("0", "low", False, False, "Stock levels are adequate."),
    ("149.50", "critical", True, False, "URGENT: Order 1,001 kg immediately."),
    ("949.99", "critical", True, False, "URGENT: Order 200 kg immediately."),
    ("950", "medium", False, False, "Consider ordering 200 kg additional stock."),
    ("1150", "low", False, False, "Stock levels are adequate."),
    ("1495", "low", False, False, "Stock levels are adequate."),
    ("1495.01", "low", False, True, "Overstock warning: reduce next order."),
])
def test_stock_advice_edges(spark, stock, risk, shortage, over, action):
    df = spark.createDataFrame([(Decimal("1000.00"), None if stock is None else Decimal(stock))],
                               "d decimal(10,2), s decimal(10,2)")
    a = rules.stock_advice(F.col("d"), F.col("s"))
    row = df.select(*[v.alias(k) for k, v in a.items()]).first()
    assert row["recommended_stock"] == Decimal("1150.00")
    assert (row["risk_level"], row["shortage_alert"], row["overstock_warning"], row["action_required"]) == (
        risk, shortage, over, action)


@pytest.mark.parametrize("real,span,filled,expected", [(30, 30, 0, 92), (3, 3, 0, 78), (3, 400, 397, 55),
                                                       (25, 365, 340, 57)])
def test_confidence(spark, real, span, filled, expected):
    row = spark.createDataFrame([(real, span, filled)], "r int, s int, f int").select(
        rules.confidence(F.col("r"), F.col("s"), F.col("f")).alias("c")).first()
    assert row["c"] == expected


def test_interval(spark):
    df = spark.createDataFrame([(Decimal("1000.00"), Decimal("88")), (Decimal("42.00"), Decimal("55"))],
                               "raw decimal(10,2), c decimal(5,2)")
    d = rules.floored_demand(F.col("raw"))
    out = df.withColumn("d", d)
    lo, hi = rules.interval(F.col("d"), F.col("c"))
    rows = out.select("d", lo.alias("lo"), hi.alias("hi")).collect()
    assert [(r.d, r.lo, r.hi) for r in rows] == [
        (Decimal("1000.00"), Decimal("820.00"), Decimal("1180.00")),
        (Decimal("100.00"), Decimal("32.50"), Decimal("167.50"))]


def test_demand_band(spark):
    df = spark.createDataFrame([(Decimal("140"),), (Decimal("139.99"),), (Decimal("90"),), (Decimal("89.99"),)],
                               "d decimal(10,2)")
    got = [r[0] for r in df.select(rules.demand_band(F.col("d"))).collect()]
    assert got == ["Increase stock", "Maintain stock", "Maintain stock", "Reduce stock"]


RECEIPTS = [
    # Receipt texts made up for the test.
    (1, "Date 2026-06-01 Qty 5,000 kg Price 1.85", "2026-06-01", 5000.0, 1.85, False),
    (2, "15/6/2026 quantity: 120 @ 2,400", "2026-06-15", 120.0, 2400.0, False),
    (3, "80 kg 2500/kg", None, 80.0, 2500.0, False),
    (4, "price 50 kg", None, 50.0, None, False),
    (5, "2026-06-01 paid 300", "2026-06-01", 2026.0, 1.0, True),
    (6, "2026-13-45 10 kg tsh 3000", "2026-13-45", 10.0, 3000.0, False),
    (7, "thank you", None, None, None, False),
]


def test_receipt_fields(spark):
    scans = spark.createDataFrame([(i, t) for i, t, *_ in RECEIPTS] + [(8, "   "), (9, None)],
                                  "receipt_id bigint, raw_text string")
    got = {r.receipt_id: r for r in receipts.extract_fields(scans).collect()}
    for i, _, date, q, p, fb in RECEIPTS:
        r = got[i]
        assert (r.status, r.sale_date, r.quantity_kg, r.price_per_kg, r.used_fallback) == ("ok", date, q, p, fb), i
    assert got[8].status == "no_text" and got[9].status == "no_text"


def test_receipts_to_ledger_rejects(spark):
    scans = spark.createDataFrame(
        [(i, t, 7, dt.datetime(2026, 6, 2), None, None) for i, t, *_ in RECEIPTS],
        "receipt_id bigint, raw_text string, uploaded_by bigint, uploaded_at timestamp, market_location string, "
        "season string")
    rows = {r.receipt_id: r for r in receipts.to_ledger_rows(receipts.extract_fields(scans), scans, "Main").collect()}
    assert rows[1].status == "ok" and rows[1].market_location == "Main" and rows[1].season == "dry"
    assert rows[1].quantity_kg == Decimal("5000.00") and rows[1].product_type == "brown"
    assert rows[3].status == "missing_field"
    assert rows[5].status == "guessed"
    assert rows[6].status == "bad_date"
    assert rows[7].status == "missing_field"


def _lines(spark, lines):
    return spark.createDataFrame(
        [(1, "f.csv", i + 1, line, 5, dt.datetime(2026, 1, 1)) for i, line in enumerate(lines)],
        "upload_id bigint, file_name string, line_no int, line string, uploaded_by bigint, uploaded_at timestamp")


def test_import_lines(spark):
    lines = [
        "sale_date,quantity_kg,price_per_kg,market_location,sugar_type,supplier_name,season,is_holiday",
        "2026-01-02,12kg,abc,Soko,brown",
        "2026-01-02,\"5,000\", 40 ,\"Soko, Stall 2\",WHITE_REFINED,\"Kazu \"\"Big\"\" Ltd\",Wet,2\r",
        "2026-01-02,1,2,Soko",
        "",
        "02/01/2026,1,2,Soko,brown",
        "2026-01-02,1,2,Soko,cane",
        "2026-01-02,1,2,Soko,brown,,,",
    ]
    got = {r.line_no: r for r in ledger.parse_import_lines(_lines(spark, lines)).collect()}
    assert 1 not in got
    r = got[2]
    assert (r.status, r.quantity_kg, r.price_per_kg, r.supplier_name, r.season, r.is_holiday) == (
        "ok", Decimal("12.00"), Decimal("0.00"), "", "dry", False)
    r = got[3]
    assert (r.status, r.quantity_kg, r.price_per_kg, r.market_location, r.product_type, r.supplier_name, r.season,
            r.is_holiday) == ("ok", Decimal("5.00"), Decimal("40.00"), "Soko, Stall 2", "white_refined",
                              'Kazu "Big" Ltd', "wet", True)
    assert got[4].status == "short_row" and got[5].status == "short_row"
    assert got[6].status == "bad_date"
    assert got[7].status == "bad_enum"
    assert got[8].status == "bad_enum" and got[8].sale_date is None
