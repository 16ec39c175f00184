"""Entered sales, messages and the daily close: balances, ids, reruns and lines that parsers stumble over."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradecast import jobs, schemas
from tradecast.functions.ids import FIRST, derived_id
from tradecast.operators import entries, ledger, receipts
from tradecast.sources.tables import Tables


@pytest.fixture
def folders(monkeypatch, tmp_path):
    made = []

    def folder(spark, job):
        made.append(str(tmp_path / f"{job}-{len(made)}"))
        return made[-1]

    monkeypatch.setattr(jobs, "run_folder", folder)
    return made


def totals(rows):
    cent = Decimal("0.01")
    return (len(rows), sum(r.quantity_kg or 0 for r in rows),
            sum(((r.quantity_kg or 0) * (r.price_per_kg or 0)).quantize(cent, "ROUND_HALF_UP") for r in rows))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_close_accounts_for_every_row(spark, folders, scale):
    location = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    balance = {r["stage"]: r for r in jobs.close_ledger_day(spark, location).collect()}
    assert list(balance) == ["opening", "csv", "receipts", "entries", "edits", "closing"]
    for c in ("rows", "quantity_kg", "revenue"):
        assert balance["closing"][c] == sum(balance[s][c] for s in balance if s != "closing"), c
    t = Tables(spark, location)
    assert tuple(balance["opening"])[3:] == totals(t.sugar_sales.collect())
    parsed = ledger.parse_import_lines(t.import_lines).collect()
    typed = entries.judge_entries(t.sale_entries, "m").collect()
    scans = receipts.to_ledger_rows(receipts.extract_fields(t.receipt_scans), t.receipt_scans, "m").collect()
    for stage, judged in (("csv", parsed), ("entries", typed), ("receipts", scans)):
        good = [r for r in judged if r.status == "ok"]
        assert tuple(balance[stage])[1:] == (len(judged), len(judged) - len(good), *totals(good)), stage
    outcomes = ledger.edit_outcomes(t.sugar_sales, t.ledger_edits, t.app_users)
    edited = totals(ledger.apply_edits(t.sugar_sales, outcomes).collect())
    assert tuple(balance["edits"])[3:] == tuple(a - b for a, b in zip(edited, totals(t.sugar_sales.collect()), strict=True))
    closed = spark.read.parquet(f"{folders[0]}/sugar_sales")
    fresh = closed.where(F.col("id") >= FIRST)
    assert fresh.select("id").distinct().count() == fresh.count() == sum(balance[s]["rows"] for s in ("csv", "receipts", "entries"))
    assert spark.read.parquet(f"{folders[0]}/rejected").count() == sum(r["rejected"] or 0 for r in balance.values())


def test_a_second_run_adds_nothing(spark, folders, sf0001, tmp_path):
    jobs.append_entered_sales(spark, sf0001)
    jobs.send_notice_drafts(spark, sf0001)
    again = tmp_path / "again"
    for name in ("sale_entries", "notice_drafts", "app_users"):
        getattr(Tables(spark, sf0001), name).write.parquet(f"{again}/{name}.parquet")
    for folder, name in zip(folders[:2], ("sugar_sales", "user_notifications"), strict=True):
        spark.read.parquet(f"{folder}/{name}").write.parquet(f"{again}/{name}.parquet")
    jobs.append_entered_sales(spark, str(again))
    jobs.send_notice_drafts(spark, str(again))
    for first, second, name in zip(folders[:2], folders[2:], ("sugar_sales", "user_notifications"), strict=True):
        before, after = (spark.read.parquet(f"{f}/{name}") for f in (first, second))
        assert before.count() == after.count() > getattr(Tables(spark, sf0001), name).count()


def test_ids_never_meet(spark):
    grid = spark.range(60).select(F.col("id").alias("a")).crossJoin(spark.range(60).select(F.col("id").alias("b")))
    ids = grid.select(derived_id("csv", F.col("a"), F.col("b")).alias("id")).unionByName(
        grid.where("b = 0").select(derived_id("receipt", F.col("a")).alias("id")))
    assert ids.distinct().count() == 3660 and ids.agg(F.min("id")).first()[0] == FIRST
    top = spark.range(1).select(derived_id("csv", F.lit((1 << 29) - 1), F.lit((1 << 29) - 1)).alias("id")).first()[0]
    assert top < spark.range(1).select(derived_id("receipt", F.lit(0)).alias("id")).first()[0]
    with pytest.raises(Exception, match="out of range"):
        spark.range(1).select(derived_id("csv", F.lit(1 << 48), F.lit(1))).collect()


def test_ids_of_large_uploads_never_meet(spark):
    edges = [0, 1, 2, *(n + d for n in (1 << 11, 1 << 16, 1 << 22, 1 << 28) for d in (-1, 0))]
    uploads = [(1 << bits) + d for bits in (29, 30, 37, 43) for d in (-1, 0)] + [(1 << 48) - 1]
    limits = {11: 48, 16: 43, 22: 37, 29: 30}
    pairs = [(u, n) for u in uploads for n in edges if any(n < 1 << part and u < 1 << whole for part, whole in limits.items())]
    rows = spark.createDataFrame(pairs, "upload long, line long")
    ids = [r[0] for r in rows.select(derived_id("csv", F.col("upload"), F.col("line"))).collect()]
    assert len(set(ids)) == len(pairs) > 60 and min(ids) >= FIRST


@pytest.mark.parametrize(("line", "status", "price"), [
    ("2026-01-02,5,7.50,M,brown,S,dry,1" + ",x" * 25_000, "ok", "7.50"),
    ('2026-01-02,5,7.50,"a,b",brown,"S ""x""",dry,1' + ',"y,y"' * 30, "ok", "7.50"),
    ("2026-01-02,5,7.50,M,brown" + "," * 15, "bad_enum", None),
    ("2026-01-02,5,1.0049999,M,brown", "ok", "1.00"),
    ("2026-01-02,5,1.005,M,brown", "ok", "1.01"),
    ("2026-01-02,5,-1.00500000000000000000001kg,M,brown", "ok", "-1.01"),
])
def test_unusual_lines(spark, line, status, price):
    rows = [(1, "f", 2, line, 3, dt.datetime(2026, 1, 3))]
    got = ledger.parse_import_lines(spark.createDataFrame(rows, schemas.IMPORT_LINES)).first()
    assert (got.status, got.price_per_kg) == (status, price and Decimal(price))


def test_receipt_amounts_are_rounded_once(spark):
    scans = spark.createDataFrame([(1, 2, dt.datetime(2026, 1, 3), "f", 9, b"", "2026-01-02 10 kg price 1.0049999", None, None)],
                                  schemas.RECEIPT_SCANS)
    assert receipts.to_ledger_rows(receipts.extract_fields(scans), scans, "m").first().price_per_kg == Decimal("1.00")


def test_close_takes_uploads_with_large_numbers(spark, folders, sf0001, tmp_path):
    for name in ("sugar_sales", "import_lines", "receipt_scans", "sale_entries", "ledger_edits", "app_users"):
        table = getattr(Tables(spark, sf0001), name)
        if name == "import_lines":
            table = table.withColumn("upload_id", F.col("upload_id") + 10**12)
        table.write.parquet(f"{tmp_path}/large/{name}.parquet")
    got = jobs.close_ledger_day(spark, f"{tmp_path}/large").collect()
    assert got == jobs.close_ledger_day(spark, sf0001).collect()
