"""One bad row gets a status and never stops an import. All rows are made up for the test."""

import datetime as dt

from tradecast.operators.ledger import parse_import_lines
from tradecast.operators.receipts import extract_fields, to_ledger_rows


def test_import_survives_any_line(spark):
    lines = {
        2: '2026-01-02,10,20,"' + "long, " * 5000 + '",brown', 3: "2026-01-02,123456789012,20,Soko,brown",
        4: '2026-01-02,10,20,Soko 5" stand,brown,Ali', 5: '2026-01-02,10,20,"Soko ""A"", x",brown,,wet,1', 6: "", 7: "a,b,c,d",
        8: "2026-01-02,10,20,Soko,brown,,,", 9: '2026-01-02,10,20,"open',
    }
    rows = [(1, "f", n, line, 7, dt.datetime(2026, 1, 3)) for n, line in lines.items()]
    frame = spark.createDataFrame(
        rows, "upload_id long, file_name string, line_no int, line string, uploaded_by long, uploaded_at timestamp")
    got = {r.line_no: r for r in parse_import_lines(frame).collect()}
    assert {n: r.status for n, r in got.items()} == {
        2: "ok", 3: "bad_number", 4: "ok", 5: "ok", 6: "short_row", 7: "short_row", 8: "bad_enum", 9: "short_row"}
    assert got[2].market_location == "long, " * 5000 and got[4].market_location == 'Soko 5" stand'
    assert (got[4].supplier_name, got[5].market_location, got[5].season) == ("Ali", 'Soko "A", x', "wet")


def test_receipts_of_line_breaks_and_large_numbers(spark):
    scans = spark.createDataFrame([(1, 3, None, None, None, "\n \n")],
                                  "receipt_id long, uploaded_by long, uploaded_at timestamp, market_location string, season string, raw_text string")
    assert extract_fields(scans).first().status == "no_text"
    fields = spark.createDataFrame([(1, "ok", "2026-01-02", 123456789012.0, 5.0, False)],
                                   "receipt_id long, status string, sale_date string, quantity_kg double, price_per_kg double, used_fallback boolean")
    row = to_ledger_rows(fields, scans, "Soko").first()
    assert (row.status, row.quantity_kg) == ("bad_quantity", None)
