"""Dates in training files: CSV files write them out, so a bare number is none."""

import datetime as dt

from tradecast.sources.training_files import read_training_files


def test_a_bare_number_in_a_csv_file_is_no_date(spark, tmp_path):
    (tmp_path / "a.csv").write_text("price,date,quantity\n1.5,45000,2\n1.5,2026-02-03,2\n1.5,03/02/2026,x\n")
    rows = [(r.date, r.quantity) for r in read_training_files(spark, str(tmp_path)).orderBy("row_number").collect()]
    assert rows == [(None, 2.0), (dt.date(2026, 2, 3), 2.0), (dt.date(2026, 2, 3), None)]
