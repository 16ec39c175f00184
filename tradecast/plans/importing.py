"""Appending parsed CSV imports to the ledger, their rejects and their notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.functions.ids import not_yet_stored
from tradecast.operators import ledger


def append_imports(sales: DataFrame, notes: DataFrame, parsed: DataFrame, folder: str) -> None:
    """Write the new ledger, the rejected lines and the notifications under ``folder``.

    Imported rows and notices carry ids derived from (upload, line), so rows
    already present (from an earlier run) are anti-joined away and every
    upload lands exactly once.
    """
    fresh = not_yet_stored(ledger.imported_rows(parsed), sales)
    sales.unionByName(fresh).write.parquet(f"{folder}/sugar_sales")
    (parsed.filter(F.col("status") != "ok")
     .select("upload_id", "line_no", "file_name", "raw_line", F.col("status").alias("reason"))
     .write.parquet(f"{folder}/rejected_lines"))
    notices = not_yet_stored(ledger.import_notices(parsed), notes)
    notes.unionByName(notices).write.parquet(f"{folder}/user_notifications")
