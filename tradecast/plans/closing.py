"""The daily close: everything that changed the ledger, in one new ledger and one balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.functions.columns import revenue
from tradecast.functions.ids import not_yet_stored
from tradecast.operators import entries, ledger, receipts
from tradecast.session import write_snapshot

BALANCE = {"stage": "string", "received": "bigint", "rejected": "bigint", "rows": "bigint",
           "quantity_kg": "decimal(24,2)", "revenue": "decimal(28,2)"}


def _totals(rows: DataFrame, sign: int = 1) -> DataFrame:
    zero = F.lit(0).cast("decimal(28,2)")
    return rows.agg((F.count(F.lit(1)) * sign).alias("rows"), (F.coalesce(F.sum("quantity_kg"), zero) * sign).alias("quantity_kg"),
                    (F.coalesce(F.sum(revenue()), zero) * sign).alias("revenue"))


def close_day(sales: DataFrame, lines: DataFrame, receipt_rows: DataFrame, entry_rows: DataFrame, edits: DataFrame,
              folder: str) -> DataFrame:
    """Write the closing ledger and all rejects under ``folder``, and return the balance by stage.

    ``lines``, ``receipt_rows``, ``entry_rows`` and ``edits`` are stored tables of judged items. Edits
    change opening rows only. Rows that the opening ledger already holds, from an earlier close, are not
    added again. The balance's last row is read back from the written ledger, so it proves the others.
    """
    sources = {"csv": (lines, ledger.imported_rows(lines)), "receipts": (receipt_rows, receipts.receipt_sales(receipt_rows)),
               "entries": (entry_rows, entries.entered_sales(entry_rows))}
    added = None
    for name, (_, rows) in sources.items():
        part = not_yet_stored(rows, sales).withColumn("source", F.lit(name))
        added = part if added is None else added.unionByName(part)
    added = write_snapshot(added, f"{folder}/added_sales")
    closing = write_snapshot(ledger.apply_edits(sales, edits).unionByName(added.drop("source")), f"{folder}/sugar_sales")

    items = {"csv": ("upload_id", "line_no"), "receipts": ("receipt_id",), "entries": ("entry_id",)}
    rejects = edits.where("outcome <> 'applied'").select(
        F.lit("edits").alias("source"), F.col("edit_id").cast("string").alias("item"), F.col("outcome").alias("reason"))
    for name, keys in items.items():
        rejects = rejects.unionByName(sources[name][0].where("status <> 'ok'").select(
            F.lit(name).alias("source"), F.concat_ws(":", *keys).alias("item"), F.col("status").alias("reason")))
    rejects.write.parquet(f"{folder}/rejected")

    def stage(name: str, totals: DataFrame, judged: DataFrame | None = None, good: str = "status = 'ok'") -> DataFrame:
        if judged is None:
            counts = {"received": F.lit(None), "rejected": F.lit(None)}
        else:
            totals = totals.crossJoin(judged.agg(F.count(F.lit(1)).alias("received"), F.count_if(~F.expr(good)).alias("rejected")))
            counts = {}
        return totals.withColumns({"stage": F.lit(name), **counts}).select(*[F.col(c).cast(t).alias(c) for c, t in BALANCE.items()])

    changed = edits.where("outcome = 'applied'").select(F.col("sale_id").alias("id")).distinct()
    before = sales.join(changed, "id", "left_semi")
    change = _totals(ledger.apply_edits(before, edits)).unionByName(_totals(before, -1)).agg(
        *[F.sum(c).alias(c) for c in ("rows", "quantity_kg", "revenue")])
    balance = stage("opening", _totals(sales))
    for name, (judged, _) in sources.items():
        balance = balance.unionByName(stage(name, _totals(added.where(F.col("source") == name)), judged))
    return balance.unionByName(stage("edits", change, edits, "outcome = 'applied'")).unionByName(stage("closing", _totals(closing)))
