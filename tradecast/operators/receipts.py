"""Receipt images and text: manifest checks, field extraction and ledger rows.

Everything runs as native expressions over the receipt table; there is no
Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.functions import receipt_text as rt
from tradecast.functions.ids import derived_id
from tradecast.schemas import LEDGER_COLUMNS

MAX_BYTES = 8 * 1024 * 1024


def image_manifest(scans: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Content type from the first bytes and an accept or reject reason."""
    h = F.hex(F.col("head"))
    mime = (F.when(h.startswith("FFD8FF"), "image/jpeg")
            .when(h.startswith("89504E470D0A1A0A"), "image/png")
            .when((F.substring(h, 1, 8) == "52494646") & (F.substring(h, 17, 8) == "57454250"), "image/webp"))
    reason = (F.when(F.col("byte_size") == 0, "empty")
              .when(F.col("byte_size") > max_bytes, "too_large")
              .when(mime.isNull(), "bad_type"))
    return scans.select("receipt_id", mime.alias("mime"), reason.isNull().alias("accepted"), reason.alias("reason"))


def extract_fields(scans: DataFrame) -> DataFrame:
    """Sale date, quantity and price per kg of each receipt's text, marking guessed values."""
    text = F.col("raw_text")
    low = F.lower(text)
    blank = text.isNull() | ~text.rlike(r"\S")
    q0 = rt.receipt_quantity(low)
    p0 = rt.receipt_price(low, q0)
    nums = rt.numbers(low)
    big = F.filter(nums, lambda x: x >= rt.FALLBACK_MIN_QTY)
    q_fb = F.when(q0.isNull(), F.array_max(big))
    q = F.coalesce(q0, q_fb)
    lo, hi = rt.FALLBACK_PRICE_RANGE
    cand = F.filter(nums, lambda x: (x >= lo) & (x <= hi) & (q.isNull() | (F.abs(x - q) >= rt.SAME_VALUE)))
    p_fb = F.when(p0.isNull(), F.array_min(cand))
    p = F.coalesce(p0, p_fb)
    used = q_fb.isNotNull() | p_fb.isNotNull()
    ok = ~blank
    return scans.select(
        "receipt_id",
        F.when(blank, "no_text").otherwise("ok").alias("status"),
        F.when(ok, rt.receipt_date(text)).alias("sale_date"),
        F.when(ok, q).alias("quantity_kg"),
        F.when(ok, p).alias("price_per_kg"),
        F.when(ok, used).otherwise(F.lit(False)).alias("used_fallback"),
    )


def to_ledger_rows(extracted: DataFrame, scans: DataFrame, default_market: str) -> DataFrame:
    """Ledger fields of confidently extracted receipts; others get a reject status."""
    j = extracted.join(scans.select("receipt_id", "uploaded_by", "uploaded_at", "market_location", "season"),
                       "receipt_id")
    date = F.try_to_date(F.col("sale_date"), "yyyy-MM-dd")
    quantity, price = (F.round(F.col(c), 2).try_cast("decimal(10,2)")
                       for c in ("quantity_kg", "price_per_kg"))
    status = (F.when(F.col("status") == "no_text", "no_text")
              .when(F.col("sale_date").isNull() | F.col("quantity_kg").isNull() | F.col("price_per_kg").isNull(),
                    "missing_field")
              .when(F.col("used_fallback"), "guessed")
              .when(date.isNull(), "bad_date")
              .when((F.col("quantity_kg") <= 0) | quantity.isNull(), "bad_quantity")
              .when(price.isNull(), "bad_price")
              .otherwise("ok"))
    out = j.withColumn("_status", status)
    ok = F.col("_status") == "ok"
    vals = {
        "sale_date": date,
        "quantity_kg": quantity,
        "price_per_kg": price,
        "market_location": F.coalesce(F.col("market_location"), F.lit(default_market)),
        "product_type": F.lit("brown"),
        "supplier_name": F.lit(""),
        "season": F.coalesce(F.col("season"), F.lit("dry")),
        "is_holiday": F.lit(False),
        "recorded_by": F.col("uploaded_by"),
    }
    return out.select("receipt_id", F.col("_status").alias("status"),
                      *[F.when(ok, v).alias(k) for k, v in vals.items()], "uploaded_at")


def receipt_sales(rows: DataFrame) -> DataFrame:
    """New ledger rows from the ok receipts, with ids in a range of their own."""
    ok = rows.filter(F.col("status") == "ok")
    return ok.select(derived_id("receipt", F.col("receipt_id")).alias("id"), "sale_date", "quantity_kg",
                     "price_per_kg", "market_location", "product_type", "supplier_name", "season", "is_holiday",
                     F.lit(None).cast("string").alias("notes"), "recorded_by",
                     F.col("uploaded_at").alias("created_at"), F.col("uploaded_at").alias("updated_at")
                     ).select(*LEDGER_COLUMNS)
