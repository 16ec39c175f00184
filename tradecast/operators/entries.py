"""Sales and messages typed in by people: checked, completed with defaults, and given as new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast import schemas
from tradecast.functions.ids import derived_id

SALE_FIELDS = [*schemas.BUSINESS_FIELDS, "recorded_by"]
NOTICE_FIELDS = ["user_id", "title", "message", "type", "is_read", "created_at"]


def judge_entries(entries: DataFrame, default_market: str) -> DataFrame:
    """Every entered sale with a status, and if it is ok the sale as the ledger stores it.

    A sale needs a date and a quantity above 0. Values left out take the ledger's defaults;
    an empty text is a value. An entry sent twice is two sales.
    """
    status = (F.when(F.col("sale_date").isNull(), "missing_date")
              .when(~F.coalesce(F.col("quantity_kg") > 0, F.lit(False)), "bad_quantity").otherwise("ok"))
    defaults = {"price_per_kg": 0, "market_location": default_market, "product_type": schemas.LEDGER_DEFAULTS["product_type"],
                "supplier_name": "", "season": schemas.LEDGER_DEFAULTS["season"], "is_holiday": False}
    values = {c: F.coalesce(c, F.lit(defaults[c]).cast(entries.schema[c].dataType)) if c in defaults else F.col(c)
              for c in schemas.BUSINESS_FIELDS} | {"recorded_by": F.col("entered_by")}
    return entries.select("entry_id", status.alias("status"),
                          *[F.when(status == "ok", v).alias(c) for c, v in values.items()], "entered_at")


def entered_sales(judged: DataFrame) -> DataFrame:
    """Ledger rows of the ok entries."""
    return judged.where("status = 'ok'").select(
        derived_id("entry", F.col("entry_id")).alias("id"), *SALE_FIELDS, F.lit(None).cast("string").alias("notes"),
        F.col("entered_at").alias("created_at"), F.col("entered_at").alias("updated_at")).select(schemas.LEDGER_COLUMNS)


def judge_drafts(drafts: DataFrame, users: DataFrame) -> DataFrame:
    """Every message draft with a status, and if it is ok the notification as stored.

    A message without a user is for everyone and stays one row. One for an unknown user or of an unknown
    type is rejected; the type may be in any case and is ``info`` if left out.
    """
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("known")).distinct()
    kind = F.lower("type")
    status = (F.when(F.col("user_id").isNotNull() & F.col("known").isNull(), "unknown_user")
              .when(~kind.isin(schemas.NOTIFICATION_TYPES), "bad_type").otherwise("ok"))
    values = {"user_id": F.col("user_id"), "title": F.coalesce("title", F.lit("")), "message": F.coalesce("message", F.lit("")),
              "type": F.coalesce(kind, F.lit("info")), "is_read": F.lit(False), "created_at": F.col("submitted_at")}
    return drafts.join(known, "user_id", "left").select(
        "draft_id", status.alias("status"), *[F.when(status == "ok", v).alias(c) for c, v in values.items()])


def drafted_notices(judged: DataFrame) -> DataFrame:
    """Notifications of the ok drafts."""
    return judged.where("status = 'ok'").select(derived_id("notice", F.col("draft_id")).alias("id"), *NOTICE_FIELDS)
