"""Forecast requests sent as JSON text with inline daily history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY_SCHEMA = ("target_date string, price string, is_holiday string, is_festive string, "
               "history array<struct<date:string, qty:string, price:string>>")
PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _number(text: Column) -> Column:
    """A JSON number or a plain numeric string as double; anything else is null."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def _flag(text: Column) -> Column:
    return F.coalesce(_number(text) != 0, F.lit(False))


def read_payloads(payloads: DataFrame) -> DataFrame:
    """Typed requests with their history and a status, one row per payload.

    ``invalid_json`` when the body is not a JSON object; ``invalid_request``
    without a valid target date, a numeric price or a non-empty history.
    History keeps its order and repeats; a bad date, qty or price is null.
    """
    body = F.col("body")
    is_object = F.json_object_keys(body).isNotNull()
    parsed = payloads.withColumn("_j", F.from_json(body, BODY_SCHEMA))
    hist = F.transform(F.col("_j.history"), lambda e: F.struct(
        _iso_date(e["date"]).alias("date"), _number(e["qty"]).alias("qty"), _number(e["price"]).alias("price")))
    target = _iso_date(F.col("_j.target_date"))
    price = _number(F.col("_j.price"))
    status = (F.when(~is_object, "invalid_json")
              .when(target.isNull() | price.isNull() | F.coalesce(F.size("_j.history") <= 0, F.lit(True)),
                    "invalid_request")
              .otherwise("ok"))
    ok_json = is_object
    return parsed.select(
        "payload_id", status.alias("status"),
        F.when(ok_json, target).alias("target_date"), F.when(ok_json, price).alias("price"),
        F.when(ok_json, _flag(F.col("_j.is_holiday"))).alias("is_holiday"),
        F.when(ok_json, _flag(F.col("_j.is_festive"))).alias("is_festive"),
        F.when(ok_json, hist).alias("history"),
    )


def payload_history(requests: DataFrame) -> DataFrame:
    """Daily history rows (request_id, target_date, date, qty, price) of ok payloads.

    Entries without a date are dropped; per day qty is the sum of present
    values (0 if none) and price the mean of present prices; days on or
    after the target are not history.
    """
    ok = requests.filter(F.col("status") == "ok")
    entries = ok.select(F.col("payload_id").alias("request_id"), "target_date", F.explode("history").alias("e"))
    return (entries.filter(F.col("e.date").isNotNull() & (F.col("e.date") < F.col("target_date")))
            .groupBy("request_id", "target_date", F.col("e.date").alias("date"))
            .agg(F.coalesce(F.sum("e.qty"), F.lit(0.0)).alias("qty"), F.avg("e.price").alias("price")))
