"""Ledger changes and lookups: edits, imports, cascades, acknowledgements, search and pages.

Changes never overwrite the table being read: each job returns the new
table and writes it as a new snapshot. Change sets are joined to the table
by key; the set is usually small, and adaptive execution broadcasts it when
its runtime size allows, otherwise it is a shuffled join like any other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecast.functions.ids import derived_id
from tradecast.schemas import BUSINESS_FIELDS, LEDGER_COLUMNS, PRODUCT_TYPES, SEASONS

# ------------------------------------------------------------ edits


def edit_outcomes(sales: DataFrame, edits: DataFrame, users: DataFrame) -> DataFrame:
    """The outcome of every edit applied one at a time in ``edit_id`` order.

    An edit acts on an existing row when the requester is an admin or the
    row's owner; ownership never changes, so permission does not depend on
    earlier edits. The first permitted delete of a sale removes it: later
    edits of that sale find nothing.
    """
    # Only rows that an edit names take part in the outer join.
    named = sales.join(edits.select(F.col("sale_id").alias("id")).distinct(), "id", "left_semi")
    owners = named.select(F.col("id").alias("sale_id"), F.col("recorded_by").alias("_owner"), F.lit(True).alias("_exists"))
    roles = users.select(F.col("id").alias("requested_by"), (F.col("role") == "admin").alias("_admin"))
    e = (edits.join(owners, "sale_id", "left").join(roles, "requested_by", "left")
         .withColumn("_exists", F.coalesce(F.col("_exists"), F.lit(False)))
         .withColumn("_allowed", F.col("_exists") & (F.coalesce(F.col("_admin"), F.lit(False))
                                                      | F.coalesce(F.col("requested_by") == F.col("_owner"), F.lit(False)))))
    first_delete = (e.filter(F.col("_allowed") & (F.col("action") == "delete"))
                    .groupBy("sale_id").agg(F.min("edit_id").alias("_deleted_at")))
    e = e.join(first_delete, "sale_id", "left")
    gone = F.col("_deleted_at").isNotNull() & (F.col("edit_id") > F.col("_deleted_at"))
    outcome = (F.when(~F.col("_exists") | gone, "not_found")
               .when(~F.col("_allowed"), "not_allowed")
               .otherwise("applied"))
    return e.withColumn("outcome", outcome).drop("_owner", "_exists", "_admin", "_allowed", "_deleted_at")


def apply_edits(sales: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The ledger after the applied edits: deleted rows removed, the last update of each row in place."""
    applied = outcomes.filter(F.col("outcome") == "applied")
    deleted = applied.filter(F.col("action") == "delete").select(F.col("sale_id").alias("id")).distinct()
    last = (applied.filter(F.col("action") == "update")
            .groupBy("sale_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in BUSINESS_FIELDS], F.col("requested_at")), F.col("edit_id"))
                 .alias("_u"))
            .select(F.col("sale_id").alias("id"), "_u"))
    kept = sales.join(deleted, "id", "left_anti").join(last, "id", "left")
    changed = F.col("_u").isNotNull()
    cols = []
    for c in LEDGER_COLUMNS:
        if c in BUSINESS_FIELDS:
            cols.append(F.when(changed, F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, F.col("_u.requested_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return kept.select(*cols)


# ------------------------------------------------------------ CSV import

IMPORT_FIELDS = ["sale_date", "quantity_kg", "price_per_kg", "market_location", "product_type", "supplier_name",
                 "season", "is_holiday"]
MAX_FIELDS = 12
_CSV_SCHEMA = ", ".join(f"f{i} string" for i in range(1, MAX_FIELDS + 2))


_LINE_END = "\u0001"
# The first MAX_FIELDS fields with their commas, of a line that has more.
_FIRST_FIELDS = rf'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),){{{MAX_FIELDS}}}'


def _field_count(fields: Column) -> Column:
    """Fields of a parsed line, to which a last field holding only ``_LINE_END`` was added.

    An open quote takes that mark into its own field, which is then the last one.
    """
    names = [f"f{i}" for i in range(1, MAX_FIELDS + 2)]
    marked = F.coalesce(*[F.when(fields[n] == _LINE_END, i) for i, n in enumerate(names)])
    return F.coalesce(marked, F.greatest(*[F.when(fields[n].isNotNull(), i) for i, n in enumerate(names, 1)]), F.lit(0))


def _leading_number(c: Column) -> Column:
    """Leading decimal number after white space, else 0, rounded half away from zero to 2 dp; null if too large.

    The third decimal alone decides the rounding, so the rest is cut.
    """
    text = F.regexp_extract(c, r"^\s*([+-]?\d+(\.\d{0,3})?)", 1)
    return F.when(text == "", 0).otherwise(F.round(text.try_cast("decimal(38,3)"), 2)).try_cast("decimal(10,2)")


def _enum(c: Column, allowed: list[str]) -> Column:
    v = F.lower(F.trim(c))
    return F.when(v.isin(allowed), v)


def parse_import_lines(lines: DataFrame) -> DataFrame:
    """Parse uploaded CSV lines by position into ledger fields with a status.

    Line 1 of each upload is skipped. Lines with under 5 fields are
    ``short_row``; an invalid date is ``bad_date``; an unknown product or
    season ``bad_enum``; a number too large for the ledger ``bad_number``. Absent trailing fields take their defaults
    (supplier ``''``, season ``dry``, no holiday); present but empty fields
    do not.
    """
    body = lines.filter(F.col("line_no") >= 2)
    raw = F.regexp_replace(F.col("line"), "\r$", "")
    # Fields beyond those that are looked at are cut before parsing, however many there are.
    first = F.regexp_extract("_raw", _FIRST_FIELDS, 0)
    parsed = body.withColumn("_raw", raw).withColumn(
        "_f", F.from_csv(F.concat(F.when(first != "", first).otherwise(F.concat("_raw", F.lit(","))), F.lit(_LINE_END)), _CSV_SCHEMA,
                         {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}))
    parsed = parsed.withColumn("_n", _field_count(F.col("_f")))

    def field(i: int) -> Column:
        # A present field that the parser read as null was empty.
        return F.when(F.col("_n") >= i, F.regexp_replace(F.coalesce(F.col(f"_f.f{i}"), F.lit("")), f",?{_LINE_END}$", ""))

    date_text = F.trim(field(1))
    date = F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date_text, "yyyy-MM-dd"))
    product = _enum(field(5), PRODUCT_TYPES)
    season = F.when(F.col("_n") >= 7, _enum(field(7), SEASONS)).otherwise(F.lit("dry"))
    holiday_text = F.regexp_extract(F.coalesce(field(8), F.lit("")), r"^\s*([+-]?\d+)", 1)
    holiday = F.coalesce(F.when(holiday_text != "", holiday_text).try_cast("decimal(38,0)") != 0, F.lit(False))
    status = (F.when(F.col("_n") < 5, "short_row")
              .when(date.isNull(), "bad_date")
              .when(product.isNull() | season.isNull(), "bad_enum")
              .when(_leading_number(field(2)).isNull() | _leading_number(field(3)).isNull(), "bad_number")
              .otherwise("ok"))
    out = parsed.withColumn("status", status)
    ok = F.col("status") == "ok"
    values = {
        "sale_date": date,
        "quantity_kg": _leading_number(field(2)),
        "price_per_kg": _leading_number(field(3)),
        "market_location": field(4),
        "product_type": product,
        "supplier_name": F.when(F.col("_n") >= 6, field(6)).otherwise(F.lit("")),
        "season": season,
        "is_holiday": holiday,
        "recorded_by": F.col("uploaded_by"),
    }
    return out.select("upload_id", "line_no", "status",
                      *[F.when(ok, v).alias(k) for k, v in values.items()],
                      "uploaded_at", "file_name", F.col("_raw").alias("raw_line"))


def imported_rows(parsed: DataFrame) -> DataFrame:
    """Ledger rows of the ok lines, with ids derived from upload and line."""
    ok = parsed.filter(F.col("status") == "ok")
    new_id = derived_id("csv", F.col("upload_id"), F.col("line_no"))
    return ok.select(new_id.alias("id"), *[F.col(c) for c in IMPORT_FIELDS], F.lit(None).cast("string").alias("notes"),
                     "recorded_by", F.col("uploaded_at").alias("created_at"), F.col("uploaded_at").alias("updated_at")
                     ).select(*LEDGER_COLUMNS)


def import_notices(parsed: DataFrame) -> DataFrame:
    """One success notice per upload with at least one imported row."""
    per = (parsed.filter(F.col("status") == "ok")
           .groupBy("upload_id", "uploaded_at").agg(F.count(F.lit(1)).alias("_n"), F.first("recorded_by").alias("_u")))
    message = F.concat(F.col("_n").cast("string"),
                       F.when(F.col("_n") == 1, F.lit(" sales record imported successfully."))
                       .otherwise(F.lit(" sales records imported successfully.")))
    return per.select(derived_id("csv", F.col("upload_id"), F.lit(0)).alias("id"), F.col("_u").alias("user_id"),
                      F.lit("CSV Import Complete").alias("title"), message.alias("message"),
                      F.lit("success").alias("type"), F.lit(False).alias("is_read"),
                      F.col("uploaded_at").alias("created_at"))


# ------------------------------------------------------------ cascades and flags


def cascade_deletes(tables: dict[str, DataFrame], user_ids: DataFrame, prediction_ids: DataFrame):
    """Remove users and predictions and carry the removal to every referring table.

    Returns the new tables and the per-table counts of deleted rows and
    references set to null.
    """
    users_gone = user_ids.select(F.col("id").alias("_gone")).distinct()
    preds_gone = prediction_ids.select(F.col("id").alias("_gone")).distinct()
    out, counts = {}, []

    def null_ref(df, col_name):
        flagged = df.join(users_gone, df[col_name] == users_gone._gone, "left")
        hit = F.col("_gone").isNotNull()
        new = flagged.withColumn(col_name, F.when(hit, F.lit(None).cast(df.schema[col_name].dataType))
                                 .otherwise(F.col(col_name))).withColumn("_hit", hit).drop("_gone")
        return new

    users = tables["app_users"]
    out["app_users"] = users.join(users_gone, users.id == users_gone._gone, "left_anti")
    counts.append(("app_users", users.join(users_gone, users.id == users_gone._gone, "left_semi"), None))

    sales = null_ref(tables["sugar_sales"], "recorded_by")
    out["sugar_sales"] = sales.drop("_hit")
    counts.append(("sugar_sales", None, sales.filter("_hit")))

    preds = tables["demand_predictions"]
    kept_preds = preds.join(preds_gone, preds.id == preds_gone._gone, "left_anti")
    preds_n = null_ref(kept_preds, "predicted_by")
    out["demand_predictions"] = preds_n.drop("_hit")
    counts.append(("demand_predictions", preds.join(preds_gone, preds.id == preds_gone._gone, "left_semi"),
                   preds_n.filter("_hit")))

    recs = tables["stock_recommendations"]
    kept_recs = recs.join(preds_gone, recs.prediction_id == preds_gone._gone, "left_anti")
    recs_n = null_ref(kept_recs, "acknowledged_by")
    out["stock_recommendations"] = recs_n.drop("_hit")
    counts.append(("stock_recommendations", recs.join(preds_gone, recs.prediction_id == preds_gone._gone, "left_semi"),
                   recs_n.filter("_hit")))

    notes = tables["user_notifications"]
    out["user_notifications"] = notes.join(users_gone, notes.user_id == users_gone._gone, "left_anti")
    counts.append(("user_notifications", notes.join(users_gone, notes.user_id == users_gone._gone, "left_semi"), None))

    reports = null_ref(tables["saved_reports"], "generated_by")
    out["saved_reports"] = reports.drop("_hit")
    counts.append(("saved_reports", None, reports.filter("_hit")))
    return out, counts


def acknowledge(recs: DataFrame, preds: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """Recommendations after a batch of acknowledge requests (viewer_id, recommendation_id, at).

    A request counts when the viewer is an admin or owns the parent
    prediction; the latest counted request's time wins. Owners and admins are
    looked up where the requests are, so requests dealt out by recommendation
    are neither shuffled nor sorted.
    """
    owner = (recs.select(F.col("id").alias("recommendation_id"), "prediction_id")
             .join(preds.select(F.col("id").alias("prediction_id"), F.col("predicted_by").alias("_owner")),
                   "prediction_id", "left"))
    admins = users.filter(F.col("role") == "admin").select(F.col("id").alias("viewer_id"), F.lit(True).alias("_admin"))
    allowed = (requests.join(owner.hint("shuffle_hash"), "recommendation_id", "inner").join(F.broadcast(admins), "viewer_id", "left")
               .filter(F.coalesce(F.col("_admin"), F.lit(False)) | (F.col("viewer_id") == F.col("_owner")))
               .groupBy("recommendation_id").agg(F.max("at").alias("_at")))
    j = recs.join(allowed, recs.id == allowed.recommendation_id, "left")
    hit = F.col("_at").isNotNull()
    cols = []
    for c in recs.columns:
        if c == "is_acknowledged":
            cols.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "acknowledged_at":
            cols.append(F.when(hit, F.col("_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(recs[c])
    return j.select(*cols)


def mark_read(notes: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Notifications with every message of the given users marked read."""
    ids = user_ids.select(F.col("user_id").alias("_u")).distinct().withColumn("_hit", F.lit(True))
    j = notes.join(ids, notes.user_id == ids._u, "left")
    return j.select(*[F.when(F.col("_hit"), F.lit(True)).otherwise(notes[c]).alias(c) if c == "is_read" else notes[c]
                      for c in notes.columns])


# ------------------------------------------------------------ search and lookups


def search_sales(sales: DataFrame, text: str = "", season: str | None = None, start=None, end=None) -> DataFrame:
    """Rows whose supplier, market or product contains ``text``, case- and accent-insensitively.

    The text is trimmed; '%' and '_' are ordinary characters. Season and
    date bounds are plain filters, so they reach the Parquet scan.
    """
    rows = sales
    if season is not None:
        rows = rows.filter(F.col("season") == F.lit(season))
    if start is not None:
        rows = rows.filter(F.col("sale_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.filter(F.col("sale_date") <= F.lit(end).cast("date"))
    needle = (text or "").strip()
    if needle:
        lit = F.lit(needle)
        hit = None
        for c in ("supplier_name", "market_location", "product_type"):
            m = F.coalesce(F.collate(F.col(c), "UNICODE_CI_AI").contains(lit), F.lit(False))
            hit = m if hit is None else hit | m
        rows = rows.filter(hit)
    return rows.select("id", "sale_date", "supplier_name", "market_location", "product_type", "season")


def page_sales(scoped: DataFrame, page: int = 1, limit: int = 15) -> DataFrame:
    """One page of the scoped ledger, newest sale first, with total and page count."""
    page = max(1, int(page))
    order = [F.col("sale_date").desc(), F.col("id").desc()]
    first = (page - 1) * limit
    rows = scoped.select("id", "sale_date").orderBy(*order).offset(first).limit(limit)
    ranked = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + first).cast("bigint"))
    total = scoped.agg(F.count(F.lit(1)).alias("total"))
    return (ranked.crossJoin(F.broadcast(total))
            .select("position", "id", "sale_date", "total", F.ceil(F.col("total") / F.lit(limit)).cast("bigint")
                    .alias("pages")))


def lookup_sales(scoped: DataFrame, wanted: DataFrame) -> DataFrame:
    """Scoped ledger rows whose id is wanted; repeats collapse, unknown ids return nothing."""
    ids = wanted.select(F.col("id").alias("_w")).distinct()
    return (scoped.join(ids, scoped.id == ids._w, "left_semi")
            .select("id", "sale_date", "quantity_kg", "price_per_kg", "market_location", "product_type",
                    "supplier_name", "season", "is_holiday", "recorded_by"))


def prediction_detail(scoped_preds: DataFrame, recs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Wanted predictions in scope with each of their recommendations (or one null row)."""
    ids = wanted.select(F.col("id").alias("_w")).distinct()
    p = scoped_preds.join(ids, scoped_preds.id == ids._w, "left_semi")
    r = recs.select(F.col("id").alias("recommendation_id"), F.col("prediction_id").alias("_pid"), "recommended_stock",
                    "risk_level", "shortage_alert", "overstock_warning", "action_required")
    return (p.join(r, p.id == r._pid, "left")
            .select(F.col("id").alias("prediction_id"), "recommendation_id", "target_date", "predicted_demand",
                    "lower_bound", "upper_bound", "recommended_stock", "risk_level", "shortage_alert",
                    "overstock_warning", "action_required"))


# ------------------------------------------------------------ legacy snapshots and saved reports


def conform_ledger(df: DataFrame, default_market: str) -> DataFrame:
    """Give an older ledger snapshot the current columns, filling declared defaults.

    Columns that are present keep their values, nulls included; a missing
    ``updated_at`` takes ``created_at``.
    """
    from tradecast import schemas

    defaults = {
        "market_location": F.lit(default_market),
        "product_type": F.lit(schemas.LEDGER_DEFAULTS["product_type"]),
        "season": F.lit(schemas.LEDGER_DEFAULTS["season"]),
        "is_holiday": F.lit(schemas.LEDGER_DEFAULTS["is_holiday"]),
        "notes": F.lit(None),
        "updated_at": F.col("created_at"),
    }
    cols = []
    for f in schemas.SUGAR_SALES.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


REPORT_TOTALS = {"total_sales": "decimal(12,2)", "total_revenue": "decimal(14,2)", "avg_price": "decimal(10,2)"}


def oversized_totals(requests: DataFrame) -> DataFrame:
    """Report summaries with a total that its stored column cannot hold, whole, by ``request_no``."""
    given = [c for c in REPORT_TOTALS if c in requests.columns]
    too_large = [F.col(c).isNotNull() & F.col(c).try_cast(REPORT_TOTALS[c]).isNull() for c in given]
    return requests.where(reduce(or_, too_large, F.lit(False))).select("request_no", *given)


def save_reports(existing: DataFrame, requests: DataFrame, requester: int, as_of) -> DataFrame:
    """New saved-report rows from caller-supplied summaries, with declared defaults.

    ``requests`` has ``request_no`` (the order of the batch) and any of the
    report columns. New ids follow the largest existing id. A total too large
    for its stored column stays empty; ``oversized_totals`` has it whole.
    """
    as_of_d = F.lit(as_of).cast("date")
    base = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))

    def given(c, dtype):
        return F.col(c).cast(dtype) if c in requests.columns else F.lit(None).cast(dtype)

    def total(c):
        zero = F.lit(0).cast(REPORT_TOTALS[c])
        value = F.when(F.col(c).isNull(), zero).otherwise(F.col(c).try_cast(REPORT_TOTALS[c])) if c in requests.columns else zero
        return value.alias(c)

    return (requests.crossJoin(F.broadcast(base)).select(
        F.coalesce(given("report_name", "string"), F.concat(F.lit("Report "), F.date_format(as_of_d, "yyyy-MM-dd")))
        .alias("report_name"),
        F.coalesce(given("report_type", "string"), F.lit("monthly")).alias("report_type"),
        F.coalesce(given("period_start", "date"), F.trunc(as_of_d, "month")).alias("period_start"),
        F.coalesce(given("period_end", "date"), F.last_day(as_of_d)).alias("period_end"),
        *map(total, REPORT_TOTALS),
        F.lit(requester).cast("bigint").alias("generated_by"),
        (F.col("_base") + F.col("request_no")).cast("bigint").alias("id"),
    ))


def read_legacy_snapshots(spark, paths: list[str], default_market: str) -> DataFrame:
    """Read ledger snapshots written under older schemas and give them the current one.

    Each snapshot is read with its own file schema, so a column it lacks is
    told apart from a column holding nulls; the conformed snapshots are
    unioned.
    """
    out = None
    for path in paths:
        df = conform_ledger(spark.read.parquet(path), default_market)
        out = df if out is None else out.unionByName(df)
    return out
