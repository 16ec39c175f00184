"""Per-user views: dashboard figures, lists, feeds and counts.

Scope rule: an admin (``role = 'admin'``) sees every row; anyone else only
the rows they own. Instead of replicating every row once per viewer, each
view is computed twice: once globally (for admins) and once grouped by
owner (for everyone else). Global results are one row or a top-k of bounded
size, so joining them to the admin accounts is a broadcast of a proven
small table; owner results join to their one owner by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecast.functions.columns import mean_of
from tradecast.sources.exports import with_positions

RISK_ORDER = ["critical", "high", "medium", "low"]


def viewers(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"),
                        F.coalesce(F.col("role") == "admin", F.lit(False)).alias("is_admin"))


def per_viewer(users: DataFrame, global_rows: DataFrame, owned_rows: DataFrame, owner_col: str,
               keep_all_users: bool = False) -> DataFrame:
    """Attach global rows to admins and owned rows to their owner.

    ``global_rows`` must be of bounded size (one row or a top-k). With
    ``keep_all_users`` every non-admin account appears, with nulls where it
    owns no rows; admins always get the global rows (a global aggregate is
    exactly one row).
    """
    v = viewers(users)
    admins = v.filter("is_admin").select("user_id")
    others = v.filter(~F.col("is_admin")).select("user_id")
    a = admins.crossJoin(F.broadcast(global_rows))
    owned = owned_rows.withColumnRenamed(owner_col, "_owner")
    how = "left" if keep_all_users else "inner"
    o = others.join(owned, others.user_id == owned._owner, how).drop("_owner")
    return a.unionByName(o)


def per_viewer_top_k(users: DataFrame, rows: DataFrame, owner_col: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` for every viewer, with ``rank`` 1..k.

    The global top-k is a partial-then-final ``TakeOrderedAndProject``; the
    per-owner top-k is a ranked window that Spark limits per group before and
    after the shuffle, so no owner's rows are gathered beyond k per task.
    """
    top = rows.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(owner_col).orderBy(*order)
    owned = (rows.filter(F.col(owner_col).isNotNull())
             .withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k))
    return per_viewer(users, top.drop(owner_col), owned, owner_col)


# ------------------------------------------------------------ aggregates

def recent_sales_stats(sales: DataFrame, users: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Quantity, mean price, count and last date of sales on or after as_of - days."""
    since = F.date_sub(F.lit(as_of).cast("date"), max(1, int(days)))
    recent = sales.filter(F.col("sale_date") >= since)
    aggs = [F.sum("quantity_kg").alias("_q"), F.sum("price_per_kg").alias("_ps"),
            F.count("price_per_kg").alias("_pn"), F.count(F.lit(1)).alias("_n"), F.max("sale_date").alias("_last")]
    out = per_viewer(users, recent.agg(*aggs), recent.groupBy("recorded_by").agg(*aggs), "recorded_by",
                     keep_all_users=True)
    return out.select(
        "user_id",
        F.coalesce(F.col("_q"), F.lit(0)).cast("decimal(20,2)").alias("total_qty"),
        F.coalesce(mean_of(F.col("_ps"), F.col("_pn")), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("record_count"),
        F.col("_last").alias("last_sale_date"),
    )


def monthly_trend(sales: DataFrame, users: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Quantity and mean price per month for sales on or after as_of - 12 months."""
    since = F.add_months(F.lit(as_of).cast("date"), -months)
    recent = sales.filter(F.col("sale_date") >= since).withColumn("month", F.date_format("sale_date", "yyyy-MM"))
    aggs = [F.sum("quantity_kg").alias("_q"), F.sum("price_per_kg").alias("_ps"),
            F.count("price_per_kg").alias("_pn")]
    glob = recent.groupBy("month").agg(*aggs)
    owned = recent.groupBy("recorded_by", "month").agg(*aggs)
    out = per_viewer(users, glob, owned, "recorded_by")
    return out.select("user_id", "month", F.col("_q").cast("decimal(20,2)").alias("total_qty"),
                      mean_of(F.col("_ps"), F.col("_pn")).alias("avg_price"))


def _owned_recommendations(recs: DataFrame, preds: DataFrame, inner: bool = False) -> DataFrame:
    """Recommendations with the owner of their prediction (null for orphans)."""
    owners = preds.select(F.col("id").alias("_pid"), F.col("predicted_by").alias("_owner"))
    return recs.join(owners, recs.prediction_id == owners._pid, "inner" if inner else "left").drop("_pid")


def _newest(value_cols: list[str], created: str = "created_at", ident: str = "id") -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(F.col(created), F.col(ident)))


def dashboard_summary(sales: DataFrame, preds: DataFrame, recs: DataFrame, users: DataFrame) -> DataFrame:
    """All-time sales, latest forecast and stock advice, stock status and capped gauges per user."""
    s_aggs = [F.sum("quantity_kg").alias("total_sales")]
    sales_v = per_viewer(users, sales.agg(*s_aggs), sales.groupBy("recorded_by").agg(*s_aggs), "recorded_by",
                         keep_all_users=True)
    p_aggs = [_newest(["predicted_demand"]).alias("_p")]
    preds_v = per_viewer(users, preds.agg(*p_aggs), preds.groupBy("predicted_by").agg(*p_aggs), "predicted_by",
                         keep_all_users=True)
    owned = _owned_recommendations(recs, preds)
    r_aggs = [_newest(["recommended_stock", "current_stock"]).alias("_r")]
    recs_v = per_viewer(users, owned.agg(*r_aggs), owned.groupBy("_owner").agg(*r_aggs), "_owner",
                        keep_all_users=True)
    j = sales_v.join(preds_v, "user_id").join(recs_v, "user_id")
    total = F.coalesce(F.col("total_sales"), F.lit(0)).cast("decimal(20,2)")
    demand = F.coalesce(F.col("_p.predicted_demand"), F.lit(0)).cast("decimal(10,2)")
    rec = F.coalesce(F.col("_r.recommended_stock"), F.lit(0)).cast("decimal(10,2)")
    stock = F.coalesce(F.col("_r.current_stock"), F.lit(0)).cast("decimal(10,2)")
    base = j.select("user_id", total.alias("total_sales"), demand.alias("predicted_demand"),
                    rec.alias("recommended_stock"), stock.alias("current_stock"))
    m = F.when(F.col("recommended_stock") == 0, F.lit(1.0)).otherwise(F.col("recommended_stock").cast("double"))
    shortage = (F.col("current_stock") > 0) & (F.col("current_stock") < F.col("recommended_stock"))
    return base.select(
        "user_id", "total_sales", "predicted_demand", "recommended_stock", "current_stock",
        (F.col("current_stock") < F.col("recommended_stock")).alias("below_target"),
        F.when(shortage, F.round(F.col("recommended_stock") - F.col("current_stock"), 0)).cast("bigint")
        .alias("shortage_gap"),
        (F.col("predicted_demand") > 0).alias("estimate_ready"),
        (~shortage & ~(F.col("predicted_demand") > 0)).alias("all_clear"),
        F.least(F.lit(100.0), F.col("total_sales").cast("double") * 100.0 / (F.lit(10.0) * m)).alias("sales_gauge"),
        F.least(F.lit(100.0), F.col("predicted_demand").cast("double") * 100.0 / m).alias("demand_gauge"),
        F.least(F.lit(100.0), F.col("current_stock").cast("double") * 100.0 / m).alias("stock_gauge"),
    )


def trend_with_estimate(sales: DataFrame, preds: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """The monthly trend per user followed by an estimate point from the newest forecast."""
    trend = monthly_trend(sales, users, as_of)
    w = Window.partitionBy("user_id").orderBy("month")
    last = Window.partitionBy("user_id")
    points = (trend.withColumn("position", F.row_number().over(w).cast("int"))
              .withColumn("_max", F.max("position").over(last))
              .select("user_id", "position", F.col("month").alias("label"),
                      F.col("total_qty").cast("decimal(20,2)").alias("actual"),
                      F.when(F.col("position") == F.col("_max"), F.col("total_qty")).cast("decimal(20,2)")
                      .alias("estimate")))
    p_aggs = [_newest(["predicted_demand"]).alias("_p")]
    newest = per_viewer(users, preds.agg(*p_aggs), preds.groupBy("predicted_by").agg(*p_aggs), "predicted_by")
    counts = points.groupBy("user_id").agg(F.max("position").alias("_n"))
    est = (newest.filter(F.col("_p.predicted_demand").isNotNull() & (F.col("_p.predicted_demand") != 0))
           .join(counts, "user_id", "left")
           .select("user_id", (F.coalesce(F.col("_n"), F.lit(0)) + 1).cast("int").alias("position"),
                   F.lit("Estimate").alias("label"), F.lit(None).cast("decimal(20,2)").alias("actual"),
                   F.col("_p.predicted_demand").cast("decimal(20,2)").alias("estimate")))
    return points.unionByName(est)


def recommendation_stats(recs: DataFrame, preds: DataFrame, users: DataFrame) -> DataFrame:
    """Open, open-critical and acknowledged counts and mean recommended stock per user."""
    owned = _owned_recommendations(recs, preds, inner=True)
    ack = F.coalesce(F.col("is_acknowledged"), F.lit(False))
    aggs = [F.count_if(~ack).alias("open_count"),
            F.count_if(~ack & (F.col("risk_level") == "critical")).alias("open_critical"),
            F.count_if(ack).alias("acknowledged_count"),
            F.avg(F.col("recommended_stock").cast("double")).alias("_avg")]
    out = per_viewer(users, owned.agg(*aggs), owned.groupBy("_owner").agg(*aggs), "_owner", keep_all_users=True)
    return out.select("user_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("open_count", "open_critical", "acknowledged_count")],
                      F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_recommended_stock"))


def _risk_rank() -> Column:
    rank = F.lit(len(RISK_ORDER))
    expr = None
    for i, r in enumerate(RISK_ORDER):
        expr = (F.when(F.col("risk_level") == r, F.lit(i)) if expr is None
                else expr.when(F.col("risk_level") == r, F.lit(i)))
    return expr.otherwise(rank)


def priority_recommendations(recs: DataFrame, preds: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most urgent open recommendations per user."""
    owned = (_owned_recommendations(recs, preds)
             .filter(~F.coalesce(F.col("is_acknowledged"), F.lit(False)))
             .withColumn("_risk", _risk_rank()))
    order = [F.col("_risk").asc(), F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    top = per_viewer_top_k(users, owned, "_owner", order, k)
    return top.select("user_id", "rank", F.col("id").alias("recommendation_id"), "risk_level", "recommended_stock")


def newest_critical_recommendation(recs: DataFrame, preds: DataFrame, users: DataFrame) -> DataFrame:
    """Per user, the newest open critical recommendation and its absolute gap."""
    owned = (_owned_recommendations(recs, preds)
             .filter(~F.coalesce(F.col("is_acknowledged"), F.lit(False)) & (F.col("risk_level") == "critical")))
    aggs = [_newest(["id", "recommended_stock", "current_stock"]).alias("_r")]
    out = per_viewer(users, owned.agg(*aggs), owned.groupBy("_owner").agg(*aggs), "_owner")
    stock = F.coalesce(F.col("_r.current_stock"), F.lit(0)).cast("decimal(10,2)")
    return (out.filter(F.col("_r").isNotNull())
            .select("user_id", F.col("_r.id").alias("recommendation_id"),
                    F.col("_r.recommended_stock").alias("recommended_stock"), stock.alias("current_stock"),
                    F.abs(F.col("_r.recommended_stock") - stock).cast("decimal(11,2)").alias("gap")))


def risk_distribution(recs: DataFrame) -> DataFrame:
    """Count per risk level, zero-filled, acknowledged rows included."""
    agg = recs.agg(*[F.count_if(F.col("risk_level") == r).alias(r) for r in ["low", "medium", "high", "critical"]])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(r).alias("risk_level"), F.col(r).alias("count"))
                                          for r in ["low", "medium", "high", "critical"]])).alias("e")
                      ).select("e.risk_level", F.col("e.count").cast("bigint").alias("count"))


def role_counts(users: DataFrame) -> DataFrame:
    """All accounts and accounts per role, inactive ones included."""
    roles = ["admin", "trader", "supplier"]
    agg = users.agg(F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("role") == r).alias(r) for r in roles])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("count"))
                                          for r in ["all", *roles]])).alias("e")
                      ).select("e.role", F.col("e.count").cast("bigint").alias("count"))


def user_activity(users: DataFrame, sales: DataFrame, preds: DataFrame) -> DataFrame:
    """Ledger rows and forecasts visible to each user."""
    s = per_viewer(users, sales.agg(F.count(F.lit(1)).alias("sales_count")),
                   sales.groupBy("recorded_by").agg(F.count(F.lit(1)).alias("sales_count")), "recorded_by",
                   keep_all_users=True)
    p = per_viewer(users, preds.agg(F.count(F.lit(1)).alias("prediction_count")),
                   preds.groupBy("predicted_by").agg(F.count(F.lit(1)).alias("prediction_count")), "predicted_by",
                   keep_all_users=True)
    roles = users.select(F.col("id").alias("user_id"), "role")
    return (roles.join(s, "user_id").join(p, "user_id")
            .select("user_id", "role", F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_count"),
                    F.coalesce("prediction_count", F.lit(0)).cast("bigint").alias("prediction_count")))


# ------------------------------------------------------------ lists

def _authors(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("_aid"), F.col("full_name").alias("author_name"))


def list_predictions(preds: DataFrame, users: DataFrame, limit: int = 20) -> DataFrame:
    """The newest predictions each user may see, with the author's name."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    rows = preds.select("id", "target_date", "predicted_demand", "confidence_level", "model_used", "predicted_by",
                        "created_at", F.col("predicted_by").alias("_author"))
    top = per_viewer_top_k(users, rows, "predicted_by", order, limit)
    return (top.join(_authors(users), top._author == F.col("_aid"), "left")
            .select(F.col("user_id").alias("viewer_id"), "rank", F.col("id").alias("prediction_id"), "target_date",
                    "predicted_demand", "confidence_level", "model_used", "author_name"))


def list_recommendations(recs: DataFrame, preds: DataFrame, users: DataFrame, limit: int = 50) -> DataFrame:
    """The newest recommendations each user may see, with the forecast behind each."""
    p = preds.select(F.col("id").alias("_pid"), "target_date", "input_price", "input_season", "confidence_level",
                     "model_used", F.col("predicted_demand").alias("estimated_demand"),
                     F.col("predicted_by").alias("_owner"))
    rows = recs.join(p, recs.prediction_id == p._pid, "inner").drop("_pid")
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    top = per_viewer_top_k(users, rows, "_owner", order, limit)
    return top.select(F.col("user_id").alias("viewer_id"), "rank", F.col("id").alias("recommendation_id"),
                      "risk_level", "recommended_stock", "current_stock", "is_acknowledged", "target_date",
                      "input_price", "input_season", "confidence_level", "model_used", "estimated_demand")


def recent_activity(preds: DataFrame, recs: DataFrame, users: DataFrame, limit: int = 5) -> DataFrame:
    """The newest forecasts per user with the risk of their newest recommendation and the author."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    rows = preds.select("id", "target_date", "predicted_demand", "confidence_level", "predicted_by", "created_at",
                        F.col("predicted_by").alias("_author"))
    top = per_viewer_top_k(users, rows, "predicted_by", order, limit)
    wanted = top.select(F.col("id").alias("_pid")).distinct()
    newest_risk = (recs.join(wanted, recs.prediction_id == wanted._pid, "left_semi")
                   .groupBy("prediction_id").agg(_newest(["risk_level"]).alias("_r"))
                   .select(F.col("prediction_id").alias("_rp"), F.col("_r.risk_level").alias("risk_level")))
    return (top.join(newest_risk, top.id == newest_risk._rp, "left")
            .join(_authors(users), F.col("_author") == F.col("_aid"), "left")
            .select(F.col("user_id").alias("viewer_id"), "rank", F.col("id").alias("prediction_id"), "target_date",
                    "predicted_demand", "confidence_level", "risk_level", "author_name"))


def list_reports(reports: DataFrame, users: DataFrame, limit: int = 50) -> DataFrame:
    """The newest saved reports with the author's name."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    top = reports.orderBy(*order).limit(limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return (top.join(_authors(users), top.generated_by == F.col("_aid"), "left")
            .select(F.col("rank").cast("int"), F.col("id").alias("report_id"), "report_name", "report_type",
                    "period_start", "period_end", "total_sales", "total_revenue", "author_name"))


def notification_feed(notes: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """The newest ``k`` notifications addressed to each user and the unread count among them."""
    ids = users.select(F.col("id").alias("user_id"))
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    top = (notes.filter(F.col("user_id").isNotNull())
           .withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k))
    top = top.join(ids, "user_id", "left_semi")
    unread = F.count_if(~F.coalesce(F.col("is_read"), F.lit(False))).over(Window.partitionBy("user_id"))
    return top.select("user_id", "rank", F.col("id").alias("notification_id"), "title", "message", "type", "is_read",
                      "created_at", unread.cast("bigint").alias("unread_in_feed"))


def search_users(users: DataFrame, text: str) -> DataFrame:
    """Accounts whose joined username, name, email and role contain ``text`` (lower-cased)."""
    hay = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in
                                     ("username", "full_name", "email", "role")]))
    hits = users.filter(hay.contains(F.lower(F.lit(text or ""))))
    ranked = with_positions(hits, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], "rank")
    return ranked.select(F.col("rank").cast("int"), F.col("id").alias("user_id"), "username", "full_name", "role",
                         "is_active")
