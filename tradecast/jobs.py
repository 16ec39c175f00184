"""Every job as a function of ``(spark, location)``.

``location`` is a folder with the stored tables as Parquet (one
``<table>.parquet`` each). Each job reads whole tables, runs one lazy plan
and returns the result DataFrame; jobs that change tables also write their
new snapshots under the session's shared work folder
(``spark.checkpoint.dir``). The reporting date comes from
``spark.tradecast.asOf`` when set, else the day after the latest ledger
activity.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast import schemas
from tradecast.functions import display, rules
from tradecast.functions.ids import not_yet_stored
from tradecast.operators import audit, curation, dashboard, entries, late_sales, ledger, receipts, reports, scope, series, serving, stats, stock, suppliers
from tradecast.plans import accuracy, backtest, closing, forecast, importing, ordering, payload_forecast, publishing, report_figures, training
from tradecast.session import as_of_timestamp, path_exists, resolve_as_of, run_folder, work_root, write_snapshot
from tradecast.sources import exports, payloads
from tradecast.sources.tables import Tables


def _t(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


# ---------------------------------------------------------------- reports

def _report_year(spark: SparkSession, sales: DataFrame, year):
    """The year asked for, or "all"; by default that of the reporting date."""
    return resolve_as_of(spark, sales).year if year is None else year


def monthly_sales_report(spark: SparkSession, location: str, year=None) -> DataFrame:
    """Monthly ledger report for one year, by default the current one, or "all"."""
    sales = _t(spark, location).sugar_sales
    return reports.monthly_sales_report(sales, _report_year(spark, sales, year))


def monthly_report_view(spark: SparkSession, location: str, year=None, start=None, end=None) -> DataFrame:
    """Monthly report trimmed to a date range, with change, share and a totals row."""
    sales = _t(spark, location).sugar_sales
    return reports.monthly_report_view(sales, _report_year(spark, sales, year), start, end)


def yearly_sales_report(spark: SparkSession, location: str) -> DataFrame:
    return reports.yearly_sales_report(_t(spark, location).sugar_sales)


def years_on_record(spark: SparkSession, location: str) -> DataFrame:
    return reports.years_on_record(_t(spark, location).sugar_sales)


def rolling_twelve_month_summary(spark: SparkSession, location: str) -> DataFrame:
    return reports.rolling_twelve_month_summary(_t(spark, location).sugar_sales)


def market_product_monthly(spark: SparkSession, location: str) -> DataFrame:
    return reports.market_product_monthly(_t(spark, location).sugar_sales)


def weekly_sales_summary(spark: SparkSession, location: str) -> DataFrame:
    return reports.weekly_sales_summary(_t(spark, location).sugar_sales)


def peak_low_day_report(spark: SparkSession, location: str) -> DataFrame:
    return reports.peak_low_day_report(_t(spark, location).sugar_sales)


def season_breakdown(spark: SparkSession, location: str, viewer: int | None = None) -> DataFrame:
    """Seasonal quantities for a viewer: an admin (or no viewer) counts every row."""
    t = _t(spark, location)
    return reports.season_breakdown(scope.scope_sales(t.sugar_sales, t.app_users, viewer))


# ---------------------------------------------------------------- series and statistics

def daily_sales_series(spark: SparkSession, location: str) -> DataFrame:
    return series.daily_sales_series(_t(spark, location).sugar_sales)


def fill_daily_calendar(spark: SparkSession, location: str, end="2026-12-31") -> DataFrame:
    daily = series.daily_doubles(_t(spark, location).sugar_sales)
    return series.fill_daily_calendar(daily, end)


def training_features(spark: SparkSession, location: str) -> DataFrame:
    return series.training_features(series.daily_doubles(_t(spark, location).sugar_sales))


def chronological_split(spark: SparkSession, location: str, ratio: float = 0.8) -> DataFrame:
    daily = series.daily_doubles(_t(spark, location).sugar_sales)
    return series.chronological_split(daily, ratio).select(*series.SERIES_KEYS, "sale_date", "position", "part")


def expanding_folds(spark: SparkSession, location: str, n_splits: int = 5) -> DataFrame:
    daily = series.daily_doubles(_t(spark, location).sugar_sales)
    train = series.chronological_split(daily).filter(F.col("part") == "train")
    return series.expanding_folds(train, n_splits).select(*series.SERIES_KEYS, "fold", "position", "role")


def iqr_outlier_filter(spark: SparkSession, location: str, k: float = 1.5) -> DataFrame:
    return series.iqr_outlier_filter(series.daily_doubles(_t(spark, location).sugar_sales), k)


def box_summary(spark: SparkSession, location: str, k: float = 1.5) -> DataFrame:
    return series.box_summary(series.daily_doubles(_t(spark, location).sugar_sales), k)


def quantity_histogram(spark: SparkSession, location: str, bins: int = 30) -> DataFrame:
    return series.quantity_histogram(series.daily_doubles(_t(spark, location).sugar_sales), bins)


def price_move_alerts(spark: SparkSession, location: str, threshold: float = 0.02) -> DataFrame:
    return series.price_move_alerts(series.daily_doubles(_t(spark, location).sugar_sales), threshold)


def feature_correlations(spark: SparkSession, location: str) -> DataFrame:
    feats = series.training_features(series.daily_doubles(_t(spark, location).sugar_sales))
    return stats.correlations(feats, ["qty", "price", *series.FEATURES])


def data_profile(spark: SparkSession, location: str) -> DataFrame:
    work_root(spark)
    sales = _t(spark, location).sugar_sales
    return stats.data_profile(sales, ["quantity_kg", "price_per_kg", "id", "recorded_by"])


def approx_series_quartiles(spark: SparkSession, location: str) -> DataFrame:
    return stats.approx_series_quartiles(_t(spark, location).sugar_sales)


def find_repeated_sales(spark: SparkSession, location: str) -> DataFrame:
    return stats.find_repeated_sales(_t(spark, location).sugar_sales)


# ---------------------------------------------------------------- stock rules

def replan_stock_from_predictions(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return stock.replan(t.demand_predictions, t.stock_recommendations)


def stock_turnover_by_market(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sales against recommended stock of every market, to see where stock is short or idle."""
    t = _t(spark, location)
    return stock.turnover_by_market(t.sugar_sales, t.stock_recommendations, t.demand_predictions)


def supplier_summary(spark: SparkSession, location: str) -> DataFrame:
    """What each supplier sold and how dear, with all spellings of a name taken together."""
    return suppliers.supplier_summary(_t(spark, location).sugar_sales)


def stock_position(spark: SparkSession, location: str) -> DataFrame:
    return stock.positions(_t(spark, location).stock_recommendations)


def demand_band(spark: SparkSession, location: str) -> DataFrame:
    return stock.bands(_t(spark, location).demand_predictions)


def risk_distribution(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.risk_distribution(_t(spark, location).stock_recommendations)


def role_counts(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.role_counts(_t(spark, location).app_users)


# ---------------------------------------------------------------- per-user views

def _as_of(spark: SparkSession, t: Tables, as_of=None):
    return resolve_as_of(spark, t.sugar_sales, as_of)


def recent_sales_stats(spark: SparkSession, location: str, as_of=None, days: int = 30) -> DataFrame:
    t = _t(spark, location)
    return dashboard.recent_sales_stats(t.sugar_sales, t.app_users, _as_of(spark, t, as_of), days)


def monthly_trend(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    t = _t(spark, location)
    return dashboard.monthly_trend(t.sugar_sales, t.app_users, _as_of(spark, t, as_of))


def dashboard_summary(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return dashboard.dashboard_summary(t.sugar_sales, t.demand_predictions, t.stock_recommendations, t.app_users)


def trend_with_estimate(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    t = _t(spark, location)
    return dashboard.trend_with_estimate(t.sugar_sales, t.demand_predictions, t.app_users, _as_of(spark, t, as_of))


def recommendation_stats(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return dashboard.recommendation_stats(t.stock_recommendations, t.demand_predictions, t.app_users)


def priority_recommendations(spark: SparkSession, location: str, k: int = 3) -> DataFrame:
    t = _t(spark, location)
    return dashboard.priority_recommendations(t.stock_recommendations, t.demand_predictions, t.app_users, k)


def newest_critical_recommendation(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return dashboard.newest_critical_recommendation(t.stock_recommendations, t.demand_predictions, t.app_users)


def user_activity(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return dashboard.user_activity(t.app_users, t.sugar_sales, t.demand_predictions)


def list_predictions(spark: SparkSession, location: str, limit: int = 20) -> DataFrame:
    t = _t(spark, location)
    return dashboard.list_predictions(t.demand_predictions, t.app_users, limit)


def list_recommendations(spark: SparkSession, location: str, limit: int = 50) -> DataFrame:
    t = _t(spark, location)
    return dashboard.list_recommendations(t.stock_recommendations, t.demand_predictions, t.app_users, limit)


def recent_activity(spark: SparkSession, location: str, limit: int = 5) -> DataFrame:
    t = _t(spark, location)
    return dashboard.recent_activity(t.demand_predictions, t.stock_recommendations, t.app_users, limit)


def list_reports(spark: SparkSession, location: str, limit: int = 50) -> DataFrame:
    t = _t(spark, location)
    return dashboard.list_reports(t.saved_reports, t.app_users, limit)


def notification_feed(spark: SparkSession, location: str, k: int = 20) -> DataFrame:
    t = _t(spark, location)
    return dashboard.notification_feed(t.user_notifications, t.app_users, k)


def search_users(spark: SparkSession, location: str, text: str = "") -> DataFrame:
    """Account search; the default empty text lists every account, newest first."""
    work_root(spark)
    return dashboard.search_users(_t(spark, location).app_users, text)


# ---------------------------------------------------------------- forecasting

def serving_features(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return serving.serving_features(t.forecast_requests, t.sugar_sales)


def score_requests_stand_in(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    req = forecast.validate_requests(t.forecast_requests)
    feats = serving.serving_features(t.forecast_requests, t.sugar_sales)
    return forecast.score_requests_stand_in(feats, req)


def forecast_demand_stand_in(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return forecast.forecast(t.forecast_requests, t.sugar_sales)


# ---------------------------------------------------------------- ledger changes and lookups

def apply_ledger_edits(spark: SparkSession, location: str) -> DataFrame:
    """Apply the day's edit requests; write the outcomes and the new ledger snapshot."""
    t = _t(spark, location)
    outcomes = ledger.edit_outcomes(t.sugar_sales, t.ledger_edits, t.app_users)
    folder = run_folder(spark, "apply_ledger_edits")
    outcomes = write_snapshot(outcomes.select("edit_id", "sale_id", "action", "requested_by", "outcome",
                                              *schemas.BUSINESS_FIELDS, "requested_at"), f"{folder}/outcomes")
    return write_snapshot(ledger.apply_edits(t.sugar_sales, outcomes), f"{folder}/sugar_sales")


def ingest_sales_csv(spark: SparkSession, location: str) -> DataFrame:
    """Import every uploaded CSV line: parse, reject, append to a new ledger snapshot, notify uploaders."""
    t = _t(spark, location)
    folder = run_folder(spark, "ingest_sales_csv")
    parsed = write_snapshot(ledger.parse_import_lines(t.import_lines), f"{folder}/parsed")
    importing.append_imports(t.sugar_sales, t.user_notifications, parsed, folder)
    return parsed.select("upload_id", "line_no", "status", *ledger.IMPORT_FIELDS, "recorded_by")


def export_ledger_csv(spark: SparkSession, location: str) -> DataFrame:
    """Export the whole ledger as quoted CSV, newest sale first, and read it back."""
    work_root(spark)
    path = f"{run_folder(spark, 'export_ledger_csv')}/ledger_csv"
    exports.write_ledger_csv(_t(spark, location).sugar_sales, path)
    return exports.read_back_ledger_csv(spark, path)


def export_monthly_csv(spark: SparkSession, location: str, year=None) -> DataFrame:
    """Write the monthly report as a five-column CSV file and read it back."""
    sales = _t(spark, location).sugar_sales
    path = f"{run_folder(spark, 'export_monthly_csv')}/monthly_csv"
    exports.write_monthly_csv(reports.monthly_sales_report(sales, _report_year(spark, sales, year)), path)
    return exports.read_back_monthly_csv(spark, path)


def display_ledger_columns(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Readable quantity, price, date and record age of every ledger row."""
    t = _t(spark, location)
    at = F.lit(as_of_timestamp(_as_of(spark, t, as_of)))
    s = t.sugar_sales
    return s.select("id", display.grouped_integer(F.col("quantity_kg")).alias("quantity_text"),
                    display.shillings(F.col("price_per_kg")).alias("price_text"),
                    display.day_month_year(F.col("sale_date")).alias("date_text"),
                    display.record_age(F.col("created_at"), at).alias("age_text"))


def search_sales(spark: SparkSession, location: str, text: str = "", season: str | None = None, start=None,
                 end=None) -> DataFrame:
    """Ledger search; the default empty text matches every row."""
    return ledger.search_sales(_t(spark, location).sugar_sales, text, season, start, end)


def page_sales(spark: SparkSession, location: str, viewer: int | None = None, page: int = 1,
               limit: int = 15) -> DataFrame:
    """One ledger page for a viewer (no viewer: the admin view)."""
    t = _t(spark, location)
    return ledger.page_sales(scope.scope_sales(t.sugar_sales, t.app_users, viewer), page, limit)


def audit_stored_tables(spark: SparkSession, location: str) -> DataFrame:
    """Count breaches of every declared rule; write breaching rows to a quarantine folder per table."""
    from pyspark.sql import Row

    t = _t(spark, location)
    tables = {name: getattr(t, name) for name in audit.AUDITED}
    folder = run_folder(spark, "audit_stored_tables")
    rows = []
    for name in audit.AUDITED:
        parts = audit.breach_conditions(name, tables[name], tables)
        tagged = None
        for rule, column, bad in parts:
            b = bad.withColumn("_rule", F.lit(rule)).withColumn("_column", F.lit(column))
            tagged = b if tagged is None else tagged.unionByName(b)
        quarantined = write_snapshot(tagged, f"{folder}/quarantine/{name}")
        counts = {(r["_rule"], r["_column"]): r["n"] for r in
                  quarantined.groupBy("_rule", "_column").agg(F.count(F.lit(1)).alias("n")).collect()}
        for rule, column, _ in parts:
            rows.append(Row(table_name=name, rule=rule, column_name=column, breaches=counts.get((rule, column), 0)))
    return spark.createDataFrame(rows, "table_name string, rule string, column_name string, breaches bigint")


# ---------------------------------------------------------------- receipts

def receipt_image_manifest(spark: SparkSession, location: str) -> DataFrame:
    return receipts.image_manifest(_t(spark, location).receipt_scans)


def extract_receipt_fields(spark: SparkSession, location: str) -> DataFrame:
    return receipts.extract_fields(_t(spark, location).receipt_scans)


def receipts_to_ledger(spark: SparkSession, location: str,
                       default_market: str = schemas.DEFAULT_MARKET) -> DataFrame:
    """Ledger rows of confidently read receipts; rejects are kept for review; ok rows join a new ledger."""
    t = _t(spark, location)
    scans = t.receipt_scans
    rows = receipts.to_ledger_rows(receipts.extract_fields(scans), scans, default_market)
    folder = run_folder(spark, "receipts_to_ledger")
    rows = write_snapshot(rows, f"{folder}/receipt_rows")
    rows.filter(F.col("status") != "ok").select("receipt_id", F.col("status").alias("reason")).write.parquet(
        f"{folder}/review")
    fresh = not_yet_stored(receipts.receipt_sales(rows), t.sugar_sales)
    t.sugar_sales.unionByName(fresh).write.parquet(f"{folder}/sugar_sales")
    return rows.drop("uploaded_at")


# ---------------------------------------------------------------- entered sales and messages, daily close

def append_entered_sales(spark: SparkSession, location: str, default_market: str = schemas.MAIN_MARKET) -> DataFrame:
    """Check hand-entered sales; add the good ones to a new ledger snapshot and keep the others for review."""
    t = _t(spark, location)
    folder = run_folder(spark, "append_entered_sales")
    judged = write_snapshot(entries.judge_entries(t.sale_entries, default_market), f"{folder}/entries")
    t.sugar_sales.unionByName(not_yet_stored(entries.entered_sales(judged), t.sugar_sales)).write.parquet(f"{folder}/sugar_sales")
    judged.where("status <> 'ok'").select("entry_id", F.col("status").alias("reason")).write.parquet(f"{folder}/rejected")
    return judged.drop("entered_at")


def send_notice_drafts(spark: SparkSession, location: str) -> DataFrame:
    """Check message drafts; add the good ones to the notifications, unread, and keep the others for review."""
    t = _t(spark, location)
    folder = run_folder(spark, "send_notice_drafts")
    judged = write_snapshot(entries.judge_drafts(t.notice_drafts, t.app_users), f"{folder}/drafts")
    notes = t.user_notifications
    notes.unionByName(not_yet_stored(entries.drafted_notices(judged), notes)).write.parquet(f"{folder}/user_notifications")
    judged.where("status <> 'ok'").select("draft_id", F.col("status").alias("reason")).write.parquet(f"{folder}/rejected")
    return judged


def close_ledger_day(spark: SparkSession, location: str, default_market: str = schemas.MAIN_MARKET) -> DataFrame:
    """Take uploads, receipts, entered sales and edits into a new ledger, and account for every row."""
    t = _t(spark, location)
    folder = run_folder(spark, "close_ledger_day")
    lines = write_snapshot(ledger.parse_import_lines(t.import_lines), f"{folder}/judged/csv")
    scans = write_snapshot(receipts.to_ledger_rows(receipts.extract_fields(t.receipt_scans), t.receipt_scans, default_market),
                           f"{folder}/judged/receipts")
    typed = write_snapshot(entries.judge_entries(t.sale_entries, default_market), f"{folder}/judged/entries")
    edits = write_snapshot(ledger.edit_outcomes(t.sugar_sales, t.ledger_edits, t.app_users), f"{folder}/judged/edits")
    return closing.close_day(t.sugar_sales, lines, scans, typed, edits, folder)


def _day_after_last_sale(t: Tables):
    """The reporting date of jobs that look at the ledger by sale date; None for an empty ledger."""
    last = t.sugar_sales.agg(F.max("sale_date")).first()[0]
    return last and last + datetime.timedelta(days=1)


def complete_saved_reports(spark: SparkSession, location: str) -> DataFrame:
    """Fill the figures that saved reports lack, and show where their totals differ from the ledger."""
    t = _t(spark, location)
    scored = accuracy.backfill(t.demand_predictions, t.sugar_sales, _day_after_last_sale(t))
    return report_figures.complete_reports(t.saved_reports, t.sugar_sales, scored, run_folder(spark, "complete_saved_reports"))


# ---------------------------------------------------------------- JSON payloads

def read_forecast_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Typed payloads with a status; unparseable bodies go to a quarantine folder."""
    t = _t(spark, location)
    typed = payloads.read_payloads(t.request_payloads)
    folder = run_folder(spark, "read_forecast_payloads")
    typed = write_snapshot(typed, f"{folder}/payloads")
    bad = typed.filter(F.col("status") == "invalid_json").select("payload_id")
    t.request_payloads.join(bad, "payload_id", "left_semi").write.parquet(f"{folder}/quarantine")
    return typed


def _model_home(spark: SparkSession, location: str) -> str:
    """Model folder of one table location: training on other data never replaces it."""
    import hashlib

    key = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/tradecast/models/demand-{key}"


def _trained(spark: SparkSession, location: str, preset: str = "full"):
    """The stored training run of this location, training first when there is none."""
    home = _model_home(spark, location)
    if not path_exists(spark, f"{home}/run-{preset}/run/_SUCCESS"):
        _train_and_save(spark, location, preset)
    return training.load_trained(spark, f"{home}/run-{preset}")


def _current_model(spark: SparkSession, location: str):
    """The stored model of this location; when there is none, a least-squares model is fitted and stored.

    ``train_demand_model`` replaces it by the best of all models.
    """
    home = _model_home(spark, location)
    if not path_exists(spark, f"{home}/current/meta/_SUCCESS"):
        # The fit reads the daily series many times, the ledger only once.
        daily = write_snapshot(series.daily_doubles(_t(spark, location).sugar_sales), f"{run_folder(spark, 'baseline')}/daily")
        model = training.fit_baseline(daily)
        training.save_model(model, "linear_regression", f"{home}/current", training.LINEAR_PREDICTORS)
    return training.load_model(spark, f"{home}/current")


def _train_and_save(spark: SparkSession, location: str, preset: str):
    daily = series.daily_doubles(_t(spark, location).sugar_sales)
    trained = training.train_models(daily, _space(preset))
    home = _model_home(spark, location)
    training.save_trained(trained, f"{home}/run-{preset}")
    chosen = trained.chosen
    features = training.LINEAR_PREDICTORS if chosen == "linear_regression" else training.PREDICTORS
    training.save_model(trained.models[chosen], chosen, f"{home}/current", features)
    imp = training.importances(trained)
    if chosen != "gradient_boosting":
        imp = imp.filter(F.col("model") == chosen)
    imp.write.mode("overwrite").parquet(f"{home}/current_importances")
    return trained


def forecast_from_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Answer JSON payloads with inline history using the saved model; write nested JSON results."""
    t = _t(spark, location)
    model, name, features = _current_model(spark, location)
    typed = payloads.read_payloads(t.request_payloads)
    answered = payload_forecast.answer(typed, training.model_scorer(model, features), features)
    folder = run_folder(spark, "forecast_from_payloads")
    answered = write_snapshot(answered, f"{folder}/answers")
    payload_forecast.result_json(answered, features).write.json(f"{folder}/results")
    return answered.select("payload_id", "status", "real_days", "span_days", "filled_days", "confidence",
                           "predicted_demand")


# ---------------------------------------------------------------- ledger quality and stock planning

def curate_ledger(spark: SparkSession, location: str) -> DataFrame:
    """A verdict on every sale; clean sales and the others are written as two tables, in one pass."""
    judged = curation.judge_sales(_t(spark, location).sugar_sales)
    folder = f"{run_folder(spark, 'curate_ledger')}/ledger"
    part = F.when(F.col("verdict") == "clean", "clean").otherwise("quarantine")
    judged.withColumn("part", part).write.partitionBy("part").parquet(folder)
    return spark.read.parquet(folder).select("id", "verdict", "market_key", "product_key", "season_key", "supplier_key",
                                             "typical_quantity", "typical_price")


def estimate_recent_months(spark: SparkSession, location: str, as_of: datetime.date | None = None) -> DataFrame:
    """Each month's recorded quantity, and what it will be once late-entered sales are in."""
    sales = _t(spark, location).sugar_sales
    as_of = as_of or sales.agg(F.trunc(F.max("created_at"), "month")).first()[0]
    return late_sales.estimate_recent_months(sales, as_of)


def stock_transfer_plan(spark: SparkSession, location: str) -> DataFrame:
    """Stock to move from markets with a surplus to those that lack it, and what is left to order."""
    t = _t(spark, location)
    return stock.transfer_plan(t.stock_recommendations, t.demand_predictions)


def tune_safety_buffer(spark: SparkSession, location: str, buffers=stock.BUFFERS) -> DataFrame:
    """Lost sales against stock left over, for several buffers above the forecast."""
    return stock.replay_buffers(series.training_features(series.daily_doubles(_t(spark, location).sugar_sales)), buffers)


# ---------------------------------------------------------------- models

def _space(preset: str):
    return training.FULL if preset == "full" else training.QUICK


def train_demand_model(spark: SparkSession, location: str, preset: str = "full") -> DataFrame:
    """Train, compare and save the winning demand model with its real name and feature order."""
    work_root(spark)
    trained = _train_and_save(spark, location, preset)
    n_test = trained.table.filter(F.col("side") == "test").count()
    rows = [(name, m["n_train"], n_test, m["mae"], m["rmse"], m["r2"], name == trained.chosen)
            for name, m in trained.metrics.items()]
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, mae double, rmse double, "
                                       "r2 double, selected boolean")


def _train_rows(spark: SparkSession, location: str):
    work_root(spark)
    daily = series.daily_doubles(_t(spark, location).sugar_sales)
    table = training.spread(training.training_table(daily)).checkpoint(eager=True)
    return table.filter(F.col("side") == "train")


def search_forest_model(spark: SparkSession, location: str, preset: str = "full") -> DataFrame:
    settings, scores, best, _ = training.search_forest(_train_rows(spark, location), _space(preset))
    rows = [(d, s, m, sc, i == best) for i, ((d, s, m), sc) in enumerate(zip(settings, scores))]
    return spark.createDataFrame(rows, "max_depth int, min_split int, min_leaf int, mean_rmse double, "
                                       "chosen boolean")


def search_boosting_model(spark: SparkSession, location: str, preset: str = "full") -> DataFrame:
    settings, scores, best, _ = training.search_boosting(_train_rows(spark, location), _space(preset))
    rows = [(float(r), lv, float(l2), sc, i == best) for i, ((r, lv, l2), sc) in enumerate(zip(settings, scores))]
    return spark.createDataFrame(rows, "learning_rate double, leaves int, l2 double, mean_rmse double, "
                                       "chosen boolean")


def compare_feature_sets(spark: SparkSession, location: str) -> DataFrame:
    """Whether more lags, rolling deviations and the mean price lower the holdout error; writes the richer feature table."""
    daily = series.daily_doubles(_t(spark, location).sugar_sales)
    table = training.spread(training.training_table(daily, richer=True))
    return training.compare_feature_sets(write_snapshot(table, f"{run_folder(spark, 'compare_feature_sets')}/richer_features"))


def holdout_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Holdout metrics of three fixed formulas under the model names, and the selection rule."""
    work_root(spark)
    daily = series.daily_doubles(_t(spark, location).sugar_sales)
    test = training.training_table(daily).filter(F.col("side") == "test")
    formulas = {
        "linear_regression": rules.stand_in_model(F.col("lag_1"), F.col("roll_7"), F.col("ema"), F.lit(0)),
        "random_forest": F.col("lag_7"),
        "gradient_boosting": F.col("roll_14"),
    }
    results = {name: training.metrics(test.withColumn("prediction", f)) for name, f in formulas.items()}
    chosen = training.select_model(results)
    rows = [(name, m["n"], m["mae"], m["rmse"], m["r2"], name == chosen) for name, m in results.items()]
    return spark.createDataFrame(rows, "model string, n bigint, mae double, rmse double, r2 double, "
                                       "selected boolean")


def holdout_stock_advice(spark: SparkSession, location: str) -> DataFrame:
    """The saved model's stock advice over the holdout: the band of each series' first day, sales covered and missed."""
    model, _, _ = _current_model(spark, location)
    table = training.training_table(series.daily_doubles(_t(spark, location).sugar_sales))
    return training.holdout_stock_advice(table.filter(F.col("side") == "test"), model)


def holdout_comparison(spark: SparkSession, location: str, preset: str = "full") -> DataFrame:
    """Holdout actuals beside each model of the stored training run of this location."""
    return training.holdout_comparison(_trained(spark, location, preset))


def feature_importance(spark: SparkSession, location: str, preset: str = "full") -> DataFrame:
    """Ranked importances of the stored training run of this location."""
    return training.importances(_trained(spark, location, preset))


def forecast_demand(spark: SparkSession, location: str) -> DataFrame:
    """Answer every forecast request with the saved model (loaded once for the job)."""
    t = _t(spark, location)
    model, name, features = _current_model(spark, location)
    return forecast.forecast(t.forecast_requests, t.sugar_sales, training.model_scorer(model, features), name)


def weekly_order_plan(spark: SparkSession, location: str, as_of: datetime.date | None = None) -> DataFrame:
    """Demand of every market and product over the coming week, and how much to order for it."""
    t = _t(spark, location)
    model, name, features = _current_model(spark, location)
    day = as_of or _day_after_last_sale(t) or datetime.date.today()
    return ordering.weekly_order_plan(t.sugar_sales, t.demand_predictions, t.stock_recommendations, day,
                                      training.model_scorer(model, features), name, run_folder(spark, "weekly_order_plan"))


def backtest_all_series(spark: SparkSession, location: str, start="2026-01-05", end="2026-12-28",
                        step_days: int = 7) -> DataFrame:
    """Weekly as-of forecasts of every series over a year, compared with what was sold."""
    t = _t(spark, location)
    model, name, features = _current_model(spark, location)
    return backtest.backtest(t.sugar_sales, training.model_scorer(model, features), start, end, step_days)


# ---------------------------------------------------------------- forecast accuracy and publishing

def backfill_actual_demand(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Actual demand and accuracy of every forecast whose target date has passed; writes a new snapshot."""
    t = _t(spark, location)
    filled = accuracy.backfill(t.demand_predictions, t.sugar_sales, _as_of(spark, t, as_of))
    folder = run_folder(spark, "backfill_actual_demand")
    preds = write_snapshot(accuracy.merge_backfill(t.demand_predictions, filled), f"{folder}/demand_predictions")
    return filled.select("id", "actual_demand", "accuracy_score").join(preds.select("id"), "id", "left_semi")


def forecast_accuracy_by_month(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    t = _t(spark, location)
    filled = accuracy.backfill(t.demand_predictions, t.sugar_sales, _as_of(spark, t, as_of))
    return accuracy.by_month(filled)


def forecast_drift_alerts(spark: SparkSession, location: str, as_of: datetime.date | None = None) -> DataFrame:
    """Months in which a model's forecasts were much worse than in the half year before."""
    t = _t(spark, location)
    return accuracy.drift_alerts(accuracy.backfill(t.demand_predictions, t.sugar_sales, as_of or _day_after_last_sale(t)))


def forecast_interval_hits(spark: SparkSession, location: str, as_of: datetime.date | None = None) -> DataFrame:
    """How far the confidence of forecasts can be trusted."""
    t = _t(spark, location)
    return accuracy.interval_hits(accuracy.backfill(t.demand_predictions, t.sugar_sales, as_of or _day_after_last_sale(t),
                                                    ("confidence_level", "lower_bound", "upper_bound")))


def publish_forecasts(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Store answered stand-in forecasts and their advice, and send stock alerts."""
    t = _t(spark, location)
    at = _as_of(spark, t, as_of)
    folder = run_folder(spark, "publish_forecasts")
    answered = write_snapshot(forecast.forecast(t.forecast_requests, t.sugar_sales), f"{folder}/answers")
    return publishing.publish(answered, t.forecast_requests, t.app_users, t.demand_predictions,
                              t.stock_recommendations, t.user_notifications, at, folder)
