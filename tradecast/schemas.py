"""Declared schemas, rules and defaults of the stored tables.

Every read goes through these ``StructType``s, so a file with a drifted
schema fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

D2 = T.DecimalType(10, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SUGAR_SALES = _schema(
    ("id", T.LongType()), ("sale_date", T.DateType()),
    ("quantity_kg", D2), ("price_per_kg", D2),
    ("market_location", T.StringType()), ("product_type", T.StringType()),
    ("supplier_name", T.StringType()), ("season", T.StringType()),
    ("is_holiday", T.BooleanType()), ("notes", T.StringType()),
    ("recorded_by", T.LongType()),
    ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()),
)

IMPORT_LINES = _schema(
    ("upload_id", T.LongType()), ("file_name", T.StringType()),
    ("line_no", T.IntegerType()), ("line", T.StringType()),
    ("uploaded_by", T.LongType()), ("uploaded_at", T.TimestampType()),
)

LEDGER_EDITS = _schema(
    ("edit_id", T.LongType()), ("sale_id", T.LongType()), ("action", T.StringType()),
    ("requested_by", T.LongType()), ("requested_at", T.TimestampType()),
    ("sale_date", T.DateType()), ("quantity_kg", D2), ("price_per_kg", D2),
    ("market_location", T.StringType()), ("product_type", T.StringType()),
    ("supplier_name", T.StringType()), ("season", T.StringType()),
    ("is_holiday", T.BooleanType()), ("notes", T.StringType()),
)

APP_USERS = _schema(
    ("id", T.LongType()), ("username", T.StringType()), ("email", T.StringType()),
    ("full_name", T.StringType()), ("role", T.StringType()), ("is_active", T.BooleanType()),
    ("last_login", T.TimestampType()), ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

FORECAST_REQUESTS = _schema(
    ("request_id", T.LongType()), ("requested_by", T.LongType()),
    ("market_location", T.StringType()), ("product_type", T.StringType()),
    ("target_date", T.DateType()), ("prev_sales", D2), ("price", D2),
    ("season", T.StringType()), ("is_holiday", T.BooleanType()),
    ("is_festive", T.BooleanType()), ("current_stock", D2),
    ("submitted_at", T.TimestampType()),
)

REQUEST_PAYLOADS = _schema(
    ("payload_id", T.LongType()), ("received_at", T.TimestampType()), ("body", T.StringType()),
)

DEMAND_PREDICTIONS = _schema(
    ("id", T.LongType()), ("prediction_date", T.DateType()), ("target_date", T.DateType()),
    ("previous_sales", D2), ("input_price", D2), ("input_season", T.StringType()),
    ("is_holiday", T.BooleanType()), ("predicted_demand", D2),
    ("confidence_level", T.DecimalType(5, 2)), ("model_used", T.StringType()),
    ("lower_bound", D2), ("upper_bound", D2), ("actual_demand", D2),
    ("accuracy_score", T.DecimalType(5, 2)), ("predicted_by", T.LongType()),
    ("market_location", T.StringType()), ("product_type", T.StringType()),
    ("created_at", T.TimestampType()),
)

STOCK_RECOMMENDATIONS = _schema(
    ("id", T.LongType()), ("prediction_id", T.LongType()), ("recommended_stock", D2),
    ("safety_buffer_pct", T.DecimalType(5, 2)), ("risk_level", T.StringType()),
    ("shortage_alert", T.BooleanType()), ("overstock_warning", T.BooleanType()),
    ("current_stock", D2), ("action_required", T.StringType()),
    ("valid_from", T.DateType()), ("valid_until", T.DateType()),
    ("is_acknowledged", T.BooleanType()), ("acknowledged_by", T.LongType()),
    ("acknowledged_at", T.TimestampType()), ("created_at", T.TimestampType()),
)

USER_NOTIFICATIONS = _schema(
    ("id", T.LongType()), ("user_id", T.LongType()), ("title", T.StringType()),
    ("message", T.StringType()), ("type", T.StringType()), ("is_read", T.BooleanType()),
    ("created_at", T.TimestampType()),
)

SAVED_REPORTS = _schema(
    ("id", T.LongType()), ("report_name", T.StringType()), ("report_type", T.StringType()),
    ("period_start", T.DateType()), ("period_end", T.DateType()),
    ("total_sales", T.DecimalType(12, 2)), ("total_revenue", T.DecimalType(14, 2)),
    ("avg_price", D2), ("peak_demand_date", T.DateType()), ("peak_demand_qty", D2),
    ("low_demand_date", T.DateType()), ("low_demand_qty", D2),
    ("avg_prediction_accuracy", T.DecimalType(5, 2)), ("file_path", T.StringType()),
    ("generated_by", T.LongType()), ("created_at", T.TimestampType()),
)

RECEIPT_SCANS = _schema(
    ("receipt_id", T.LongType()), ("uploaded_by", T.LongType()),
    ("uploaded_at", T.TimestampType()), ("file_name", T.StringType()),
    ("byte_size", T.LongType()), ("head", T.BinaryType()), ("raw_text", T.StringType()),
    ("market_location", T.StringType()), ("season", T.StringType()),
)

SALE_ENTRIES = _schema(
    ("entry_id", T.LongType()), ("entered_by", T.LongType()), ("entered_at", T.TimestampType()),
    ("sale_date", T.DateType()), ("quantity_kg", D2), ("price_per_kg", D2),
    ("market_location", T.StringType()), ("product_type", T.StringType()),
    ("supplier_name", T.StringType()), ("season", T.StringType()), ("is_holiday", T.BooleanType()),
)

NOTICE_DRAFTS = _schema(
    ("draft_id", T.LongType()), ("user_id", T.LongType()), ("title", T.StringType()),
    ("message", T.StringType()), ("type", T.StringType()), ("submitted_at", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "sugar_sales": SUGAR_SALES,
    "import_lines": IMPORT_LINES,
    "ledger_edits": LEDGER_EDITS,
    "app_users": APP_USERS,
    "forecast_requests": FORECAST_REQUESTS,
    "request_payloads": REQUEST_PAYLOADS,
    "demand_predictions": DEMAND_PREDICTIONS,
    "stock_recommendations": STOCK_RECOMMENDATIONS,
    "user_notifications": USER_NOTIFICATIONS,
    "saved_reports": SAVED_REPORTS,
    "receipt_scans": RECEIPT_SCANS,
    "sale_entries": SALE_ENTRIES,
    "notice_drafts": NOTICE_DRAFTS,
}

LEDGER_COLUMNS = [f.name for f in SUGAR_SALES.fields]

# The eight business fields of a sale, in import-file order.
BUSINESS_FIELDS = [
    "sale_date", "quantity_kg", "price_per_kg", "market_location",
    "product_type", "supplier_name", "season", "is_holiday",
]

# Allowed values of the enumerated columns.
PRODUCT_TYPES = ["white_refined", "brown", "raw"]
SEASONS = ["dry", "wet", "harvest", "planting"]
ROLES = ["admin", "trader", "supplier"]
RISK_LEVELS = ["low", "medium", "high", "critical"]
REPORT_TYPES = ["monthly", "yearly", "custom", "demand_comparison"]
NOTIFICATION_TYPES = ["info", "warning", "success", "error"]

# Declared non-null columns per table.
NOT_NULL = {
    "sugar_sales": ["id", "sale_date", "quantity_kg", "price_per_kg"],
    "app_users": ["id", "username", "email", "full_name"],
    "demand_predictions": ["id", "prediction_date", "target_date", "previous_sales", "input_price",
                           "input_season", "predicted_demand", "confidence_level"],
    "stock_recommendations": ["id", "prediction_id", "recommended_stock", "valid_from",
                              "valid_until"],
    "user_notifications": ["id", "title", "message"],
    "saved_reports": ["id", "report_name", "period_start", "period_end"],
}

# Enumerated columns per table, with their allowed values.
ENUMS = {
    "sugar_sales": {"product_type": PRODUCT_TYPES, "season": SEASONS},
    "app_users": {"role": ROLES},
    "demand_predictions": {"input_season": SEASONS},
    "stock_recommendations": {"risk_level": RISK_LEVELS},
    "saved_reports": {"report_type": REPORT_TYPES},
    "user_notifications": {"type": NOTIFICATION_TYPES},
}

# Unique columns per table.
UNIQUE = {
    "sugar_sales": ["id"],
    "app_users": ["id", "username", "email"],
    "demand_predictions": ["id"],
    "stock_recommendations": ["id"],
    "user_notifications": ["id"],
    "saved_reports": ["id"],
}

# Columns that refer to another table's id: (table, column) -> parent table.
REFERENCES = {
    ("sugar_sales", "recorded_by"): "app_users",
    ("demand_predictions", "predicted_by"): "app_users",
    ("stock_recommendations", "prediction_id"): "demand_predictions",
    ("stock_recommendations", "acknowledged_by"): "app_users",
    ("user_notifications", "user_id"): "app_users",
    ("saved_reports", "generated_by"): "app_users",
}

# Default values of ledger columns that older snapshots may lack.
LEDGER_DEFAULTS = {
    "product_type": "brown",
    "season": "dry",
    "is_holiday": False,
    "notes": None,
}
DEFAULT_MARKET = "Mbeya Central Market"
MAIN_MARKET = "Soko Kuu Central Market"
