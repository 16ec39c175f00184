"""Row scope of a viewer: admins see every row, others their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_admin(users: DataFrame, viewer: int | None) -> bool:
    """Whether ``viewer`` is an admin account; no viewer means the unscoped (admin) view."""
    if viewer is None:
        return True
    row = users.filter(F.col("id") == F.lit(viewer)).select("role").first()
    return row is not None and row["role"] == "admin"


def scope_rows(rows: DataFrame, users: DataFrame, viewer: int | None, owner_col: str) -> DataFrame:
    """Rows the viewer may see. The filter is a literal, so it reaches the Parquet scan."""
    if is_admin(users, viewer):
        return rows
    return rows.filter(F.col(owner_col) == F.lit(viewer))


def scope_sales(sales: DataFrame, users: DataFrame, viewer: int | None) -> DataFrame:
    return scope_rows(sales, users, viewer, "recorded_by")
