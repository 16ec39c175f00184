"""Calendar features of a date column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_features(df: DataFrame, date_col: str) -> DataFrame:
    """Month, weekday (Monday = 0), ISO week, quarter, weekend flag and their cycles."""
    d = F.col(date_col)
    dow = F.weekday(d)
    month = F.month(d)
    two_pi = 2.0 * math.pi
    return df.withColumns({
        "month": month.cast("int"),
        "day_of_week": dow.cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "is_weekend": (dow >= 5).cast("int"),
        "month_sin": F.sin(month * F.lit(two_pi / 12.0)),
        "month_cos": F.cos(month * F.lit(two_pi / 12.0)),
        "day_of_week_sin": F.sin(dow * F.lit(two_pi / 7.0)),
        "day_of_week_cos": F.cos(dow * F.lit(two_pi / 7.0)),
    })
