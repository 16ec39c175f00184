"""Business rules of forecasts and stock advice, as column expressions.

Money and demand stay decimal, so interval and stock figures round on exact
values; ``round`` is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEMAND_FLOOR = 100
INTERVAL_WIDTH = 1.5
SAFETY_BUFFER = 0.15
CRITICAL_GAP = 0.20
OVERSTOCK_RATIO = 1.30

# Advice texts.
MSG_ADEQUATE = "Stock levels are adequate."
MSG_OVERSTOCK = "Overstock warning: reduce next order."

# Demand bands (kg) and their stock actions.
BAND_HIGH = 140
BAND_LOW = 90


def confidence(real: Column, span: Column, filled: Column) -> Column:
    """Data-quality score 92 - 35 filled/span - 0.5 max(0, 30 - real), half-even, in 55..95."""
    raw = (F.lit(92.0) - F.lit(35.0) * filled.cast("double") / span.cast("double")
           - F.lit(0.5) * F.greatest(F.lit(0.0), F.lit(30.0) - real.cast("double")))
    score = F.least(F.lit(95.0), F.greatest(F.lit(55.0), F.bround(raw, 0)))
    return F.when(real.isNotNull() & (span > 0), score.cast("int"))


def floored_demand(raw: Column, floor: int = DEMAND_FLOOR) -> Column:
    """Published demand: max(raw, floor) rounded half away from zero to 2 dp."""
    d = F.round(F.greatest(raw.cast("double"), F.lit(float(floor))), 2).cast("decimal(10,2)")
    return F.when(raw.isNotNull(), d)


def interval(d: Column, conf: Column, width: float = INTERVAL_WIDTH) -> tuple[Column, Column]:
    """Lower and upper bounds d -/+ width d (1 - conf/100), lower at least 0, 2 dp."""
    dd = d.cast("decimal(12,2)")
    margin = F.lit(width).cast("decimal(3,1)") * dd * (F.lit(1) - conf.cast("decimal(5,2)") / F.lit(100))
    lower = F.round(F.greatest(F.lit(0).cast("decimal(12,2)"), dd - margin), 2).cast("decimal(10,2)")
    upper = F.round(dd + margin, 2).cast("decimal(10,2)")
    ok = d.isNotNull() & conf.isNotNull()
    return F.when(ok, lower), F.when(ok, upper)


def _gap_text(gap: Column) -> Column:
    return F.format_number(F.round(gap, 0), 0)


def stock_advice(d: Column, stock: Column) -> dict[str, Column]:
    """Recommended stock, risk, flags and action for demand ``d`` and stock on hand.

    Stock that is null or not above 0 is unknown. First match wins: unknown
    stock is low risk; a gap above 20% of demand is critical with a shortage
    alert; any positive gap is medium; stock above 130% of the recommendation
    is an overstock warning; otherwise adequate.
    """
    rec = F.round(d.cast("decimal(12,2)") * F.lit(1 + SAFETY_BUFFER).cast("decimal(3,2)"), 2).cast("decimal(10,2)")
    known = stock.isNotNull() & (stock > 0)
    gap = rec - stock
    critical = known & (gap > F.lit(CRITICAL_GAP).cast("decimal(3,2)") * d)
    medium = known & ~critical & (gap > 0)
    over = known & ~critical & ~medium & (stock > F.lit(OVERSTOCK_RATIO).cast("decimal(3,2)") * rec)
    risk = F.when(critical, "critical").when(medium, "medium").otherwise("low")
    g = _gap_text(gap)
    action = (F.when(critical, F.concat(F.lit("URGENT: Order "), g, F.lit(" kg immediately.")))
              .when(medium, F.concat(F.lit("Consider ordering "), g, F.lit(" kg additional stock.")))
              .when(over, F.lit(MSG_OVERSTOCK))
              .otherwise(F.lit(MSG_ADEQUATE)))
    present = d.isNotNull()
    return {
        "recommended_stock": F.when(present, rec),
        "risk_level": F.when(present, risk),
        "shortage_alert": F.when(present, critical),
        "overstock_warning": F.when(present, over),
        "action_required": F.when(present, action),
    }


def demand_band(d: Column, high: float = BAND_HIGH, low: float = BAND_LOW) -> Column:
    """Stock action band of a demand figure; price is not used."""
    return (F.when(d >= high, "Increase stock").when(d >= low, "Maintain stock")
            .when(d.isNotNull(), "Reduce stock"))


def stock_position(rec: Column, stock: Column) -> dict[str, Column]:
    """Gap, shortage or surplus, and coverage capped at 100%; all null for unknown stock."""
    gap = (rec - stock).cast("decimal(11,2)")
    known = stock.isNotNull()
    cover = F.when(known & (rec != 0), F.least(F.lit(100.0), stock.cast("double") * 100.0 / rec.cast("double")))
    return {
        "stock_gap": F.when(known, gap),
        "position": F.when(known, F.when(gap > 0, "shortage").otherwise("surplus")),
        "coverage_pct": cover,
    }


def stand_in_model(lag_1: Column, roll_7: Column, ema: Column, is_holiday: Column) -> Column:
    """The fixed reference forecast 0.5 lag_1 + 0.25 roll_7 + 0.25 ema + 20 is_holiday."""
    return (F.lit(0.5) * lag_1 + F.lit(0.25) * roll_7 + F.lit(0.25) * ema
            + F.lit(20.0) * F.coalesce(is_holiday.cast("int"), F.lit(0)).cast("double"))
