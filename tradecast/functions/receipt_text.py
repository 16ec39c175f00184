"""Field patterns of recognised receipt text, as native regular-expression columns.

A number is a digit, then digits or commas, then optionally '.' and digits;
commas are dropped. Keywords match the lower-cased text anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"\d[\d,]*(?:\.\d+)?"
# Dates: year-month-day first, else day-month-year; years 20xx, 1-2 digit parts, '-' or '/'.
YMD = r"(20\d{2})[-/](\d{1,2})[-/](\d{1,2})"
DMY = r"(\d{1,2})[-/](\d{1,2})[-/](20\d{2})"
QTY_KG = rf"({NUMBER})\s*kg"
QTY_WORD = rf"(?:qty|quantity)\D{{0,10}}({NUMBER})"
PRICE_WORD = rf"(?:price|tsh|@)\D{{0,6}}({NUMBER})"
PRICE_PER_KG = rf"({NUMBER})\s*/\s*kg"
FALLBACK_MIN_QTY = 50
FALLBACK_PRICE_RANGE = (0.1, 20000)
SAME_VALUE = 0.001


def _num(text: Column) -> Column:
    return F.when(text != "", F.regexp_replace(text, ",", "")).try_cast("double")


def _first(text: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract(text, pattern, group)


def receipt_date(text: Column) -> Column:
    """'YYYY-MM-DD' (zero-padded, not validated) of the first date pattern, else null."""
    ymd = F.concat_ws("-", _first(text, YMD, 1), F.lpad(_first(text, YMD, 2), 2, "0"),
                      F.lpad(_first(text, YMD, 3), 2, "0"))
    dmy = F.concat_ws("-", _first(text, DMY, 3), F.lpad(_first(text, DMY, 2), 2, "0"),
                      F.lpad(_first(text, DMY, 1), 2, "0"))
    return (F.when(_first(text, YMD, 0) != "", ymd)
            .when(_first(text, DMY, 0) != "", dmy))


def receipt_quantity(low: Column) -> Column:
    """A number followed by 'kg', else the number after 'qty'/'quantity' (lower-cased text)."""
    return F.coalesce(_num(_first(low, QTY_KG)), _num(_first(low, QTY_WORD)))


def receipt_price(low: Column, quantity: Column) -> Column:
    """The number after 'price', 'tsh' or '@', else the one before '/kg'; dropped if it equals the quantity."""
    word = _first(low, PRICE_WORD)
    price = F.when(word != "", _num(word)).otherwise(_num(_first(low, PRICE_PER_KG)))
    same = quantity.isNotNull() & (F.abs(price - quantity) < SAME_VALUE)
    return F.when(~same | same.isNull(), price)


def numbers(low: Column) -> Column:
    """Every positive number in the text, in order."""
    found = F.regexp_extract_all(low, F.lit(f"({NUMBER})"), 1)
    as_num = F.transform(found, lambda s: F.regexp_replace(s, ",", "").try_cast("double"))
    return F.filter(as_num, lambda x: x > 0)
