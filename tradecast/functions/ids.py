"""Ids of rows that jobs create, derived from what the rows come from.

A rerun derives the same ids, so rows that are already stored can be told apart from
new ones. All lie above ``FIRST``, where ids given out one by one never get; every
source has a range of its own, and no two rows of a source share an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST = 1 << 62
_RANGE = 1 << 58
SOURCES = ["csv", "receipt", "entry", "notice"]
_WIDE = FIRST + (1 << 61)
_PART_BITS = [11, 16, 22, 29]
"""Bits kept for the part where a number is large. Each choice has a quarter of the ids from ``_WIDE`` on."""


def _pair(a: Column, b: Column) -> Column:
    """One number for two: those pairs whose larger number is m fill the numbers from m² to m² + 2m."""
    return F.when(a < b, b * b + a).otherwise(a * a + a + b)


def _wide_pair(number: Column, part: Column) -> Column:
    """An id for a large number and a part, in the first range that holds both; null if none does."""
    found = []
    for i, bits in enumerate(_PART_BITS):
        fits = number.between(0, (1 << (59 - bits)) - 1) & part.between(0, (1 << bits) - 1)
        found.append(F.when(fits, F.lit(_WIDE + (i << 59)) + number * (1 << bits) + part))
    return F.coalesce(*found)


def derived_id(source: str, number: Column, part: Column | None = None) -> Column:
    """The id for the row ``number`` of a source, or for one ``part`` of it, such as a line of an upload.

    Numbers below 2**58 fit. Only uploads have parts: below 2**48 with up to 2**11 lines, 2**43 with up to 2**16,
    2**37 with up to 2**22, and 2**30 with up to 2**29. A number beyond stops the job rather than share an id.
    """
    number = number.cast("bigint")
    start = F.lit(FIRST + SOURCES.index(source) * _RANGE)
    if part is None:
        found = F.when(number.between(0, _RANGE - 1), start + number)
    else:
        part = part.cast("bigint")
        small = number.between(0, (1 << 29) - 1) & part.between(0, (1 << 29) - 1)
        found = F.when(small, start + _pair(number, part)).otherwise(_wide_pair(number, part))
    return F.coalesce(found, F.raise_error(F.lit(f"a number of source {source} is out of range")).cast("bigint"))


def not_yet_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows with derived ids that ``stored`` lacks. Only its rows with such ids are read."""
    return rows.join(stored.where(F.col("id") >= FIRST).select("id"), "id", "left_anti").select(rows.columns)
