"""Suppliers under one name, however it was typed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradecast.functions.columns import market_key, month_start, revenue


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def supplier_key(name: Column | str) -> Column:
    """The name in lower case without accents or outer white space, inner white space as one space; null is empty."""
    plain = F.lower(F.regexp_replace(_decomposed(F.coalesce(name, F.lit(""))), r"\p{M}+", ""))
    # Letters like the dotted capital I gain a mark when lower-cased.
    return F.trim(F.regexp_replace(F.regexp_replace(plain, r"\p{M}+", ""), r"(?U)[\p{IsWhite_Space}]+", " "))


def supplier_summary(sales: DataFrame) -> DataFrame:
    """What each supplier sold, in how many markets, and how dear it was against the market.

    The ledger is reduced once to spellings, markets, products and months; keys are made from those few rows.
    ``price_index`` is 100 for a supplier that sold at the mean price of each product and month.
    """
    base = (sales.groupBy("supplier_name", market_key().alias("market"), "product_type", month_start().alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity_kg").alias("kg"), F.sum(revenue()).alias("revenue"),
                 F.sum("price_per_kg").alias("prices"), F.count("price_per_kg").alias("priced")))
    market = (base.groupBy(F.col("product_type").alias("p"), F.col("month").alias("m"))
              .agg((F.sum("prices").cast("double") / F.sum("priced")).alias("mean_price")))
    rated = base.join(market, F.col("product_type").eqNullSafe(F.col("p")) & F.col("month").eqNullSafe(F.col("m")))
    spelled = rated.groupBy("supplier_name", "market").agg(
        F.sum("n").alias("n"), F.sum("kg").alias("kg"), F.sum("revenue").alias("revenue"),
        F.sum(F.col("kg").cast("double") * F.col("mean_price")).alias("at_market"))
    keyed = spelled.withColumn("supplier_key", supplier_key("supplier_name"))
    names = (keyed.where("supplier_name is not null").groupBy("supplier_key", "supplier_name").agg(F.sum("n").alias("n"))
             .groupBy("supplier_key").agg(F.min(F.struct(-F.col("n"), "supplier_name"))["supplier_name"].alias("supplier_name")))
    totals = keyed.groupBy("supplier_key").agg(
        F.sum("n").alias("record_count"), F.sum("kg").cast("decimal(20,2)").alias("total_sales"),
        F.sum("revenue").cast("decimal(24,2)").alias("total_revenue"), F.countDistinct("market").alias("markets"),
        F.sum("at_market").alias("at_market"))
    index = F.when(F.col("at_market") != 0, 100.0 * F.col("total_revenue").cast("double") / F.col("at_market"))
    return totals.join(names, "supplier_key", "left").select(
        "supplier_key", "supplier_name", "record_count", "total_sales", "total_revenue", "markets", index.alias("price_index"))
