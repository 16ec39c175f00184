"""The back-test computes each series' features once."""

from pyspark.sql import functions as F

from tradecast.plans.backtest import backtest
from tradecast.sources.tables import Tables


def test_features_are_computed_once(spark, sf0001):
    seen = []

    def score(rows):
        seen.append(rows)
        return rows.select("request_id", F.col("lag_1").alias("raw"))

    sales = Tables(spark, sf0001).sugar_sales
    assert backtest(sales, score, "2026-01-05", "2026-12-28").count() > 0
    assert not any(sf0001 in f for f in seen[0].inputFiles())
