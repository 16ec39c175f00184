"""Published forecasts come from one stored set of answers."""

from tradecast import jobs
from tradecast.sources.tables import Tables


def test_forecasts_are_made_once(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, job: str(tmp_path))
    jobs.publish_forecasts(spark, sf0001)
    good = spark.read.parquet(f"{tmp_path}/answers").where("status = 'ok'").count()
    stored = Tables(spark, sf0001).demand_predictions.count()
    assert good and spark.read.parquet(f"{tmp_path}/demand_predictions").count() == stored + good
