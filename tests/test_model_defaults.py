"""Searches use the full tuning grids unless told otherwise; forecasts need no search, only some stored model."""

import pytest

from tradecast import jobs


class Fitted(Exception):
    pass


@pytest.fixture
def no_model(monkeypatch, tmp_path):
    def fit(rows, space):
        raise Fitted(space.forest_trees, space.boost_iterations)

    monkeypatch.setattr(jobs, "_model_home", lambda spark, location: str(tmp_path))
    for name in ("train_models", "search_forest", "search_boosting"):
        monkeypatch.setattr(jobs.training, name, fit)


@pytest.mark.parametrize("job", [jobs.train_demand_model, jobs.search_forest_model, jobs.search_boosting_model,
                                 jobs.holdout_comparison, jobs.feature_importance])
def test_full_grids_by_default(spark, sf001, no_model, job):
    with pytest.raises(Fitted) as seen:
        job(spark, sf001)
    assert seen.value.args == (500, 100)


def test_forecasts_fit_and_keep_a_baseline(spark, sf0001, no_model, monkeypatch):
    first = jobs.forecast_demand(spark, sf0001).where("status = 'ok'").collect()
    assert first and {r.model_used for r in first} == {"linear_regression"}
    monkeypatch.setattr(jobs.training, "fit_baseline", None)
    assert sorted(jobs.forecast_demand(spark, sf0001).where("status = 'ok'").collect()) == sorted(first)


def test_baseline_reads_the_ledger_once(spark, sf0001, no_model, monkeypatch):
    def fit(daily):
        raise Fitted(*daily.inputFiles())

    monkeypatch.setattr(jobs.training, "fit_baseline", fit)
    with pytest.raises(Fitted) as seen:
        jobs.forecast_demand(spark, sf0001)
    assert seen.value.args and not any(sf0001 in f for f in seen.value.args)
