"""Moving averages and feature sets against pandas and a plain least-squares fit."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from tradecast.operators import series


def test_ema_counts_all_previous_rows(spark):
    rng = np.random.default_rng(4)
    frames = []
    for key, n in (("a", 1700), ("b", 513), ("c", 1), (None, 40)):
        qty = rng.uniform(1, 1e6, n)
        qty[rng.random(n) < 0.1] = np.nan
        days = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(n)]
        frames.append(pd.DataFrame({"market_key": key, "product_type": "p", "sale_date": days, "trend": range(n), "qty": qty}))
    rows = [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in r) for r in pd.concat(frames).itertuples(index=False)]
    daily = spark.createDataFrame(rows, "market_key string, product_type string, sale_date date, trend int, qty double")
    got = series.with_ema(daily).toPandas()
    for frame in frames:
        key = frame.market_key[0]
        own = got[got.market_key.isna() if key is None else got.market_key == key].sort_values("trend")
        want = frame.qty.ewm(span=14, adjust=True).mean().shift(1)
        np.testing.assert_allclose(own.ema.to_numpy(float), want.to_numpy(), rtol=1e-12)


def test_richer_features_match_pandas(spark):
    rng = np.random.default_rng(1)
    days = pd.DataFrame({"sale_date": [dt.date(2020, 1, 1) + dt.timedelta(days=2 * i) for i in range(120)],
                         "qty": rng.uniform(0, 100, 120), "price": rng.uniform(1, 9, 120)})
    daily = spark.createDataFrame([("m", "p", *r) for r in days.itertuples(index=False)],
                                  "market_key string, product_type string, sale_date date, qty double, price double")
    got = series.training_features(daily, richer=True).orderBy("sale_date").toPandas()
    assert len(got) == 30
    before, price = days.qty.shift(1), days.price.shift(1)
    want = {"lag_2": days.qty.shift(2), "lag_3": days.qty.shift(3), "price_ma7": price.rolling(7).mean(),
            **{f"std_{n}": before.rolling(n).std() for n in (3, 7, 14)}}
    for c, values in want.items():
        np.testing.assert_allclose(got[c], values[90:], rtol=1e-9)
