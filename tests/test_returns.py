"""The return forecast: its quality on held-out weeks, and small cases made up for the test."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest

from tillroll.plans import returns
from tillroll.plans.tables import silver_orders


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_calibrated_and_ranks_clients(spark, data_dir, folder):
    forecast = returns.return_forecast(silver_orders(spark, f"{data_dir}/{folder}"))
    quality = returns.forecast_quality(forecast)
    assert abs(quality["mean_forecast"] - quality["share_returned"]) <= 0.1
    assert quality["ranking"] >= 0.95 * quality["simple_ranking"]
    assert forecast.where("return_probability between 0 and 1").count() == forecast.count()


def test_ranking_counts_pairs(spark):
    rows = [(0.1, False), (0.5, True), (0.5, False), (0.7, True), (0.2, True), (0.9, False)]
    pairs = list(product([s for s, r in rows if r], [s for s, r in rows if not r]))
    expected = sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)
    assert returns.ranking(spark.createDataFrame(rows, "score double, returned boolean"), "score") == pytest.approx(expected)


def test_past_forecast_knows_nothing_later(spark):
    last = dt.date(2022, 5, 31)
    rows = [(c, last - dt.timedelta(days=d)) for c, days in
            {1: (0, 10, 30, 60, 90), 2: (28, 70), 3: (27,), 4: (100, 101), 5: (40, 57), 6: (30, 50, 80), None: (0,), 0: (1,)}.items() for d in days]
    lines = lambda rows: spark.createDataFrame(rows, "client_id int, order_date date")
    got = {r.client_id: r for r in returns.return_forecast(lines(rows)).collect()}
    assert {c: r.returned for c, r in got.items()} == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}
    assert got[3].past_probability is None and got[3].return_probability > 0
    early = [r for r in rows if r[1] <= last - dt.timedelta(days=28)]
    then = {r.client_id: r.return_probability for r in returns.return_forecast(lines([*early, (9, last - dt.timedelta(days=28))])).collect()}
    assert then.keys() - {9} == {c for c, r in got.items() if r.past_probability is not None}
    assert returns.return_forecast(lines([])).count() == 0
    only = returns.return_forecast(lines([(1, last), (1, last), (2, last)])).collect()
    assert {r.return_probability for r in only} == {0.5}
