"""Cross-validated choice and backtests: later and held-out rows decide nothing."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from adlens import jobs
from adlens.operators import validation

from .conftest import tables as table_folder

TWO = (("logistic_regression", {"regParam": 0.1}), ("newton_boosting", {"rounds": 2, "depth": 2}))


@pytest.fixture(scope="module")
def campaigns(spark):
    return jobs._campaigns(spark, table_folder("sf0.01")).where("campaign_date < DATE '2022-05-01'").cache()


def test_later_campaigns_change_no_earlier_month(campaigns):
    march = datetime.date(2022, 3, 1)
    whole = {(r["month"], r["target"]): r for r in validation.backtest_models(campaigns).collect()}
    until = {(r["month"], r["target"]): r for r in validation.backtest_models(campaigns.where(F.col("campaign_date") < "2022-04-01")).collect()}
    assert set(until) == {k for k in whole if k[0] <= march} and len(whole) == len(until) + 3
    assert all(whole[k] == r and r["auc"] > 0.6 for k, r in until.items())
