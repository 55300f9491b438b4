"""Predictions for proposed campaigns come from saved models and follow the past."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens import jobs
from adlens.operators import prediction
from adlens.sources import tables

from .conftest import tables as table_folder

PROBABILITIES = ["high_roi_prob", "high_profit_prob", "success_prob"]


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("plan_models") / "fitted")
    return folder, prediction.fit_plan_models(jobs._campaigns(spark, table_folder("sf0.01")), folder)


def test_models_rank_held_out_campaigns(fitted):
    _, run = fitted
    assert len(run.aucs) == 3 and min(run.aucs.values()) > 0.6


def test_every_complete_plan_gets_probabilities(spark, fitted):
    plans = tables.plans(spark, table_folder("sf0.01"))
    got = prediction.predict_plans(plans, fitted[0]).join(plans, "plan_id").cache()
    assert got.count() == plans.count()
    missing = F.greatest(*(F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in prediction.PLAN_INPUTS))
    for p in PROBABILITIES:
        assert got.where(missing != F.col(p).isNull()).count() == 0 and got.where(~F.col(p).between(0, 1)).count() == 0
    mean = {r["channel"]: r for r in got.groupBy("channel").agg(*(F.avg(p).alias(p) for p in PROBABILITIES)).collect()}
    assert all(mean["Pinterest"][p] < mean["Instagram"][p] for p in PROBABILITIES[:2])
    # A plan's result does not depend on the other plans.
    some = plans.where("plan_id % 7 = 0")
    assert prediction.predict_plans(some, fitted[0]).exceptAll(got.select("plan_id", *PROBABILITIES)).count() == 0


def test_second_call_fits_nothing(spark, monkeypatch):
    first = jobs.predict_plans(spark, table_folder("sf0.001")).orderBy("plan_id").collect()
    monkeypatch.setattr(prediction, "fit_plan_models", None)
    assert jobs.predict_plans(spark, table_folder("sf0.001")).orderBy("plan_id").collect() == first
