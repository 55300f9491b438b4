"""Rule scores against hand-derived vectors, boundaries, NULL handling and reference SQL."""

import pytest

from adlens import jobs
from adlens.operators import scoring
from tests.conftest import tables
from tests.sqlcheck import assert_matches

# Hand-derived cases: channel, days, cost, clicks, impressions, engagement,
# then expected high ROI, high profit, success and verdict.
VECTORS = [
    ("Instagram", 30, 5000.0, 15000, 50000, 7, 97.0, 75.0, 86.0, "likely"),
    ("Facebook", 30, 5000.0, 15000, 50000, 7, 88.3, 65.0, 72.7, "likely"),
    ("Twitter", 15, 5000.0, 15000, 50000, 7, 88.3, 55.0, 72.7, "likely"),
    ("Pinterest", 30, 5000.0, 15000, 50000, 7, 65.0, 45.0, 46.0, "moderate"),
    ("Other", 30, 5000.0, 15000, 50000, 7, 76.7, 55.0, 59.3, "moderate"),
    ("Instagram", 30, 5001.0, 15000, 50000, 7, 97.0, 75.8, 86.0, "likely"),
    ("Instagram", 45, 5000.0, 15000, 50000, 7, 97.0, 75.0, 89.0, "likely"),
    ("Instagram", 30, 5000.0, 0, 0, 7, 70.0, 75.0, 66.0, "likely"),
    ("Pinterest", 15, 15000.0, 300, 2000, 1, 3.5, 37.5, 18.0, "low"),
    ("Pinterest", 15, 15000.0, 300, 10000, 1, 3.0, 37.5, 10.0, "low"),
    ("Instagram", 60, 15000.0, 40000, 120000, 10, 97.0, 97.0, 97.0, "likely"),
    ("Pinterest", 30, 5000.0, 15000, 50000, 5, 65.0, 40.0, 40.0, "low"),
    ("Instagram", 30, 5000.0, 3750, 50000, 5, 65.0, 70.0, 65.0, "moderate"),
]

SCHEMA = ("plan_id long, channel string, goal string, segment string, gender string, age_group string, "
          "duration_days int, acquisition_cost double, clicks long, impressions long, engagement int")


def _plans(spark, rows, goal="Brand Awareness", segment="Health", gender="Women", age="25-34"):
    data = [(i, ch, goal, segment, gender, age, d, c, k, im, e) for i, (ch, d, c, k, im, e, *_) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_hand_vectors(spark):
    out = {r["plan_id"]: r for r in scoring.score_campaign_plans(_plans(spark, VECTORS)).collect()}
    for i, (ch, *_, roi, prof, succ, verdict) in enumerate(VECTORS):
        r = out[i]
        assert (r["high_roi_pct"], r["high_profit_pct"], r["success_pct"], r["verdict"]) == (roi, prof, succ, verdict), (i, ch)
        assert r["alert"] is (ch == "Pinterest")


def test_unused_fields_have_no_effect(spark):
    a = scoring.score_campaign_plans(_plans(spark, VECTORS)).collect()
    b = scoring.score_campaign_plans(_plans(spark, VECTORS, "Increase Sales", "Food", "Men", "45-60")).collect()
    assert a == b


def test_null_and_nan_inputs_give_null_scores(spark):
    rows = [("Instagram", None, 5000.0, 1, 1, 1), ("Instagram", 30, float("nan"), 1, 1, 1),
            (None, 30, 5000.0, 15000, 50000, 7)]
    data = [(i, ch, None, None, None, None, d, c, k, im, e) for i, (ch, d, c, k, im, e) in enumerate(rows)]
    out = {r["plan_id"]: r for r in scoring.score_campaign_plans(spark.createDataFrame(data, SCHEMA)).collect()}
    assert out[0]["success_pct"] is None and out[0]["verdict"] is None
    assert out[1]["high_roi_pct"] is None
    assert out[2]["success_pct"] == 59.3 and out[2]["alert"] is False


def test_scores_within_clamp(spark):
    df = jobs.score_campaign_plans(spark, tables("odd"))
    r = df.agg({"high_roi_pct": "min", "success_pct": "max"}).first()
    assert r[0] >= 3.0 and r[1] <= 97.0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql,key", [
    ("score_campaign_plans", scoring.SCORE_CAMPAIGN_PLANS_SQL, ["plan_id"]),
    ("unit_cost_estimates", scoring.UNIT_COST_ESTIMATES_SQL, ["plan_id"]),
    ("plan_verdict_summary", scoring.PLAN_VERDICT_SUMMARY_SQL, ["channel", "verdict"]),
    ("verdict_outcome_table", scoring.VERDICT_OUTCOME_TABLE_SQL, ["verdict", "alert"]),
])
def test_scoring_matches_sql(spark, name, sql, key, scale):
    folder = tables(scale)
    assert_matches(getattr(jobs, name)(spark, folder), sql, folder, key)


def test_unit_cost_rounding(spark):
    data = [(1, "Instagram", None, None, None, None, 30, 0.25, 1, 1, 1),
            (2, "Instagram", None, None, None, None, 30, 5000.0, 0, 0, 1)]
    out = {r["plan_id"]: r for r in scoring.unit_cost_estimates(spark.createDataFrame(data, SCHEMA)).collect()}
    assert out[1]["cpc_est"] == 0.25 and out[1]["ctr_est"] == 100.0 and out[1]["cpm_est"] == 250.0
    assert out[2]["ctr_est"] is None and out[2]["cpc_est"] is None
