"""Rule-based chances of high ROI, high profit and success, with a verdict and alert.

Scoring is one projection per row: no shuffle, no Python, whole-stage code
generated.  It therefore runs the same on a batch table, a stream, or a
single proposed campaign.

Weights (each term's weight times its value, added in the order listed):

    high ROI:    0.35 * cs/3, 0.30 * min(1, ec/150), 0.20 * (cpc < 0.5 ? 1 : 0.5/cpc),
                 0.15 * (cpm < 130 ? 1 : 130/cpm)
    high profit: 0.30 * cs/3, 0.25 * engagement/10,
                 0.25 * (cost > 5000 ? min(1, cost/15000) : 0.3), 0.20 * min(1, duration/30)
    success:     0.40 * cs/3, 0.30 * engagement/10, 0.20 * min(1, ctr/30),
                 0.10 * (duration > 30 ? 0.8 : 0.5)

``cs`` is the channel score and ``ec`` engagement times CTR.  Each sum is
clamped to [0.03, 0.97], scaled to percent and rounded to one decimal by its
exact binary value.  A NULL or NaN numeric input makes the scores NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import measures as m
from adlens.functions.rounding import to_fixed

# Verdict thresholds on the rounded success chance (strictly above).
LIKELY_ABOVE = 65.0
MODERATE_ABOVE = 40.0
LOW_FLOOR, HIGH_CEILING = 0.03, 0.97
# Channels that raise the historical-loss alert.
ALERT_CHANNELS = ("Pinterest",)


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _bad(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def _clamp_pct(score: Column) -> Column:
    return to_fixed(F.least(F.lit(HIGH_CEILING), F.greatest(F.lit(LOW_FLOOR), score)) * F.lit(100.0), 1)


def raw_score_columns(channel: str = "channel", duration: str = "duration_days", cost: str = "acquisition_cost",
                      clicks: str = "clicks", impressions: str = "impressions",
                      engagement: str = "engagement") -> dict[str, Column]:
    """Unclamped rule sums ``_roi_raw``, ``_profit_raw``, ``_success_raw`` and the ``_missing`` flag."""
    dur, cst, clk, imp, eng = _d(duration), _d(cost), _d(clicks), _d(impressions), _d(engagement)
    missing = _bad(dur) | _bad(cst) | _bad(clk) | _bad(imp) | _bad(eng)
    cs = m.channel_score(F.col(channel)).cast("double")
    ctr = F.when((clk > 0) & (imp > 0), F.lit(100.0) * clk / imp).otherwise(0.0)
    cpc = F.when((cst > 0) & (clk > 0), cst / clk).otherwise(0.0)
    cpm = F.when((cst > 0) & (imp > 0), F.lit(1000.0) * cst / imp).otherwise(0.0)
    ec = eng * ctr
    third = cs / F.lit(3.0)

    high_roi = (
        F.lit(0.35) * third
        + F.lit(0.30) * F.when(ec > 150, 1.0).otherwise(ec / F.lit(150.0))
        + F.lit(0.20) * F.when(cpc < 0.5, 1.0).otherwise(F.lit(0.5) / cpc)
        + F.lit(0.15) * F.when(cpm < 130, 1.0).otherwise(F.lit(130.0) / cpm)
    )
    high_profit = (
        F.lit(0.30) * third
        + F.lit(0.25) * (eng / F.lit(10.0))
        + F.lit(0.25) * F.when(cst > 5000, F.least(F.lit(1.0), cst / F.lit(15000.0))).otherwise(0.3)
        + F.lit(0.20) * F.when(dur > 30, 1.0).otherwise(dur / F.lit(30.0))
    )
    success = (
        F.lit(0.40) * third
        + F.lit(0.30) * (eng / F.lit(10.0))
        + F.lit(0.20) * F.when(ctr > 30, 1.0).otherwise(ctr / F.lit(30.0))
        + F.lit(0.10) * F.when(dur > 30, 0.8).otherwise(0.5)
    )
    return {"_missing": missing, "_roi_raw": high_roi, "_profit_raw": high_profit, "_success_raw": success}


def _rounded_scores() -> dict[str, Column]:
    none = F.lit(None).cast("double")
    return {
        out: F.when(F.col("_missing"), none).otherwise(_clamp_pct(F.col(raw)))
        for out, raw in (("high_roi_pct", "_roi_raw"), ("high_profit_pct", "_profit_raw"),
                         ("success_pct", "_success_raw"))
    }


def with_scores(df: DataFrame, **columns) -> DataFrame:
    """Add the three chances.  The raw sums are a projection of their own, so the
    rounding (which reads its input many times) refers to one column each."""
    raw = df.withColumns(raw_score_columns(**columns))
    return raw.withColumns(_rounded_scores()).drop("_missing", "_roi_raw", "_profit_raw", "_success_raw")


def verdict(success_pct: str | Column = "success_pct") -> Column:
    s = F.col(success_pct) if isinstance(success_pct, str) else success_pct
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s > LIKELY_ABOVE, F.lit("likely"))
        .when(s > MODERATE_ABOVE, F.lit("moderate"))
        .otherwise(F.lit("low"))
    )


def channel_alert(channel: str | Column = "channel", channels=ALERT_CHANNELS) -> Column:
    """True exactly for the alert channels (exact text); a NULL channel gives false."""
    c = F.col(channel) if isinstance(channel, str) else channel
    return F.coalesce(c.isin(*channels), F.lit(False))


def predict_campaigns(df: DataFrame, **columns) -> DataFrame:
    """Add the three chances, the verdict and the alert to every row."""
    scored = with_scores(df, **columns)
    return scored.withColumns(
        {"verdict": verdict(), "alert": channel_alert(columns.get("channel", "channel"))}
    )


def score_campaign_plans(plans: DataFrame) -> DataFrame:
    """Score every proposed campaign."""
    return predict_campaigns(plans).select(
        "plan_id", "high_roi_pct", "high_profit_pct", "success_pct", "verdict", "alert"
    )


def unit_cost_estimates(plans: DataFrame) -> DataFrame:
    """Estimated CTR (1 decimal), CPC (2) and CPM (1) of each plan; a zero or NULL divisor gives NULL."""
    cost = _d("acquisition_cost")
    clk = _d("clicks")
    imp = _d("impressions")
    cost_ok = ~_bad(cost)
    ctr = F.when(clk.isNotNull() & (imp != 0), F.lit(100.0) * clk / imp)
    cpc = F.when(cost_ok & (clk != 0), cost / clk)
    cpm = F.when(cost_ok & (imp != 0), F.lit(1000.0) * cost / imp)
    return plans.select(
        "plan_id",
        to_fixed(ctr, 1).alias("ctr_est"),
        to_fixed(cpc, 2).alias("cpc_est"),
        to_fixed(cpm, 1).alias("cpm_est"),
    )


def plan_verdict_summary(plans: DataFrame) -> DataFrame:
    """Scored plans per (channel, verdict): count, mean chances and alerts."""
    scored = predict_campaigns(plans)
    return scored.groupBy("channel", "verdict").agg(
        F.count(F.lit(1)).alias("plans"),
        F.avg("success_pct").alias("mean_success_pct"),
        F.avg("high_roi_pct").alias("mean_high_roi_pct"),
        F.avg("high_profit_pct").alias("mean_high_profit_pct"),
        F.count_if("alert").alias("alerts"),
    )


def verdict_outcome_table(campaigns: DataFrame) -> DataFrame:
    """Past campaigns per (verdict, alert): how many, how many were profitable, mean ROI."""
    scored = predict_campaigns(campaigns)
    p = m.profit()
    return scored.groupBy("verdict", "alert").agg(
        F.count(F.lit(1)).alias("rows"),
        m.pct_of(F.count_if(p > 0), F.count(p)).alias("profitable_pct"),
        m.mean_of("roi").alias("mean_roi"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written from the rules above.

def _score_sql(prefix_cols: str, source: str, channel="channel", duration="duration_days",
               cost="acquisition_cost", clicks="clicks", impressions="impressions", engagement="engagement") -> str:
    from adlens.functions.rounding import to_fixed_sql

    d = f"CAST({duration} AS DOUBLE)"
    c = f"CAST({cost} AS DOUBLE)"
    k = f"CAST({clicks} AS DOUBLE)"
    i = f"CAST({impressions} AS DOUBLE)"
    e = f"CAST({engagement} AS DOUBLE)"
    missing = " OR ".join(f"{x} IS NULL OR isnan({x})" for x in (d, c, k, i, e))
    cs = (f"CAST(CASE {channel} WHEN 'Instagram' THEN 3 WHEN 'Facebook' THEN 2 WHEN 'Twitter' THEN 2 "
          f"WHEN 'Pinterest' THEN 0 ELSE 1 END AS DOUBLE)")
    ctr = f"(CASE WHEN {k} > 0 AND {i} > 0 THEN 100.0::DOUBLE * {k} / {i} ELSE 0.0 END)"
    cpc = f"(CASE WHEN {c} > 0 AND {k} > 0 THEN {c} / {k} ELSE 0.0 END)"
    cpm = f"(CASE WHEN {c} > 0 AND {i} > 0 THEN 1000.0::DOUBLE * {c} / {i} ELSE 0.0 END)"
    ec = f"({e} * {ctr})"
    third = f"({cs} / 3.0::DOUBLE)"
    roi = (f"0.35::DOUBLE * {third} + 0.30::DOUBLE * (CASE WHEN {ec} > 150 THEN 1.0 ELSE {ec} / 150.0::DOUBLE END)"
           f" + 0.20::DOUBLE * (CASE WHEN {cpc} < 0.5 THEN 1.0 ELSE 0.5::DOUBLE / {cpc} END)"
           f" + 0.15::DOUBLE * (CASE WHEN {cpm} < 130 THEN 1.0 ELSE 130.0::DOUBLE / {cpm} END)")
    prof = (f"0.30::DOUBLE * {third} + 0.25::DOUBLE * ({e} / 10.0::DOUBLE)"
            f" + 0.25::DOUBLE * (CASE WHEN {c} > 5000 THEN least(1.0::DOUBLE, {c} / 15000.0::DOUBLE) ELSE 0.3::DOUBLE END)"
            f" + 0.20::DOUBLE * (CASE WHEN {d} > 30 THEN 1.0 ELSE {d} / 30.0::DOUBLE END)")
    succ = (f"0.40::DOUBLE * {third} + 0.30::DOUBLE * ({e} / 10.0::DOUBLE)"
            f" + 0.20::DOUBLE * (CASE WHEN {ctr} > 30 THEN 1.0 ELSE {ctr} / 30.0::DOUBLE END)"
            f" + 0.10::DOUBLE * (CASE WHEN {d} > 30 THEN 0.8::DOUBLE ELSE 0.5::DOUBLE END)")

    def pct(x):
        return f"CASE WHEN {missing} THEN NULL ELSE {to_fixed_sql(f'least(0.97::DOUBLE, greatest(0.03::DOUBLE, {x})) * 100.0::DOUBLE', 1)} END"

    return (f"SELECT {prefix_cols}, {pct(roi)} AS high_roi_pct, {pct(prof)} AS high_profit_pct, "
            f"{pct(succ)} AS success_pct, coalesce({channel} = 'Pinterest', false) AS alert FROM {source}")


def _with_verdict(scored_sql: str) -> str:
    return (f"SELECT *, CASE WHEN success_pct IS NULL THEN NULL WHEN success_pct > 65 THEN 'likely' "
            f"WHEN success_pct > 40 THEN 'moderate' ELSE 'low' END AS verdict FROM ({scored_sql})")


SCORED_PLANS_SQL = _with_verdict(_score_sql("*", "campaign_plans"))
SCORE_CAMPAIGN_PLANS_SQL = (
    f"SELECT plan_id, high_roi_pct, high_profit_pct, success_pct, verdict, alert FROM ({SCORED_PLANS_SQL})"
)
SCORED_CAMPAIGNS_SQL = _with_verdict(_score_sql("*", "ad_campaigns"))

PLAN_VERDICT_SUMMARY_SQL = f"""
SELECT channel, verdict, CAST(count(*) AS BIGINT) AS plans, avg(success_pct) AS mean_success_pct,
       avg(high_roi_pct) AS mean_high_roi_pct, avg(high_profit_pct) AS mean_high_profit_pct,
       CAST(count(*) FILTER (WHERE alert) AS BIGINT) AS alerts
FROM ({SCORED_PLANS_SQL}) GROUP BY channel, verdict
"""

VERDICT_OUTCOME_TABLE_SQL = f"""
SELECT verdict, alert, CAST(count(*) AS BIGINT) AS rows,
       100.0::DOUBLE * count(*) FILTER (WHERE acquisition_cost * roi - acquisition_cost > 0)
         / nullif(count(acquisition_cost * roi - acquisition_cost), 0) AS profitable_pct,
       CAST(sum(roi) AS DOUBLE) / nullif(count(roi), 0) AS mean_roi
FROM ({SCORED_CAMPAIGNS_SQL}) GROUP BY verdict, alert
"""


def _unit_sql() -> str:
    from adlens.functions.rounding import to_fixed_sql

    c, k, i = "CAST(acquisition_cost AS DOUBLE)", "CAST(clicks AS DOUBLE)", "CAST(impressions AS DOUBLE)"
    ok = f"({c} IS NOT NULL AND NOT isnan({c}))"
    ctr = f"(CASE WHEN {k} IS NOT NULL AND {i} <> 0 THEN 100.0::DOUBLE * {k} / {i} END)"
    cpc = f"(CASE WHEN {ok} AND {k} <> 0 THEN {c} / {k} END)"
    cpm = f"(CASE WHEN {ok} AND {i} <> 0 THEN 1000.0::DOUBLE * {c} / {i} END)"
    return (f"SELECT plan_id, {to_fixed_sql(ctr, 1)} AS ctr_est, {to_fixed_sql(cpc, 2)} AS cpc_est, "
            f"{to_fixed_sql(cpm, 1)} AS cpm_est FROM campaign_plans")


UNIT_COST_ESTIMATES_SQL = _unit_sql()


def rule_score_auc(campaigns: DataFrame) -> DataFrame:
    """How well each rule chance ranks its own outcome label on past campaigns (AUC, ties half)."""
    from adlens.operators.evaluation import roc_auc
    from adlens.operators.features import label_inputs, label_thresholds, with_labels

    eligible = label_inputs(campaigns)
    labelled = with_labels(eligible, label_thresholds(eligible))
    scored = with_scores(labelled)
    pairs = F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(s).alias("score"), F.col(t).alias("label"))
        for t, s in (("high_roi", "high_roi_pct"), ("high_profit", "high_profit_pct"), ("success", "success_pct"))
    ])
    long = scored.select(F.inline(pairs))
    return roc_auc(long, "score", "label", ["target"])
