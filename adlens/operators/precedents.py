"""What the most similar past campaigns earned, for every proposed campaign and channel.

Past campaigns of one audience are lined up by cost and cut into blocks of a few dozen.  A plan's nearest ones lie in the
blocks around its own place in the line, so that is all it is compared with, however many campaigns an audience has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.measures import KNOWN_CHANNELS, profit
from adlens.operators.ranking import running_counts

AUDIENCE = ["goal", "segment", "gender", "age_group"]


def plan_precedents(plans: DataFrame, campaigns: DataFrame, k: int = 20, channels: tuple[str, ...] = KNOWN_CHANNELS) -> DataFrame:
    """For each plan and channel, the ``k`` past campaigns of the same audience that are nearest in cost.

    Costs are compared in cents, and of equally near campaigns the smaller ``row_id`` counts.  Returns ``plan_id, channel,
    matches, max_cost_gap, mean_roi, profitable_pct``, the last three null without matches.  A plan without an audience
    or a finite cost has none.
    """
    key = ["channel", *AUDIENCE]
    every_channel = F.explode(F.array(*map(F.lit, channels))).alias("channel")
    wanted = plans.select("plan_id", *AUDIENCE, F.expr("try_cast(acquisition_cost AS decimal(38, 2))").alias("cost"), every_channel)
    # Of campaigns with one cost only the first k can ever be among the nearest; Spark keeps no more of them per task either.
    first = F.row_number().over(Window.partitionBy(*key, "cost").orderBy("row_id"))
    past = (campaigns.where(F.col("channel").isin(*channels) & F.col("roi").isNotNull())
            .select(*key, F.col("acquisition_cost").cast("decimal(38, 2)").alias("cost"), "row_id", "roi", (profit() > 0).alias("won")).dropna(subset=[*key, "cost"])
            .withColumn("nth", first).where(F.col("nth") <= k)
            .select(*key, "cost", F.struct("row_id", "roi", "won").alias("campaign"), F.lit(False).alias("asked")))
    asked = wanted.dropna(subset=[*AUDIENCE, "cost"]).select(*key, "cost").distinct().select("*", F.lit(None).cast(past.schema["campaign"].dataType).alias("campaign"), F.lit(True).alias("asked"))
    costs = past.union(asked).groupBy(*key, "cost").agg(
        F.collect_list("campaign").alias("campaigns"), F.count("campaign").alias("n"), F.max("asked").alias("asked"))
    placed = running_counts(costs, key, "cost", ["n"])

    # Each block is stored with its neighbours, so that a plan meets one record and picks its campaigns there: no row is made
    # for a pair of plan and campaign, and none has to be sorted.
    block = (F.col("n_below") / (2 * k)).cast("long")
    offer = F.transform("campaigns", lambda c: F.struct(F.col("cost").alias("paid"), c["row_id"].alias("row_id"), c["roi"].alias("roi"), c["won"].alias("won")))
    offers = (placed.where("n > 0").select(*key, F.explode(F.sequence(block - 1, block + 1)).alias("block"), offer.alias("offers"))
              .groupBy(*key, "block").agg(F.flatten(F.collect_list("offers")).alias("offers")))
    gaps = F.transform("offers", lambda o: F.struct(F.abs(o["paid"] - F.col("cost")).alias("gap"), o["row_id"], o["roi"].alias("roi"), o["won"].alias("won")))
    nearest = placed.where("asked").select(*key, "cost", block.alias("block")).join(offers, [*key, "block"]).select(
        *key, "cost", F.slice(F.sort_array(gaps), 1, k).alias("nearest"))
    total = F.aggregate("nearest", F.lit(0).cast("decimal(38, 6)"), lambda sum_, c: (sum_ + c["roi"]).cast("decimal(38, 6)"))
    found = nearest.select(
        *key, "cost", F.size("nearest").alias("matches"), F.element_at("nearest", -1)["gap"].cast("double").alias("max_cost_gap"),
        (total.cast("double") / F.size("nearest")).alias("mean_roi"),
        (100.0 * F.size(F.filter("nearest", lambda c: c["won"])) / F.size("nearest")).alias("profitable_pct"))
    return wanted.join(found, [*key, "cost"], "left").select(
        "plan_id", "channel", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "max_cost_gap", "mean_roi", "profitable_pct")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): every plan against every campaign of its audience.

PLAN_PRECEDENTS_SQL = """
WITH wanted AS (
  SELECT plan_id, channel, goal, segment, gender, age_group, CASE WHEN isfinite(acquisition_cost) THEN acquisition_cost::DECIMAL(38, 2) END AS cost
  FROM (SELECT * EXCLUDE (channel) FROM campaign_plans), (VALUES ('Instagram'), ('Facebook'), ('Twitter'), ('Pinterest')) c(channel)),
ranked AS (
  SELECT w.plan_id, w.channel, abs(a.acquisition_cost - w.cost) AS gap, a.roi, a.acquisition_cost * a.roi > a.acquisition_cost AS won,
         row_number() OVER (PARTITION BY w.plan_id, w.channel ORDER BY abs(a.acquisition_cost - w.cost), a.row_id) AS nth
  FROM wanted w JOIN ad_campaigns a USING (channel, goal, segment, gender, age_group)
  WHERE w.cost IS NOT NULL AND a.acquisition_cost IS NOT NULL AND a.roi IS NOT NULL),
found AS (
  SELECT plan_id, channel, count(*) AS matches, max(gap)::DOUBLE AS max_cost_gap, sum(roi)::DOUBLE / count(*) AS mean_roi,
         100.0::DOUBLE * count(*) FILTER (WHERE won) / count(*) AS profitable_pct
  FROM ranked WHERE nth <= 20 GROUP BY ALL)
SELECT w.plan_id, w.channel, coalesce(matches, 0)::BIGINT AS matches, max_cost_gap, mean_roi, profitable_pct
FROM wanted w LEFT JOIN found USING (plan_id, channel)
"""
