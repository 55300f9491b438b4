"""Whether two models truly differ in AUC, judged on the rows that both have scored.

A row's place under a model is the share of rows of the other class that it is ranked correctly against.  The mean
place is the AUC, and the spread of the differences in place between two models tells how much of their AUC
difference is chance (DeLong, DeLong and Clarke-Pearson, 1988).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.distributions import chi2_sf_col
from adlens.operators.evaluation import LATEST_RUNS_SQL, latest_counting_runs
from adlens.operators.ranking import running_counts

PAIR = ["target", "model_a", "model_b"]


def paired_scores(latest: DataFrame, evals: DataFrame) -> DataFrame:
    """``target, model_a, model_b, label, score_a, score_b`` with ``n``, the rows that both models scored so.

    All scores of a row meet in one shuffle; there are no more of them than models.
    """
    scored = evals.where("score IS NOT NULL AND label IS NOT NULL").join(latest.select("run_id", "target", "model"), "run_id")
    by_row = scored.groupBy("target", "row_id").agg(F.collect_list(F.struct("model", "label", F.col("score").cast("double").alias("score"))).alias("s"))
    pairs = F.expr("""flatten(transform(s, a -> transform(filter(s, b -> b.model > a.model AND b.label = a.label),
        b -> struct(a.model AS model_a, b.model AS model_b, a.label = 1 AS label, a.score AS score_a, b.score AS score_b))))""")
    return by_row.select("target", F.inline(pairs)).groupBy(*PAIR, "label", "score_a", "score_b").agg(F.count("*").alias("n"))


def compare_model_aucs(runs: DataFrame, evals: DataFrame) -> DataFrame:
    """AUC difference, its standard error and p-value for every pair of models of a target.

    The latest successful run of each model counts.  Returns ``target, model_a, model_b, n, auc_a, auc_b, auc_diff,
    std_error, p_value``, see the SQL below for when a value is null.
    """
    latest = latest_counting_runs(runs).select("target", "model", "run_id")
    joint = paired_scores(latest, evals)
    sides = F.inline(F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"score_{side}").alias("score")) for side in "ab")))
    counts = joint.select(*PAIR, "label", "n", sides).groupBy(*PAIR, "side", "score").agg(
        F.coalesce(F.sum(F.when(F.col("label"), F.col("n"))), F.lit(0)).alias("pos"), F.coalesce(F.sum(F.when(~F.col("label"), F.col("n"))), F.lit(0)).alias("neg"))
    ranked = running_counts(counts, [*PAIR, "side"], "score", ["pos", "neg"])
    # Twice the number of rows of the other class on the right side, ties counting once, so that it stays whole.
    place = {True: F.try_divide(2 * F.col("neg_below") + F.col("neg"), 2 * F.col("neg_total")),
             False: F.try_divide(2 * (F.col("pos_total") - F.col("pos_below")) - F.col("pos"), 2 * F.col("pos_total"))}
    placed = ranked.select(*PAIR, "side", "score", F.inline(F.array(*(F.struct(F.lit(label).alias("label"), p.alias("place")) for label, p in place.items()))))
    for side in "ab":
        own = placed.where(F.col("side") == side).select(*PAIR, "label", F.col("score").alias(f"score_{side}"), F.col("place").alias(f"place_{side}"))
        joint = joint.join(own, [*PAIR, "label", f"score_{side}"])
    d, positive = F.col("place_a") - F.col("place_b"), F.col("label")

    def total(value, condition):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    sums = joint.groupBy(*PAIR).agg(
        F.sum("n").alias("n"), *(F.sum(F.when(positive, F.col("n") * F.col(f"place_{side}"))).alias(f"_{side}") for side in "ab"),
        *(e.alias(f"_{name}{c}") for c, of in (("p", positive), ("q", ~positive))
          for name, e in (("n", total(F.col("n"), of)), ("d", total(F.col("n") * d, of)), ("dd", total(F.col("n") * d * d, of)))))
    spread = [F.greatest(F.lit(0.0), F.col(f"_dd{c}") - F.col(f"_d{c}") * F.col(f"_d{c}") / F.col(f"_n{c}")) / (F.col(f"_n{c}") - 1) / F.col(f"_n{c}") for c in "pq"]
    both = (F.col("_np") > 0) & (F.col("_nq") > 0)
    measured = sums.select(
        *PAIR, "n", *(F.when(both, F.col(f"_{side}") / F.col("_np")).alias(f"auc_{side}") for side in "ab"),
        F.when((F.col("_np") > 1) & (F.col("_nq") > 1), F.sqrt(spread[0] + spread[1])).alias("std_error"))
    a, b = (latest.select("target", F.col("model").alias(f"model_{side}")) for side in "ab")
    every_pair = a.join(b, "target").where("model_a < model_b")
    compared = every_pair.join(measured, PAIR, "left").withColumn("auc_diff", F.col("auc_a") - F.col("auc_b"))
    z = F.when(F.col("std_error") > 0, F.col("auc_diff") / F.col("std_error"))
    # The two-sided normal tail is the upper tail of chi-square with one degree of freedom.
    return (compared.withColumns({"_zz": z * z, "_one": F.lit(1.0)}).withColumn("p_value", F.when(F.col("_zz").isNotNull(), chi2_sf_col("_zz", "_one")))
            .select(*PAIR, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "auc_a", "auc_b", "auc_diff", "std_error", "p_value"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), without the p-value: DuckDB has no normal tail.

COMPARE_MODEL_AUCS_SQL = f"""
WITH latest AS ({LATEST_RUNS_SQL}),
pairs AS (SELECT a.target, a.model AS model_a, b.model AS model_b, a.run_id AS run_a, b.run_id AS run_b
          FROM latest a JOIN latest b ON a.target = b.target AND a.model < b.model),
s AS (SELECT target, model_a, model_b, x.label = 1 AS pos, x.score::DOUBLE AS a, y.score::DOUBLE AS b
      FROM pairs JOIN model_evals x ON x.run_id = run_a
      JOIN model_evals y ON y.run_id = run_b AND y.row_id = x.row_id AND y.label = x.label
      WHERE x.score IS NOT NULL AND y.score IS NOT NULL),
r AS (SELECT *, count(*) FILTER (WHERE pos) OVER g AS p, count(*) FILTER (WHERE NOT pos) OVER g AS q,
             (count(*) FILTER (WHERE NOT pos) OVER below_a + count(*) FILTER (WHERE NOT pos) OVER upto_a) / 2.0 AS neg_a,
             (count(*) FILTER (WHERE NOT pos) OVER below_b + count(*) FILTER (WHERE NOT pos) OVER upto_b) / 2.0 AS neg_b,
             (count(*) FILTER (WHERE pos) OVER below_a + count(*) FILTER (WHERE pos) OVER upto_a) / 2.0 AS pos_a,
             (count(*) FILTER (WHERE pos) OVER below_b + count(*) FILTER (WHERE pos) OVER upto_b) / 2.0 AS pos_b
      FROM s WINDOW g AS (PARTITION BY target, model_a, model_b),
        upto_a AS (PARTITION BY target, model_a, model_b ORDER BY a RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        below_a AS (PARTITION BY target, model_a, model_b ORDER BY a RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
        upto_b AS (PARTITION BY target, model_a, model_b ORDER BY b RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        below_b AS (PARTITION BY target, model_a, model_b ORDER BY b RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)),
v AS (SELECT *, CASE WHEN pos THEN neg_a / nullif(q, 0) ELSE (p - pos_a) / nullif(p, 0) END AS place_a,
             CASE WHEN pos THEN neg_b / nullif(q, 0) ELSE (p - pos_b) / nullif(p, 0) END AS place_b FROM r)
SELECT target, model_a, model_b, count(pos) AS n, avg(place_a) FILTER (WHERE pos) AS auc_a, avg(place_b) FILTER (WHERE pos) AS auc_b,
       avg(place_a) FILTER (WHERE pos) - avg(place_b) FILTER (WHERE pos) AS auc_diff,
       sqrt(var_samp(place_a - place_b) FILTER (WHERE pos) / max(p) + var_samp(place_a - place_b) FILTER (WHERE NOT pos) / max(q)) AS std_error
FROM pairs LEFT JOIN v USING (target, model_a, model_b) GROUP BY ALL
"""
