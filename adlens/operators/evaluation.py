"""Classifier evaluation and model-run tables.

AUC and ROC points come from per-(group, score) positive and negative counts
(map-side combined), followed by the bucketed running counts of
:mod:`adlens.operators.ranking`.  Ties count half:

    AUC = sum_s pos_s * (neg_below_s + neg_s / 2) / (P * N)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.ranking import running_counts

TARGETS = ("high_roi", "high_profit", "success")


def _score_counts(scored: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    present = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return present.groupBy(*by, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", by=()) -> DataFrame:
    """Area under the ROC curve per ``by`` group, ties counting half.

    Returns ``by`` columns, ``auc`` (NULL when a class is missing), ``n`` (rows
    with a score and label) and ``positives``.
    """
    by = list(by)
    counts = _score_counts(scored, score, label, by)
    run = running_counts(counts, by, "_s", ["pos", "neg"])
    agg = run.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg") / 2.0)).alias("_u"),
        F.first("pos_total").alias("positives"),
        F.first("neg_total").alias("_negs"),
    )
    auc = F.when((F.col("positives") == 0) | (F.col("_negs") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_u") / (F.col("positives").cast("double") * F.col("_negs").cast("double"))
    )
    return agg.select(*by, auc.alias("auc"), (F.col("positives") + F.col("_negs")).cast("bigint").alias("n"),
                      F.col("positives").cast("bigint").alias("positives"))


def roc_auc_by_run(evals: DataFrame) -> DataFrame:
    """AUC of every run's held-out scores, with the count of NULL scores left out."""
    auc = roc_auc(evals, "score", "label", ["run_id"])
    nulls = evals.groupBy("run_id").agg(F.count_if(F.col("score").isNull()).alias("null_scores"))
    return nulls.join(auc, "run_id", "left").select(
        "run_id", "auc",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        "null_scores",
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label", by=("run_id",)) -> DataFrame:
    """One point per (group, distinct score): rates of positives and negatives scoring at or above it."""
    by = list(by)
    counts = _score_counts(scored, score, label, by)
    run = running_counts(counts, by, "_s", ["pos", "neg"])
    tp = F.col("pos_total") - F.col("pos_below")
    fp = F.col("neg_total") - F.col("neg_below")
    return run.select(
        *by,
        F.col("_s").alias("threshold"),
        F.try_divide(fp.cast("double"), F.col("neg_total").cast("double")).alias("fpr"),
        F.try_divide(tp.cast("double"), F.col("pos_total").cast("double")).alias("tpr"),
    )


def confusion_matrix(evals: DataFrame, threshold: float = 0.5, score: str = "score", label: str = "label",
                     by=("run_id",)) -> DataFrame:
    """TP, FP, TN, FN at ``score >= threshold`` per group; empty cells are 0; NULL scores counted apart."""
    s = F.col(score)
    y = F.col(label) == 1
    has = s.isNotNull()
    pred = s >= F.lit(threshold)
    return evals.groupBy(*by).agg(
        F.count_if(has & pred & y).alias("tp"),
        F.count_if(has & pred & ~y).alias("fp"),
        F.count_if(has & ~pred & ~y).alias("tn"),
        F.count_if(has & ~pred & y).alias("fn"),
        F.count_if(~has).alias("null_scores"),
    )


def auc_by_channel(evals: DataFrame, campaigns: DataFrame) -> DataFrame:
    """AUC of every run per channel of the scored campaigns (campaign rows matched on row_id).

    A group without any score stays, with a NULL AUC and zero counts.
    """
    scored = evals.join(campaigns.select("row_id", "channel"), "row_id")
    by = ["run_id", "channel"]
    return scored.select(*by).distinct().join(roc_auc(scored, "score", "label", by), by, "left").select(
        *by, "auc", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n", "positives")))


# --- model-run tables --------------------------------------------------------

def _counting_runs(runs: DataFrame) -> DataFrame:
    return runs.where((F.col("status") == "ok") & F.col("auc").isNotNull())


def latest_counting_runs(runs: DataFrame) -> DataFrame:
    """The latest successful run with an AUC per (model, target), ties to the larger run_id."""
    w = Window.partitionBy("model", "target").orderBy(F.col("trained_at").desc(), F.col("run_id").desc())
    return _counting_runs(runs).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def model_comparison(runs: DataFrame, targets=TARGETS) -> DataFrame:
    """One row per model with the AUC of its latest counting run for each target."""
    latest = latest_counting_runs(runs)
    wide = latest.groupBy("model").pivot("target", list(targets)).agg(F.first("auc"))
    models = runs.select("model").distinct()
    out = models.join(wide, "model", "left")
    return out.select("model", *[F.col(t).alias(f"auc_{t}") for t in targets])


def best_model_per_target(runs: DataFrame) -> DataFrame:
    """For each target, the model with the highest AUC (ties by model name) and the runner-up's AUC."""
    latest = latest_counting_runs(runs)
    w = Window.partitionBy("target").orderBy(F.col("auc").desc(), F.col("model").asc())
    ranked = latest.withColumn("_rn", F.row_number().over(w))
    return ranked.groupBy("target").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("model"))).alias("model"),
        F.max(F.when(F.col("_rn") == 1, F.col("auc"))).alias("auc"),
        F.max(F.when(F.col("_rn") == 2, F.col("auc"))).alias("runner_up_auc"),
    )


def model_run_history(runs: DataFrame) -> DataFrame:
    """Per (model, target): runs, failures, latest and best AUC, change since the previous counting run."""
    counting = _counting_runs(runs)
    order = Window.partitionBy("model", "target").orderBy("trained_at", "run_id")
    newest = Window.partitionBy("model", "target").orderBy(F.col("trained_at").desc(), F.col("run_id").desc())
    c = counting.select(
        "model", "target", "auc",
        (F.col("auc") - F.lag("auc").over(order)).alias("_chg"),
        F.row_number().over(newest).alias("_rn"),
    )
    summary = c.groupBy("model", "target").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("auc"))).alias("latest_auc"),
        F.max("auc").alias("best_auc"),
        F.max(F.when(F.col("_rn") == 1, F.col("_chg"))).alias("auc_change"),
    )
    all_runs = runs.groupBy("model", "target").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~F.col("status").eqNullSafe(F.lit("ok"))).alias("failed"),
        F.max("trained_at").alias("last_trained"),
    )
    return all_runs.join(summary, ["model", "target"], "left").select(
        "model", "target", "runs", "failed", "latest_auc", "best_auc", "auc_change", "last_trained"
    )


def top_features(importances: DataFrame, k: int = 8, by=("run_id",)) -> DataFrame:
    """The ``k`` largest importances per run, ties by feature name; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*by).orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = importances.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*by, "feature", "importance", "rank")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_AUC_BODY = """
  SELECT {keys}, sum(pos * (neg_below + neg / 2.0)) AS u, sum(pos) AS p, sum(neg) AS q FROM (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM (SELECT {keys}, CAST(score AS DOUBLE) AS s, count(*) FILTER (WHERE label = 1) AS pos,
                 count(*) FILTER (WHERE label <> 1) AS neg
          FROM {source} WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
  ) GROUP BY {keys}
"""


def auc_sql(source: str, keys: str) -> str:
    body = _AUC_BODY.format(source=source, keys=keys)
    return (f"SELECT {keys}, CASE WHEN p = 0 OR q = 0 THEN NULL ELSE u / (p::DOUBLE * q::DOUBLE) END AS auc, "
            f"CAST(p + q AS BIGINT) AS n, CAST(p AS BIGINT) AS positives FROM ({body})")


ROC_AUC_SQL = f"""
SELECT r.run_id, a.auc, CAST(coalesce(a.n, 0) AS BIGINT) AS n, CAST(coalesce(a.positives, 0) AS BIGINT) AS positives,
       CAST(r.null_scores AS BIGINT) AS null_scores
FROM (SELECT run_id, count(*) FILTER (WHERE score IS NULL) AS null_scores FROM model_evals GROUP BY 1) r
LEFT JOIN ({auc_sql('model_evals', 'run_id')}) a USING (run_id)
"""

AUC_BY_CHANNEL_SQL = f"""
SELECT run_id, channel, auc, coalesce(n, 0) AS n, coalesce(positives, 0) AS positives
FROM (SELECT DISTINCT run_id, channel FROM model_evals JOIN ad_campaigns USING (row_id))
LEFT JOIN ({auc_sql("(SELECT e.*, c.channel FROM model_evals e JOIN ad_campaigns c USING (row_id))", "run_id, channel")})
USING (run_id, channel)
"""

ROC_CURVE_SQL = """
SELECT run_id, s AS threshold,
       (q_tot - q_below)::DOUBLE / nullif(q_tot, 0) AS fpr,
       (p_tot - p_below)::DOUBLE / nullif(p_tot, 0) AS tpr
FROM (
  SELECT *, coalesce(sum(pos) OVER w, 0) AS p_below, coalesce(sum(neg) OVER w, 0) AS q_below,
         sum(pos) OVER (PARTITION BY run_id) AS p_tot, sum(neg) OVER (PARTITION BY run_id) AS q_tot
  FROM (SELECT run_id, CAST(score AS DOUBLE) AS s, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label <> 1) AS neg
        FROM model_evals WHERE score IS NOT NULL GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY run_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
"""

CONFUSION_MATRIX_SQL = """
SELECT run_id,
  CAST(count(*) FILTER (WHERE score IS NOT NULL AND score >= 0.5 AND label = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE score IS NOT NULL AND score >= 0.5 AND label <> 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE score IS NOT NULL AND score < 0.5 AND label <> 1) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE score IS NOT NULL AND score < 0.5 AND label = 1) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE score IS NULL) AS BIGINT) AS null_scores
FROM model_evals GROUP BY run_id
"""

LATEST_RUNS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY model, target ORDER BY trained_at DESC, run_id DESC) AS rn
  FROM model_runs WHERE status = 'ok' AND auc IS NOT NULL) WHERE rn = 1
"""

MODEL_COMPARISON_SQL = f"""
SELECT m.model,
  max(l.auc) FILTER (WHERE l.target = 'high_roi') AS auc_high_roi,
  max(l.auc) FILTER (WHERE l.target = 'high_profit') AS auc_high_profit,
  max(l.auc) FILTER (WHERE l.target = 'success') AS auc_success
FROM (SELECT DISTINCT model FROM model_runs) m LEFT JOIN ({LATEST_RUNS_SQL}) l USING (model)
GROUP BY m.model
"""

BEST_MODEL_PER_TARGET_SQL = f"""
SELECT target, max(model) FILTER (WHERE r = 1) AS model, max(auc) FILTER (WHERE r = 1) AS auc,
       max(auc) FILTER (WHERE r = 2) AS runner_up_auc
FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY auc DESC, model ASC) AS r FROM ({LATEST_RUNS_SQL}))
GROUP BY target
"""

MODEL_RUN_HISTORY_SQL = """
WITH c AS (
  SELECT model, target, auc,
         auc - lag(auc) OVER (PARTITION BY model, target ORDER BY trained_at, run_id) AS chg,
         row_number() OVER (PARTITION BY model, target ORDER BY trained_at DESC, run_id DESC) AS rn
  FROM model_runs WHERE status = 'ok' AND auc IS NOT NULL),
s AS (SELECT model, target, max(auc) FILTER (WHERE rn = 1) AS latest_auc, max(auc) AS best_auc,
             max(chg) FILTER (WHERE rn = 1) AS auc_change FROM c GROUP BY 1, 2),
a AS (SELECT model, target, CAST(count(*) AS BIGINT) AS runs,
             CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'ok') AS BIGINT) AS failed,
             max(trained_at) AS last_trained FROM model_runs GROUP BY 1, 2)
SELECT a.model, a.target, runs, failed, latest_auc, best_auc, auc_change, last_trained
FROM a LEFT JOIN s USING (model, target)
"""

TOP_FEATURES_SQL = """
SELECT run_id, feature, importance, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature ASC) AS rank FROM run_importances)
WHERE rank <= 8
"""
