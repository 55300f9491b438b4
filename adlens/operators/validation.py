"""Whether models hold up: choice of parameters by cross-validation, and backtests month by month."""

from __future__ import annotations

import datetime
import json
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.measures import month_start
from adlens.operators.boosted_trees import NewtonBoosting, fit_boosted, fit_samples
from adlens.operators.evaluation import roc_auc
from adlens.operators.features import LABELS, feature_table
from adlens.operators.models import SEED, FittedRun, fit_and_score, fitting
from adlens.plans import storage
from adlens.plans.parallel import side_by_side

#: Model families with the settings that compete.
CANDIDATES = (
    ("logistic_regression", {"regParam": 0.0}),
    ("logistic_regression", {"regParam": 0.01}),
    ("logistic_regression", {"regParam": 0.1}),
    ("newton_boosting", {"rounds": 6, "depth": 2}),
    ("newton_boosting", {"rounds": 6, "depth": 3}),
    ("newton_boosting", {"rounds": 6, "depth": 4}),
)
FOLDS = 3


def _fitter(family: str, params: dict, target: str, seed: int):
    if family == "newton_boosting":
        return NewtonBoosting(target, **params)
    return fitting(family, target, seed=seed, params={"maxIter": 20, **params})


def tune_models(campaigns: DataFrame, folder: str, candidates=CANDIDATES, seed: int = SEED) -> DataFrame:
    """Choose a model for every target by cross-validation on the train rows; report and save the winners.

    Rows of one campaign_id share a fold, so that a delivery of a campaign is never judged by a model that has seen
    another.  Returns ``target, model, params, cv_auc, chosen, test_auc``.  The winners, fitted on all train rows, are saved
    under ``<folder>/models``.  A fold without both classes counts for no candidate.
    """
    rows = storage.write_stage(feature_table(campaigns, keep=("campaign_id",)), f"{folder}/features")
    names = [(family, json.dumps(params, sort_keys=True)) for family, params in candidates]
    fits = {(f"{i}", target): _fitter(family, params, target, seed) for i, (family, params) in enumerate(candidates) for target in LABELS}
    fold = F.pmod(F.xxhash64("campaign_id", F.lit(seed)), F.lit(FOLDS))
    train = rows.where(F.col("split") == "train")
    # The boosted trees of all folds grow in the same passes over the rows.
    plans = {(k, key): replace(plan, skip=k) for k in range(FOLDS) for key, plan in fits.items() if isinstance(plan, NewtonBoosting)}
    boosted = dict(zip(plans, fit_boosted(train, list(plans.values()), group=fold), strict=True)) if plans else {}

    def judge(k: int) -> dict[tuple[str, str], float | None]:
        own = {key: boosted.get((k, key), plan) for key, plan in fits.items()}
        return fit_and_score(train.withColumn("split", F.when(fold == k, "test").otherwise("train")), own).aucs

    folds = [judge(k) for k in range(FOLDS)]

    def mean(key: tuple[str, str]) -> float | None:
        found = [aucs[key] for aucs in folds if aucs.get(key) is not None]
        return sum(found) / len(found) if found else None

    cv = {key: mean(key) for key in fits}
    best = {target: min(range(len(candidates)), key=lambda i: (-(cv[f"{i}", target] or 0.0), names[i])) for target in LABELS}
    final: FittedRun = fit_and_score(rows, {(candidates[i][0], target): fits[f"{i}", target] for target, i in best.items()}, f"{folder}/models")
    report = [(target, *names[i], cv[f"{i}", target], best[target] == i, final.aucs.get((names[i][0], target)) if best[target] == i else None)
              for target in LABELS for i in range(len(candidates))]
    return campaigns.sparkSession.createDataFrame(report, "target string, model string, params string, cv_auc double, chosen boolean, test_auc double")


def backtest_models(campaigns: DataFrame, at_once: int = 4) -> DataFrame:
    """How well models trained on what was known before a month predict that month's campaigns.

    For every calendar month, train rows began and were loaded before its first day; medians for the labels and
    category codes come from them alone.  Returns ``month, target, n_train, n_test, positives, auc``, for months with train
    and test rows; the AUC is null where either hold one class only.  The models of all months grow in the same passes.
    """
    spark = campaigns.sparkSession
    months = [r[0] for r in campaigns.select(month_start().alias("month")).distinct().orderBy("month").collect()]
    folder = storage.new_run_folder(spark, "backtest")

    def in_month(month: datetime.date) -> tuple[Column, Column]:
        first = F.lit(month)
        known = (F.col("campaign_date") < first) & (F.col("loaded_at") < first.cast("timestamp_ntz"))
        return known, month_start() == first

    def prepare(month: datetime.date) -> tuple[datetime.date, DataFrame, dict] | None:
        known, judged = in_month(month)
        past = campaigns.where(known)
        if past.isEmpty():
            return None
        rows = feature_table(campaigns.where(known | judged), split=F.when(known, "train").otherwise("test"), codes_from=past)
        rows = storage.write_stage(rows, f"{folder}/features/{month}")
        sizes = {r["split"]: r for r in rows.groupBy("split").agg(F.count("*").alias("n"), *(F.sum(t).alias(t) for t in LABELS)).collect()}
        return (month, rows, sizes) if len(sizes) == 2 else None

    ready = [found for found in side_by_side(spark, [partial(prepare, month) for month in months], at_once) if found]
    plans = {month: [NewtonBoosting(t) for t in LABELS if 0 < sizes["train"][t] < sizes["train"]["n"]] for month, _, sizes in ready}
    trained = [(month, rows) for month, rows, _ in ready if plans[month]]
    models = fit_samples([(rows.where(F.col("split") == "train"), plans[month]) for month, rows in trained])
    aucs = {}
    if trained:
        scored = reduce(DataFrame.union, (
            model.score(rows.where(F.col("split") == "test")).select(F.lit(month).alias("month"), F.lit(plan.target).alias("target"), "score", F.col(plan.target).alias("label"))
            for (month, rows), fitted in zip(trained, models, strict=True) for plan, model in zip(plans[month], fitted, strict=True)))
        aucs = {(r["month"], r["target"]): r["auc"] for r in roc_auc(storage.write_stage(scored, f"{folder}/scores"), by=("month", "target")).collect()}
    report = [(month, t, sizes["train"]["n"], sizes["test"]["n"], sizes["test"][t], aucs.get((month, t))) for month, _, sizes in ready for t in LABELS]
    return spark.createDataFrame(report, "month date, target string, n_train bigint, n_test bigint, positives bigint, auc double")
