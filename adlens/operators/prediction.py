"""Chances of proposed campaigns, predicted by models trained on past ones.

Fitting writes a model folder: a classifier for each target, and the category codes that it was trained with.
Scoring loads that folder and fits nothing.  The classifiers are boosted trees, which score as plain Spark SQL
expressions, so a plan costs one projection and no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.measures import with_rate_metrics
from adlens.operators.boosted_trees import BoostedTrees, NewtonBoosting
from adlens.operators.features import CLEAN_FEATURES, LABELS, category_codes, encode_with, feature_table
from adlens.operators.models import FittedRun, fit_and_score
from adlens.plans import storage

FAMILY = "newton_boosting"
#: Plans name no location yet, so models for them do without it.
PLAN_FEATURES = tuple(f for f in CLEAN_FEATURES if f != "location_enc")
PLAN_CATEGORIES = ("channel", "goal", "segment")
#: Without one of these there is no prediction.
PLAN_INPUTS = ("duration_days", "acquisition_cost", "clicks", "impressions", "engagement")


def fit_plan_models(campaigns: DataFrame, folder: str) -> FittedRun:
    """Fit a classifier for every target on the train rows of past campaigns and save them all under ``folder``."""
    storage.write_table(category_codes(campaigns, PLAN_CATEGORIES), f"{folder}/codes")
    rows = storage.write_stage(feature_table(campaigns), f"{folder}/features")
    fits = {(FAMILY, target): NewtonBoosting(target, PLAN_FEATURES) for target in LABELS}
    return fit_and_score(rows, fits, f"{folder}/models")


def predict_plans(plans: DataFrame, folder: str) -> DataFrame:
    """``plan_id`` with the probability of each target, from the models saved under ``folder``.

    A null or unseen category takes the code after the last one.  All probabilities are null where a number that the
    models need is null or NaN.
    """
    spark = plans.sparkSession
    rows = with_rate_metrics(encode_with(plans, spark.read.parquet(f"{folder}/codes"), PLAN_CATEGORIES))
    for target in LABELS:
        rows = BoostedTrees.load(spark, f"{folder}/models/{FAMILY}/{target}").score(rows).withColumnRenamed("score", f"{target}_prob")
    complete = reduce(lambda a, b: a & b, (F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in PLAN_INPUTS))
    return rows.select("plan_id", *(F.when(complete, F.col(f"{target}_prob")).alias(f"{target}_prob") for target in LABELS))
