"""Evaluation and quality queries against their reference SQL, plus small exact cases."""

import pytest
from pyspark.sql import functions as F

from adlens import jobs
from adlens.operators import evaluation, quality
from tests.conftest import tables
from tests.sqlcheck import assert_matches

CASES = [
    ("roc_auc", evaluation.ROC_AUC_SQL, ["run_id"]),
    ("roc_curve", evaluation.ROC_CURVE_SQL, ["run_id", "threshold"]),
    ("confusion_matrix", evaluation.CONFUSION_MATRIX_SQL, ["run_id"]),
    ("auc_by_channel", evaluation.AUC_BY_CHANNEL_SQL, ["run_id", "channel"]),
    ("model_comparison", evaluation.MODEL_COMPARISON_SQL, ["model"]),
    ("best_model_per_target", evaluation.BEST_MODEL_PER_TARGET_SQL, ["target"]),
    ("model_run_history", evaluation.MODEL_RUN_HISTORY_SQL, ["model", "target"]),
    ("top_features", evaluation.TOP_FEATURES_SQL, ["run_id", "feature"]),
    ("repeated_campaign_ids", quality.REPEATED_CAMPAIGN_IDS_SQL, ["campaign_id"]),
    ("late_loaded_rows", quality.LATE_LOADED_ROWS_SQL, ["month"]),
    ("channel_spelling_report", quality.CHANNEL_SPELLING_REPORT_SQL, ["channel"]),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, key, scale):
    folder = tables(scale)
    assert_matches(getattr(jobs, name)(spark, folder), sql, folder, key)


def test_auc_with_tie(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)], "score double, label int")
    assert evaluation.roc_auc(df).first()["auc"] == pytest.approx(0.875)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.5, 1)], "score double, label int")
    assert evaluation.roc_auc(df).first()["auc"] is None


def test_auc_reversed_scores(spark):
    import random
    random.seed(3)
    rows = [(round(random.random(), 2), random.randint(0, 1)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "score double, label int")
    a = evaluation.roc_auc(df).first()["auc"]
    b = evaluation.roc_auc(df.selectExpr("-score AS score", "label")).first()["auc"]
    assert a + b == pytest.approx(1.0)


def test_auc_matches_mllib(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    evals = jobs.tables.model_evals(spark, tables("sf0.01")).where("run_id = 900007 AND score IS NOT NULL")
    ours = evaluation.roc_auc(evals).first()["auc"]
    ref = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        evals.withColumn("label", F.col("label").cast("double")))
    assert ours == pytest.approx(ref, abs=1e-9)


def test_running_counts_many_buckets(spark):
    """Bucketed running counts equal a brute-force count on skewed, tied data."""
    from adlens.operators.ranking import running_counts
    rows = [("a", float(i % 37), 1) for i in range(5000)] + [("b", 0.5, 1)] * 10 + [("a", 1e9, 2)]
    df = spark.createDataFrame(rows, "k string, v double, c int").groupBy("k", "v").sum("c").withColumnRenamed("sum(c)", "c")
    got = {(r["k"], r["v"]): (r["c_below"], r["c_total"]) for r in running_counts(df, ["k"], "v", ["c"], buckets=8).collect()}
    data = {(r["k"], r["v"]): r["c"] for r in df.collect()}
    for (k, v), (below, total) in got.items():
        assert below == sum(c for (k2, v2), c in data.items() if k2 == k and v2 < v)
        assert total == sum(c for (k2, _), c in data.items() if k2 == k)


def test_exact_quantiles_equal_interpolation(spark):
    import random

    import numpy as np
    from pyspark.sql import functions as F

    from adlens.operators.ranking import exact_quantiles
    draw = random.Random(5)
    for n in (1, 2, 3, 4, 7, 3000):
        rows = [(float(draw.randrange(9)), draw.random(), None) for _ in range(n)]
        df = spark.createDataFrame(rows, "tied double, spread double, none double")
        for accuracy in (100, 100000):
            got = exact_quantiles(df, {c: F.col(c) for c in df.columns}, [0.25, 0.5, 0.75], accuracy)
            for i, c in enumerate(("tied", "spread")):
                assert got[c] == pytest.approx(np.quantile([r[i] for r in rows], [0.25, 0.5, 0.75]).tolist())
            assert got["none"] == [None] * 3


def test_exact_quantiles_tell_neighbouring_numbers_apart(spark):
    import numpy as np

    from adlens.operators.ranking import exact_quantiles
    close = (1.0 + np.arange(5) * 2.0**-52).tolist()
    rows = [(c, s) for c, s in zip(close, (-3.0, -2.0, 0.0, float("inf"), float("nan")))]
    got = exact_quantiles(spark.createDataFrame(rows, "close double, signed double"), {"close": F.col("close"), "signed": F.col("signed")}, [0.25, 0.5])
    assert got == {"close": [close[1], close[2]], "signed": [-2.0, 0.0]}
