"""Paired AUC comparison against SQL over every row, and where a class is missing."""

from __future__ import annotations

from statistics import NormalDist

import pytest

from adlens import jobs
from adlens.operators import comparison

from .conftest import tables as table_folder
from .sqlcheck import assert_matches

RUNS = "run_id long, model string, target string, trained_at timestamp, status string, auc double"
EVALS = "run_id long, row_id long, score double, label int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_sql_over_every_row(spark, scale):
    folder = table_folder(scale)
    found = jobs.compare_model_aucs(spark, folder)
    assert_matches(found.drop("p_value"), comparison.COMPARE_MODEL_AUCS_SQL, folder)
    for r in found.where("p_value IS NOT NULL").collect():
        assert r["p_value"] == pytest.approx(2 * NormalDist().cdf(-abs(r["auc_diff"] / r["std_error"])), abs=1e-9)


def test_missing_classes_and_equal_models(spark):
    runs = spark.createDataFrame([(i, m, t, None, "ok", 0.5) for i, (m, t) in enumerate([("a", "x"), ("b", "x"), ("a", "y"), ("b", "y"), ("c", "y")])], RUNS)
    one_class = [(run, row, 0.1 * row, 1) for run in (0, 1) for row in range(4)]
    equal = [(run, row, 0.1 * (row % 3), row % 2) for run in (2, 3) for row in range(9)] + [(4, 1, 0.5, 0), (4, 2, None, 0)]
    got = {(r["target"], r["model_a"], r["model_b"]): r for r in comparison.compare_model_aucs(runs, spark.createDataFrame(one_class + equal, EVALS)).collect()}
    assert len(got) == 4 and [got["x", "a", "b"][c] for c in ("n", "auc_a", "std_error", "p_value")] == [4, None, None, None]
    assert [got["y", "a", "b"][c] for c in ("n", "auc_diff", "std_error", "p_value")] == [9, 0.0, 0.0, None]
    assert got["y", "b", "c"]["n"] == 0 and got["y", "b", "c"]["auc_b"] is None
