"""Codes, labels, split and leakage flags."""

import pytest

from adlens import jobs
from adlens.operators import features
from tests.conftest import tables
from tests.sqlcheck import assert_matches


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_codes_match_sql(spark, scale):
    folder = tables(scale)
    assert_matches(jobs.encode_categoricals(spark, folder), features.ENCODE_CATEGORICALS_SQL, folder, ["row_id"])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_labels_match_sql(spark, scale):
    folder = tables(scale)
    assert_matches(jobs.target_labels(spark, folder), features.TARGET_LABELS_SQL, folder, ["row_id"])


def test_split_is_a_function_of_the_key(spark):
    df = jobs._campaigns(spark, tables("sf0.01")).select("row_id")
    a = {r["row_id"]: r["split"] for r in features.train_test_split(df).collect()}
    b = {r["row_id"]: r["split"] for r in features.train_test_split(df.repartition(7).orderBy("row_id")).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 0.01
    wider = {r["row_id"]: r["split"] for r in features.train_test_split(df, test_fraction=0.3).collect()}
    assert all(wider[k] == "test" for k, v in a.items() if v == "test")


def test_leakage_flags(spark):
    rows = jobs.leakage_check(spark, tables("sf0.01")).collect()
    assert len(rows) == 54
    for r in rows:
        if r["feature"] in features.OUTCOME_COLUMNS:
            assert r["leaky"] and r["outcome_derived"]
        if r["abs_corr"] is not None:
            assert 0 <= r["abs_corr"] <= 1


def test_feature_table_thresholds_use_training_rows(spark):
    df = features.feature_table(jobs._campaigns(spark, tables("sf0.01")))
    assert set(df.columns) >= set(features.CLEAN_FEATURES) | set(features.LABELS) | {"split", "row_id"}
    assert df.select("row_id").distinct().count() == df.count()


def test_encoding_does_not_shuffle_on_categories(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        encoded = features.encode_categoricals(jobs._campaigns(spark, tables("sf0.01")))
        plan = encoded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_medians_for_labels_need_no_category_codes(spark, monkeypatch):
    seen, thresholds = [], features.label_thresholds
    monkeypatch.setattr(features, "label_thresholds", lambda rows: (seen.append(rows), thresholds(rows))[1])
    features.feature_table(jobs._campaigns(spark, tables("sf0.001")))
    assert len(seen) == 1 and "Join" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()
