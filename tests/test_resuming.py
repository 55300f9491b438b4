"""Jobs find their own progress again when they are simply called a second time."""

from __future__ import annotations

import os
import shutil

from adlens import jobs
from adlens.operators import evaluation
from adlens.plans import storage
from adlens.sources import tables

from .conftest import tables as table_folder


def test_half_written_marker_blocks_nothing(spark, scratch):
    path = os.path.join(scratch, "marker")
    os.makedirs(os.path.join(path, "v0", "_temporary", "0"))
    assert storage.read_marker(spark, path) == []
    storage.write_marker(spark, path, [("a", "x", 1)])
    assert [r["name"] for r in storage.read_marker(spark, path)] == ["a"]


def test_changed_input_gets_a_new_folder(spark, scratch):
    source = os.path.join(scratch, "in.parquet")
    shutil.copy(tables.table_path(table_folder("sf0.001"), tables.MODEL_RUNS), source)
    first = storage.job_folder(spark, "job", source, content=True)
    assert first == storage.job_folder(spark, "job", source, content=True)
    spark.range(3).write.mode("overwrite").parquet(source)
    assert first != storage.job_folder(spark, "job", source, content=True)


def test_stream_called_again_adds_nothing(spark):
    once = jobs.streaming_channel_performance(spark, table_folder("sf0.001")).collect()
    again = jobs.streaming_channel_performance(spark, table_folder("sf0.001")).collect()
    assert sorted(map(str, once)) == sorted(map(str, again))


def test_groups_without_scores_keep_their_row(spark):
    evals = spark.createDataFrame([(1, 1, 0.5, 1), (1, 2, 0.2, 0), (1, 3, None, 1)], "run_id long, row_id long, score double, label int")
    campaigns = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "row_id long, channel string")
    rows = {r["channel"]: (r["auc"], r["n"], r["positives"]) for r in evaluation.auc_by_channel(evals, campaigns).collect()}
    assert rows == {"a": (1.0, 2, 1), "b": (None, 0, 0)}
