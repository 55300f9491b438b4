"""Statistics: small closed-form cases, degenerate inputs, and statistics against SQL."""

import math

import numpy as np
import pytest

from adlens import jobs
from tests.conftest import tables


def _close(a, b, tol=1e-5):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=1e-9)


def test_chi_square_agrees_with_mllib(spark):
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.stat import ChiSquareTest
    from pyspark.sql import functions as F
    from adlens.functions.measures import profit
    df = jobs._campaigns(spark, tables("sf0.01")).where(profit().isNotNull())
    df = df.withColumn("label", (profit() > 0).cast("double"))
    idx = StringIndexer(inputCol="channel", outputCol="ch").fit(df).transform(df)
    vec = VectorAssembler(inputCols=["ch"], outputCol="f").transform(idx)
    ref = ChiSquareTest.test(vec, "f", "label").first()
    ours = jobs.chi2_channel_profitability(spark, tables("sf0.01")).first()
    assert _close(ours["statistic"], float(ref.statistics[0]), 1e-7)
