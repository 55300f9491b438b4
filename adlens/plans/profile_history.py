"""The exploration summary as of every load month, kept up by reading new months only.

A month is summed up once, in a few rows of counts, sums and extremes with a sketch of the quantiles and one of the
distinct values.  All of these merge, so the summary as of any month is put together from the stored rows of the months
up to it, and no campaign is read a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.measures import month_start, profit, revenue
from adlens.operators.profile import HLL_LG_K, PROFILE_COLUMNS, QUARTILES
from adlens.plans import storage

#: Size of a quantile sketch.  Ranks are off by about 0.2 % of the values.
KLL_K = 2000


def summarize_months(campaigns: DataFrame, cols=PROFILE_COLUMNS) -> DataFrame:
    """Mergeable summaries of every column for each month of ``loaded_at``: ``load_month, column_name`` and their parts.

    One aggregation over one scan; each task sends a row of sketches per month, however many rows it read.
    """
    derived = {"revenue": revenue(), "profit": profit()}
    base = campaigns.select(month_start("loaded_at").alias("load_month"), *(derived.get(c, F.col(c)).alias(c) for c in cols))

    def parts(c: str) -> Column:
        x, d = F.col(c), F.col(c).cast("double")
        return F.struct(
            F.lit(c).alias("column_name"), F.count("*").alias("rows"), F.count(x).alias("non_null"), F.sum(x).cast("decimal(38,8)").alias("total"),
            F.min(d).alias("min"), F.max(d).alias("max"), F.kll_sketch_agg_double(d, F.lit(KLL_K)).alias("quantiles"),
            F.hll_sketch_agg(x.cast("string"), HLL_LG_K).alias("distinct"))

    return base.groupBy("load_month").agg(F.array(*map(parts, cols)).alias("parts")).select("load_month", F.inline("parts"))


def add_months(campaigns: DataFrame, store: str) -> DataFrame:
    """Add the months after the newest stored one to the summaries under ``store``, and return all of them.

    A month must be complete when it is added.  Months are stored in one commit, so a run that was stopped adds nothing
    and a repeated one finds nothing to do.
    """
    spark = campaigns.sparkSession
    known = _stored(spark, store)
    newest = known.agg(F.max("load_month")).first()[0] if known else None
    # A bound on the column itself reaches the scan, which then skips what was loaded before.
    new = campaigns if newest is None else campaigns.where(F.col("loaded_at") >= F.add_months(F.lit(newest), 1).cast("timestamp_ntz"))
    version = storage.new_version()
    added = storage.write_stage(summarize_months(new), f"{store}/months/{version}").count()
    if added:
        storage.write_marker(spark, f"{store}/_added/{version}", [("months", f"{store}/months/{version}", added)])
    return _stored(spark, store) or summarize_months(new)


def _stored(spark: SparkSession, store: str) -> DataFrame | None:
    paths = [path for *_, path in storage.read_attempts(spark, f"{store}/_added", "months")]
    return spark.read.parquet(*paths) if paths else None


def profile_history(months: DataFrame) -> DataFrame:
    """The summary of all rows loaded up to the end of each month, from the summaries of single months.

    A column without any value so far has no distinct values and null in all other measures.
    """
    upto = Window.partitionBy("column_name").orderBy("load_month")
    merged = months.select(
        "load_month", "column_name", *(F.sum(c).over(upto).alias(c) for c in ("rows", "non_null", "total")),
        F.min("min").over(upto).alias("min"), F.max("max").over(upto).alias("max"),
        F.kll_merge_agg_double("quantiles", F.lit(KLL_K)).over(upto).alias("quantiles"), F.hll_union_agg("distinct").over(upto).alias("distinct"))
    some = F.col("non_null") > 0
    quartiles = (F.when(some, F.kll_sketch_get_quantile_double("quantiles", F.lit(q))).alias(name) for q, name in zip(QUARTILES, ("q1", "median", "q3"), strict=True))
    return merged.select(
        "load_month", "column_name", "rows", "non_null", F.try_divide(F.col("total").cast("double"), F.col("non_null")).alias("mean"),
        "min", *quartiles, "max", F.hll_sketch_estimate("distinct").alias("distinct_est"))
