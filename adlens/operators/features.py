"""Model features, target labels and the train/test split.

Category codes come from each column's distinct values, written as a small
table and joined back on the value.  Spark broadcasts it when its size allows,
so campaign rows are not shuffled on a column of a few values.
Label thresholds are exact medians (:func:`adlens.operators.ranking.exact_quantiles`)
read once and put into the plan as constants, so no join is needed for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import measures as m
from adlens.operators.ranking import exact_quantiles
from adlens.operators.stats import pairwise_correlations
from adlens.plans import storage

ENCODED_COLUMNS = ("channel", "goal", "segment", "location")

# The 14 clean model features, in vector order.
CLEAN_FEATURES = (
    "ctr", "cpc", "cpm", "engagement_x_ctr", "channel_score", "channel_enc", "goal_enc", "segment_enc",
    "location_enc", "engagement", "impressions", "clicks", "acquisition_cost", "duration_days",
)
# Columns derived from the outcome; never model inputs.
OUTCOME_COLUMNS = ("roi", "revenue", "profit", "profitable")
LABELS = ("high_roi", "high_profit", "success")

# Split buckets: the test share is resolved to one part in a million.
_SPLIT_BUCKETS = 1_000_000


def category_codes(df: DataFrame, cols=ENCODED_COLUMNS) -> DataFrame:
    """``(column, value, code)``: 0-based position of each distinct non-NULL value in code-point order.

    The codes are written as a table of their own, so Spark knows its size before it plans a join with it.
    """
    combinations = df.select(*cols).distinct()
    values = combinations.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols))))
    order = Window.partitionBy("column").orderBy("value")
    codes = values.where(F.col("value").isNotNull()).distinct().withColumn("code", (F.row_number().over(order) - 1).cast("int"))
    return storage.write_stage(codes, storage.new_run_folder(df.sparkSession, "category_codes"))


def encode_categoricals(df: DataFrame, cols=ENCODED_COLUMNS, codes_from: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_enc`` for each column; NULL and values unseen in ``codes_from`` get one past the last code."""
    return encode_with(df, category_codes(df if codes_from is None else codes_from, cols), cols)


def encode_with(df: DataFrame, codes: DataFrame, cols=ENCODED_COLUMNS) -> DataFrame:
    """Add ``<col>_enc`` for each column from stored codes; NULL and values without a code get one past the last."""
    unseen = {r["column"]: r["count"] for r in codes.groupBy("column").count().collect()}
    for col in cols:
        own = codes.where(F.col("column") == col).select(F.col("value").alias(col), F.col("code").alias("_code"))
        df = df.join(own, col, "left").withColumn(f"{col}_enc", F.coalesce("_code", F.lit(unseen.get(col, 0)))).drop("_code")
    return df


def train_test_split(df: DataFrame, key: str = "row_id", test_fraction: float = 0.2) -> DataFrame:
    """Add ``split``: 'test' for about ``test_fraction`` of rows, a function of ``key`` alone.

    The bucket is a 64-bit hash of the key, so the assignment ignores
    partitioning and row order, and raising the fraction only moves rows into test.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(_SPLIT_BUCKETS))
    cut = int(round(test_fraction * _SPLIT_BUCKETS))
    return df.withColumn("split", F.when(bucket < cut, F.lit("test")).otherwise(F.lit("train")))


LABEL_INPUTS = ("acquisition_cost", "roi", "engagement", "clicks", "impressions")


def label_inputs(df: DataFrame) -> DataFrame:
    """Rows with every label input present, with profit and CTR."""
    eligible = df.where(F.coalesce(*[F.when(F.col(c).isNull(), F.lit(False)) for c in LABEL_INPUTS],
                                   F.lit(True)))
    return eligible.withColumns({"_profit": m.profit(), "_ctr": m.ctr()})


def label_thresholds(eligible: DataFrame) -> dict[str, float]:
    """Exact medians of roi, profit, engagement and CTR over ``eligible`` rows.

    Only the four numbers reach the driver.
    """
    named = {"roi": F.col("roi"), "profit": F.col("_profit"), "engagement": F.col("engagement"), "ctr": F.col("_ctr")}
    return {name: median for name, (median,) in exact_quantiles(eligible, named, [0.5]).items()}


def with_labels(eligible: DataFrame, thresholds: dict) -> DataFrame:
    """Add the three 0/1 labels; comparisons with the medians are strict."""
    t = {k: F.lit(v).cast("double") for k, v in thresholds.items()}
    profitable = F.col("_profit") > 0
    return eligible.withColumns({
        "high_roi": F.coalesce((F.col("roi").cast("double") > t["roi"]), F.lit(False)).cast("int"),
        "high_profit": F.coalesce((F.col("_profit").cast("double") > t["profit"]), F.lit(False)).cast("int"),
        "success": F.coalesce(
            profitable & (F.col("engagement") > t["engagement"]) & (F.col("_ctr") > t["ctr"]), F.lit(False)
        ).cast("int"),
    })


def target_labels(df: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """High ROI, high profit and success for every eligible row, against medians over those rows."""
    eligible = label_inputs(df)
    labelled = with_labels(eligible, thresholds if thresholds is not None else label_thresholds(eligible))
    return labelled.select("row_id", *LABELS)


FEATURE_INPUTS = ("acquisition_cost", "impressions", "clicks", "engagement", "duration_days", "roi")


def feature_table(df: DataFrame, test_fraction: float = 0.2, with_outcomes: bool = False, *, keep=(),
                  split: Column | None = None, codes_from: DataFrame | None = None) -> DataFrame:
    """Features, labels and split for every row with all model inputs present.

    Category codes use the whole input table, or ``codes_from``; label thresholds are medians of
    the training rows only, so nothing about the test rows leaks into labels.  ``split`` says which
    rows are 'train' and 'test' in place of the draw by row_id, and ``keep`` names further columns to keep.
    """
    usable = df.where(F.coalesce(*[F.when(F.col(c).isNull(), F.lit(False)) for c in FEATURE_INPUTS],
                                 F.lit(True)))
    usable = train_test_split(usable, "row_id", test_fraction) if split is None else usable.withColumn("split", split)
    # Taken before the codes are joined on, which the medians do not need.
    thresholds = label_thresholds(usable.where(F.col("split") == "train").withColumns({"_profit": m.profit(), "_ctr": m.ctr()}))
    coded = encode_categoricals(usable, codes_from=df if codes_from is None else codes_from)
    rated = m.with_rate_metrics(coded).withColumns({"_profit": m.profit(), "_ctr": F.col("ctr")})
    labelled = with_labels(rated, thresholds)
    cols = [
        "row_id", "ctr", "cpc", "cpm", "engagement_x_ctr", "channel_score", "channel_enc", "goal_enc",
        "segment_enc", "location_enc", "engagement", "impressions", "clicks",
        F.col("acquisition_cost").cast("double").alias("acquisition_cost"), "duration_days",
        *LABELS, "split", *keep,
    ]
    if with_outcomes:
        cols += [
            F.col("roi").cast("double").alias("roi"),
            m.revenue().cast("double").alias("revenue"),
            F.col("_profit").cast("double").alias("profit"),
            (F.col("_profit") > 0).cast("int").alias("profitable"),
        ]
    return labelled.select(*cols)


def leakage_check(df: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per (target, candidate input): absolute correlation with the label and the leak flag.

    Candidates are the clean features and the outcome-derived columns; labels
    use medians over all eligible rows.  Outcome-derived columns are always leaky.
    """
    eligible = label_inputs(df)
    labelled = with_labels(eligible, label_thresholds(eligible))
    coded = encode_categoricals(labelled, codes_from=df)
    feats = m.with_rate_metrics(coded).select(
        *[F.col(c).cast("double").alias(c) for c in CLEAN_FEATURES],
        F.col("roi").cast("double").alias("roi"),
        m.revenue().cast("double").alias("revenue"),
        F.col("_profit").cast("double").alias("profit"),
        (F.col("_profit") > 0).cast("double").alias("profitable"),
        *[F.col(t).cast("double").alias(t) for t in LABELS],
    )
    candidates = list(CLEAN_FEATURES) + list(OUTCOME_COLUMNS)
    pairs = [(t, f) for t in LABELS for f in candidates]
    corr = pairwise_correlations(feats, pairs)
    derived = F.col("feature").isin(*OUTCOME_COLUMNS)
    return corr.select(
        F.col("col_a").alias("target"), F.col("col_b").alias("feature"),
        F.abs("r").alias("abs_corr"),
        derived.alias("outcome_derived"),
        (derived | F.coalesce(F.abs("r") >= threshold, F.lit(False))).alias("leaky"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _codes_sql(col: str) -> str:
    return (f"(SELECT {col} AS v, CAST(row_number() OVER (ORDER BY {col}) - 1 AS INTEGER) AS code "
            f"FROM (SELECT DISTINCT {col} FROM ad_campaigns WHERE {col} IS NOT NULL))")


ENCODE_CATEGORICALS_SQL = "SELECT a.row_id, " + ", ".join(
    f"coalesce(c_{c}.code, (SELECT CAST(count(DISTINCT {c}) AS INTEGER) FROM ad_campaigns)) AS {c}_enc"
    for c in ENCODED_COLUMNS
) + " FROM ad_campaigns a " + " ".join(
    f"LEFT JOIN {_codes_sql(c)} c_{c} ON a.{c} = c_{c}.v" for c in ENCODED_COLUMNS
)

_ELIGIBLE_SQL = """
SELECT row_id, roi, acquisition_cost * roi - acquisition_cost AS profit, engagement,
       CASE WHEN clicks > 0 AND impressions > 0 THEN 100.0::DOUBLE * clicks / impressions ELSE 0.0 END AS ctr
FROM ad_campaigns
WHERE acquisition_cost IS NOT NULL AND roi IS NOT NULL AND engagement IS NOT NULL AND clicks IS NOT NULL
  AND impressions IS NOT NULL
"""

TARGET_LABELS_SQL = f"""
WITH e AS ({_ELIGIBLE_SQL}),
m AS (SELECT median(roi::DOUBLE) AS roi, median(profit::DOUBLE) AS profit,
             median(engagement::DOUBLE) AS engagement, median(ctr) AS ctr FROM e)
SELECT row_id,
       CAST(e.roi::DOUBLE > m.roi AS INTEGER) AS high_roi,
       CAST(e.profit::DOUBLE > m.profit AS INTEGER) AS high_profit,
       CAST(e.profit > 0 AND e.engagement > m.engagement AND e.ctr > m.ctr AS INTEGER) AS success
FROM e, m
"""
