"""Per-row campaign measures as Spark column expressions.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule weights of the four known channels; every other channel text scores 1.
CHANNEL_SCORES = {"Instagram": 3, "Facebook": 2, "Twitter": 2, "Pinterest": 0}
DEFAULT_CHANNEL_SCORE = 1
KNOWN_CHANNELS = ("Instagram", "Facebook", "Twitter", "Pinterest")

# The campaign dimensions the reports group by.
DIMENSIONS = ("channel", "goal", "segment", "gender", "age_group", "location", "duration_days")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spend(cost: str | Column = "acquisition_cost") -> Column:
    """Spend is the acquisition cost itself."""
    return _c(cost)


def revenue(cost: str | Column = "acquisition_cost", roi: str | Column = "roi") -> Column:
    """Revenue as a multiple of spend: ``cost * roi``, exact in decimals."""
    return _c(cost) * _c(roi)


def profit(cost: str | Column = "acquisition_cost", roi: str | Column = "roi") -> Column:
    """``revenue - spend``; NULL when either input is NULL."""
    return revenue(cost, roi) - _c(cost)


def with_financials(df):
    """Add ``spend``, ``revenue``, ``profit`` and ``is_profitable`` to a campaign frame."""
    return df.withColumns(
        {
            "spend": spend(),
            "revenue": revenue(),
            "profit": profit(),
        }
    ).withColumn("is_profitable", F.col("profit") > 0)


def _guarded_ratio(num: Column, den: Column, scale: float) -> Column:
    """``scale * num / den`` in doubles; 0 unless both inputs are above 0; NULL on NULL input."""
    n = num.cast("double")
    d = den.cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when((n > 0) & (d > 0) & ~F.isnan(n) & ~F.isnan(d), F.lit(scale) * n / d)
        .otherwise(F.lit(0.0))
    )


def ctr(clicks: str | Column = "clicks", impressions: str | Column = "impressions") -> Column:
    """Click-through rate in percent: ``100 * clicks / impressions``, 0 unless both are positive."""
    return _guarded_ratio(_c(clicks), _c(impressions), 100.0)


def cpc(cost: str | Column = "acquisition_cost", clicks: str | Column = "clicks") -> Column:
    """Cost per click: ``cost / clicks``, 0 unless both are positive."""
    return _guarded_ratio(_c(cost), _c(clicks), 1.0)


def cpm(cost: str | Column = "acquisition_cost", impressions: str | Column = "impressions") -> Column:
    """Cost per thousand impressions: ``1000 * cost / impressions``, 0 unless both are positive."""
    return _guarded_ratio(_c(cost), _c(impressions), 1000.0)


def channel_score(channel: str | Column = "channel", scores: dict | None = None,
                  default: int = DEFAULT_CHANNEL_SCORE) -> Column:
    """Rule score of a channel: an exact, case-sensitive lookup with a default for other text and NULL."""
    scores = CHANNEL_SCORES if scores is None else scores
    expr = None
    ch = _c(channel)
    for name, value in scores.items():
        expr = (F.when(ch == name, F.lit(value)) if expr is None
                else expr.when(ch == name, F.lit(value)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)).cast("int")


def with_rate_metrics(df):
    """Add ``ctr``, ``cpc``, ``cpm``, ``engagement_x_ctr`` and ``channel_score``."""
    return df.withColumns(
        {
            "ctr": ctr(),
            "cpc": cpc(),
            "cpm": cpm(),
            "channel_score": channel_score(),
        }
    ).withColumn("engagement_x_ctr", F.col("engagement").cast("double") * F.col("ctr"))


def month_start(date: str | Column = "campaign_date") -> Column:
    """First day of the calendar month of a date (the year is kept)."""
    return F.trunc(_c(date), "month")


def mean_of(c: str | Column) -> Column:
    """Mean of present values as a double; exact sum divided by count, NULL when none."""
    col = _c(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def pct_of(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` in doubles, NULL for a zero or NULL denominator."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))
