"""Report tables rendered as display text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.functions import text
from adlens.functions.rounding import to_fixed_sql
from adlens.operators.performance import CHANNEL_PERFORMANCE_SQL, channel_performance

# Display format of each channel-table figure: (output column, formatter, input column).
CHANNEL_FORMATS = (
    ("revenue_text", text.billions, "revenue"),
    ("profit_text", text.millions, "profit"),
    ("roi_text", text.decimals, "mean_roi"),
    ("profitable_text", text.percent, "profitable_pct"),
    ("rows_text", text.grouped_count, "rows"),
)


def format_report(summary: DataFrame, key: str = "channel", formats=CHANNEL_FORMATS) -> DataFrame:
    """Add display texts to a grouped report and keep the key and the texts."""
    return summary.select(key, *[fmt(src).alias(out) for out, fmt, src in formats])


def format_channel_report(df: DataFrame) -> DataFrame:
    """The channel table as display text."""
    return format_report(channel_performance(df))


def _fixed_sql(expr: str, digits: int) -> str:
    """Text of ``expr`` rounded as in :func:`to_fixed_sql`, with exactly ``digits`` decimals."""
    units = f"CAST(round({to_fixed_sql(expr, digits)} * {10 ** digits}) AS BIGINT)"
    sign = f"CASE WHEN {units} < 0 THEN '-' ELSE '' END"
    a = f"abs({units})"
    return (f"({sign} || CAST({a} // {10 ** digits} AS VARCHAR) || '.' || "
            f"lpad(CAST({a} % {10 ** digits} AS VARCHAR), {digits}, '0'))")


FORMAT_REPORT_SQL = f"""
SELECT channel,
       '$' || {_fixed_sql('revenue / 1e9', 2)} || 'B' AS revenue_text,
       '$' || CAST(CAST(floor(profit / 1e6) + CASE WHEN profit / 1e6 - floor(profit / 1e6) >= 0.5 THEN 1 ELSE 0 END AS BIGINT) AS VARCHAR) || 'M' AS profit_text,
       {_fixed_sql('mean_roi', 3)} AS roi_text,
       {_fixed_sql('profitable_pct', 1)} || '%' AS profitable_text,
       format('{{:,d}}', rows) AS rows_text
FROM ({CHANNEL_PERFORMANCE_SQL})
"""
