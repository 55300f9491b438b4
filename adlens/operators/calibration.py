"""Scores turned into probabilities that hold, by isotonic regression.

The fit pools neighbouring scores whose share of positives does not rise.  Pools found inside one range of scores stay
together in the whole fit, so each range is pooled where it lies and only the pools of a run meet in one task.  Their
shares are different fractions that rise, and n rows have fewer than 3 * n ** (2 / 3) of these.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEVELS = pa.schema([("run_id", pa.int64()), ("score_from", pa.float64()), ("score_to", pa.float64()), ("rows", pa.int64()), ("positives", pa.int64())])
_LEVELS_DDL = "run_id long, score_from double, score_to double, rows long, positives long"

Level = tuple[int | None, float, float, int, int]


def pooled(levels: Iterator[Level]) -> list[Level]:
    """Levels in the order of run and score, joined until the share of positives rises strictly within each run."""
    out: list[Level] = []
    for run, low, high, rows, positives in levels:
        while out and out[-1][0] == run and out[-1][4] * rows >= positives * out[-1][3]:
            _, low, _, more, more_positives = out.pop()
            rows, positives = rows + more, positives + more_positives
        out.append((run, low, high, rows, positives))
    return out


def _table(levels: list[Level]) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*levels, strict=True) if levels else [()] * len(_LEVELS), _LEVELS, strict=True)], schema=_LEVELS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Level]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in _LEVELS.names), strict=True)


def _pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _table(pooled(_rows(batches))).to_batches()


def _pool_run(table: pa.Table) -> pa.Table:
    return _table(pooled(_rows(iter(table.sort_by("score_from").to_batches()))))


def calibrate_scores(evals: DataFrame) -> DataFrame:
    """The levels of the non-decreasing function of ``score`` that is closest to ``label``, for each ``run_id``.

    Returns ``run_id, score_from, score_to, rows, positives, probability``.  Rows without a score or with NaN do not
    count, a null label counts as negative, and a run without usable scores has no levels.
    """
    usable = evals.where("score IS NOT NULL AND NOT isnan(score)")
    score = F.col("score").cast("double")
    by_score = usable.groupBy("run_id", score.alias("score_from")).agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
    ranges = (by_score.select("run_id", "score_from", F.col("score_from").alias("score_to"), "rows", "positives")
              .repartitionByRange("run_id", "score_from").sortWithinPartitions("run_id", "score_from"))
    levels = ranges.mapInArrow(_pool_range, _LEVELS_DDL).groupBy("run_id").applyInArrow(_pool_run, _LEVELS_DDL)
    return levels.withColumn("probability", F.col("positives") / F.col("rows"))


def calibrated(scores: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``probability`` to rows of ``run_id, score``: that of the last level that begins at or below the score.

    A score below the first level takes the first one's.  Null for rows without a score or a calibrated run.
    """
    steps = levels.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("score_from", "probability"))).alias("_steps"))
    reached = F.expr("filter(_steps, s -> s.score_from <= score)")
    step = F.coalesce(F.try_element_at(reached, F.lit(-1)), F.try_element_at("_steps", F.lit(1)))
    found = scores.join(steps, "run_id", "left")
    return found.withColumn("probability", F.when(F.col("score").isNotNull() & ~F.isnan("score"), step["probability"])).drop("_steps")
