"""Running counts over sorted values and exact quantiles, without single-task windows.

A running count over the sorted distinct values of a group (needed for ROC
curves and AUC) would normally be one window over the whole group.  Here the
values of all groups are cut into even ranges and stored once.  A window counts
inside each range, and a tiny one over the totals of the ranges supplies what
lies before it, so no task handles more than a range, however large a group is.

Exact quantiles narrow the search by binary digits: one pass counts values by their
leading digits, and later ones split only the parts that hold a wanted rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.plans import storage

DEFAULT_ACCURACY = 1024
#: Rows that a task sorts at a time.
ROWS_COUNTED_AT_ONCE = 1 << 20


def running_counts(counts: DataFrame, keys: list[str], value: str, measures: list[str],
                   buckets: int | None = None) -> DataFrame:
    """For rows with one distinct ``value`` per ``keys`` group, add ``<m>_below``: the sum of
    measure ``m`` over the group's rows with a smaller value, and ``<m>_total``: its group total.

    The values are cut into ``buckets`` ranges; by default their size decides how many.
    """
    spark, out_cols = counts.sparkSession, counts.columns
    ranged = counts.repartitionByRange(*filter(None, [buckets]), *keys, value).withColumn("_range", F.spark_partition_id())
    # Stored, so that the ranges are the same for both uses below and the counts are computed once.
    stored = storage.write_stage(ranged, storage.new_run_folder(spark, "ranges"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy(*keys, "_range").agg(*(F.sum(m).alias(f"_{m}") for m in measures)).select(
        *keys, "_range",
        *(F.coalesce(F.sum(f"_{m}").over(before), F.lit(0)).alias(f"_{m}_before") for m in measures),
        *(F.sum(f"_{m}").over(group).alias(f"{m}_total") for m in measures))
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counted = stored.withColumns({f"_{m}_inside": F.coalesce(F.sum(m).over(inside), F.lit(0)) for m in measures})
    return counted.join(totals, [*keys, "_range"]).select(
        *out_cols, *((F.col(f"_{m}_before") + F.col(f"_{m}_inside")).alias(f"{m}_below") for m in measures), *(f"{m}_total" for m in measures))


def _digit_counts(batches: Iterable[pa.RecordBatch], shift: int) -> Iterator[pa.RecordBatch]:
    """How often each column takes the values that agree in all but their last ``shift`` binary digits, with the least and greatest of them."""
    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, column in enumerate(pa.Table.from_batches(held).columns):
            values = np.sort(column.drop_null().to_numpy()) + 0.0
            if len(values):
                digits = values.view(np.int64) >> shift
                first = np.flatnonzero(np.r_[True, digits[1:] != digits[:-1]])
                last = np.r_[first[1:], len(values)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), at, np.int32)), pa.array(digits[first]), pa.array(last - first),
                     pa.array(values[first]), pa.array(values[last - 1])], ["at", "digits", "n", "low", "high"])

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_COUNTED_AT_ONCE:
            yield from counted(held)
            held, rows = [], 0
    if held:
        yield from counted(held)


def exact_quantiles(df: DataFrame, values: dict[str, Column], probabilities: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns at once, with linear interpolation between neighbouring values.

    For n present values, probability p stands for position ``(n - 1) * p``.  A first pass counts the values by their
    leading binary digits, ``accuracy`` parts to every doubling; later ones look only at the parts that hold a wanted
    position, by 14 more digits each, until a part holds a single value.  Counts alone are shuffled, and a few
    thousand of them reach the driver.  A column without values gives None.
    """
    base = df.select(*(v.cast("double").alias(name) for name, v in values.items()))
    parts: list[tuple[str, tuple[float, float] | None]] = [(name, None) for name in values]
    places: dict[str, list[float]] = {}
    wanted: list[list[tuple[int, int]]] = []
    found: dict[tuple[str, int], float] = {}
    shift = max(0, 52 - math.ceil(math.log2(accuracy)))
    while parts:
        held = base.select(*((F.when(F.col(name).between(*span), F.col(name)) if span else F.col(name)).alias(f"c{i}") for i, (name, span) in enumerate(parts)))
        if places:
            held = held.where(F.coalesce(*held.columns).isNotNull())
        counts = held.mapInArrow(partial(_digit_counts, shift=shift), "at int, digits long, n long, low double, high double")
        table = counts.groupBy("at", "digits").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
        at, n, low, high = (table[c].to_numpy() for c in ("at", "n", "low", "high"))
        inner: dict[tuple[str, tuple[float, float]], list[tuple[int, int]]] = {}
        for i, (name, span) in enumerate(parts):
            own = np.flatnonzero(at == i)
            own = own[np.argsort(low[own])]
            upto = np.cumsum(n[own])
            if span is None:
                places[name] = [(int(upto[-1]) - 1) * p for p in probabilities] if len(own) else []
                ranks = [(r, r) for r in sorted({r for h in places[name] for r in (math.floor(h), math.ceil(h))})]
            else:
                ranks = wanted[i]
            for rank, inside in ranks:
                cell = np.searchsorted(upto, inside, side="right")
                least, most = float(low[own[cell]]), float(high[own[cell]])
                if least < most:
                    inner.setdefault((name, (least, most)), []).append((rank, inside - int(upto[cell] - n[own[cell]])))
                else:
                    found[name, rank] = least
        parts, wanted, shift = list(inner), list(inner.values()), max(0, shift - 14)

    def between(name: str, h: float) -> float:
        low, high = found[name, math.floor(h)], found[name, math.ceil(h)]
        return low + (high - low) * (h - math.floor(h))
    return {name: [between(name, h) for h in places[name]] or [None] * len(probabilities) for name in values}
