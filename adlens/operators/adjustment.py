"""How much each value of a factor moves ROI once all other factors are held equal.

A least-squares fit needs only counts and sums for each pair of values.  Spark adds these up; the equations, whose
number is that of the different values, are solved where the job starts.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.distributions import f_sf
from adlens.functions.measures import DIMENSIONS

FACTORS = (*DIMENSIONS, "company")
#: Different values of all factors together that one fit may have; their square is what it holds in memory.
MOST_VALUES = 5_000
#: Directions with less than this share of the variance are none.
_NO_VARIANCE = 1e-12

_RESULT = "factor string, value string, rows long, mean_roi double, adjusted_roi double, p_value double"


class Fit:
    """Least squares from a matrix of products, some columns of which may depend on others."""

    def __init__(self, products: np.ndarray, with_result: np.ndarray, result2: float) -> None:
        self.scale = 1 / np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1))
        values, vectors = np.linalg.eigh(products * self.scale * self.scale[:, None])
        kept = values > _NO_VARIANCE * max(1.0, values.max(initial=0))
        self.basis, self.rank = vectors[:, kept], int(kept.sum())
        self.effects = self.scale * (self.basis @ ((self.basis.T @ (self.scale * with_result)) / values[kept]))
        rest = result2 - self.effects @ with_result
        self.unexplained = float(rest) if rest > 1e-13 * result2 else 0.0

    def at(self, row: np.ndarray) -> float | None:
        """The fitted result of a row, or None if the data do not determine it."""
        scaled = row * self.scale
        outside = scaled - self.basis @ (self.basis.T @ scaled)
        return float(row @ self.effects) if np.linalg.norm(outside) <= 1e-7 * np.linalg.norm(scaled) else None


def _p_value(full: Fit, without: Fit, n: int) -> float | None:
    more, free = full.rank - without.rank, n - full.rank
    gain = max(0.0, without.unexplained - full.unexplained)
    if more <= 0 or free <= 0 or full.unexplained == gain == 0:
        return None
    p = f_sf(gain / more / (full.unexplained / free), more, free) if full.unexplained else 0.0
    return 0.0 if p is not None and p < 1e-300 else p


def adjusted_roi(df: DataFrame, factors: tuple[str, ...] = FACTORS, most_values: int = MOST_VALUES) -> DataFrame:
    """Mean ROI of every value of every factor, as it is and with all else held equal.

    The fit is ``roi = constant + slope * acquisition_cost + one effect per value``, over rows with all of them present.
    ``adjusted_roi`` is the mean fitted ROI of all rows if each had the value, null if the data do not determine it.
    ``p_value`` is that of the F test against the fit without the factor, null without degrees of freedom.
    """
    spark = df.sparkSession
    x, y = F.col("acquisition_cost"), F.col("roi")
    present = df.select(*(F.col(c).cast("string").alias(c) for c in factors), x, y).dropna()
    sums = {"rows": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    cells = present.groupBy(*factors).agg(*(F.sum(e).alias(name) for name, e in sums.items()))
    pairs = [[], *([f] for f in factors), *(list(p) for p in combinations(factors, 2))]
    counted = cells.groupingSets(pairs, *factors).agg(*(F.sum(name).alias(name) for name in sums))
    values = present.agg(*(F.approx_count_distinct(f).alias(f) for f in factors)).first()
    if sum(values) > most_values:
        raise ValueError(f"about {sum(values)} different values; leave out a factor or raise most_values")
    total, single, double = None, [], []
    for row in counted.collect():
        key = [(f, row[f]) for f in factors if row[f] is not None]
        if not key:
            total = row
        else:
            (single if len(key) == 1 else double).append((key, row))
    if total is None or not total["rows"]:
        return spark.createDataFrame([], _RESULT)

    n = total["rows"]
    mean_x, mean_y = Fraction(total["x"]) / n, Fraction(total["y"]) / n
    single.sort(key=lambda s: (factors.index(s[0][0][0]), s[0][0][1]))
    place = {key[0]: i for i, (key, _) in enumerate(single, 2)}
    products, with_result = np.zeros((len(place) + 2,) * 2), np.zeros(len(place) + 2)
    products[0, 0] = n
    products[1, 1] = float(Fraction(total["xx"]) - n * mean_x ** 2)
    with_result[1] = float(Fraction(total["xy"]) - n * mean_x * mean_y)
    for (key,), row in single:
        i = place[key]
        products[i, i] = products[0, i] = products[i, 0] = row["rows"]
        products[1, i] = products[i, 1] = float(Fraction(row["x"]) - row["rows"] * mean_x)
        with_result[i] = float(Fraction(row["y"]) - row["rows"] * mean_y)
    for (a, b), row in double:
        products[place[a], place[b]] = products[place[b], place[a]] = row["rows"]

    result2 = float(Fraction(total["yy"]) - n * mean_y ** 2)
    full = Fit(products, with_result, result2)
    of = np.array(["", "", *(f for f, _ in place)])
    typical = products[0] / n
    out = []
    for factor in factors:
        others = np.flatnonzero(of != factor)
        p = _p_value(full, Fit(products[np.ix_(others, others)], with_result[others], result2), n)
        for (key,), row in single:
            if key[0] == factor:
                asked = np.where(of == factor, 0.0, typical)
                asked[place[key]] = 1
                effect = full.at(asked)
                out.append((*key, row["rows"], float(Fraction(row["y"]) / row["rows"]), None if effect is None else float(mean_y) + effect, p))
    return spark.createDataFrame(out, _RESULT)
