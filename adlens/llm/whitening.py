"""Whitening of embeddings with exactly known variances.

Components are taken as whole numbers, so the scatter matrix of the table is a matrix of integers without
rounding.  Its characteristic polynomial is computed modulo many primes, one Spark row each, and put together
by Chinese remaindering.  The polynomial has real roots only, so Descartes' rule counts exactly how many lie
above a number; halving intervals by that count isolates every variance, however close two may be.  Inverse
iteration in the null space of each root then gives its component.

What reaches the driver depends on the width of the vectors, never on how many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary digits to which a variance is known, relative to their sum.
ROOT_BITS = 128
#: Decimal digits in which components are computed.
DIGITS = 80


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening of ``n`` vectors of whole numbers with component sums ``sums``.

    Row r of ``weights`` turns ``n * y - sums`` into the r-th whitened component; ``explained`` are the shares of
    the total variance, falling.
    """

    n: int
    sums: tuple[int, ...]
    weights: np.ndarray
    explained: tuple[float, ...]


# --- whole vectors ------------------------------------------------------------

def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    return vectors.where(F.forall("embedding", lambda x: F.abs(x) < float("inf")))


def whole_numbers(column: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every vector of a column; a short vector counts as having zeros at its end."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if np.abs(values).max(initial=0) >= 2.0 ** 62:
        raise ValueError("a vector component is too large for a whole number of 64 bits")
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values.astype(np.int64)
    return out


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers, as Python integers; doubles are used where they hold every sum exactly."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def _moments(width: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            y = whole_numbers(batch.column("embedding"), width, scale)
            y = np.c_[np.ones(len(y), np.int64), y]
            total = total + exact_product(y.T, y)
        row, column = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row.astype(np.int32)), pa.array(column.astype(np.int32)), pa.array([Decimal(int(x)) for x in total[row, column]], pa.decimal128(38, 0))],
            ["a", "b", "total"])
    return run


def moments(vectors: DataFrame, width: int, scale: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors there are, the sum of each component and of each product of two, all exact."""
    summed = vectors.select("embedding").mapInArrow(_moments(width, scale), "a int, b int, total decimal(38,0)").groupBy("a", "b").agg(F.sum("total").alias("total"))
    m = np.zeros((width + 1, width + 1), object)
    for a, b, total in summed.collect():
        m[a, b] = m[b, a] = int(total)
    return m[0, 0], m[0, 1:], m[1:, 1:]


# --- characteristic polynomial ------------------------------------------------

def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime below 2**31, lowest power first, through Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for m in range(1, d - 1):
        filled = np.flatnonzero(h[m:, m - 1])
        if not len(filled):
            continue
        swap, back = [m, m + filled[0]], [m + filled[0], m]
        h[swap] = h[back]
        h[:, swap] = h[:, back]
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m]) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % p).sum(axis=1)) % p
    minors, chain = np.zeros((d + 1, d + 1), np.int64), np.ones(d, np.int64)
    minors[0, 0] = 1
    for k in range(1, d + 1):
        if k > 1:
            chain[:k - 1] = chain[:k - 1] * h[k - 1, k - 2] % p
        minors[k, 1:] = minors[k - 1, :-1]
        minors[k] = (minors[k] - ((h[:k, k - 1] * chain[:k] % p)[:, None] * minors[:k] % p).sum(axis=0)) % p
    return minors[d]


def _is_prime(n: int) -> bool:
    """Exact below 3,215,031,751: no odd composite up to there passes for all of the bases 2, 3, 5 and 7."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    return all(pow(base, n - 1 >> twos, n) == 1 or any(pow(base, n - 1 >> i, n) == n - 1 for i in range(1, twos + 1)) for base in (2, 3, 5, 7))


def primes(bits: float) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` binary digits."""
    found, n = [], 2 ** 31 - 1
    while bits >= 0:
        if _is_prime(n):
            found.append(n)
            bits -= math.log2(n)
        n -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(x - matrix)`` for a matrix of integers without negative eigenvalues, lowest power first."""
    d = len(matrix)
    mean = int(sum(matrix.diagonal())) // d + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(-1) ** np.arange(d, -1, -1) * polynomial_modulo(matrix, p) % p for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array([f.tolist() for f in found], pa.list_(pa.int64()))], ["p", "rest"])

    # With its sign taken off, no coefficient is above (1 + mean eigenvalue) ** d.
    moduli = spark.createDataFrame([(p,) for p in primes(d * math.log2(1 + mean) + 1)], "p long")
    value, product = [0] * (d + 1), 1
    for p, rest in moduli.mapInArrow(run, "p long, rest array<long>").collect():
        inverse = pow(product, -1, p)
        value = [v + product * ((r - v) * inverse % p) for v, r in zip(value, rest, strict=True)]
        product *= p
    return [v * (-1) ** (d - i) for i, v in enumerate(value)]


# --- roots and components -----------------------------------------------------

def _roots_above(coefficients: list[int], a: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``a``: the sign changes of ``p(x + a)``."""
    shifted = coefficients[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += a * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _value(coefficients: list[int], x: int) -> int:
    result = 0
    for c in reversed(coefficients):
        result = result * x + c
    return result


def largest_roots(coefficients: list[int], k: int, bits: int) -> list[int]:
    """The k largest positive roots of a monic polynomial with roots of at least 0, times ``2 ** bits`` and rounded up, falling."""
    d = len(coefficients) - 1
    scaled = [c << bits * (d - i) for i, c in enumerate(coefficients)]
    roots: list[int] = []
    # Parts (low, high] with the number of roots above each end; the highest part is on top.
    parts = [(0, -scaled[-2] + 1, _roots_above(scaled, 0), 0)] if d else []
    while parts and len(roots) < k:
        low, high, above_low, above_high = parts.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            roots += [high] * (above_low - above_high)
        elif above_low - above_high == 1:
            # A single root: the sign of the polynomial tells its side.
            upper = (-1) ** above_high
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if _value(scaled, middle) * upper >= 0 else (middle, high)
            roots.append(high)
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return roots[:k]


def _solver(a: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Solves ``a x = b`` for a matrix of decimals that may be singular."""
    a, d = a.copy(), len(a)
    order = np.arange(d)
    tiny = max(abs(x) for x in a.flat).scaleb(-DIGITS) or Decimal(1)
    for i in range(d):
        at = i + max(range(d - i), key=lambda r: abs(a[i + r, i]))
        a[[i, at]], order[[i, at]] = a[[at, i]], order[[at, i]]
        if abs(a[i, i]) < tiny:
            a[i, i] = tiny
        a[i + 1:, i] = a[i + 1:, i] / a[i, i]
        a[i + 1:, i + 1:] -= np.multiply.outer(a[i + 1:, i], a[i, i + 1:])

    def solve(b: np.ndarray) -> np.ndarray:
        x = b[order]
        for i in range(1, d):
            x[i] -= a[i, :i] @ x[:i]
        for i in range(d - 1, -1, -1):
            x[i] = (x[i] - (a[i, i + 1:] @ x[i + 1:] if i + 1 < d else 0)) / a[i, i]
        return x
    return solve


def components(matrix: np.ndarray, roots: list[int], bits: int) -> np.ndarray:
    """A unit vector in the null space of ``matrix - root`` for each root, as rows of decimals, all at right angles."""
    draw, found, solve = np.random.default_rng(0), [], None
    for i, root in enumerate(roots):
        if not i or root != roots[i - 1]:
            shifted = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
            shifted[np.diag_indices(len(matrix))] -= Decimal(root) / (1 << bits)
            solve = _solver(shifted)
        v = np.array([Decimal(int(x)) for x in draw.integers(1, 1 << 30, len(matrix))], object)
        for _ in range(3):
            v = solve(v)
            v = v / (v @ v).sqrt()
            for other in found:
                v = v - (v @ other) * other
            v = v / (v @ v).sqrt()
        found.append(v)
    return np.array(found, object).reshape(len(found), len(matrix))


def fit_whitening(vectors: DataFrame, k: int = 32, scale: int = 64) -> Whitening:
    """Fit on all usable vectors; directions without any variance have no component."""
    vectors = usable(vectors)
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    n, sums, products = moments(vectors, width, scale)
    scatter = n * products - np.multiply.outer(sums, sums)
    total = int(sum(scatter.diagonal()))
    if not total:
        return Whitening(n, tuple(sums), np.zeros((0, width)), ())
    bits = max(0, ROOT_BITS - total.bit_length())
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), k, bits)
    with localcontext() as context:
        context.prec = DIGITS
        values = [Decimal(r) / (1 << bits) for r in roots]
        weights = components(scatter, roots, bits) / np.array([[v.sqrt()] for v in values], object)
        return Whitening(n, tuple(sums), weights.astype(np.float64), tuple(float(v / total) for v in values))


# --- whitened vectors ---------------------------------------------------------

def _centred(model: Whitening, column: pa.ListArray, scale: int) -> tuple[np.ndarray, list[int]]:
    """The whitened vectors of a column and their squared deviations, ``n`` times ``n`` as large."""
    y, sums = whole_numbers(column, len(model.sums), scale), np.array(model.sums, object)
    if model.n * int(np.abs(y).max(initial=0)) + max(map(abs, model.sums), default=0) < 2 ** 62:
        away = model.n * y - sums.astype(np.int64)
    else:
        away = model.n * y.astype(object) - sums
    small = float(np.abs(away).max(initial=0)) ** 2 * away.shape[1] < 2.0 ** 62
    squares = ((away if small else away.astype(object)) ** 2).sum(axis=1)
    return away.astype(np.float64) @ model.weights.T, squares.tolist()


def _whitened(model: Whitening, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white, squares = _centred(model, batch.column("embedding"), scale)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([Decimal(s) for s in squares], pa.decimal128(38, 0)), lists], ["vec_id", "deviation", "whitened"])
    return run


def _white_moments(model: Whitening, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.weights) + 1
        total = np.zeros((size, size))
        for batch in batches:
            white, _ = _centred(model, batch.column("embedding"), scale)
            white = np.c_[np.ones(len(white)), white]
            total += white.T @ white
        row, column = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(row.ravel()), pa.array(column.ravel()), pa.array(total.ravel())], ["a", "b", "total"])
    return run


def identity_error(vectors: DataFrame, model: Whitening, scale: int = 64) -> float:
    """How far the covariance of the whitened vectors is from the identity matrix, in its worst entry."""
    m = np.zeros((len(model.weights) + 1,) * 2)
    for a, b, total in usable(vectors).select("embedding").mapInArrow(_white_moments(model, scale), "a long, b long, total double").groupBy("a", "b").agg(F.sum("total")).collect():
        m[a, b] = total / model.n
    return float(np.abs(m[1:, 1:] - np.outer(m[0, 1:], m[0, 1:]) - np.eye(len(m) - 1)).max(initial=0))


def whiten(vectors: DataFrame, k: int = 32, scale: int = 64) -> DataFrame:
    """Every usable vector in at most ``k`` uncorrelated components of variance 1, those of the largest variance first.

    Components count as ``floor(scale * x)``.  Returns ``vec_id``, ``n`` (vectors fitted on), ``deviation`` (the squared
    distance of ``n`` times the vector to the sum of all), the arrays ``whitened`` and ``explained`` (each component's
    share of the variance), and ``identity_error``, how far the covariance of the result is from the identity.

    Rows whose vector is null or holds a null or non-finite number are left out.  Repeated rows count and return as often
    as they occur; shorter vectors have zeros at their end.  Where fewer than ``k`` directions vary, there are fewer
    components, and none if all vectors are equal.  An empty table gives an empty result.
    """
    model = fit_whitening(vectors, k, scale)
    error = identity_error(vectors, model, scale) if model.n else 0.0
    white = usable(vectors).select("vec_id", "embedding").mapInArrow(_whitened(model, scale), "vec_id long, deviation decimal(38,0), whitened array<double>")
    return white.select("vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.array(*map(F.lit, model.explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
