"""Whitening of integer vectors by the exact characteristic polynomial of their scatter.

The scatter of integer vectors is an integer matrix, so its characteristic polynomial has integer
coefficients.  They are found modulo many primes, one Spark task for a few of them, and put together
by the Chinese remainder theorem.  All roots of the polynomial are real, so Descartes' rule counts the
roots above any number exactly; halving intervals isolates the largest ones to any precision.  Solving
with the scatter less a root gives the root's component.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.topk import whole_terms

PRIMES_AT_ONCE = 16
#: Bits to which roots are found relative to the largest one, and digits of the solving arithmetic.
ROOT_BITS, DIGITS = 160, 100
#: Largest sum of squares that 64-bit integers hold.
MOST = 2**63


# ------------------------------------------------------------------ scatter

def _matrix(vectors: pa.Array, width: int, fill: int) -> np.ndarray:
    """Rows of integers; shorter vectors end in ``fill``."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(vectors), width), fill, np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` without overflow: as floating point where its 53 bits suffice."""
    largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
    if largest**2 * len(rows) < 2**53:
        return (rows.T.astype(float) @ rows).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def scatter(vectors: DataFrame, width: int, fill: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows n, the sum of each dimension, and the integer matrix n * n * covariance.

    Every task sends one sum for each pair of dimensions, so what reaches one place depends on the
    width of the vectors alone.
    """
    upper = np.triu_indices(width + 1)
    base = 10**18

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            rows = _matrix(batch.column(0), width, fill)
            # A leading column of ones adds up the rows and the dimensions.
            total += _products(np.column_stack([np.ones(len(rows), np.int64), rows]))
        sums = [int(x) for x in total[upper]]
        yield pa.record_batch([
            pa.array(range(len(sums)), pa.int32()), pa.array([Decimal(x // base) for x in sums], pa.decimal128(38)),
            pa.array([x % base for x in sums], pa.int64()),
        ], names=["place", "high", "low"])

    parts = vectors.select("terms").mapInArrow(partial, "place int, high decimal(38,0), low long")
    total = np.zeros((width + 1, width + 1), object)
    for row in parts.groupBy("place").agg(F.sum("high").alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low")).collect():
        i, j = upper[0][row.place], upper[1][row.place]
        total[i, j] = total[j, i] = int(row.high) * base + int(row.low)
    n, sums = int(total[0, 0]), total[0, 1:]
    return n, sums.tolist(), n * total[1:, 1:] - np.outer(sums, sums)


# ------------------------------------------------------------------ characteristic polynomial

def _is_prime(number: int) -> bool:
    """Whether an odd number below 2**32 is prime; these bases suffice there."""
    twos = ((number - 1) & -(number - 1)).bit_length() - 1
    for base in (2, 7, 61):
        power = pow(base, number >> twos, number)
        if power not in (1, number - 1) and all((power := power * power % number) != number - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    found: list[int] = []
    number = 2**31 - 1
    while 30 * len(found) <= bits:
        if _is_prime(number):
            found.append(number)
        number -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``prime``, from x**0 on, through the Hessenberg form."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        swap = [k + 1 + int(pivots[0]), k + 1]
        h[swap[::-1]] = h[swap]
        h[:, swap[::-1]] = h[:, swap]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    # Polynomials of the leading blocks, each from all smaller ones.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        below = 1
        for i in range(k, -1, -1):
            leading[k + 1] = (leading[k + 1] - h[i, k] * below % prime * leading[i]) % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), from x**0 on, for a matrix of integers without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The eigenvalues add up to the trace, so equal ones make the largest coefficients.
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_beyond(bound.bit_length() + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prime in batch.column(0).to_pylist():
                yield pa.record_batch([pa.array([prime]), pa.array([polynomial_modulo(matrix, prime).tolist()])], names=["prime", "rest"])

    tasks = min(-(-len(primes) // PRIMES_AT_ONCE), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks, "prime")
    found = {row.prime: row.rest for row in rows.mapInArrow(reduce, "prime long, rest array<long>").collect()}
    value, modulus = [0] * (size + 1), 1
    for prime in primes:
        inverse = pow(modulus, -1, prime)
        value = [v + modulus * ((r - v) * inverse % prime) for v, r in zip(value, found[prime])]
        modulus *= prime
    return [v - modulus if v > modulus // 2 else v for v in value]


# ------------------------------------------------------------------ roots and components

def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, repeats included: the changes of sign after shifting by it."""
    shifted = polynomial[::-1]
    for stop in range(len(shifted), 1, -1):
        for i in range(1, stop):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[tuple[Decimal, int]]:
    """The largest positive roots with how often each occurs, at most ``most`` in all.

    All roots must be real and none negative.  Roots that agree in all bits found count as one.
    """
    zeros = next(i for i, c in enumerate(polynomial) if c)
    polynomial = polynomial[zeros:]
    size = len(polynomial) - 1
    if not size:
        return []
    top = -polynomial[-2]
    scale = max(0, ROOT_BITS - top.bit_length())
    fine = [c << scale * (size - i) for i, c in enumerate(polynomial)]
    found: list[tuple[Decimal, int]] = []
    # Intervals (low, high] with the number of roots above each end, the largest first.
    open_ = [(0, (top << scale) + 1, size, 0)]
    while open_ and sum(times for _, times in found) < most:
        low, high, above_low, above_high = open_.pop()
        if above_low == above_high:
            continue
        if high - low <= 1:
            found.append((Decimal(high) / Decimal(1 << scale), above_low - above_high))
            continue
        middle = (low + high) // 2
        if above_low - above_high == 1:
            # One simple root: the sign at the middle tells its side.
            value = 0
            for c in reversed(fine):
                value = value * middle + c
            above = above_high + (value < 0 if above_high % 2 == 0 else value > 0)
        else:
            above = _roots_above(fine, middle)
        open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchange; a pivot of zero becomes the smallest one that matters."""
    a, size = np.column_stack([matrix, right]), len(matrix)
    least = max(abs(x) for x in matrix.flat) * Decimal(10) ** (-DIGITS + 5)
    for k in range(size):
        best = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, best]] = a[[best, k]]
        if abs(a[k, k]) < least:
            a[k, k] = least
        a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    for k in range(size - 1, -1, -1):
        a[k, size:] = (a[k, size:] - a[k, k + 1 : size] @ a[k + 1 :, size:]) / a[k, k]
    return a[:, size:]


def components(matrix: np.ndarray, roots: list[tuple[Decimal, int]], most: int) -> tuple[np.ndarray, list[Decimal]]:
    """Unit eigenvectors, as rows of decimals, and their eigenvalues.

    Inverse iteration amplifies what the scatter less a root turns into nothing.  A root that occurs
    more than once gets as many vectors at right angles.
    """
    exact = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
    size, vectors, values = len(matrix), [], []
    starts = np.random.default_rng(1)
    for root, times in roots:
        times = min(times, most - len(vectors))
        block = np.array([[Decimal(int(x)) for x in row] for row in starts.integers(1, 1000, (size, times))], object)
        group: list[np.ndarray] = []
        for _ in range(2):
            block, group = _solve(exact - np.diag([root] * size), block), []
            for vector in block.T:
                for _ in range(2):
                    for other in group:
                        vector = vector - other * (vector @ other)
                    vector = vector / (vector @ vector).sqrt()
                group.append(vector)
            block = np.array(group, object).T
        vectors += group
        values += [root] * times
    return np.array(vectors, object).reshape(-1, size), values


# ------------------------------------------------------------------ whitening

def _squares(rows: np.ndarray) -> list[int]:
    """The exact sum of squares of each row."""
    largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
    if largest**2 * rows.shape[1] >= MOST:
        rows = rows.astype(object)
    return [int(x) for x in (rows * rows).sum(axis=1)]


def whiten(vectors: DataFrame, most: int = 8, fill: int = 0) -> DataFrame:
    """Each vector on the ``most`` strongest components of all vectors, scaled to variance one.

    ``vectors`` has ``vec_id`` and ``terms``, an array of longs; a shorter one ends in ``fill``.  Rows
    whose ``terms`` are null take no part; repeated rows and null ids do.  Further columns are ignored.

    Returns a row for each vector and component, numbered from 1 by falling variance: ``n`` (all
    vectors), ``deviation`` (squared distance from the mean, times n * n, exact), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of all whitened values is from the identity at most, measured on the values returned).
    Components without variance are left out, so an empty table or equal vectors give no rows.

    The cost of the components grows with the cube of the vectors' width, not with their number.
    """
    spark = vectors.sparkSession
    valid = vectors.select("vec_id", "terms").filter("terms is not null")
    result = (f"vec_id {valid.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    width = valid.agg(F.max(F.size("terms"))).first()[0]
    if not width:
        return spark.createDataFrame([], result)
    n, sums, matrix = scatter(valid, width, fill)
    with localcontext() as context:
        context.prec = DIGITS
        roots = largest_roots(characteristic_polynomial(spark, matrix), most) if np.trace(matrix) else []
        if not roots:
            return spark.createDataFrame([], result)
        axes, values = components(matrix, roots, most)
        explained = [float(value / int(np.trace(matrix))) for value in values]
        # Roots belong to n * n * covariance, and centred rows below are n times too large.
        weights = np.array([[float(x / value.sqrt()) for x in axis] for axis, value in zip(axes, values)]).T

    def centred(vectors: pa.Array) -> np.ndarray:
        """n * x - sums, exactly."""
        rows = _matrix(vectors, width, fill)
        reach = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0)))) * n + max(map(abs, sums))
        return rows * n - np.array(sums, np.int64) if reach < MOST else rows.astype(object) * n - np.array(sums, object)

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            rows = centred(batch.column(0)).astype(float) @ weights
            total += rows.T @ rows / n
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "part"])

    found = valid.select("terms").mapInArrow(covariance, "place int, part double").groupBy("place").agg(F.sum("part").alias("whole"))
    error = max(abs(row.whole - (row.place % (len(values) + 1) == 0)) for row in found.collect())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, count = centred(batch.column(1)), len(values)
            spread = pa.array([Decimal(x) for x in _squares(rows)], pa.decimal128(38))
            each = np.repeat(np.arange(len(rows)), count)
            yield pa.record_batch([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), n)), spread.take(pa.array(each)), pa.array((rows.astype(float) @ weights).ravel()),
                pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(each), error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return valid.mapInArrow(project, result)


def whole_vectors(embedding: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """``floor(scale * x) + shift`` of each component; null if the vector or a component is null or not finite."""
    return F.transform(whole_terms(embedding, scale), lambda x: x + shift)


def whitened_embeddings(embeddings: DataFrame, most: int = 8) -> DataFrame:
    """``whiten`` for ``vec_id`` and ``embedding``, with deviations as longs (null beyond their range)."""
    vectors = embeddings.select("vec_id", whole_vectors(F.col("embedding")).alias("terms"))
    return whiten(vectors, most, fill=100_000).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
