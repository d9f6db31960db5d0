"""Whitening of embeddings along their exact principal components.

Vectors become integers, so Spark can add up their scatter matrix without any
rounding, in whatever order tasks end. Its characteristic polynomial is exact too:
each prime's remainder comes from a Hessenberg form in a task of its own, and the
Chinese remainder theorem joins them. Counting sign changes then isolates the largest
roots, and inverse iteration with many digits finds the null space that belongs to each.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import isqrt, prod
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.llm.staging import staged

#: Integer steps in a distance of 1.
STEPS = 256
#: Binary digits of the largest eigenvalue that are worked out.
ROOT_BITS = 160
#: Decimal digits of the inverse iteration.
DIGITS = 90
#: The primes lie below this bound, so sums of products of remainders fit in 64 bits for up to 8192 dimensions.
PRIMES_BELOW = 1 << 25
#: Binary digits of a limb: sums over LIMB_ROWS products of two limbs are exact in double precision.
LIMB, LIMB_ROWS = 20, 1 << 14
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


class Components(NamedTuple):
    """Principal components of n integer vectors with these sums; variances in steps squared."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one unit vector a row
    variances: np.ndarray
    explained: list[float]


def exact_products(x: np.ndarray) -> np.ndarray:
    """The matrix of the sums of products of columns of ``x`` (64-bit integers), as Python integers."""
    limbs = []
    while x.any():
        low = ((x + (1 << (LIMB - 1))) & ((1 << LIMB) - 1)) - (1 << (LIMB - 1))
        limbs.append(low.astype(float))
        x = (x - low) >> LIMB
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            for at in range(0, len(x), LIMB_ROWS):
                part = a[at : at + LIMB_ROWS].T @ b[at : at + LIMB_ROWS]
                total += part.astype(np.int64).astype(object) << (LIMB * (i + j))
    return total


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products over one task's vectors, each with a 1 before it: count, sums and scatter at once."""
    total = 0
    for batch in batches:
        if len(batch):
            x = _matrix(batch.column(0))
            total = total + exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
    if not isinstance(total, int):
        i, j = np.triu_indices(len(total))
        values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "value"])


def scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Count, sums and n squared times the covariance of ``vectors`` (x array of longs of one length).

    All three are exact while no sum of products has more than 38 digits.
    """
    parts = vectors.select("x").mapInArrow(_products, "i int, j int, value decimal(38, 0)")
    rows = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((max(r.i for r in rows) + 1,) * 2, object)
    for i, j, value in rows:
        total[i, j] = total[j, i] = int(value)
    n, sums = total[0, 0], total[0, 1:]
    return n, sums.tolist(), n * total[1:, 1:] - np.outer(sums, sums)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo the prime ``p``, from the constant one on."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        filled = np.flatnonzero(h[k + 1 :, k])
        if not len(filled):
            continue
        swap = [k + 1 + filled[0], k + 1]
        h[swap[::-1]] = h[swap]
        h[:, swap[::-1]] = h[:, swap]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + h[:, k + 2 :] @ factors) % p
    found = np.zeros((size + 1, size + 1), np.int64)  # the polynomials of the leading blocks
    found[0, 0] = 1
    below = np.ones(0, np.int64)  # products of the entries below the diagonal, up to this column
    for k in range(size):
        below = np.append(below * h[k, k - 1] % p if k else below, 1)
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (h[: k + 1, k] * below % p) @ found[: k + 1]) % p
    return found[-1]


def _primes(least_product: int) -> list[int]:
    """Primes below PRIMES_BELOW, the largest first, whose product exceeds ``least_product``."""
    divisors = np.arange(2, isqrt(PRIMES_BELOW) + 1)
    found, product, x = [], 1, PRIMES_BELOW - 1
    while product <= least_product:
        if (x % divisors).all():
            found.append(x)
            product *= x
        x -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, from the constant one on, of a positive semidefinite integer matrix."""
    # The coefficients' sizes add up to the product of all (1 + root), which is largest for equal roots.
    primes = _primes(2 * (int(np.trace(matrix)) // len(matrix) + 2) ** len(matrix))

    def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [polynomial_modulo(matrix, int(p)).tolist() for p in batch["prime"]]
            yield pd.DataFrame({"prime": batch["prime"], "remainders": found})

    table = spark.createDataFrame([(p,) for p in primes], "prime long")
    rows = table.mapInPandas(remainders, "prime long, remainders array<long>").collect()
    whole = prod(primes)
    shares = [whole // r.prime * pow(whole // r.prime, -1, r.prime) for r in rows]
    joined = [sum(map(int.__mul__, shares, column)) % whole for column in zip(*(r.remainders for r in rows))]
    return [c - whole if 2 * c > whole else c for c in joined]


def _roots_above(coefficients: list[int], at: int) -> int:
    """How many roots exceed ``at``: the sign changes after moving it to 0, as all roots are real."""
    moved = coefficients[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += at * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int, highest: int) -> list[int]:
    """The ``count`` largest roots, rounded up, repeated ones as often as they occur; fewer if others are 0.

    All roots must be real and lie between 0 and ``highest``.
    """

    def value(at: int) -> int:
        total = 0
        for c in reversed(coefficients):
            total = total * at + c
        return total

    positive = _roots_above(coefficients, 0)
    found = []
    for i in range(min(count, positive)):
        low, above_low, high, above_high = 0, positive, highest, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = _roots_above(coefficients, middle)
            else:  # a single root is left, so the sign tells on which side it lies
                v = value(middle)
                above = i if v == 0 or (v > 0) == (i % 2 == 0) else i + 1
            if above > i:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(high)
    return found


def _null_vector(matrix: np.ndarray, root: Decimal, found: list[np.ndarray]) -> np.ndarray:
    """A unit vector that ``matrix`` stretches by ``root``, at right angles to those in ``found``."""

    def turned(vector: np.ndarray) -> np.ndarray:
        for other in found:
            vector = vector - (vector @ other) * other
        return vector / (vector @ vector).sqrt()

    size = len(matrix)
    tiny = root.scaleb(-DIGITS + 10)
    # Starts that differ, as a root may have several directions.
    vector = turned(np.array([Decimal(1) / (i + 1 + len(found)) for i in range(size)], object))
    for _ in range(2):
        rows = np.column_stack([matrix - root * np.eye(size, dtype=int).astype(object), vector])
        for k in range(size):
            best = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
            rows[[k, best]] = rows[[best, k]]
            if abs(rows[k, k]) < tiny:
                rows[k, k] = tiny
            rows[k + 1 :, k:] -= np.outer(rows[k + 1 :, k] / rows[k, k], rows[k, k:])
        vector = rows[:, size].copy()
        for k in reversed(range(size)):
            vector[k] = (vector[k] - rows[k, k + 1 : size] @ vector[k + 1 :]) / rows[k, k]
        vector = turned(vector / max(abs(v) for v in vector))
    return vector


def principal_components(vectors: DataFrame, count: int) -> Components:
    """The ``count`` components with the largest variances, of vectors as ``scatter`` takes them.

    Components without any variance are left out.
    """
    n, sums, matrix = scatter(vectors)
    trace = int(np.trace(matrix))
    if not trace:
        return Components(n, sums, np.zeros((0, len(sums))), np.zeros(0), [])
    size = len(matrix)
    finer = max(ROOT_BITS - trace.bit_length(), 0)
    coefficients = characteristic_polynomial(vectors.sparkSession, matrix)
    scaled = [c << (finer * (size - k)) for k, c in enumerate(coefficients)]
    with localcontext(prec=DIGITS):
        roots = [Decimal(r) / (1 << finer) for r in largest_roots(scaled, count, trace << finer)]
        exact = np.array([[Decimal(v) for v in row] for row in matrix.tolist()], object)
        found: list[np.ndarray] = []
        for root in roots:
            found.append(_null_vector(exact, root, found))
        variances = [float(r / n / n) for r in roots]
        explained = [float(r / trace) for r in roots]
    return Components(n, sums, np.array(found, float), np.array(variances), explained)


def _placed(x, fitted: Components):
    """Column expression: deviation and whitened coordinates of the integer vectors ``x``."""
    sums = np.array(fitted.sums, object)
    axes = (fitted.directions / np.sqrt(fitted.variances)[:, None]).T

    @F.arrow_udf("struct<deviation long, whitened array<double>>")
    def place(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        x = _matrix(vectors)
        centred = fitted.n * x.astype(float) - sums.astype(float)
        if (np.square(centred).sum(axis=1) < 2.0**62).all():
            centred = fitted.n * x - sums.astype(np.int64)
            deviations = np.square(centred).sum(axis=1).tolist()
        else:
            centred = fitted.n * x.astype(object) - sums
            deviations = [v if v < 1 << 63 else None for v in np.square(centred).sum(axis=1)]
        whitened = (centred / fitted.n).astype(float) @ axes
        return pa.StructArray.from_arrays(
            [pa.array(deviations, pa.int64()), pa.array(whitened.tolist(), pa.list_(pa.float64()))],
            ["deviation", "whitened"],
        )

    return place(x)


def _identity_error(whitened: DataFrame, count: int) -> float:
    """The largest difference between the covariance of ``whitened`` (w array) and the identity."""
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    row = whitened.select(*(F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Coordinates of ``vectors`` (vec_id, embedding) along their principal components, each with variance 1.

    Entries are read in whole steps of 1/256, rounded down. Distinct vectors count once
    in the covariance, whose divisor is their number n. Returns a row for each vector and
    component, numbered from 1 by falling variance: vec_id, component, n, deviation (n
    squared times the squared distance from the mean in steps, exact; null beyond 64 bits),
    whitened, explained (the component's share of all variance) and identity_error (how far
    the covariance of all whitened vectors is from the identity at most).

    Rows whose vector is null, empty or holds a null or non-finite entry are left out, and
    so are those of another length than most distinct vectors have. Repeated rows stay.
    Components without variance have no rows, so a table with a single distinct vector, or
    none, gives an empty result. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    valid = vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", steps.alias("x"))
    distinct = staged(valid.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    of_length = F.size("x") == lengths["length"]
    fitted = principal_components(distinct.where(of_length), components)
    count = len(fitted.explained)
    if not count:
        return vectors.sparkSession.createDataFrame([], RESULT)
    error = _identity_error(distinct.where(of_length).select(_placed("x", fitted)["whitened"].alias("w")), count)
    return (
        valid.where(of_length)
        .select("vec_id", _placed("x", fitted).alias("place"))
        .select("vec_id", "place.deviation", F.posexplode("place.whitened").alias("at", "whitened"))
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            (F.col("at") + 1).alias("component"),
            F.lit(fitted.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.array(*map(F.lit, fitted.explained))[F.col("at")].alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
