"""Whitening of embeddings with components from an exact characteristic polynomial.

Entries are put on a grid of integers, so the scatter matrix of the distinct vectors is an integer
matrix and can be summed without any rounding.  Its characteristic polynomial is computed
modulo many primes, one Hessenberg reduction each, and put together by Chinese remaindering.
As a symmetric matrix has real eigenvalues only, the sign changes of the shifted polynomial count the
eigenvalues beyond any point exactly; halving intervals isolates the largest ones to as
many digits as needed.  Inverse iteration in decimal arithmetic gives the null space of the matrix
less an eigenvalue: the component.

The driver only holds what depends on the dimension: the matrix, the polynomial and the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.storage import saved
from partflow.tables import read_table

#: Steps of the grid per unit.
GRID = 256
COMPONENTS = 4
#: Digits that matrix entries are split into, so that floating-point products of them add up exactly.
DIGIT_BITS, CHUNK_ROWS = 20, 4_096
#: Partial sums travel in parts of this size, of which millions fit into one 64-bit total.
PART_BITS = 40
#: Eigenvalues are isolated to this relative precision.
PRECISION_BITS = 96


def on_grid(vector: F.Column) -> F.Column:
    """The entries of ``vector`` as whole numbers of grid steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(GRID)) * c.cast("double")).cast("bigint"))


def usable(vector: F.Column) -> F.Column:
    """Not null, not empty, and without entries that are null or not finite."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _digits(x: np.ndarray) -> list[np.ndarray]:
    """``x`` as digits of ``DIGIT_BITS``, lowest first; the last one carries the sign."""
    out = []
    while x.size and (x.max() >= 1 << DIGIT_BITS or x.min() < -(1 << DIGIT_BITS)):
        out.append((x & ((1 << DIGIT_BITS) - 1)).astype(np.float64))
        x = x >> DIGIT_BITS
    return [*out, x.astype(np.float64)]


def product_sums(x: np.ndarray) -> np.ndarray:
    """The exact matrix of products ``x.T @ x`` of an integer matrix, as Python integers."""
    total = np.zeros((x.shape[1],) * 2, dtype=object)
    for start in range(0, len(x), CHUNK_ROWS):
        digits = _digits(x[start:start + CHUNK_ROWS])
        for i, a in enumerate(digits):
            for j, b in enumerate(digits):
                total += (a.T @ b).astype(np.int64).astype(object) << (DIGIT_BITS * (i + j))
    return total


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of every two entries, and with a constant 1, over one task's vectors: ``i, j, part, value``."""
    total = None
    for batch in batches:
        if len(batch):
            x = _matrix(batch["x"])
            own = product_sums(np.column_stack([x, np.ones(len(x), dtype=np.int64)]))
            total = own if total is None else total + own
    if total is None:
        return
    i, j = np.triu_indices(len(total))
    left, part = total[i, j], 0
    while part == 0 or any(left):
        value = left % (1 << PART_BITS) if any(abs(v) >> (PART_BITS + 20) for v in left) else left
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(np.full(len(i), part), pa.int32()),
                                          pa.array(value.tolist(), pa.int64())], ["i", "j", "part", "value"])
        left, part = (left - value) >> PART_BITS, part + 1


def scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and scatter matrix of ``vectors`` (column ``x``): ``n * sum(x x') - sum(x) sum(x)'``, exactly."""
    rows = (vectors.select("x").mapInArrow(_partial_sums, "i int, j int, part int, value long")
            .groupBy("i", "j", "part").agg(F.sum("value").alias("value")).collect())
    size = max(r.i for r in rows) + 1
    sums = np.zeros((size, size), dtype=object)
    for r in rows:
        sums[r.i, r.j] += r.value << (PART_BITS * r.part)
    sums = np.triu(sums) + np.triu(sums, 1).T
    n, total = sums[-1, -1], sums[-1, :-1]
    return n, total.tolist(), n * sums[:-1, :-1] - np.outer(total, total)


def primes_below(limit: int) -> Iterator[int]:
    """Primes from ``limit`` downwards."""
    odd = np.concatenate([[2], np.arange(3, int(limit ** 0.5) + 2, 2)])
    for n in count(limit - 1, -1):
        if np.all(n % odd):
            yield n


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo the prime ``p`` < 2**31, constant term first."""
    h, n = matrix.astype(np.int64) % p, len(matrix)
    for k in range(n - 2):  # similar matrix that is zero below its first subdiagonal
        rows = np.flatnonzero(h[k + 1:, k])
        if not len(rows):
            continue
        pivot = k + 1 + rows[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        by = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - by[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * by % p).sum(axis=1)) % p
    leading = np.zeros((n + 1, n + 1), dtype=np.int64)  # row k: polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(n):
        leading[k + 1, 1:] = leading[k, :-1]
        factor, product = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            factor[i] = h[i, k] * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        leading[k + 1] = (leading[k + 1] - (factor[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of ``det(x - matrix)``, constant term first, of a positive semidefinite integer matrix.

    Each prime is a task of its own; the number of primes grows with the dimension and the length of the entries."""
    size = len(matrix)
    bound = 2 * (2 + int(np.trace(matrix)) // size) ** size  # no coefficient exceeds the product of 1 + eigenvalue
    primes, product = [], 1
    for p in primes_below(1 << 31):
        primes.append(p)
        product *= p
        if product > bound:
            break

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch["id"].to_pylist():
                found = polynomial_modulo((matrix % primes[i]).astype(np.int64), primes[i])
                yield pa.RecordBatch.from_pydict({"id": pa.array([i], pa.int64()), "c": pa.array([found], pa.list_(pa.int64()))})

    parts = max(1, min(len(primes), spark.sparkContext.defaultParallelism))
    total = np.zeros(size + 1, dtype=object)
    for row in spark.range(0, len(primes), 1, parts).mapInArrow(residues, "id long, c array<long>").collect():
        p = primes[row.id]
        total += np.array(row.c, dtype=object) * (product // p * pow(product // p, -1, p))
    return [c - product if 2 * c > product else c for c in (total % product).tolist()]


def eigenvalues_above(polynomial: list[int], at: int, bits: int) -> int:
    """How many roots, all of them real, exceed ``at / 2**bits``: the sign changes of the polynomial shifted there."""
    size = len(polynomial) - 1
    shifted = [c << (bits * (size - i)) for i, c in enumerate(polynomial)]
    for i in range(size):
        for j in range(size - 1, i - 1, -1):
            shifted[j] += at * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_eigenvalues(polynomial: list[int], k: int) -> list[tuple[int, int]]:
    """The ``k`` largest positive roots (fewer if there are no more), repeated ones repeated, as ``(a, bits)`` for ``a / 2**bits``."""
    out = []
    upper = -polynomial[-2] + 1 if len(polynomial) > 1 else 0  # above the trace there is none
    for nth in range(1, min(k, eigenvalues_above(polynomial, 0, 0)) + 1):
        low, high, bits = 0, upper, 0
        while (high - low) << PRECISION_BITS > high or high - low > 1:
            if high - low == 1:
                low, high, bits = 2 * low, 2 * high, bits + 1
            middle = (low + high) // 2
            if eigenvalues_above(polynomial, middle, bits) >= nth:
                low = middle
            else:
                high = middle
        out.append((high, bits))
    return out


def null_vector(matrix: np.ndarray, eigenvalue: Decimal, others: list[np.ndarray]) -> np.ndarray:
    """The unit vector that ``matrix`` maps to ``eigenvalue`` times itself, at right angles to ``others``."""
    size = len(matrix)
    a = np.array([[Decimal(v) for v in row] for row in matrix.tolist()], dtype=object).reshape(size, size)
    a[np.diag_indices(size)] -= eigenvalue
    order, tiny = np.arange(size), eigenvalue * Decimal(2) ** -(2 * PRECISION_BITS)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
    v = np.array([Decimal(int(x)) for x in np.random.default_rng(size + len(others)).integers(1, 1000, size)], dtype=object)
    for _ in range(4):
        v = v[order]
        for k in range(size):
            v[k + 1:] -= a[k + 1:, k] * v[k]
        for k in range(size - 1, -1, -1):
            v[k] = v[k] / a[k, k]
            v[:k] -= a[:k, k] * v[k]
        v = v / max(abs(x) for x in v)
        for other in others:
            v = v - other * (v @ other)
        v = v / (v @ v).sqrt()
    return v


@dataclass
class Whitening:
    """Fitted components: ``(n * x - sums) @ weights`` is the whitened vector."""

    n: int
    sums: list[int]
    explained: list[float]   # share of the total variance of each component
    weights: np.ndarray


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on ``vectors``, which hold one dimension's distinct grid vectors in column ``x``.

    Components without any variance are left out, so there may be fewer than asked for."""
    n, sums, matrix = scatter(vectors)
    trace = int(np.trace(matrix))
    found = largest_eigenvalues(characteristic_polynomial(vectors.sparkSession, matrix), components) if trace else []
    units, scales = [], []
    with localcontext() as context:
        context.prec = 80 + len(str(trace))
        for value, bits in found:
            eigenvalue = Decimal(value) / (1 << bits)
            units.append(null_vector(matrix, eigenvalue, units))
            scales.append(eigenvalue)
        weights = [[float(x / e.sqrt()) for x in v] for v, e in zip(units, scales)]
        explained = [float(e / trace) for e in scales]
    return Whitening(n, sums, explained, np.array(weights, dtype=np.float64).reshape(-1, len(sums)).T)


def _applied(model: Whitening):
    """A function of grid vectors: their squared distance from the mean, times n squared, and whitened entries."""
    sums = np.array(model.sums, dtype=object)
    furthest = max([abs(v) for v in model.sums] + [1])

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def whiten(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        most = model.n * int(max(-int(x.min()), int(x.max()), 0)) + furthest if x.size else 0
        exact = most * most * max(1, x.shape[1]) < 1 << 63
        apart = model.n * x - sums.astype(np.int64) if exact else model.n * x.astype(object) - sums
        squares = (apart * apart).sum(axis=1).tolist()
        deviation = pa.array([v if v < 10 ** 38 else None for v in squares], pa.int64() if exact else pa.decimal128(38, 0))
        whitened = apart.astype(np.float64) @ model.weights
        return pa.StructArray.from_arrays([deviation.cast(pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))],
                                          ["deviation", "whitened"])

    return whiten


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for ``vectors`` (``vec_id``, ``embedding``).

    The components are fitted on the distinct grid vectors, so copies don't weigh more; every usable
    row (see ``usable``) is whitened, also rows that repeat a ``vec_id``.  Vectors of different dimensions are fitted
    each on their own.  A dimension has as many components as directions with variance, at most
    ``components``; vectors that are all equal have none and give no row.  ``deviation`` is null beyond 38 digits."""
    grid = vectors.select("vec_id", "embedding").where(usable(F.col("embedding"))).select("vec_id", on_grid(F.col("embedding")).alias("x"))
    distinct = saved(grid.select("x").distinct(), "grid-vectors")
    out = None
    for size, in distinct.select(F.size("x")).distinct().sort("size(x)").collect():
        model = fit_whitening(distinct.where(F.size("x") == size), components)
        k = len(model.explained)
        if not k:
            continue
        whiten = _applied(model)
        each = distinct.where(F.size("x") == size).select(whiten("x")["whitened"].alias("z")).select(*[F.get("z", F.lit(i)).alias(f"z{i}") for i in range(k)])
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        errors = each.agg(*[F.abs(F.covar_pop(f"z{i}", f"z{j}") - int(i == j)) for i, j in pairs]).first()
        rows = (grid.where(F.size("x") == size).withColumn("w", whiten("x"))
                .select("vec_id", F.col("w.deviation").alias("deviation"), F.posexplode("w.whitened").alias("at", "whitened"))
                .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                        F.get(F.array(*map(F.lit, model.explained)), F.col("at")).alias("explained"),
                        F.lit(float(max(errors))).alias("identity_error")))
        out = rows if out is None else out.unionByName(rows)
    return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), "
                                                "whitened double, explained double, identity_error double") if out is None else out


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding; a deviation beyond 64 bits is null."""
    found = whitened_vectors(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
