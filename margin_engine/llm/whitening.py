"""Whitening of embeddings by the exact eigenvalues of their scatter matrix.

Entries are rounded to integers, so sums and the scatter matrix are exact
however Spark splits the rows. The matrix has as many rows as a vector has
entries, whatever the number of vectors. Its characteristic polynomial is
computed modulo many primes, one Spark row each, and put together by Chinese
remaindering. The largest roots are isolated and refined in integer arithmetic,
and each component is the null vector of the matrix with its root taken off the
diagonal, found by inverse iteration with integers of fixed precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import ceil, log2, prod, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.llm.texts import read_table

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
LARGEST_ENTRY = 2.0**30
#: Bits by which eigenvalues are finer than the integers of the scatter matrix, and those of null vectors.
ROOT_BITS, VECTOR_BITS = 64, 192
SUMMED_ROWS = 4096
GRAM_LIMIT = 1 << 20  # squares of smaller numbers add up exactly in doubles over SUMMED_ROWS rows


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the sums ``sums``; unit columns ``vectors`` with falling variances ``variances``."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, values: np.ndarray) -> np.ndarray:
        """n times each value's distance from the mean, exact."""
        largest = max(self.n * int(np.abs(values).max(initial=0)), *map(abs, self.sums.tolist()))
        kind = np.int64 if largest < 2**62 else object
        return self.n * values.astype(kind) - self.sums.astype(kind)

    def apply(self, values: np.ndarray) -> np.ndarray:
        return self.deviations(values).astype(float) @ self.vectors / (self.n * np.sqrt(self.variances))


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector has only finite entries and the length that most vectors have."""
    usable = f"forall(vector, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < {LARGEST_ENTRY}D)"
    found = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter("vector IS NOT NULL").filter(usable)
    lengths = found.groupBy(F.size("vector").alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found.filter(F.size("vector") == (first["length"] if first else 0)).filter("size(vector) > 0")


def integer_values(vectors: pa.ListArray) -> np.ndarray:
    """One row of integers for each vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return (np.floor(SCALE * flat).astype(np.int64) + SHIFT).reshape(len(vectors), -1)


def gram(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of each two columns, as Python integers."""
    if np.abs(values).max(initial=0) >= GRAM_LIMIT:
        exact = values.astype(object)
        return exact.T @ exact
    parts = (values[at : at + SUMMED_ROWS].astype(float) for at in range(0, len(values), SUMMED_ROWS))
    return sum((part.T @ part).astype(np.int64).astype(object) for part in parts)


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sums, n² times the covariance matrix), exact."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                # A column of ones brings the number of rows and the sums; SHIFT has no part in the covariance.
                values = integer_values(batch["vector"]) - SHIFT
                total += gram(np.column_stack([np.ones(len(values), np.int64), values]))
        if isinstance(total, np.ndarray):
            entries = [Decimal(int(entry)) for entry in total.ravel()]
            yield pa.record_batch({"at": pa.array(range(len(entries)), pa.int32()), "total": pa.array(entries, pa.decimal128(38, 0))})

    sums = vectors.select("vector").mapInArrow(partial, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    entries = [int(row["total"]) for row in sums.orderBy("at").collect()]
    size = round(sqrt(len(entries)))
    if not size:
        return 0, np.empty(0, object), np.empty((0, 0), object)
    full = np.array(entries, dtype=object).reshape(size, size)
    n, shifted = full[0, 0], full[0, 1:]
    return n, shifted + n * SHIFT, n * full[1:, 1:] - np.outer(shifted, shifted)


def _is_prime(n: int) -> bool:
    """Exact for odd n below 2^32 (Miller-Rabin with the bases 2, 7 and 61)."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 7, 61):
        power = pow(base, odd, n)
        if power not in (1, n - 1) and all((power := power * power % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Characteristic polynomial modulo a prime below 2^31, constant term first.

    Similarity steps bring the matrix to Hessenberg form, from which the
    polynomials of its leading parts follow one after the other.
    """
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        swap = [k, k + below[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - np.outer(factors, h[k]) % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % prime).sum(1)) % prime
    parts = np.zeros((size + 1, size + 1), np.int64)
    parts[0, 0] = 1
    for m in range(size):
        weights, below = h[: m + 1, m].tolist(), 1
        for i in range(m - 1, -1, -1):
            below = below * int(h[i + 1, i]) % prime
            weights[i] = weights[i] * below % prime
        parts[m + 1, 1:] = parts[m, :-1]
        parts[m + 1] = (parts[m + 1] - (np.array(weights)[:, None] * parts[: m + 1] % prime).sum(0)) % prime
    return parts[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant term first, of a matrix without negative eigenvalues."""
    size = len(matrix)
    # With eigenvalues of 0 or more, no coefficient exceeds (1 + trace / size) ^ size.
    bits, primes, candidate = size * log2(1 + int(np.trace(matrix)) / size) + 2, [], 2**31 - 1
    while len(primes) < ceil(bits / 30.9) + 1:
        if _is_prime(candidate):
            primes.append(candidate)
        candidate -= 2

    def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [polynomial_modulo(matrix, int(prime)) for prime in batch["prime"]]
            yield pd.DataFrame({"prime": batch["prime"], "coefficients": found})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    found = rows.mapInPandas(remainders, "prime long, coefficients array<long>").collect()
    modulus = prod(primes)
    weights = [(modulus // r["prime"]) * pow(modulus // r["prime"], -1, r["prime"]) for r in found]
    exact = [sum(w * c for w, c in zip(weights, column)) % modulus for column in zip(*(r["coefficients"] for r in found))]
    return [c - modulus if 2 * c > modulus else c for c in exact]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``: the sign changes of the polynomial moved there, as all roots are real."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += at * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(one != other for one, other in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bound: int) -> list[int]:
    """The largest roots with their multiplicity, each rounded up to an integer; all lie between 0 and ``bound``."""
    roots, top = [], bound
    for place in range(1, min(count, len(polynomial) - 1) + 1):
        low, high = -1, top
        above_low, above_high = len(polynomial) - 1, roots_above(polynomial, top)
        while high - low > 1 and above_high < place:
            middle = (low + high) // 2
            if above_low - above_high == 1:  # isolated: the sign tells on which side the root lies
                value = 0
                for c in reversed(polynomial):
                    value = value * middle + c
                above = place if value and (value < 0) == (place % 2 == 1) else place - 1
            else:
                above = roots_above(polynomial, middle)
            if above >= place:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
        top = high
    return roots


def null_vector(matrix: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Unit vector that an almost singular integer matrix maps to almost nothing, by two inverse iterations."""
    rows, size = np.column_stack([matrix, np.eye(len(matrix), dtype=object)]), len(matrix)
    rows[:, size:] *= 1 << VECTOR_BITS
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        factors = (rows[k + 1 :, k] << VECTOR_BITS) // rows[k, k]
        rows[k + 1 :, k:] -= np.outer(factors, rows[k, k:]) >> VECTOR_BITS
    vector = start
    for _ in range(2):
        right = (rows[:, size:] @ vector) >> VECTOR_BITS
        solved = np.zeros(size, object)
        for k in range(size - 1, -1, -1):
            left = right[k] - (rows[k, k + 1 : size] @ solved[k + 1 :] >> VECTOR_BITS)
            solved[k] = (left << VECTOR_BITS) // rows[k, k]
        vector = (solved << VECTOR_BITS) // max(np.abs(solved).max(), 1)
    unit = np.array([float(v) for v in vector])
    return unit / np.linalg.norm(unit)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fits on all rows of :func:`usable_vectors`. Directions without variance are no components."""
    n, sums, matrix = scatter(vectors)
    trace = int(np.trace(matrix)) if n else 0
    if not trace:
        return Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), np.empty(0))
    polynomial = characteristic_polynomial(vectors.sparkSession, matrix)
    size = len(matrix)
    finer = [c << ROOT_BITS * (size - i) for i, c in enumerate(polynomial)]
    roots = [root for root in largest_roots(finer, components, trace << ROOT_BITS) if root > 0]
    found, starts = [], np.random.default_rng(0)
    for root in roots:
        start = np.array([int(s) << VECTOR_BITS - 20 for s in starts.integers(1, 1 << 20, size)], dtype=object)
        vector = null_vector((matrix << ROOT_BITS) - root * np.eye(size, dtype=object), start)
        # Equal eigenvalues share a space of null vectors, of which each next one takes a new direction.
        for earlier in found:
            vector = vector - (vector @ earlier) * earlier
        found.append(vector / np.linalg.norm(vector))
    shares = np.array([root / (trace << ROOT_BITS) for root in roots])
    return Whitening(n, sums, np.array(found).T, shares * (trace / n**2), shares)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, over all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = whitening.apply(integer_values(batch["vector"]))
                white = np.column_stack([np.ones(len(white)), white])
                totals = (white.T @ white).ravel()
                yield pa.record_batch({"at": pa.array(range(len(totals)), pa.int32()), "total": pa.array(totals)})

    sums = vectors.select("vector").mapInArrow(partial, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    totals = np.array([row["total"] for row in sums.orderBy("at").collect()]) / max(whitening.n, 1)
    size = len(whitening.variances)
    if not size:
        return 0.0
    full = totals.reshape(size + 1, size + 1)
    covariance = full[1:, 1:] - np.outer(full[0, 1:], full[0, 1:])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """(id, deviation, whitened) of every row: its summed squared deviations, exact, and one number for each component."""
    components = len(whitening.variances)

    def white(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = integer_values(batch["vector"])
            away = whitening.deviations(values)
            if values.shape[1] * float(np.abs(away).max()) ** 2 >= 2**62:
                away = away.astype(object)
            squares = [Decimal(int(total)) for total in (away * away).sum(1)]
            flat = pa.array(whitening.apply(values).ravel())
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * components)
            columns = [batch["id"], pa.array(squares, pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, flat)]
            yield pa.record_batch(columns, ["id", "deviation", "whitened"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(white, f"id {id_type}, deviation decimal(38,0), whitened array<double>")


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings whitened on their first components, one row for each vector and component.

    ``deviation`` is NULL where it exceeds a long.
    """
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    whitening = fit(vectors)
    shares = F.array(*[F.lit(float(share)) for share in whitening.explained]).cast("array<double>")
    return (
        whiten(vectors, whitening)
        .select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            F.col("id").alias("vec_id"),
            (F.col("place") + 1).cast("int").alias("component"),
            F.lit(whitening.n).cast("long").alias("n"),
            F.expr("try_cast(deviation AS long)").alias("deviation"),
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(identity_error(vectors, whitening)).alias("identity_error"),
        )
    )
