"""Whitening of embeddings through the exact characteristic polynomial of their scatter.

Method: components become integers, so the scatter matrix of the distinct
vectors is a matrix of integers and known without rounding. Its characteristic
polynomial is found modulo many primes, each by a reduction to Hessenberg form
in a task of its own, and put together by Chinese remaindering. A polynomial
whose roots are all real has as many roots above a point as its shifted
coefficients change sign, which isolates every variance to any precision. The
components follow by inverse iteration on the null space, in long fixed-point
numbers, so that close variances stay apart.
"""

import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vetta.llm.steps import stored

LIMIT = 1 << 40
ROOT_BITS = 72
FRACTION_BITS = 320


def integer_vectors(vectors, scale, limit=LIMIT):
    """Rows with a valid ``embedding``, as ``whole``: ``floor(scale * x)`` for each component ``x``, within ``limit``."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(limit))), F.lit(-float(limit)))))
    return vectors.where(finite).withColumn("whole", whole)


def matrix(column, width):
    """The lists of an Arrow column as rows of an integer matrix, followed by zeros up to ``width``."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(width):
    """Sums of products of each two columns of a task's vectors; a leading column of ones adds their number and sums."""

    def run(batches):
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            rows = np.concatenate((np.ones((batch.num_rows, 1), np.int64), matrix(batch.column(0), width)), axis=1)
            top = int(np.abs(rows).max(initial=1))
            step = (1 << 53) // (top * top)
            if step:  # so many products add up exactly in double precision
                for k in range(0, len(rows), step):
                    part = rows[k : k + step].astype(float)
                    total = total + (part.T @ part).astype(np.int64)
            else:
                total = total + rows.T.astype(object) @ rows.astype(object)
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))], names=["i", "j", "total"])

    return run


def primes_below(top):
    """Primes below ``top``, the largest first."""
    small = np.ones(math.isqrt(top) + 1, bool)
    small[:2] = False
    for k in range(2, math.isqrt(len(small)) + 1):
        small[k * k :: k] = False
    divisors = np.flatnonzero(small)
    return (n for n in range(top - 1, 2, -1) if (n % divisors[divisors < n]).all())


def characteristic_modulo(values, p):
    """Coefficients of the characteristic polynomial modulo the prime ``p``, the constant first."""
    h = np.array(values % p, dtype=np.int64)
    n = len(h)
    for m in range(1, n - 1):
        found = np.flatnonzero(h[m:, m - 1])
        if not len(found):
            continue
        if k := found[0]:
            h[[m, m + k]] = h[[m + k, m]]
            h[:, [m, m + k]] = h[:, [m + k, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(axis=1)) % p
    out = np.zeros((n + 1, n + 1), np.int64)
    out[0, 0] = 1
    for k in range(n):
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        out[k + 1, 1:] = out[k, :-1]
        out[k + 1] = (out[k + 1] - (weights[:, None] * out[: k + 1] % p).sum(axis=0)) % p
    return out[n]


def characteristic(spark, values):
    """Integer coefficients of the characteristic polynomial of a symmetric matrix without negative eigenvalues.

    Each prime is a row of a Spark job. Maclaurin's inequality bounds the
    coefficients by the trace, which tells how many primes are needed.
    """
    n = len(values)
    needed = 2 * (1 + -(-int(np.trace(values)) // n)) ** n + 1
    chosen, product = [], 1
    for p in primes_below(1 << 31):
        if product > needed:
            break
        chosen.append(p)
        product *= p

    def residues(batches):
        for batch in batches:
            found = [characteristic_modulo(values, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["p", "found"])

    tasks = min(len(chosen), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in chosen], "p long").repartition(tasks).mapInArrow(residues, "p long, found array<long>").collect()
    out = [0] * (n + 1)
    for p, found in rows:
        rest = product // p
        lift = rest * pow(rest, -1, p)
        out = [(a + lift * b) % product for a, b in zip(out, found, strict=True)]
    return [a - product if 2 * a > product else a for a in out]


def _above(polynomial, point, bits):
    """How many roots of a polynomial with only real roots lie above ``point / 2**bits``."""
    n = len(polynomial) - 1
    if bits >= 0:
        row = [c << bits * (n - i) for i, c in enumerate(polynomial)]
    else:
        row, point = list(polynomial), point << -bits
    for k in range(n):
        for i in range(n - 1, k - 1, -1):
            row[i] += point * row[i + 1]
    signs = [c > 0 for c in row if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def largest_roots(polynomial, count, precision=ROOT_BITS):
    """The largest positive roots of a polynomial whose roots are real and not negative.

    They come as ``(a, bits, times)``, falling: ``times`` roots just above ``a / 2**bits``.
    Intervals are halved until ``a`` has ``precision`` bits; roots that even then
    lie in one interval are taken as equal.
    """
    top = abs(polynomial[-2]).bit_length()  # the sum of all roots
    positive = _above(polynomial, 0, 0)
    left, out = [(0, -top, positive, 0)], []
    while left and sum(x[2] for x in out) < count:
        a, bits, below, above = left.pop()  # so many roots above the lower and the upper end
        if below == above:
            continue
        if a.bit_length() >= precision:
            out.append((a, bits, below - above))
            continue
        middle = _above(polynomial, 2 * a + 1, bits + 1)
        left += [(2 * a, bits + 1, below, middle), (2 * a + 1, bits + 1, middle, above)]
    return out


def _solve(a, right, fraction):
    """Solve ``a x = right`` in fixed-point numbers by elimination with pivots; ``a`` may be all but singular."""
    a, n = np.concatenate((a, right), axis=1), len(a)
    for k in range(n):
        best = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, best]] = a[[best, k]]
        if not a[k, k]:
            a[k, k] = 1
        factor = (a[k + 1 :, k] << fraction) // a[k, k]
        a[k + 1 :, k:] -= factor[:, None] * a[k, k:] >> fraction
    x = a[:, n:]
    for k in range(n - 1, -1, -1):
        x[k] = ((x[k] << fraction) - (a[k, k + 1 : n, None] * x[k + 1 :]).sum(axis=0)) // a[k, k]
    return x


def eigenvectors(values, roots, fraction=FRACTION_BITS):
    """Unit eigenvectors of the integer matrix ``values``, one column for each root and time it occurs."""
    trace = int(np.trace(values))
    scaled = (values.astype(object) << fraction) // trace
    rng, out = np.random.default_rng(1), []
    for a, bits, times in roots:
        shifted = scaled.copy()
        root = ((a << fraction - bits) if bits <= fraction else a >> bits - fraction) // trace
        shifted[np.diag_indices(len(values))] -= root
        x = rng.integers(1 << 20, 1 << 21, (len(values), times)).astype(object) << fraction - 21
        for _ in range(3):
            x = _solve(shifted, x, fraction)
            size = max(1, max(int(abs(v)) for v in x.ravel()))
            x = (x << fraction) // size
        out.append(np.linalg.qr((x >> fraction - 60).astype(float))[0])
    return np.concatenate(out, axis=1) if out else np.zeros((len(values), 0))


class Whitening:
    """What whitens a vector: number and sums of the distinct vectors, components, their variances and shares."""

    def __init__(self, spark, gram, count):
        self.n, self.sums = int(gram[0, 0]), np.array([int(x) for x in gram[0, 1:]])
        scatter = self.n * gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:])
        trace = int(np.trace(scatter)) if len(scatter) else 0
        roots = largest_roots(characteristic(spark, scatter), count) if trace else []
        self.vectors = eigenvectors(scatter, roots)[:, :count]
        exact = [a * 2.0**-bits if abs(bits) < 900 else math.ldexp(a, -bits) for a, bits, times in roots for _ in range(times)][:count]
        self.variances = np.array(exact) / self.n / self.n
        self.shares = np.array([x / trace for x in exact])

    def apply(self, rows):
        """Each row's exact deviation, ``n`` times as large, and its whitened components."""
        apart = self.n * rows - self.sums
        return apart, (apart / self.n) @ self.vectors / np.sqrt(self.variances)


def _covariances(model, width):
    def run(batches):
        total = 0
        for batch in batches:
            white = np.concatenate((np.ones((batch.num_rows, 1)), model.value.apply(matrix(batch.column(0), width))[1]), axis=1)
            total = total + white.T @ white
        if not np.isscalar(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "total"])

    return run


def _whitened(model, width, error):
    def run(batches):
        m = model.value
        count = len(m.variances)
        for batch in batches:
            apart, white = m.apply(matrix(batch.column(1), width))
            rough = (apart.astype(float) ** 2).sum(axis=1)
            deviation = pa.array((apart**2).sum(axis=1), mask=rough >= 2.0**63)
            row = np.repeat(np.arange(batch.num_rows), count)
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(row), m.n)),
                deviation.take(pa.array(row)),
                pa.array(white.ravel()),
                pa.array(np.tile(m.shares, batch.num_rows)),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return run


def _symmetric(rows, size, kind):
    out = np.zeros((size, size), kind)
    for i, j, total in rows:
        out[i, j] = out[j, i] = kind(total) if kind is float else int(total)
    return out


def whiten(vectors, components=16, scale=64):
    """Vectors projected on their principal components, each scaled to variance 1: one row per vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``. Components x of a vector count
    as the integers ``floor(scale * x)``. Mean and covariance are those of the
    distinct vectors, so copies carry no weight. Columns: ``vec_id, component``
    (1 has the largest variance), ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean, times n squared; null beyond a long), ``whitened,
    explained`` (share of the whole variance) and ``identity_error`` (largest
    difference between the covariance of the result and the identity).

    Vectors that are null or hold a null or non-finite value are left out. A
    shorter vector counts as if zeros followed, and values beyond
    ``LIMIT / scale`` count as that. Components without variance are left out, so
    a table of one distinct vector, or an empty one, gives no rows. Repeated rows
    are returned as often as they come; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors.select("vec_id", "embedding"), scale).select("vec_id", "whole")
    distinct = stored(rows.select("whole").distinct(), "distinct-vectors")
    width = distinct.agg(F.max(F.size("whole"))).first()[0] or 0
    sums = distinct.mapInArrow(_products(width), "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total")).collect()
    model = Whitening(spark, _symmetric(sums, width + 1, object), components)
    shared = spark.sparkContext.broadcast(model)
    found = distinct.mapInArrow(_covariances(shared, width), "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect()
    moments = _symmetric(found, len(model.variances) + 1, float) / max(model.n, 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(_whitened(shared, width, error), f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {schema}")
