"""Near-duplicate, whitening and compression operators on vectors, each against a plain computation over all rows."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from vetta.llm.vector_codes import compress
from vetta.llm.vector_dedup import near_duplicate_vectors
from vetta.llm.whitening import characteristic, eigenvectors, largest_roots, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component int, n int"
UNUSABLE = [None, [None] * 10, [1.0] * 9 + [None], [float("nan")] * 10, [float("inf")] + [0.0] * 9]


def made_up(rng, groups=12, width=10):
    """Rows around a few centres, with copies, one large group, and vectors that take no part."""
    centres = rng.normal(size=(groups, width))
    rows = [(i, (centres[i % groups if i % 3 else 0] + rng.normal(size=width) * rng.choice([0.05, 0.3])).tolist(), int(i % 2), 7, 7) for i in range(260)]
    rows += [(300 + i, rows[5][1], 1, None, None) for i in range(40)]
    rows += [(400 + i, v, 0, 1, 1) for i, v in enumerate(UNUSABLE)]
    return rows + [(500, rows[0][1], None, 1, 1), (501, rows[3][1], None, 1, 1)]


def usable(rows):
    out = [(i, np.array(v, np.float32).astype(float), label) for i, v, label, *_ in rows if v is not None and None not in v]
    return [r for r in out if np.isfinite(r[1]).all()]


def expected_groups(rows, least):
    good = [(i, v / np.linalg.norm(v), label) for i, v, label in usable(rows) if label is not None and v.any()]
    links, root = Counter(), {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, v, label) in enumerate(good):
        for j, w, other in good[:k]:
            if label == other and v @ w >= least:
                links[i] += 1
                links[j] += 1
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return sorted((i, links[i], find(i), find(i) == i) for i, *_ in rows)


@pytest.mark.parametrize("least", [0.93, 0.99])
def test_links_equal_all_pairs(spark, monkeypatch, least):
    monkeypatch.setattr("vetta.llm.vector_dedup.CHUNK", 20)  # cells of the large group are dealt out
    rows = made_up(np.random.default_rng(4)) + [(600, [0.0] * 10, 1, 1, 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), least).collect()
    assert sorted(map(tuple, got)) == expected_groups(rows, least)
    assert max(r["n_links"] for r in got) >= 40


def test_links_of_repeated_rows_and_missing_ids(spark):
    rows = [(1, [1.0, 2.0], 0, 1, 1), (1, [1.0, 2.0], 0, 1, 1), (None, [1.0, 2.0], 0, 1, 1), (2, [1.0, 2.0, 0.0], 0, 1, 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (None, 0, None, True)]


def test_characteristic_polynomial_with_repeated_and_zero_roots(spark):
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])
    values = (turn @ np.diag([9, 9, 0, 2]) @ turn.T).astype(object)  # eigenvalues 36, 36, 8 and 0
    polynomial = characteristic(spark, values)
    assert polynomial == [0, -(36 * 36 * 8), 36 * 36 + 2 * 36 * 8, -80, 1]
    roots = largest_roots(polynomial, 4)
    assert [(round(a / 2**b, 9), times) for a, b, times in roots] == [(36, 2), (8, 1)]
    vectors = eigenvectors(values, roots)
    assert np.allclose(vectors.T @ vectors, np.eye(3), atol=1e-14)
    assert np.allclose(values.astype(float) @ vectors, vectors * [36, 36, 8], atol=1e-12)


def test_whitening_equals_plain_decomposition(spark):
    rows = made_up(np.random.default_rng(5))
    rows.append(rows[1])
    got = whiten(spark.createDataFrame(rows, SCHEMA), 6).toPandas()
    good = usable(rows)
    whole = np.array([np.floor(64 * v).astype(int) for _, v, _ in good])
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    variances, components = variances[::-1][:6], components[:, ::-1][:, :6]
    expected = (whole - sums / n) @ components / np.sqrt(variances)
    assert len(got) == 6 * len(good)
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    deviation = {i: int(d) for (i, _, _), d in zip(good, ((n * whole - sums) ** 2).sum(axis=1), strict=True)}
    assert (got["deviation"] == got["vec_id"].map(deviation)).all()
    by_id = {i: x for (i, _, _), x in zip(good, expected, strict=True)}
    for component, part in got.groupby("component"):
        other = np.array([by_id[i][component - 1] for i in part["vec_id"]])
        assert np.allclose(part["whitened"] * np.sign(part["whitened"].to_numpy() @ other), other, atol=1e-9)
        assert np.allclose(part["explained"], variances[component - 1] / np.trace(np.cov(distinct.T, bias=True)))


def expected_codes(good, parts, entries, rounds, scale):
    whole = np.array([np.floor(scale * v).astype(int) for _, v, _ in good]).reshape(len(good), parts, -1)
    ids = np.array([i for i, _, _ in good])
    books = whole[np.argsort(ids, kind="stable")[:entries]].transpose(1, 0, 2).copy()

    def nearest():
        return ((whole[:, :, None] - books[None]) ** 2).sum(axis=3).argmin(axis=2)

    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for k in set(codes[:, p]):
                held = whole[codes[:, p] == k, p]
                books[p, k] = held.sum(axis=0) // len(held)
    codes = nearest()
    errors = ((whole - books[np.arange(parts), codes]) ** 2).sum(axis=(1, 2))
    by_label = Counter()
    for (_, _, label), e in zip(good, errors, strict=True):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted((i, bytes(c.tolist()).hex(), int(e), by_label[label], digest) for (i, _, label), c, e in zip(good, codes, errors, strict=True))


@pytest.mark.parametrize(("entries", "scale"), [(64, 256), (7, 2), (256, 1)])
def test_codes_equal_plain_lloyd(spark, entries, scale):
    rows = made_up(np.random.default_rng(6))
    got = compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=5, entries=entries, scale=scale).collect()
    assert sorted(map(tuple, got)) == expected_codes(usable(rows), 5, entries, 2, scale)


@pytest.mark.parametrize("rows", [[], [(1, None, 1, 1, 1)], [(1, [], 1, 1, 1)], [(1, [0.5, 3e38], 1, 1, 1), (2, [0.5], 1, 1, 1)]])
def test_empty_short_and_huge_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    count = sum(r[1] is not None for r in rows)
    assert near_duplicate_vectors(table).count() == len(rows)
    assert compress(table).count() == count
    assert whiten(table).count() == (2 if count == 2 else 0)
