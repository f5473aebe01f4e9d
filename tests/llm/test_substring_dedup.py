import random
import re

import pytest

from vetta.llm.substring_dedup import remove_repeated_passages

BLANKS = re.compile("[ \t\n\v\f\r]+")


def brute(rows, window):
    """Kept words of each row, from the first owner of every window."""
    words = [[w for w in BLANKS.split(text or "") if w] for _, text in rows]
    owner = {}
    for (i, _), ws in zip(rows, words, strict=True):
        for k in range(len(ws) - window + 1):
            key = tuple(ws[k : k + window])
            if i is not None:
                owner[key] = min(i, owner.get(key, i))
    out = []
    for (i, _), ws in zip(rows, words, strict=True):
        gone = set()
        for k in range(len(ws) - window + 1):
            if i is not None and owner[tuple(ws[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return sorted(out, key=str)


def random_rows(rng):
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(rng.randrange(5, 40))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randrange(4)):
            words += rng.choice(passages) if rng.random() < 0.6 else [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(12))]
        rows.append((i * 7 % 61, rng.choice([" ", "\n", "  \t"]).join(words)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_brute_force(spark, seed):
    rows = random_rows(random.Random(seed))
    rows += [(100, None), (101, ""), (None, rows[3][1]), (3, rows[3][1]), (102, "é ü " * 30), (103, "é ü " * 30), (103, "x é ü " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = remove_repeated_passages(docs, window=10, block=5).collect()
    got = [(r.doc_id, r.n_words, r.n_removed, " ".join(w for w in BLANKS.split(r.text or "") if w)) for r in out]
    assert sorted(got, key=str) == brute(rows, 10)


def test_untouched_rows_and_extra_columns_stay(spark):
    docs = spark.createDataFrame([(1, " a  b\n", "x", 5), (2, None, None, None)], "doc_id int, text string, shared string, n_words int")
    out = remove_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "shared", "n_words", "n_removed"]
    assert sorted(map(tuple, out.collect())) == [(1, " a  b\n", "x", 2, 0), (2, None, None, 0, 0)]
    assert remove_repeated_passages(docs.limit(0)).collect() == []
