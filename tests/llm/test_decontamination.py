import random
import re

import vetta.llm.decontamination as deco

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size):
    out = []
    for i, text in docs:
        ws, hit, found = words(text), set(), set()
        for item, phrase in items:
            ps = words(phrase)
            for k in range(max(1, len(ps) - size + 1) if ps else 0):
                run = ps[k : k + size]
                for at in range(len(ws) - len(run) + 1):
                    if ws[at : at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        found.add(item)
        out.append((i, len(ws), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(ws)))
    return sorted(out, key=str)


def case(rng):
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice("aAbcdé5") for _ in range(n))
    docs = [(i, text(rng.randrange(60))) for i in range(40)] + [(3, "a b"), (None, "a a a b"), (50, None), (51, "")]
    return docs, [(i, text(rng.randrange(9))) for i in range(12)] + [(12, None), (2, "a b c d")]


def test_equals_brute_force(spark, monkeypatch):
    docs, items = case(random.Random(5))
    for block in (1 << 20, 20):
        monkeypatch.setattr(deco, "BLOCK_CHARS", block)
        out = deco.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), size=4)
        assert sorted(map(tuple, out.collect()), key=str) == brute(docs, items, 4)


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red x blue y green"), (2, "red blue"), (3, "green a b c d e f red blue"), (4, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "green blue red")], "item_id long, text string")
    found = deco.find_passages(deco.positional_index(docs), items, within=4).collect()
    assert {r.doc_id: r.items_near for r in found} == {1: [7], 2: [], 3: [], 4: []}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert deco.contamination(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in deco.contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [], False)]
