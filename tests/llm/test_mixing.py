import pytest

from vetta.llm.mixing import mix, schedule


def test_less_than_one_block_from_the_given_weights_at_every_slot():
    weights = {"a": 5, "b": 3.3, "c": 0.0007, "d": 1.2}
    blocks = {"a": 30_000, "b": 20_000, "c": 5, "d": 7_000}
    total, placed = sum(weights.values()), dict.fromkeys(weights, 0)
    places, horizon = schedule(weights, blocks)
    for n, (source, block, slot) in enumerate(places):
        assert block == placed[source]
        placed[source] += 1
        if slot < horizon:
            assert slot == n
            assert all(abs(placed[s] - w / total * (slot + 1)) < 1 for s, w in weights.items())
    assert placed == blocks
    assert horizon == pytest.approx(min(n / weights[s] * total for s, n in blocks.items()), abs=total / 1.2)


def test_rare_source_keeps_to_its_weight(spark):
    docs = spark.range(12_010).selectExpr("id as doc_id", "'123456789' as text", "if(id < 10, 'rare', 'usual') as source")
    got = mix(docs, {"rare": 1, "usual": 9999}, block_bytes=10).where("on_target and source = 'rare'").collect()
    assert got
    assert all(abs(r.block + 1 - (r.slot + 1) / 10_000) < 1 for r in got)


def test_every_row_once_and_mix_near_target(spark):
    rows = [(i, "x" * 99, "big" if i % 10 else "small", 0) for i in range(3000)]
    rows += [(5, None, None, 1), (5, "", "", 1), (None, "y", "big", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    got = mix(docs, {"big": 1, "small": 1}, block_bytes=1000).collect()
    assert sorted((str(r.doc_id), str(r.text), str(r.source)) for r in got) == sorted((str(a), str(b), str(c)) for a, b, c, _ in rows)
    head = [r.source for r in got if r.on_target and r.source]
    assert 0.4 < head.count("small") / len(head) < 0.6
    assert mix(docs.limit(0)).collect() == []


def test_a_weight_of_zero_leaves_a_source_out(spark):
    docs = spark.range(100).selectExpr("id as doc_id", "'x' as text", "if(id % 2 = 0, 'a', 'b') as source")
    assert {r.doc_id for r in mix(docs, {"a": 1, "b": 0}).collect()} == set(range(0, 100, 2))
    assert mix(docs, {"a": 0, "b": 0}).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix(docs, {"a": 1, "b": -1})
