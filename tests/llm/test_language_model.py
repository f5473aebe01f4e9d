import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vetta.llm.language_model import DEPTH, LEAST_COUNT, score_texts


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.split("[ \t\n\v\f\r]+", text or "") if w] + [None]


def events(text):
    """Each symbol of a text with the symbols before it, across its words."""
    symbols = b"".join(b"\n" if word is None else word.encode() + b" " for word in tokens(text))
    padded = bytes(DEPTH) + symbols
    return [(padded[i : i + DEPTH], symbols[i]) for i in range(len(symbols))]


class PlainTree:
    """The suffix tree by its definition, one context at a time."""

    def __init__(self, texts):
        self.next = {}
        for (context, symbol), n in Counter(event for text in texts for event in events(text)).items():
            for k in range(DEPTH + 1):
                self.next.setdefault(context[DEPTH - k :], Counter())[symbol] += n
        self.known = {}

    def chances(self, context):
        """Probabilities of all 256 symbols after a context."""
        if context not in self.known:
            found = self.next.get(context, Counter())
            m = sum(found.values())
            if not context:
                self.known[context] = [(found[s] + 1) / (m + 256) for s in range(256)]
            else:
                above = self.chances(context[1:])
                gain = sum(n * math.log(n / m / above[s]) for s, n in found.items())
                retained = m >= LEAST_COUNT and gain > len(found) * math.log(m) / 2
                self.known[context] = [(found[s] + len(found) * above[s]) / (m + len(found)) for s in range(256)] if retained else above
        return self.known[context]

    def score(self, text):
        return sum(math.log10(self.chances(context)[symbol]) for context, symbol in events(text))


def test_scores_equal_a_plain_tree_and_word_counts(spark, table):
    rows = [tuple(r) for r in table("documents").select("doc_id", "text").collect()]
    rows += [(10_001, None), (10_002, ""), (10_003, " \n"), (None, "The the"), (5, "The \x0b end"), (5, "The \x0b end"), (10_004, "\u4e2d" * 70_000 + " the" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = score_texts(docs, F.pmod("doc_id", F.lit(3)) != 0).collect()
    learned = [t for i, t in rows if i is not None and i % 3]
    count = Counter(w for t in learned for w in tokens(t))
    total, tree = sum(count.values()), PlainTree(learned)
    base = lambda t: sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens(t))
    expected = sorted(((i or 0, len(tokens(t)), sum(w in count for w in tokens(t)), total), base(t), tree.score(t)) for i, t in rows)
    found = sorted(((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens), r.base_score, r.score) for r in got)
    assert [r[0] for r in found] == [r[0] for r in expected]
    for k in (1, 2):
        assert [r[k] for r in found] == pytest.approx([r[k] for r in expected], rel=1e-9)
    assert all(sum(chances) == pytest.approx(1) for chances in tree.known.values())


def test_contexts_reach_into_the_preceding_word(spark):
    rows = [(i, "ax q" if i % 2 else "bx r") for i in range(200)] + [(1000, "ax q"), (1001, "ax r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert score[1000] - score[1001] > 1


def test_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    ((*brief, score),) = score_texts(docs, F.lit(False)).collect()
    assert brief == [1, 3, 0, 0, 0.0] and score == pytest.approx(-5 * math.log10(256))
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
