"""Document quality from overlapping weak labellers.

Method: a weak-label model. Simple labellers each vote on a document: reject,
keep, or no opinion. Expectation-maximisation estimates how accurate each of
them is, without trusting any, and turns the votes into a probability per
document. These posterior labels train a linear scorer over hashed words and
word beginnings plus the labellers' raw signals, which then judges every text.

Labellers look at capitals, signs, repetition and word lengths. Two more come
from labelled examples: the human label itself, where there is one, and a
lexicon of the words that only toxic examples hold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vetta.llm.steps import stored
from vetta.llm.words import ALPHANUMERIC, mix, split_words

BITS = 20
_LETTER_STARTS = np.zeros(256, bool)
_LETTER_STARTS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC2, 0xF5)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
SIGNALS = ("capitals", "signs", "repetition", "word_length")


def _by_text(words, values):
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=float)))[words.first])


def signals(words):
    """Per text: share of words in capitals, signs per word, share of repeated word pairs, mean word length."""
    data, count = words.data, np.maximum(words.counts, 1)
    upper = (data >= 0x41) & (data <= 0x5A)
    capitals = np.concatenate(([0], np.cumsum(upper)))
    second = np.minimum(words.starts + 1, len(data) - 1)
    shouted = (words.ends - words.starts > 2) & (upper[second] | ((data[second] == 0xC3) & (capitals[words.ends] > capitals[words.starts])))
    signs = np.concatenate(([0], np.cumsum(~ALPHANUMERIC.take(data) & (data > 0x20) & ~np.isin(data, np.frombuffer(b".,;:'-()?\"", np.uint8)))))
    per_word = np.diff(signs[words.offsets]) / count
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    following = np.concatenate((words.hashes[1:], words.hashes[:1]))
    key = mix(words.hashes + mix(text.astype(np.uint64)) + mix(following))
    _, at = np.unique(key, return_index=True)
    distinct = np.bincount(text[at], minlength=len(words.counts))
    starts = np.concatenate(([0], np.cumsum(_LETTER_STARTS.take(data))))
    length = _by_text(words, starts[words.ends] - starts[words.starts]) / count
    return np.stack((_by_text(words, shouted) / count, per_word, 1 - distinct / count, length), axis=1)


def votes(found):
    """Each labeller's vote on each text: 1 reject, 0 keep, -1 no opinion."""
    capitals, signs, repetition, length = found.T
    cut = lambda x, low, high: np.where(x > high, 1, np.where(x < low, 0, -1))
    return np.stack((cut(capitals, 0.1, 0.5), cut(signs, 0.05, 0.3), cut(repetition, 0.15, 0.35), cut(np.abs(length - 6), 3.5, 6)), axis=1)


def features(words):
    """Text number and hashed feature of every word and of its first four and five bytes."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    start = np.zeros(len(words.starts), np.uint64)
    size = words.ends - words.starts
    out = [(text, words.hashes)]
    for k in range(5):
        byte = _LOWER.take(words.data[np.minimum(words.starts + k, len(words.data) - 1)]).astype(np.uint64)
        start = start << np.uint64(8) | np.where(size > k, byte, 0)
        if k >= 3:
            long = size > k
            out.append((text[long], mix(start[long] + np.uint64(k))))
    text, codes = (np.concatenate(x) for x in zip(*out, strict=True))
    return text, (codes >> np.uint64(64 - BITS)).astype(np.int64)


def _described(batches):
    """Signals and distinct features of each sampled text."""
    for batch in batches:
        for words in split_words(batch.column(0), ALPHANUMERIC, lower=True):
            text, codes = features(words)
            pairs = np.unique(text << BITS | codes)
            edges = np.searchsorted(pairs >> BITS, np.arange(len(words.counts) + 1))
            sets = [(pairs[a:b] & ((1 << BITS) - 1)).astype(np.int32).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1)[words.rows], batch.column(2)[words.rows], pa.array(signals(words).tolist(), pa.list_(pa.float64())), pa.array(sets, pa.binary())], names=["junk", "toxic", "signals", "features"])


def posterior(ballots, rounds=50):
    """Probability of rejection of each row of ``ballots`` and each labeller's (sensitivity, specificity)."""
    reject, keep = ballots == 1, ballots == 0
    cast = np.maximum((reject | keep).sum(axis=1), 1)
    chance = reject.sum(axis=1) / cast
    for _ in range(rounds):
        prior = np.clip(chance.mean(), 0.01, 0.99)
        hit = (chance @ reject + 2) / (chance @ (reject | keep) + 3)
        miss = ((1 - chance) @ reject + 0.1) / ((1 - chance) @ (reject | keep) + 3)
        odds = np.log(prior / (1 - prior)) + reject @ np.log(hit / miss) + keep @ np.log((1 - hit) / (1 - miss))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance, np.stack((hit, 1 - miss), axis=1)


def _sums(index, size, weights=None):
    """Count or add up ``weights(part)`` by ``index``, part after part, so that no long copy is made of a long index."""
    total = np.zeros(size)
    for k in range(0, len(index), 1 << 19):
        part = slice(k, k + (1 << 19))
        total += np.bincount(index[part], None if weights is None else weights(part), size)
    return total


def _telling(row, code, chance, least=4.5):
    """Features whose presence goes with rejection or its absence beyond chance, and each one's place among them."""
    size = 1 << BITS
    n, bad = _sums(code, size), _sums(code, size, lambda part: chance[row[part]])
    share = chance.mean()
    chosen = np.flatnonzero(np.abs(bad - n * share) > least * np.sqrt(n * share * (1 - share) + 1))
    place = np.full(size, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    return chosen, place


class Scorer:
    """A logistic regression over telling features and scaled signals.

    ``row`` and ``column`` name the example and the place in ``chosen`` of each telling feature of an example.
    """

    def __init__(self, found, chosen, row, column, chance, rounds=300):
        self.weights = np.zeros(1 << BITS, np.float32)
        self.scale = found.std(axis=0) + 1e-6
        self.centre = found.mean(axis=0)
        dense = self._dense(found)
        w, v, bias = np.zeros(len(chosen)), np.zeros(dense.shape[1]), 0.0
        moments = [np.zeros(len(chosen)), np.zeros(dense.shape[1])]
        for _ in range(rounds):
            odds = bias + dense @ v + _sums(row, len(found), lambda part: w[column[part]])
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - chance
            slopes = _sums(column, len(chosen), lambda part: error[row[part]]) + 0.5 * w, dense.T @ error + 0.5 * v
            for k, slope in enumerate(slopes):
                moments[k] += slope**2
            w -= 0.3 * slopes[0] / np.sqrt(moments[0] + 1e-9)
            v -= 0.3 * slopes[1] / np.sqrt(moments[1] + 1e-9)
            bias -= 2 * error.mean()
        self.weights[chosen], self.dense, self.bias = w, v, bias

    def _dense(self, found):
        scaled = np.clip((found - self.centre) / self.scale, -4, 4)
        return np.concatenate((scaled, votes(found) == 1), axis=1)

    def score(self, words):
        """Probability that each text is to be rejected."""
        text, code = features(words)
        held = self.weights[code] != 0
        pairs = np.unique(text[held] << BITS | code[held])
        total = np.bincount(pairs >> BITS, self.weights[pairs & ((1 << BITS) - 1)], len(words.counts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias + self._dense(signals(words)) @ self.dense, -30, 30)))


def _lexicon(row, code, label, texts):
    """Vote of a lexicon: does a text hold a word, or a word's beginning, that nearly only rejected examples hold?"""
    size = 1 << BITS
    n = _sums(code, size, lambda part: label[row[part]] >= 0)
    bad = _sums(code, size, lambda part: label[row[part]] == 1)
    listed = (bad >= 5) & (bad >= 0.9 * n)
    return (_sums(row, texts, lambda part: listed[code[part]]) > 0).astype(int)


def _examples(docs, flags, rows, longest):
    """At most ``rows`` distinct judged texts with their flags, chosen by hash; only the texts chosen are moved."""
    hashed = docs.where(F.length("text").between(1, longest)).select("doc_id", F.xxhash64("text").alias("key"))
    flags = flags.select("doc_id", *[F.col(c).cast("int").alias(c) for c in ("junk", "toxic")])
    judged = hashed.join(flags, "doc_id").groupBy("key").agg(F.max("junk").alias("junk"), F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    chosen = stored(judged.orderBy("key").limit(rows), "chosen-examples")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("key"))
    return texts.dropDuplicates(["key"]).orderBy("key").select("text", "junk", "toxic")


def fit(docs, flags, rows=12_000, longest=20_000):
    """Fit the scorer on at most ``rows`` distinct texts of ``docs`` that ``flags`` judges; texts over ``longest`` characters are no examples.

    Copies of a text are one example, which is junk or toxic if any copy is.
    Form and content are two questions with labellers of their own: a text is
    to be rejected if it is junk or if it is toxic.
    """
    table = _examples(docs, flags, rows, longest).mapInArrow(_described, "junk int, toxic int, signals array<double>, features binary").toArrow().combine_chunks()
    if not table.num_rows:
        return None
    found = np.array(table.column("signals").to_pylist())
    junk, toxic = (np.array([-1 if x is None else x for x in table.column(c).to_pylist()]) for c in ("junk", "toxic"))
    sets = table.column("features").chunk(0).cast(pa.large_binary())
    offsets = np.frombuffer(sets.buffers()[1], np.int64)[sets.offset : sets.offset + len(sets) + 1] // 4
    code = np.frombuffer(sets.buffers()[2], np.int32)[offsets[0] : offsets[-1]]
    row = np.repeat(np.arange(len(sets), dtype=np.int32), np.diff(offsets))
    form, _ = posterior(np.concatenate((votes(found), junk[:, None]), axis=1))
    content, _ = posterior(np.stack((toxic, _lexicon(row, code, toxic, len(sets))), axis=1))
    chance = 1 - (1 - form) * (1 - content)
    chosen, place = _telling(row, code, chance)
    column = place[code]
    del table, sets, code  # the driver's memory is bounded: each form goes once the next is there
    held = column >= 0
    row, column = row[held], column[held]
    return Scorer(found, chosen, row, column, chance)


def _judged(scorer, column):
    def run(batches):
        for batch in batches:
            scores = [scorer.value.score(words) if scorer.value else np.zeros(len(words.counts)) for words in split_words(batch.column(column), ALPHANUMERIC, lower=True)]
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=[*names, "reject_score"])

    return run


def judge(docs, examples, flags, limit=0.5, rows=12_000):
    """``docs`` with ``reject_score`` (0 to 1) and ``rejected`` (score over ``limit``, or no word at all).

    ``examples`` has ``doc_id`` and ``text``; ``flags`` has ``doc_id``, ``junk`` and
    ``toxic`` (null where nobody has judged) for some of them. Without examples
    only texts without words are rejected.
    Existing result columns are replaced; nulls in other columns do not matter.
    """
    docs = docs.drop("reject_score", "rejected")
    scorer = docs.sparkSession.sparkContext.broadcast(fit(examples, flags, rows))
    scored = docs.mapInArrow(_judged(scorer, docs.columns.index("text")), docs.select("*").schema.add("reject_score", "double"))
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[\p{L}\p{N}]")
    return scored.withColumn("rejected", (F.col("reject_score") > limit) | wordless)
