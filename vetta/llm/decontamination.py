"""Finding benchmark passages in training text with a positional inverted index.

Method: the index is a table of shards. Each shard covers some whole
documents and stores, per term, the positions at which it occurs. A query
phrase is looked up shard by shard: the posting list of its rarest term,
shifted by the term's place in the phrase, gives the possible starts, and the
lists of the other terms, from the rarest on, are intersected with them until
only exact matches are left. Shards are independent, so the index grows with
the corpus without any shuffle, and one index serves any number of phrase
sets. Phrases are sent to the shards in blocks of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vetta.llm.steps import stored
from vetta.llm.words import ALPHANUMERIC, split_words

BLOCK_CHARS = 16 << 20
_INDEX = "ids array<long>, first binary, terms binary, sizes binary, positions binary"


def _shards(batches):
    for batch in batches:
        for words in split_words(batch.column(1), ALPHANUMERIC, lower=True):
            # One free position after each text keeps phrases from reaching into the next.
            place = np.arange(len(words.hashes)) + np.repeat(np.arange(len(words.counts)), words.counts)
            order = np.argsort(words.hashes)
            terms, sizes = np.unique(words.hashes[order], return_counts=True)
            first = words.first + np.arange(len(words.first))
            columns = [batch.column(0)[words.rows].to_pylist()], [first.astype(np.int64).tobytes()], [terms.tobytes()], [sizes.astype(np.int32).tobytes()], [place[order].astype(np.int32).tobytes()]
            kinds = pa.list_(pa.int64()), *[pa.binary()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["ids", "first", "terms", "sizes", "positions"])


def positional_index(docs):
    """Store the index of ``docs`` (``doc_id``, ``text``); words are digits, ASCII letters in any case and all else beyond ASCII."""
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_shards, _INDEX), "postings")


@dataclass
class Phrases:
    """The words of a block of phrases; those of phrase ``i`` are ``first[i]`` to ``first[i + 1]``."""

    ids: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def windows(self, size):
        """Start, length and phrase of each run of ``size`` words; a shorter phrase is one run."""
        counts = np.diff(self.first)
        runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        phrase = np.repeat(np.arange(len(counts)), runs)
        start = self.first[:-1][phrase] + np.arange(len(phrase)) - np.repeat(np.cumsum(runs) - runs, runs)
        return start, np.minimum(counts[phrase], size), phrase


def phrase_blocks(items):
    """Read ``items`` (``item_id``, ``text``) in blocks of bounded size; phrases without words or id are left out."""
    ids, texts, chars = [], [], 0

    def block():
        parts = list(split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True))
        counts = np.concatenate([p.counts for p in parts])
        return Phrases(np.array(ids, np.int64), np.concatenate([p.hashes for p in parts]), np.concatenate(([0], np.cumsum(counts))))

    for row in items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        chars += len(row[1])
        if chars > BLOCK_CHARS:
            yield block()
            ids, texts, chars = [], [], 0
    if ids:
        yield block()


class Shard:
    """Posting lists of one shard."""

    def __init__(self, first, terms, sizes, positions):
        self.first = np.frombuffer(first, np.int64)
        self.terms, self.sizes = np.frombuffer(terms, np.uint64), np.frombuffer(sizes, np.int32).astype(np.int64)
        self.positions = np.frombuffer(positions, np.int32)
        self.starts = np.cumsum(self.sizes) - self.sizes
        # Membership of a position in the list of a term: the term that stands there.
        self.at = np.full(int(self.first[-1]) + 1, -1, np.int32)
        self.at[self.positions] = np.repeat(np.arange(len(self.terms), dtype=np.int32), self.sizes)

    def lookup(self, hashes):
        """The term number of each hash, -1 if the shard lacks it, and the length of its list."""
        if not len(self.terms):
            return np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        spot = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        found = self.terms[spot] == hashes
        return np.where(found, spot, -1), np.where(found, self.sizes[spot], 0)

    def occurrences(self, term):
        """All positions of each given term, and the index of the term they belong to."""
        sizes = self.sizes[term]
        which = np.repeat(np.arange(len(term)), sizes)
        return self.positions[np.repeat(self.starts[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(which))].astype(np.int64), which

    def exact(self, phrases, size):
        """Position, length and phrase of every occurrence of a run of ``size`` phrase words."""
        start, length, phrase = phrases.windows(size)
        term, frequency = self.lookup(phrases.hashes)
        missing = np.concatenate(([0], np.cumsum(term < 0)))
        possible = missing[start + length] == missing[start]
        start, length, phrase = start[possible], length[possible], phrase[possible]
        if not len(start):
            return start, length, phrase
        offsets = np.arange(size)
        inside = np.minimum(start[:, None] + offsets, len(term) - 1)
        rarest_first = np.argsort(np.where(offsets < length[:, None], frequency[inside], np.iinfo(np.int64).max), axis=1, kind="stable")
        position, window = self.occurrences(term[start + rarest_first[:, 0]])
        position = position - rarest_first[window, 0]
        for k in range(1, size):
            offset = rarest_first[window, k]
            there = np.clip(position + offset, 0, len(self.at) - 1)
            keep = (position >= 0) & ((k >= length[window]) | (self.at[there] == term[np.minimum(start[window] + offset, len(term) - 1)]))
            position, window = position[keep], window[keep]
        return position, length[window], phrase[window]

    def near(self, phrases, within):
        """Position and phrase of each occurrence of a phrase's rarest word with all its other words at most ``within`` words away."""
        term, frequency = self.lookup(phrases.hashes)
        found = []
        for phrase, (a, b) in enumerate(zip(phrases.first[:-1], phrases.first[1:], strict=True)):
            if a == b or (term[a:b] < 0).any():
                continue
            wanted = np.unique(term[a:b])
            rarest = term[a + frequency[a:b].argmin()]
            position, _ = self.occurrences(np.array([rarest]))
            text = np.searchsorted(self.first, position, side="right") - 1
            around = np.arange(-within, within + 1) + position[:, None]
            inside = (around >= self.first[text][:, None]) & (around < self.first[text + 1][:, None])
            there = np.where(inside, self.at[np.clip(around, 0, len(self.at) - 1)], -1)
            for other in wanted:
                keep = (there == other).any(axis=1)
                position, there = position[keep], there[keep]
            found.append((position, np.full(len(position), phrase)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2


def _matches(phrases, size, within):
    """Per document of a shard: its word count, the words hit, and the items found exactly and nearby."""

    def run(batches):
        block = phrases.value
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["first"], row["terms"], row["sizes"], row["positions"])
                position, length, phrase = shard.exact(block, size)
                cover = np.zeros(len(shard.at) + 1, np.int64)
                np.add.at(cover, position, 1)
                np.add.at(cover, position + length, -1)
                hit = np.flatnonzero(np.cumsum(cover) > 0)
                texts = len(row["ids"])
                by_text = np.searchsorted(hit, shard.first)
                hits = [(hit[a:b] - s).tolist() for a, b, s in zip(by_text[:-1], by_text[1:], shard.first, strict=False)]
                exact = _items(shard, position, block.ids[phrase], texts)
                nearby = _items(shard, *(lambda p, q: (p, block.ids[q]))(*shard.near(block, within)), texts) if within else [[]] * texts
                columns = row["ids"], range(texts), np.diff(shard.first) - 1, hits, exact, nearby
                lists = pa.list_(pa.int64())
                kinds = pa.int64(), pa.int64(), pa.int64(), lists, lists, lists
                yield pa.RecordBatch.from_arrays([pa.array([row["shard"]] * texts, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["shard", "doc_id", "place", "n_words", "hits", "items", "items_near"])

    return run


def _items(shard, position, item, texts):
    out = [[] for _ in range(texts)]
    text = np.searchsorted(shard.first, position, side="right") - 1
    for t, i in np.unique(np.stack((text, item), axis=1), axis=0).tolist() if len(text) else []:
        out[t].append(i)
    return out


def find_passages(index, items, size=13, within=0):
    """Which documents of ``index`` hold runs of ``size`` words of ``items`` (``item_id``, ``text``).

    One row per document: ``doc_id, n_words, hits`` (numbers of the words that
    lie in an occurrence), ``items`` (distinct ids, ascending) and
    ``items_near``: items all of whose words occur within ``within`` words of
    their rarest one, in any order (empty unless asked for).
    """
    spark = index.sparkSession
    index = index.withColumn("shard", F.monotonically_increasing_id())
    schema = "shard long, doc_id long, place long, n_words long, hits array<long>, items array<long>, items_near array<long>"
    empty = Phrases(np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(1, np.int64))
    parts = [index.mapInArrow(_matches(spark.sparkContext.broadcast(block), size, within), schema) for block in phrase_blocks(items)]
    found = parts[0] if parts else index.mapInArrow(_matches(spark.sparkContext.broadcast(empty), size, within), schema)
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionAll(part)
        lists = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "items_near")]
        found = found.groupBy("shard", "place").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *lists)
    return found.select("doc_id", "n_words", "hits", "items", "items_near")


def contamination(docs, items, size=13, one_in=20):
    """Every document of ``docs`` with the benchmark items it repeats and whether it counts as contaminated.

    ``n_hit`` words of ``n_words`` lie in an occurrence of ``size``
    consecutive words of an item; at one word in ``one_in`` or more the
    document is ``contaminated``. A null or empty text has no words and is
    clean; repeated rows and ids give a row each.
    """
    found = find_passages(positional_index(docs), items, size)
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"))
