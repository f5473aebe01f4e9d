"""Removal of long word sequences that an earlier document already holds.

Method: fixed-block anchors. Every text is cut into non-overlapping blocks of
``block`` words, the reference index. Every window of ``block`` words, at any
position, probes it. As ``window >= 2 * block - 1``, each repeated window of
``window`` words holds a whole reference block of the other document, so no
repeat is missed. Windows around a hit are then compared in full: the longer
windows are grouped by hash, each group's smallest document keeps its words,
and the union of the other documents' windows is the maximal repeat.

Probes and windows travel as packed arrays, dealt by hash into groups whose
number follows the size of the input. A sequence that many texts share is
settled within each slice of texts first: one entry a slice goes on, so a
passage found in a third of all documents loads no single task, and no pairs
of documents are formed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from vetta.llm.steps import stored, text_bytes
from vetta.llm.words import mix, span_hashes, split_words

GROUP_BYTES = 24 << 20
_PACKED = "bucket int, settled boolean, ids binary, sizes binary, hashes binary, marks binary"


def _runs(values):
    """Start of each run of equal values."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)


def _packed(bucket, settled, ids, hashes, marks):
    """One row: hashes with their document ids as runs. ``ids`` must be grouped."""
    at = _runs(ids)
    sizes = np.diff(np.append(at, len(ids))).astype(np.int32)
    return int(bucket), settled, ids[at].tobytes(), sizes.tobytes(), hashes.tobytes(), np.packbits(marks).tobytes()


def _deal(ids, text, hashes, marks, buckets, width):
    """Rows for one slice: a hash goes on once, by its smallest document; the rest is settled here.

    ``text`` numbers the slice's texts, whose ids are ``ids``; ``marks`` tells
    reference blocks. ``width`` is the integer type a hash is cut to; its
    upper bits choose the bucket.
    """
    by_id = np.argsort(ids, kind="stable")
    ids = ids[by_id]
    rank = np.empty(len(ids), np.int64)
    rank[by_id] = _ranks(ids)
    order = np.argsort(hashes)
    text, hashes, marks = rank[text[order]], hashes[order], marks[order]
    new = _runs(hashes)
    sizes = np.diff(np.append(new, len(hashes)))
    first = np.minimum.reduceat(text, new)
    shared = text != np.repeat(first, sizes)
    rows = []
    if shared.any():
        rest = np.repeat(np.bitwise_or.reduceat(shared, new), sizes) if width == np.uint32 else shared
        rest = np.flatnonzero(rest)
        rest = rest[np.argsort(text[rest], kind="stable")]
        rows.append(_packed(int(hashes[0] % np.uint64(buckets)), True, ids[text[rest]], hashes[rest].astype(width), np.zeros(len(rest), bool)))
    marks, hashes = np.bitwise_or.reduceat(marks, new), hashes[new]
    bucket = ((hashes >> np.uint64(36)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket << 32 | first)
    first, hashes, marks, bucket = first[order], hashes[order].astype(width), marks[order], bucket[order]
    edges = np.append(_runs(bucket), len(bucket))
    return rows + [_packed(bucket[a], False, ids[first[a:b]], hashes[a:b], marks[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _ranks(ordered):
    """For sorted values, the position of the first equal one."""
    at = _runs(ordered)
    return np.repeat(at, np.diff(np.append(at, len(ordered))))


def _batch(rows):
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["bucket", "settled", "ids", "sizes", "hashes", "marks"])


def _probes(block, buckets):
    """Every window of ``block`` words of every text, with those at block borders marked as reference."""

    def run(batches):
        for batch in batches:
            all_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in split_words(batch.column(1)):
                at, hashes = words.sequences(block)
                if len(at):
                    text = words.text_of(at)
                    yield _batch(_deal(all_ids[words.rows], text, hashes, (at - words.first[text]) % block == 0, buckets, np.uint32))

    return run


def _near_anchors(hashes, anchors, block, window):
    """Hashes of the windows of one text that hold a window of ``block`` words found in ``anchors``."""
    if len(hashes) < window:
        return np.empty(0, np.uint64)
    at = np.arange(len(hashes) - block + 1)
    found = np.concatenate(([0], np.cumsum(np.isin(span_hashes(hashes, at, at + block).astype(np.uint32), anchors))))
    starts = np.arange(len(hashes) - window + 1)
    starts = starts[found[starts + window - block + 1] > found[starts]]
    return np.unique(span_hashes(hashes, starts, starts + window))


def _windows(block, window, buckets):
    """The windows around the anchors that each text shares with another text."""

    def run(batches):
        for batch in batches:
            all_ids, anchors = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            for words in split_words(batch.column(1)):
                near = []
                for a, b, found in zip(words.first[:-1], words.first[1:], anchors[words.rows.start : words.rows.stop].to_pylist(), strict=True):
                    near.append(_near_anchors(words.hashes[a:b], np.frombuffer(found, np.uint32), block, window))
                text, hashes = np.repeat(np.arange(len(near)), [len(x) for x in near]), np.concatenate(near)
                if len(text):
                    yield _batch(_deal(all_ids[words.rows], text, hashes, np.zeros(len(text), bool), buckets, np.uint64))

    return run


def _settle(width, buckets):
    """For one bucket, the hashes each document shares: blocks held by others too, or windows of a smaller document."""

    def run(table):
        ids, hashes, marks, done = [], [], [], []
        for settled, i, n, h, m in zip(*(table.column(c).to_pylist() for c in ("settled", "ids", "sizes", "hashes", "marks")), strict=True):
            i, n, h = np.frombuffer(i, np.int64), np.frombuffer(n, np.int32), np.frombuffer(h, width)
            if settled:
                done.append((i, n, h))
            else:
                ids.append(np.repeat(i, n))
                hashes.append(h)
                marks.append(np.unpackbits(np.frombuffer(m, np.uint8), count=len(h)).astype(bool))
        if ids:
            ids, hashes, marks = np.concatenate(ids), np.concatenate(hashes), np.concatenate(marks)
            if width == np.uint32:
                blocks = np.unique(hashes[marks])
                spot = np.minimum(np.searchsorted(blocks, hashes), max(len(blocks) - 1, 0))
                keep = blocks[spot] == hashes if len(blocks) else np.zeros(len(hashes), bool)
                ids, hashes = ids[keep], hashes[keep]
            order = np.argsort(hashes)
            ids, hashes = ids[order], hashes[order]
            new = _runs(hashes)
            sizes = np.diff(np.append(new, len(hashes)))
            wanted = ids != np.repeat(np.minimum.reduceat(ids, new), sizes) if len(new) else np.zeros(0, bool)
            if width == np.uint32 and len(new):
                wanted = np.repeat(np.bitwise_or.reduceat(wanted, new), sizes)
            ids, hashes = ids[wanted], hashes[wanted]
            order = np.argsort(ids, kind="stable")
            ids, hashes = ids[order], hashes[order]
            at = _runs(ids)
            done.append((ids[at], np.diff(np.append(at, len(ids))), hashes))
        return _replies(done, buckets)

    return run


def _replies(done, buckets):
    """Pack what was found by the group in which each document's share is put together."""
    names = ["home", "ids", "sizes", "hashes"]
    kinds = [pa.int32(), *[pa.binary()] * 3]
    if not done:
        return pa.table([pa.array([], k) for k in kinds], names=names)
    ids, sizes, hashes = (np.concatenate(x) for x in zip(*done, strict=True))
    home = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    hashes = hashes[_expanded(np.cumsum(sizes) - sizes, sizes, order)]
    ids, sizes, home = ids[order], sizes[order].astype(np.int64), home[order]
    edges = np.append(_runs(home), len(home))
    ends = np.concatenate(([0], np.cumsum(sizes)))
    rows = [(int(home[a]), ids[a:b].tobytes(), sizes[a:b].tobytes(), hashes[ends[a] : ends[b]].tobytes()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _expanded(starts, sizes, order):
    """Positions of the entries of consecutive runs when the runs are put in another order."""
    sizes = sizes[order].astype(np.int64)
    return np.repeat(starts[order] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _gathered(width):
    """All shared hashes of each document of a group in one row."""

    def run(table):
        parts = [[np.frombuffer(x, kind) for x in table.column(c).to_pylist()] for c, kind in (("ids", np.int64), ("sizes", np.int64), ("hashes", width))]
        ids, sizes, hashes = map(np.concatenate, parts)
        order = np.argsort(ids, kind="stable")
        hashes = hashes[_expanded(np.cumsum(sizes) - sizes, sizes, order)]
        ids, ends = ids[order], np.concatenate(([0], np.cumsum(sizes[order])))
        edges = np.append(_runs(ids), len(ids))
        shared = [hashes[ends[a] : ends[b]].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table({"doc_id": pa.array(ids[edges[:-1]], pa.int64()), "shared": pa.array(shared, pa.binary())})

    return run


def _without_repeats(window):
    """Cut the words of every window listed in ``shared`` out of its text."""

    def run(batches):
        for batch in batches:
            shared, texts, counts, removed = batch.column(batch.num_columns - 1), [], [], []
            column = batch.schema.get_field_index("text")
            for words in split_words(batch.column(column)):
                counts.append(words.counts)
                for text in range(words.rows.stop - words.rows.start):
                    gone = shared[words.rows.start + text].as_py()
                    a, b = words.first[text], words.first[text + 1]
                    cut = np.zeros(b - a + 1, np.int64)
                    if gone:
                        starts = np.arange(b - a - window + 1)
                        found = np.isin(span_hashes(words.hashes[a:b], starts, starts + window), np.frombuffer(gone, np.uint64))
                        np.add.at(cut, starts[found], 1)
                        np.subtract.at(cut, starts[found] + window, 1)
                    cut = np.cumsum(cut[:-1]) > 0
                    removed.append(int(cut.sum()))
                    texts.append(_cut(words, text, cut) if removed[-1] else None)
            original = batch.column(column)
            changed = pa.array([t is not None for t in texts])
            arrays = [batch.column(i) for i in range(batch.num_columns - 1)]
            arrays[column] = pc.if_else(changed, pa.array(texts, original.type), original) if len(texts) else original
            arrays += [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names[:-1], "n_words", "n_removed"])

    return run


def _cut(words, text, cut):
    """The text without its cut words; what stands between two kept neighbours stays."""
    a, b = words.first[text], words.first[text + 1]
    kept = np.flatnonzero(~cut)
    if not len(kept):
        return ""
    starts, ends = words.starts[a:b], words.ends[a:b]
    edges = np.append(_runs(kept - np.arange(len(kept))), len(kept))
    return " ".join(words.data[starts[kept[i]] : ends[kept[j - 1]]].tobytes().decode() for i, j in zip(edges[:-1], edges[1:], strict=True))


def remove_repeated_passages(docs, window=50, block=25):
    """``docs`` with every repeated passage cut from all documents but the one with the smallest ``doc_id``.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller id. Words are runs of bytes other than blanks
    and compared as they are. Adds ``n_words`` and ``n_removed``. All other
    columns stay. Untouched texts stay as they are; a null text has no words
    and stays null; a document without id is neither changed nor compared.
    Rows that share an id never shorten each other.
    """
    if window < 2 * block - 1:
        raise ValueError("a window must hold a whole block at any offset: window >= 2 * block - 1")
    buckets = 1 + text_bytes(docs) // GROUP_BYTES
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")

    def exchange(rows, width):
        found = rows.groupBy("bucket").applyInArrow(_settle(width, buckets), "home int, ids binary, sizes binary, hashes binary")
        return found.groupBy("home").applyInArrow(_gathered(width), "doc_id long, shared binary")

    anchors = stored(exchange(texts.mapInArrow(_probes(block, buckets), _PACKED), np.uint32), "anchors")
    near = texts.join(anchors, "doc_id")
    repeats = stored(exchange(near.mapInArrow(_windows(block, window, buckets), _PACKED), np.uint64), "repeats")
    shared = repeats.withColumnsRenamed({"doc_id": "__id", "shared": "__shared"})
    marked = docs.join(shared, F.col("doc_id").cast("long") == F.col("__id"), "left").drop("__id")
    kept = docs.drop("n_words", "n_removed")
    marked = marked.select(*[F.col(c) for c in kept.columns], "__shared")
    schema = kept.schema.add("n_words", "long").add("n_removed", "long")
    return marked.mapInArrow(_without_repeats(window), schema)
