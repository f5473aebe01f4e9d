"""Near-duplicate documents by min-max hashing.

Method: a document is the set of its word shingles. Each of ``PERMUTATIONS``
hash permutations of the set gives two signature values, its minimum and its
maximum, so half the hashing yields an unbiased signature of lower variance.
Bands of the signature put similar documents into common buckets.

Documents with equal sets count as one. In each bucket the document that
shares the most buckets with others is the centre, and every member is first
compared with it on the full sets. That settles most buckets without forming
pairs: copies edited independently resemble their original more than each other.

Members of a bucket that are then still in different components, such as texts
on one template, are compared exactly. Two similar sets share one of their
rarest shingles, so only sets that do are compared: first with one centre per
shingle, then all pairs that are still apart. What the whole template shares
comes last in that order and brings no pairs together. Links over the threshold
are the edges of the graph whose components are returned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vetta.llm.steps import stored, text_bytes
from vetta.llm.words import NOT_BLANK, mix, span_hashes, split_words
from vetta.operators.clusters import connected_components

PERMUTATIONS = 64
ROWS = 4
GROUP_BYTES = 16 << 20
BIN_BITS = 20
_MULTIPLIERS = (mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (mix(np.arange(1001, PERMUTATIONS + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_BAND_WEIGHTS = mix(np.arange(2001, 2001 + ROWS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts, size):
    """For each slice of texts: the distinct shingle hashes of all texts in a row, and where each text's begin."""
    for words in split_words(texts, NOT_BLANK, lower=True):
        sets = []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            at = np.arange(max(b - a - size + 1, min(b - a, 1)))
            sets.append(np.unique(span_hashes(words.hashes[a:b], at, np.minimum(at + size, b - a))))
        first = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
        yield words.rows, np.concatenate(sets), first


def band_keys(shingles, first):
    """Bucket keys of each non-empty set: one row per set, one column per band."""
    starts = first[:-1][np.diff(first) > 0]
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((2 * PERMUTATIONS, len(starts)), np.uint64)
    for k in range(PERMUTATIONS):
        permuted = values * _MULTIPLIERS[k] + _OFFSETS[k]
        signature[k] = np.minimum.reduceat(permuted, starts)
        signature[PERMUTATIONS + k] = np.maximum.reduceat(permuted, starts)
    bands = signature.reshape(-1, ROWS, len(starts))
    mixed = (mix(bands + np.uint64(1)) * _BAND_WEIGHTS[None, :, None]).sum(axis=1, dtype=np.uint64)
    return mix(mixed + np.arange(len(bands), dtype=np.uint64)[:, None]).T.view(np.int64)


def _signatures(size):
    def run(batches):
        for batch in batches:
            for rows, shingles, first in shingle_sets(batch.column(1), size):
                counts = np.diff(first)
                full = counts > 0
                total = np.concatenate(([0], np.cumsum(shingles)))
                other = np.concatenate(([0], np.cumsum(mix(shingles + np.uint64(99)))))
                keys = band_keys(shingles, first) if full.any() else np.empty((0, 2 * PERMUTATIONS // ROWS), np.int64)
                bands = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(full * keys.shape[1]))).astype(np.int32), keys.ravel())
                same = [(total[first[1:]] - total[first[:-1]]).view(np.int64), (other[first[1:]] - other[first[:-1]]).view(np.int64)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(counts, pa.int64()), *map(pa.array, same), bands], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _confirmed(size, similarity):
    """Within a group, compare each member's full set with its centre's."""

    def run(table):
        centres, ids = (table.column(c).to_numpy() for c in ("centre", "doc_id"))
        sets = [shingles[a:b] for _, shingles, first in shingle_sets(table.column("text").combine_chunks(), size) for a, b in zip(first[:-1], first[1:], strict=True)]
        centre_sets = {c: s for c, i, s in zip(centres.tolist(), ids.tolist(), sets, strict=True) if c == i}
        linked = np.zeros(len(ids), bool)
        for k, (centre, own) in enumerate(zip(centres.tolist(), sets, strict=True)):
            other = centre_sets[centre]
            if min(len(own), len(other)) * 100 >= similarity * max(len(own), len(other)):
                both = np.concatenate((own, other))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                linked[k] = 100 * common >= similarity * (len(both) - common)
        linked &= centres != ids
        return pa.table({"doc_id": ids[linked], "centre": centres[linked]})

    return run


def _links(pairs, texts, size, similarity, total_bytes):
    """The pairs (``doc_id``, ``centre``) whose sets are similar enough; a centre with many members is split over groups."""
    parts = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / 256))
    sizes = pairs.groupBy("centre").agg(F.count(F.lit(1)).alias("members"))
    members = pairs.join(sizes, "centre").select("centre", "doc_id", parts.alias("part"))
    centres = members.select("centre", F.col("centre").alias("doc_id"), "part").distinct()
    buckets = int(1 + total_bytes // GROUP_BYTES)
    grouped = members.unionByName(centres).join(texts, "doc_id").withColumn("bucket", F.pmod(F.xxhash64("centre", "part"), F.lit(buckets)))
    return grouped.groupBy("bucket").applyInArrow(_confirmed(size, similarity), "doc_id long, centre long")


def _bins(shingles):
    return (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def _bin_counts(size):
    """How many shingles of all sets fall into each range of hashes: never less than the sets that hold one of them."""

    def run(batches):
        counts = np.zeros(1 << BIN_BITS, np.int64)
        for batch in batches:
            for _, shingles, _ in shingle_sets(batch.column(0), size):
                counts += np.bincount(_bins(shingles), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bin", "n"])

    return run


def _rare_shingles(size, similarity, counts):
    """The shingles of each set that can be the first, from the rarest on, that it shares with a similar set.

    ``most`` is the size of the largest set that is similar enough if none of the rarer shingles is shared.
    """

    def run(batches):
        for batch in batches:
            for rows, shingles, first in shingle_sets(batch.column(1), size):
                own = np.repeat(np.arange(len(first) - 1), np.diff(first))
                held = counts.value[_bins(shingles)]
                order = np.lexsort((shingles, held, own))
                sizes = np.diff(first)[own]
                left = sizes - np.arange(len(own)) + first[own]
                most = left * (100 + similarity) // similarity - sizes
                keep = (100 * most >= similarity * sizes) & (held[order] > 1)
                ids = batch.column(0)[rows].to_numpy()[own[keep]]
                yield pa.RecordBatch.from_arrays([pa.array(shingles[order][keep].view(np.int64)), *map(pa.array, (ids, sizes[keep], most[keep]))], names=["shingle", "doc_id", "size", "most"])

    return run


def _undecided(buckets, component):
    """The documents of all buckets whose members are in different components."""
    placed = buckets.join(component, "doc_id", "left").select("doc_id", "key", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed, "key").select("doc_id").distinct()


def _apart(rare, component):
    """Pairs of sets in different components that may be similar by a rare shingle, the smaller set first."""
    rows = rare.join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    small, large = rows.where("most >= size").alias("a"), rows.alias("b")
    ordered = "(a.size < b.size or a.size = b.size and a.doc_id < b.doc_id)"
    fits = F.expr(f"a.shingle = b.shingle and a.component <> b.component and b.size <= a.most and a.size <= b.most and {ordered}")
    return small.join(large, fits).select(F.col("b.doc_id").alias("doc_id"), F.col("a.doc_id").alias("centre")).distinct()


def _around_centres(rare):
    """Each rare shingle's sets with the one of them that can be similar to the largest others."""
    centres = rare.groupBy("shingle").agg(F.max_by("doc_id", F.struct("most", -F.col("doc_id"))).alias("centre"))
    return rare.join(centres, "shingle").where("doc_id <> centre").select("doc_id", "centre").distinct()


def _components(links):
    """Components of links (``doc_id``, ``centre``): ``doc_id, component``."""
    edges = links.select(F.col("doc_id").alias("node"), F.col("centre").alias("key"))
    return connected_components(edges.unionAll(edges.select(F.col("key").alias("node"), "key"))).withColumnRenamed("node", "doc_id")


def _completed(component, buckets, texts, size, similarity, total_bytes):
    """``component`` after all members of a bucket that it has in different components were compared."""
    undecided = stored(texts.join(_undecided(buckets, component), "doc_id").select("doc_id", "text"), "undecided")
    binned = undecided.select("text").mapInArrow(_bin_counts(size), "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BIN_BITS, np.int64)
    counts[binned.column("bin").to_numpy()] = binned.column("n").to_numpy()
    counts = undecided.sparkSession.sparkContext.broadcast(counts)
    rare = stored(undecided.mapInArrow(_rare_shingles(size, similarity, counts), "shingle long, doc_id long, size long, most long"), "rare_shingles")
    for pairs in (lambda: _around_centres(rare), lambda: _apart(rare, component)):
        links = stored(_links(stored(pairs(), "pairs"), undecided, size, similarity, total_bytes), "links")
        if not links.isEmpty():
            component = _components(links.unionAll(component.select("doc_id", F.col("component").alias("centre"))))
    return component


def near_duplicates(docs, size=4, similarity=80):
    """The near-duplicate component of every document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``size``-word shingles (blank
    separated words, A-Z as a-z) have a Jaccard similarity of at least
    ``similarity`` percent; ``component_id`` is the smallest id reachable, and
    ``kept`` marks that document. A text of fewer words is one shingle. Null
    and empty texts have no shingles and stand alone. Rows that share an id
    share a component and are all kept or not; a row without id stands alone
    with a null component and is kept.
    """
    total = text_bytes(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signatures(size), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    alike = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"))
    buckets = alike.select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = stored(buckets.join(shared, "key"), "buckets")
    weight = buckets.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    centres = buckets.join(weight, "doc_id").groupBy("key").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("centre"))
    pairs = stored(buckets.join(centres, "key").where("doc_id <> centre").select("doc_id", "centre").distinct(), "pairs")
    once = texts.where("doc_id is not null and text is not null").dropDuplicates(["doc_id"])
    links = stored(_links(pairs, once, size, similarity, total), "links")
    same = full.join(alike.select("set_a", "set_b", "first_id"), ["set_a", "set_b"]).where("doc_id <> first_id")
    component = _components(links.unionAll(same.select("doc_id", F.col("first_id").alias("centre"))))
    component = _completed(component, buckets, once, size, similarity, total)
    found = signed.select("doc_id", "n_shingles").join(component, "doc_id", "left")
    component_id = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"), F.coalesce(component_id == F.col("doc_id"), F.lit(True)).alias("kept"))
