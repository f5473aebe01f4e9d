"""Compression of vectors to short codes, one byte per part, with exact integer k-means codebooks.

Method: dual-tree Lloyd. Vectors are cut into parts, and each part position has
a codebook. The parts of a block of vectors and the entries of the codebook each
form a tree of boxes. Walking down both trees together, the distances between two
boxes rule out entries for all parts of a node at once. A node with one entry
left is assigned whole, by its cached sums; the rest is compared part by part at
the leaves. All distances are integers, so pruning never changes an assignment.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vetta.llm.steps import stored
from vetta.llm.whitening import integer_vectors, matrix
from vetta.operators.skew import salted_join

LEAF = 16
LIMIT = 1 << 25


def ordered_tree(points, leaf):
    """Positions of ``points`` (positions x points x width) in the leaf order of a balanced tree.

    Each level halves every node at the median of its widest side. The number of
    points is ``leaf`` times a power of two.
    """
    positions, n, width = points.shape
    order = np.tile(np.arange(n), (positions, 1))
    size = n
    while size > leaf:
        nodes = np.take_along_axis(points, order[:, :, None], 1).reshape(-1, size, width)
        side = (nodes.max(axis=1) - nodes.min(axis=1)).argmax(axis=1)
        rank = np.argsort(np.take_along_axis(nodes, side[:, None, None], 2)[:, :, 0], axis=1, kind="stable")
        order = np.take_along_axis(order.reshape(-1, size), rank, 1).reshape(positions, n)
        size //= 2
    return order


def _boxes(points, size):
    """Lower and upper corners of the nodes of ``size`` points each, for all positions in one row."""
    nodes = points.reshape(-1, size, points.shape[2])
    return nodes.min(axis=1), nodes.max(axis=1)


def _padded(points, leaf):
    """Points followed by copies of the last one, so that a balanced tree fits."""
    n = points.shape[1]
    size = leaf
    while size < n:
        size *= 2
    return np.concatenate((points, np.repeat(points[:, -1:], size - n, axis=1)), axis=1)


def _sum_of_squares(x):
    return np.einsum("...i,...i->...", x, x)


def assign(points, entries):
    """Nearest entry of each point and the sums of each entry's points.

    ``points`` (positions x points x width, in tree order) and ``entries``
    (positions x entries x width) belong together by position. Ties go to the
    first entry. Returns codes, counts and sums per position and entry.
    """
    positions, n, width = points.shape
    k = entries.shape[1]
    padded = _padded(entries, 1)
    spot = ordered_tree(padded, 1)
    padded, total = np.take_along_axis(padded, spot[:, :, None], 1), padded.shape[1]
    running = np.concatenate((np.zeros((positions, 1, width), np.int64), np.cumsum(points, axis=1)), axis=1)
    codes = np.zeros((positions, n), np.int64)
    counts, sums = np.zeros((positions, k), np.int64), np.zeros((positions, k, width), np.int64)
    size, span = n, total
    node = group = np.arange(positions)  # pairs of a node of points and a node of entries, by node
    while True:
        low, high = _boxes(points, size)
        first, last = _boxes(padded, span)
        apart = np.maximum(np.maximum(first[group] - high[node], low[node] - last[group]), 0)
        reach = np.maximum(last[group] - low[node], high[node] - first[group])
        starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        nearest = np.minimum.reduceat(_sum_of_squares(reach), starts)
        pairs = np.diff(np.r_[starts, len(node)])
        keep = _sum_of_squares(apart) <= np.repeat(nearest, pairs)
        node, group = node[keep], group[keep]
        if span == 1:
            alone = np.r_[True, node[1:] != node[:-1]] & np.r_[node[1:] != node[:-1], True]
            whole, entry = node[alone], np.take_along_axis(spot.ravel(), group[alone], 0)
            entry = np.minimum(entry, k - 1)
            place, at = whole // (n // size), whole % (n // size) * size
            codes.reshape(-1, size)[whole] = entry[:, None]
            np.add.at(counts, (place, entry), size)
            np.add.at(sums, (place, entry), running[place, at + size] - running[place, at])
            node, group = node[~alone], group[~alone]
        if not len(node) or (size <= LEAF and span == 1):
            break
        if span > 1:
            span //= 2
            node, group = np.repeat(node, 2), (2 * group[:, None] + [0, 1]).ravel()
        if size > LEAF:
            size //= 2
            node, group = np.concatenate((2 * node, 2 * node + 1)), np.concatenate((group, group))
            order = np.argsort(node, kind="stable")
            node, group = node[order], group[order]
    if len(node):
        leaves = points.reshape(-1, size, width)
        entry = np.minimum(spot.ravel()[group], k - 1)
        order = np.lexsort((entry, node))
        node, entry = node[order], entry[order]
        distance = _sum_of_squares(leaves[node] - entries[node // (n // size), entry][:, None])
        starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        nearest = np.repeat(np.minimum.reduceat(distance, starts), np.diff(np.r_[starts, len(node)]), axis=0)
        best = np.minimum.reduceat(np.where(distance == nearest, entry[:, None], k), starts)
        codes.reshape(-1, size)[node[starts]] = best
        place = np.repeat(node[starts] // (n // size), size)
        np.add.at(counts, (place, best.ravel()), 1)
        np.add.at(sums, (place, best.ravel()), leaves[node[starts]].reshape(-1, width))
    return codes, counts, sums


def _trees(parts, width):
    """One row per batch: ids and labels, and each position's parts in the order of their tree."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch.column(2), width).reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)
                order = ordered_tree(_padded(points, LEAF), LEAF)
                order = np.minimum(order, batch.num_rows - 1).astype(np.int32)
                points = points.astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), c) for c in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([points.tobytes()]), pa.array([order.tobytes()])], names=["ids", "labels", "points", "tree"])

    return run


def _block(row, parts):
    """Parts by position, and the places of a block's tree order."""
    order = np.frombuffer(row["tree"], np.int32).reshape(parts, -1)
    points = np.frombuffer(row["points"], np.int32).reshape(parts, len(row["ids"]), -1).astype(np.int64)
    return points, order


def _coded(points, order, entries):
    """Codes of a block's vectors, and counts and sums without the copies that fill up the tree."""
    n = points.shape[1]
    codes, counts, sums = assign(np.take_along_axis(points, order[:, :, None], 1), entries)
    out = np.zeros((len(points), n), np.int64)
    np.put_along_axis(out, order, codes, 1)
    if extra := order.shape[1] - n:
        place, last = np.arange(len(points)), out[:, -1]
        counts[place, last] -= extra
        sums[place, last] -= extra * points[:, -1]
    return out, counts, sums


def _totals(parts, books):
    def run(batches):
        counts, sums = 0, 0
        for batch in batches:
            for row in batch.select(["ids", "points", "tree"]).to_pylist():
                _, c, s = _coded(*_block(row, parts), books.value)
                counts, sums = counts + c, sums + s
        if not np.isscalar(counts):
            place, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place, entry, counts[place, entry])] + [pa.array(sums[place, entry].tolist(), pa.list_(pa.int64()))], names=["place", "entry", "n", "sums"])

    return run


def _encoded(parts, books):
    def run(batches):
        for batch in batches:
            for k, row in enumerate(batch.select(["ids", "points", "tree"]).to_pylist()):
                points, order = _block(row, parts)
                codes, _, _ = _coded(points, order, books.value)
                error = _sum_of_squares(points - np.take_along_axis(books.value, codes[:, :, None], 1)).sum(axis=0)
                text = [bytes(x).hex() for x in codes.T.astype(np.uint8)]
                ids, labels = (batch.column(c)[k].values for c in (0, 1))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(text, pa.string()), pa.array(error)], names=["vec_id", "label", "code", "error"])

    return run


def compress(vectors, parts=16, entries=64, rounds=2, scale=256):
    """Each vector's code of ``parts`` bytes and its squared error: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components x count as
    ``floor(scale * x)``. The codebooks start as the parts of the ``entries`` (at
    most 256) vectors with the smallest ids and move to the floor of their parts'
    means ``rounds`` times; an entry without parts stays. ``code`` holds two hex
    digits per part, ``label_error`` adds up the errors of equal labels (nulls
    together), and the digest is that of all entries' components in order.

    Vectors that are null or hold a null or non-finite value are left out. With
    fewer vectors than ``entries`` the codebooks are as small. A shorter vector
    counts as if zeros followed, also where the length is no multiple of
    ``parts``, and values beyond ``LIMIT / scale`` count as that. Repeated rows are
    coded as often as they come; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = stored(integer_vectors(vectors.select("vec_id", "label", "embedding"), scale, LIMIT).select("vec_id", "label", "whole"), "whole-vectors")
    longest = rows.agg(F.max(F.size("whole"))).first()[0] or 1
    width = -(-longest // parts) * parts
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    first = rows.orderBy("vec_id", "whole").limit(entries).select("whole").toArrow()
    books = matrix(first.column(0), width).reshape(first.num_rows, parts, width // parts).transpose(1, 0, 2).copy()
    blocks = stored(rows.mapInArrow(_trees(parts, width), f"ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, points binary, tree binary"), "part-trees")
    for _ in range(rounds):
        found = blocks.mapInArrow(_totals(parts, spark.sparkContext.broadcast(books)), "place long, entry long, n long, sums array<long>")
        totals = [F.sum(F.get("sums", F.lit(i))) for i in range(width // parts)]
        for place, entry, n, *sums in found.groupBy("place", "entry").agg(F.sum("n"), *totals).collect():
            books[place, entry] = np.array(sums) // n
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = blocks.mapInArrow(_encoded(parts, spark.sparkContext.broadcast(books)), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")
    coded = coded.withColumn("group", F.struct("label"))
    errors = coded.groupBy("group").agg(F.sum("error").alias("label_error"))
    return salted_join(coded, errors, "group", "vec_id").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
