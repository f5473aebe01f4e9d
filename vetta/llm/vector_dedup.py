"""Near-duplicate vectors within each label, exact by cosine.

Method: subspace pigeonhole join. Unit vectors are rotated, which spreads their
length evenly, and cut into blocks of few dimensions. Two vectors within a
squared distance can't exceed their share of it in every block, so each pair is
found in at least one block by a range join: blocks are laid on a grid as wide as
the block's range, and each row meets its own and the neighbouring cells. The
pairs found are compared in full, and each counts in its first block alone.

Equal vectors are one row with a count. A cell with many rows is dealt out in
chunks, each pair of which is a task's work, so no task holds a whole cell. Only
counts and the members of each cell's groups leave the tasks, never pairs. Vectors
spread evenly in all directions leave the grid little to rule out; the more they
cluster, the more it does.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vetta.llm.steps import stored
from vetta.operators.clusters import connected_components
from vetta.operators.skew import salted_join

BLOCK_WIDTH = 8
CHUNK = 32_768
_TILE = 512
_SLACK = 1e-9


def _rotated(batches):
    """Unit vectors turned by a fixed rotation; zeros fill up their last block."""
    turns = {}
    for batch in batches:
        vectors = batch.column(1)
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        values, starts = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
        out = [None] * batch.num_rows
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            width = -(-int(size) // BLOCK_WIDTH) * BLOCK_WIDTH
            if width not in turns:
                turns[width] = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]
            found = values[starts[rows][:, None] + np.arange(size)]
            found = found / np.abs(found).max(axis=1, keepdims=True)
            found = found / np.sqrt((found**2).sum(axis=1, keepdims=True))
            for i, x in zip(rows, found @ turns[width][:size], strict=True):
                out[i] = x
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.float64())), *batch.columns[2:]], names=["node", "vector", *batch.schema.names[2:]])


def _distances(a, b):
    """Squared distance of each pair of rows in every block, added up in a fixed order, so that all tasks agree."""
    parts = ((a - b) ** 2).reshape(len(a), a.shape[1] // BLOCK_WIDTH, BLOCK_WIDTH)
    total = parts[:, :, 0]
    for k in range(1, BLOCK_WIDTH):
        total = total + parts[:, :, k]
    return total


def _roots(n, a, b):
    """The smallest member of each row's group, given links between rows."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(least):
    """Counts the links of a cell that no earlier block has, and names a root for each linked row."""

    def run(key, table):
        block, chunk, other = (key[i].as_py() for i in range(3))
        node, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
        home, dealt = table.column("home").to_numpy(zero_copy_only=False), table.column("chunk").to_numpy()
        vectors = table.column("vector").combine_chunks().values.to_numpy(zero_copy_only=False).reshape(len(node), -1)
        within = 2 * (1 - least) * BLOCK_WIDTH / vectors.shape[1] + _SLACK
        held, asking = np.flatnonzero(home & (dealt == chunk)), np.flatnonzero(dealt == other)
        part = vectors[:, block * BLOCK_WIDTH : (block + 1) * BLOCK_WIDTH].astype(np.float32)
        size = (part**2).sum(axis=1)
        counts, root = np.zeros(len(node), np.int64), np.arange(len(node))
        for k in range(0, len(held), _TILE):
            mine = held[k : k + _TILE]
            near = size[mine][:, None] + size[asking] - 2 * part[mine] @ part[asking].T <= within + 1e-5
            near &= ~home[asking] | (node[asking] < node[mine][:, None])
            at, to = np.nonzero(near)
            for s in range(0, len(at), 1 << 17):
                a, b = mine[at[s : s + (1 << 17)]], asking[to[s : s + (1 << 17)]]
                close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least
                a, b = a[close], b[close]
                new = (_distances(vectors[a], vectors[b]) <= within).argmax(axis=1) == block
                a, b = a[new], b[new]
                np.add.at(counts, a, copies[b])
                np.add.at(counts, b, copies[a])
                root = _roots(len(node), np.concatenate((a, np.arange(len(node)))), np.concatenate((b, root)))
        found = np.flatnonzero(counts)
        return pa.table({"node": node[found], "links": counts[found], "root": node[root[found]]})

    return run


def _placed(rows, least):
    """Each row once per block in its own cell, and once in each cell on one side of it."""
    blocks = F.sequence(F.lit(0), (F.size("vector") / BLOCK_WIDTH).cast("int") - 1)
    rows = rows.select("*", F.explode(blocks).alias("block"))
    side = F.sqrt(2 * (1 - least) * BLOCK_WIDTH / F.size("vector") + 2 * _SLACK)
    x, y = (F.floor(F.get("vector", F.col("block") * BLOCK_WIDTH + i) / side) for i in (0, 1))
    beside = F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), F.lit(i == j == 0).alias("home")) for i, j in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    return rows.select("*", F.inline(beside))


def _links(rows, least):
    """Per linked row: how many other vectors it links to, and the row that stands for its group in a cell."""
    cell = ["label", "length", "block", "x", "y"]
    placed = _placed(rows, least)
    full = placed.where("home").groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks")).where("chunks > 1")
    placed = placed.join(stored(full, "full-cells"), cell, "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    asks = F.transform(every, lambda i: F.struct(i.alias("held_chunk"), F.col("chunk").alias("asking_chunk")))
    holds = F.transform(F.filter(every, lambda i: i != F.col("chunk")), lambda i: F.struct(F.col("chunk").alias("held_chunk"), i.alias("asking_chunk")))
    dealt = placed.select("*", F.inline(F.when(F.col("home"), F.concat(asks, holds)).otherwise(asks)))
    groups = dealt.groupBy("block", "held_chunk", "asking_chunk", "label", "length", "x", "y")
    return groups.applyInArrow(_linked(least), "node long, links long, root long")


def near_duplicate_vectors(vectors, least=0.93):
    """Links of each vector to others of its label with a cosine of at least ``least``, and the group they form.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per
    row: ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links, its own included) and ``kept`` (it is that one).

    Vectors that are null, zero, empty or hold a null or non-finite value link with
    nothing, nor do rows without label or id; they are kept. Only vectors of equal
    length are compared. Repeated rows are vectors of their own that link with each
    other; rows with one id but different vectors share their links. Other columns
    are ignored, and an empty table gives no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    code = F.when(usable, F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label").alias("b")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector"), code.alias("code"))
    distinct = rows.where("code is not null").groupBy("code").agg(F.min("vec_id").alias("node"), F.any_value("vector").alias("vector"), F.any_value("label").alias("label"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    label = vectors.schema["label"].dataType.simpleString()
    turned = distinct.select("node", "vector", "label", F.size("vector").alias("length"), "copies")
    turned = turned.mapInArrow(_rotated, f"node long, vector array<double>, label {label}, length int, copies long")
    found = stored(_links(stored(turned, "rotated-vectors"), least), "vector-links")
    groups = connected_components(found.select("node", F.col("root").alias("key")))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node")
    known = distinct.select("code", "node", "copies").join(links, "node", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component = F.coalesce("component", "node", "vec_id")
    out = salted_join(rows.select("vec_id", "code"), known, "code", "vec_id", how="left")
    return out.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
