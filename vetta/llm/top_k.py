"""Exact inner-product search by threshold-bounded reading of sorted lists.

Method: no-random-access aggregation. Every component of the vectors is a list
sorted by value, read from the top where the query is positive and from the
bottom where it is negative. What is read of a vector bounds its score from
below and above: an unread component lies between the list's far end and the
place reached. A query stops as soon as no vector outside its best ``k`` can
still qualify; the scores of those left are then completed. Lists are read for
a block of queries and a block of vectors at a time, in a few steps.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from vetta.llm.steps import stored

BLOCK = 4096
DEPTHS = (0.5, 0.9)
_PACKED = "block int, width int, keys binary, ids binary, vectors binary"


def _pack(scale):
    def run(key, table):
        vectors = table.column("vector").combine_chunks()
        values = np.floor(scale * vectors.values.to_numpy(zero_copy_only=False)[vectors.offsets[0].as_py() : vectors.offsets[-1].as_py()])
        ids, keys = table.column("id").to_numpy(), table.column("key").to_numpy()
        order = np.argsort(ids, kind="stable")
        values = values.reshape(len(ids), -1)[order]
        row = [[key[0].as_py()], [key[1].as_py()], [keys[order].tobytes()], [ids[order].tobytes()], [values.tobytes()]]
        return pa.table([pa.array(c, k) for c, k in zip(row, (pa.int32(), pa.int32(), *[pa.binary()] * 3), strict=True)], names=["block", "width", "keys", "ids", "vectors"])

    return run


def top_scores(queries, vectors, own, k):
    """For each query the columns of its ``k`` best vectors. ``own[i]`` is a vector not to count, or -1.

    A query is settled once few vectors can still qualify. At the last depth the
    scores of all vectors that the bounds leave are completed, however many.
    """
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    rows = np.flatnonzero(own >= 0)
    k = min(k, vectors.shape[0])
    out = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    ordered = np.sort(vectors, axis=0)
    low, high = ordered[0], ordered[-1]

    def bound(a, b):
        scores = positive[active] @ a.T + negative[active] @ b.T
        mine = rows[np.isin(rows, active)]
        scores[np.searchsorted(active, mine), own[mine]] = -np.inf
        return scores

    for depth in DEPTHS:
        reached = int(depth * (len(vectors) - 1))
        top, bottom = ordered[len(vectors) - 1 - reached], ordered[reached]
        upper = bound(np.maximum(vectors, top), np.minimum(vectors, bottom))
        lower = bound(np.where(vectors >= top, vectors, low), np.where(vectors <= bottom, vectors, high))
        limit = -np.partition(-lower, k - 1, axis=1)[:, k - 1 : k]
        open_yet = upper >= limit
        settled = (open_yet.sum(axis=1) <= 2 * k) | (depth == DEPTHS[-1])
        for i in np.flatnonzero(settled):
            left = np.flatnonzero(open_yet[i])
            scores = np.where(np.isinf(upper[i, left]), -np.inf, vectors[left] @ queries[active[i]])
            out[active[i]] = left[np.argsort(-scores, kind="stable")[:k]]
        active = active[~settled]
        if not len(active):
            break
    return out


def _search(k):
    names = ["query_key", "query_id", "vec_id", "score"]

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                keys, ids = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["ids"], np.int64)
                query_keys, query_ids = np.frombuffer(row["query_keys"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors, queries = (np.frombuffer(row[c]).reshape(-1, width) if width else np.zeros((n, 1)) for c, n in (("vectors", len(ids)), ("queries", len(query_ids))))
                if max(np.abs(vectors).max(), 1) * np.abs(queries).max() * max(width, 1) < 1 << 24:
                    vectors, queries = vectors.astype(np.float32), queries.astype(np.float32)
                by_key = np.argsort(keys)
                spot = by_key[np.minimum(np.searchsorted(keys[by_key], query_keys), len(keys) - 1)]
                own = np.where(keys[spot] == query_keys, spot, -1)
                best = top_scores(queries, vectors, own, k)
                query = np.repeat(np.arange(len(best)), best.shape[1])
                found = best.ravel()
                keep = found != own[query]
                query, found = query[keep], found[keep]
                scores = np.einsum("ij,ij->i", queries[query].astype(float), vectors[found].astype(float)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([query_keys[query], query_ids[query], ids[found], scores], names=names)

    return run


def search(vectors, is_query, k=20, scale=64):
    """The ``k`` best other rows for each row where ``is_query`` holds: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Components become
    ``floor(scale * x)``; the score is the integer inner product, ties go to the
    smaller ``vec_id``. Rows that are null, hold a null or non-finite component
    or have no id take no part, and only vectors of equal length are
    compared. Repeated rows count one by one.
    """
    valid = F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(valid)
    rows = stored(rows.select(F.monotonically_increasing_id().alias("key"), F.col("vec_id").cast("long").alias("id"), "vector", "asks", F.size("vector").alias("width")), "vectors")

    def packed(part):
        blocks = 1 + part.count() // BLOCK
        return part.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")).groupBy("block", "width").applyInArrow(_pack(scale), _PACKED), blocks

    candidates, candidate_blocks = packed(rows)
    queries, blocks = packed(rows.where("asks"))
    queries = queries.select("width", F.col("block").alias("query_block"), F.col("keys").alias("query_keys"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    pairs = candidates.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(queries, ["query_block", "width"])
    # A pair of blocks is the unit of work, so the pairs are dealt out evenly, not by the bytes that they hold.
    pairs = pairs.repartition(min(candidate_blocks * blocks, 8 * rows.sparkSession.sparkContext.defaultParallelism))
    found = pairs.mapInArrow(_search(k), "query_key long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
