"""Interleaving sources to target weights.

Method: Pfair scheduling. Each source is a sequence of blocks of equal size.
Block ``i`` of a source with weight ``w`` may not start before slot ``i / w``
(its release) and must be placed by slot ``(i + 1) / w`` (its deadline); among
the released blocks the earliest deadline goes first. At every point of the
result each source is then less than one block away from its weight. Weights
are taken as exact fractions and every block of the text is scheduled, so no
rounding adds up.
"""

import heapq
import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20


def schedule(weights, blocks):
    """The slot of every block as ``(source, block, slot)``, and the first slot that a source without further blocks leaves empty.

    ``weights`` gives each source a positive number, ``blocks`` how many blocks it has.
    """
    exact = {s: Fraction(w) for s, w in weights.items()}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * unit) for s, w in exact.items()}
    total = sum(parts.values())
    waiting, ready, out, slot, horizon = [(0, str(s), s, 0) for s in parts], [], [], 0, None
    heapq.heapify(waiting)
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, name, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // parts[source]), name, source, block))
        _, name, source, block = heapq.heappop(ready)
        if block < blocks[source]:
            out.append((source, block, slot))
            heapq.heappush(waiting, ((block + 1) * total // parts[source], name, source, block + 1))
        elif horizon is None:
            horizon = slot
        slot += 1
    return out, horizon


def mix(docs, weights=None, block_bytes=1 << 16, flatten=0.5):
    """``docs`` with its place in the mix: ``block, slot, offset, on_target``. Read in the order of ``slot, offset``.

    ``weights`` gives each source's share of the text. By default a source
    weighs its size to the power ``flatten``, which lifts small ones. A source
    is shuffled by hash and cut into blocks of ``block_bytes``. Each document
    appears once: when a source has run out its slots stay empty, and
    ``on_target`` marks the slots before that point. Sources missing from
    ``weights`` get the smallest share, those with a weight of 0 are left out, and
    a negative weight is an error. A null source is the source ``''``; a
    null or empty text takes up one byte. The columns of ``docs`` stay,
    except that columns with the names of the result are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("block", "slot", "offset", "on_target")
    sized = docs.select("*", F.coalesce("source", F.lit("")).alias("__source"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("__size"), F.xxhash64("doc_id", F.lit(17)).alias("__order"))
    return _placed(spark, sized, weights, block_bytes, flatten).drop("__source", "__size", "__order")


def mix_order(docs, weights=None, block_bytes=1 << 16, flatten=0.5):
    """As :func:`mix`, with ``doc_id`` and ``source`` only; texts are measured and not moved."""
    sized = docs.select("doc_id", "source", F.coalesce("source", F.lit("")).alias("__source"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("__size"), F.xxhash64("doc_id", F.lit(17)).alias("__order"))
    return _placed(docs.sparkSession, sized, weights, block_bytes, flatten).drop("__source", "__size", "__order")


def _placed(spark, sized, weights, block_bytes, flatten):
    left_out = [s for s, w in (weights or {}).items() if w == 0]
    if min((weights or {}).values(), default=0) < 0:
        raise ValueError("a source's weight can't be negative")
    if left_out:
        sized = sized.where(~F.col("__source").isin(left_out))
    totals = {r["__source"]: r["size"] for r in sized.groupBy("__source").agg(F.sum("__size").alias("size")).collect()}
    if not totals:
        return sized.select("*", *[F.lit(0).cast("long").alias(c) for c in ("block", "slot", "offset")], F.lit(True).alias("on_target"))
    given = weights or {s: n**flatten for s, n in totals.items()}
    smallest = min((w for w in given.values() if w > 0), default=1)
    places, horizon = schedule({s: given.get(s) or smallest for s in totals}, {s: -(-n // block_bytes) for s, n in totals.items()})

    # Where each document starts within its source: sums over groups of hash ranges, then a running sum inside a group.
    groups = int(1 + max(totals.values()) // GROUP_BYTES)
    sized = sized.withColumn("__group", F.floor((F.shiftright("__order", 33) + (1 << 30)) * groups / (1 << 31)))
    sums = sized.groupBy("__source", "__group").agg(F.sum("__size").alias("__sum"))
    earlier = Window.partitionBy("__source").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("__source", "__group", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__source", "__group").orderBy("__order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("__inside", F.coalesce(F.sum("__size").over(inside), F.lit(0))).join(sums, ["__source", "__group"])
    offset = F.col("__before") + F.col("__inside")
    sources, blocks, slots = zip(*places, strict=True)
    table = spark.createDataFrame(pa.table({"__source": pa.array(sources, pa.string()), "block": pa.array(blocks, pa.int64()), "slot": pa.array(slots, pa.int64())}))
    placed = placed.withColumn("block", F.floor(offset / block_bytes)).withColumn("offset", offset.cast("long")).join(F.broadcast(table), ["__source", "block"])
    kept = [c for c in sized.columns if c != "__group"]
    return placed.select(*kept, "block", "slot", "offset", (F.col("slot") < horizon).alias("on_target"))
