"""Connected components of records linked by shared keys.

Records and keys form a bipartite graph: each record points to its keys,
never to the other records holding the same key, so a key shared by a third
of all rows costs one edge per row instead of a quadratic number of pairs.

Each round merges records and goes on with what is left. A key passes to the
record that comes first among its records, and each record merges into the
first of those it reaches through its keys. Keys whose records have all become
one are finished and drop out, so the graph shrinks by a good part every round
and later rounds cost little. Records are ordered by a scrambled id, since long
chains of rising ids would otherwise merge one link at a time. At the end the
merges are followed back from the last to the first.

The first record of a key is a partial aggregate (a hot key collapses inside
each task); every lookup back is a salted join, so a key or a component that
holds a third of the rows is spread over many tasks. Each round's tables are
written to the shared checkpoint folder and survive executor loss.
"""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetta.llm.steps import stored
from vetta.operators.skew import salted_join

# Rows up to which no key is hot (see :func:`vetta.operators.skew.hot_keys`).
SMALL = 100_000


def _scrambled(df, name):
    """A value that is different for every id and in no order: XXH64 maps whole numbers one to one; other ids go along."""
    hashed = F.xxhash64(name)
    return hashed if isinstance(df.schema[name].dataType, T.IntegralType) else F.struct(hashed, name)


def _looked_up(big, small, key, salt_by, salts, how="inner"):
    """:func:`salted_join`, or a plain join where ``big``, a stored table, is too small to have a hot key."""
    if big.count() <= SMALL:
        return big.join(small, key, how)
    return salted_join(big, small, key, salt_by, salts, how)


def _followed(moves, later, salts):
    """``moves`` (columns ``vertex``, ``to``) with ``to`` moved on by ``later``, where that has a row for it."""
    later = later.select(F.col("vertex").alias("to"), F.col("to").alias("next"))
    return _looked_up(moves, later, "to", "vertex", salts, "left").select("vertex", F.coalesce("next", "to").alias("to"))


def connected_components(node_keys, max_rounds=None, salts=64):
    """Components of ``node_keys`` (columns ``node``, ``key``): ``node, component`` (smallest node id).

    Nodes without keys do not appear. ``max_rounds`` only guards against a
    runaway loop; by default the rounds run until nothing is left to merge.
    """
    edges = node_keys.where("node is not null and key is not null")
    edges = stored(edges.select("node", _scrambled(edges, "node").alias("vertex"), "key"), "component-edges")
    firsts = edges.groupBy("key").agg(F.min("vertex").alias("first"))
    links = stored(_looked_up(edges, firsts, "key", "vertex", salts).select("node", "vertex", "first"), "component-links")
    start = stored(links.groupBy("node", "vertex").agg(F.min("first").alias("to")), "component-nodes")
    links, moves = links.select("vertex", "first"), start.select("vertex", "to")
    merges, rounds = [], 1
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        # The record that a key passed to now stands for the key.
        edges = _looked_up(links, moves, "vertex", "first", salts)
        edges = stored(edges.select(F.col("to").alias("vertex"), F.col("first").alias("key")).distinct(), "component-edges")
        firsts = edges.groupBy("key").agg(F.min("vertex").alias("first"), F.max("vertex").alias("last")).where(F.col("first") < F.col("last"))
        links = stored(_looked_up(edges, firsts, "key", "vertex", salts).select("vertex", "first"), "component-links")
        if links.isEmpty():
            break
        moves = stored(links.groupBy("vertex").agg(F.min("first").alias("to")), "component-moves")
        merges.append(moves)
    # The last merges are the fewest, so they are followed back from there; the nodes are looked up once, at the end.
    places = None
    for moves in reversed(merges):
        places = moves if places is None else stored(_followed(moves, places, salts), "component-places")
    ends = stored(start.groupBy(F.col("to").alias("vertex")).agg(F.min("node").alias("node"), F.any_value("to").alias("to")), "component-ends")
    if places is not None:
        places = places.withColumnRenamed("to", "end")
        ends = stored(ends.join(places, "vertex", "left").select("vertex", "node", F.coalesce("end", "to").alias("to")), "component-ends")
    smallest = ends.groupBy("to").agg(F.min("node").alias("component"))
    ends = _looked_up(ends, smallest, "to", "vertex", salts).select(F.col("vertex").alias("to"), "component")
    return stored(_looked_up(start, ends, "to", "node", salts).select("node", "component"), "components")


def components_with_size(components, min_size=2):
    """Add ``size`` (nodes per component) and keep components of at least ``min_size``."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_size)
    return _looked_up(components, sizes, "component", "node", 64)
