"""Exact quartiles from counted values, however many distinct values a group has.

``percentile`` keeps all distinct values of a group in one task. That is the
quickest way for groups of moderate size; beyond ``ONE_TASK`` values,
:func:`quartiles_by_rank` sorts the values into ranges over all tasks, adds up the
counts per range, and looks for the wanted ranks only in the ranges that hold them.
"""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetta.storage import cut_lineage

# Most rows a group may have for its quartiles to be taken in a single task.
ONE_TASK = 5_000_000


def quartiles_by_rank(values, keys):
    """First and third quartile per group: ``*keys, q`` (an array of the two), linearly interpolated.

    ``values`` has the columns ``keys``, a number ``x`` and the count ``n`` of its
    rows, once per distinct value. Every group with values gives one row.
    """
    keys = list(keys)
    ranged = cut_lineage(values.repartitionByRange(*keys, "x").withColumn("range", F.spark_partition_id()))
    by_range = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("held"))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    up_to = F.sum("held").over(group.orderBy("range"))
    by_range = by_range.withColumn("before", up_to - F.col("held")).withColumn("last", F.sum("held").over(group) - 1)
    places = F.array(*[F.col("last") * q for q in (0.25, 0.75)])
    ranks = F.array_distinct(F.concat(F.transform(places, lambda p: F.floor(p)), F.transform(places, lambda p: F.ceil(p))))
    here = F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("held")))
    wanted = by_range.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("range").alias("__range"), "before", "last", here.alias("ranks")).where(F.size("ranks") > 0)
    same = F.col("range") == F.col("__range")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    inside = Window.partitionBy(*keys, "range").orderBy("x")
    found = ranged.join(wanted, same).withColumn("end", F.col("before") + F.sum("n").over(inside))
    hits = found.select(*keys, "last", "x", F.explode(F.filter("ranks", lambda r: (r < F.col("end")) & (r >= F.col("end") - F.col("n")))).alias("rank"))
    quartiles = []
    for q in (0.25, 0.75):
        place = F.col("last") * q
        low, high = (F.max(F.when(F.col("rank") == f(place), F.col("x"))) for f in (F.floor, F.ceil))
        share = F.max(place - F.floor(place))
        quartiles.append(F.when(low == high, low).otherwise((1 - share) * low + share * high))
    return hits.groupBy(*keys).agg(F.array(*quartiles).alias("q"))


def quartiles(values, keys, rows):
    """:func:`quartiles_by_rank`, or the same from ``percentile`` where no group can have more than ``ONE_TASK`` rows."""
    if rows > ONE_TASK:
        return quartiles_by_rank(values, keys)
    return values.groupBy(*keys).agg(F.percentile("x", [0.25, 0.75], F.col("n")).alias("q"))
