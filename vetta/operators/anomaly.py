"""Row anomaly scores: how unlikely a record's combination of value shapes is within its group.

Each field contributes ``-ln(share)``, where share is the fraction of the
group's rows whose value in that field has the same shape (NULL being a
shape of its own). The sum is the negative log-likelihood of the record
under independent fields, so records mixing rare shapes score highest.
Frequencies come from one partial aggregate over (group, field, shape).
Each record looks up the share of each of its shapes: a shape that most
records have is no hot key, since the shares of a field are broadcast, or
joined with spread keys where a field has very many shapes.
"""

from functools import reduce

from pyspark.sql import functions as F

from vetta.functions.columns import col, shape
from vetta.operators.profile import unpivot
from vetta.operators.skew import salted_join
from vetta.storage import cut_lineage

BROADCAST_SHAPES = 100_000


def _shape(c):
    return F.coalesce(shape(col(c)), F.lit("\u0000null"))


def shape_anomaly_scores(df, fields, key="row_id", group="feed_id", broadcast_shapes=BROADCAST_SHAPES):
    """One row per distinct ``key``: ``group, anomaly_score, top_field, top_share``.

    top_field is the field whose shape is rarest for the record, and
    top_share that shape's share of the group.
    """
    fields = sorted(fields)
    freq = unpivot(df, fields, keys=[group], value=_shape).groupBy(group, "column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("__rows"))
    freq = cut_lineage(freq.join(sizes, group).select(F.struct(group, "value").alias("__cell"), "column_name", (F.col("__n") / F.col("__rows")).alias("__share")))
    kinds = {r["column_name"]: r["count"] for r in freq.groupBy("column_name").count().collect()}
    rows = df.select(key, group, *[_shape(c).alias(f"__shape_{i}") for i, c in enumerate(fields)])
    for i, c in enumerate(fields):
        shares = freq.where(F.col("column_name") == c).select("__cell", F.col("__share").alias(f"__share_{i}"))
        cells = rows.withColumn("__cell", F.struct(group, F.col(f"__shape_{i}").alias("value"))).drop(f"__shape_{i}")
        few = kinds.get(c, 0) <= broadcast_shapes
        rows = (cells.join(F.broadcast(shares), "__cell") if few else salted_join(cells, shares, "__cell", key)).drop("__cell")
    shares = [F.col(f"__share_{i}") for i in range(len(fields))]
    top = F.array_min(F.array(*[F.struct(s.alias("share"), F.lit(i).alias("field")) for i, s in enumerate(shares)]))
    scored = rows.select(key, group, reduce(lambda a, b: a + b, [-F.log(s) for s in shares]).alias("anomaly_score"), top["field"].alias("__field"), top["share"].alias("top_share"))
    names = F.array(*[F.lit(c) for c in fields])
    return scored.dropDuplicates([key]).select(key, group, "anomaly_score", names[F.col("__field")].alias("top_field"), "top_share")
