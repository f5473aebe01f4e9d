"""Column profiling: counts, null and distinct ratios, values, lengths and shapes.

Most profiles unpivot the profiled columns into ``(column_name, value)``
pairs and aggregate them by value. Partial aggregation collapses repeated
values inside each task before the shuffle, so a value that fills a third of
the table costs one record per task, and one pass serves the null, distinct
and frequency figures of every column together.
"""

from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vetta.functions.columns import col, shape


def _simple_type(dt):
    """Lower-case simple type name; zone handling is not part of a profile."""
    name = dt.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def _as_text(df, name):
    """A column as text that keeps distinct values distinct (floats are normalised)."""
    dt = df.schema[name].dataType
    c = col(name)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        c = (c + F.lit(0.0)).cast("string")
    elif isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        c = F.to_json(c)
    elif isinstance(dt, T.BinaryType):
        c = F.base64(c)
    elif not isinstance(dt, T.StringType):
        c = c.cast("string")
    return c


def unpivot(df, cols, keys=(), value=None):
    """One row per input row and column: ``*keys, column_name, value`` (value as text).

    ``value`` maps a column name to the expression to emit; by default the
    value itself, as text.
    """
    value = value or (lambda c: _as_text(df, c))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in cols])
    return df.select(*[col(k) for k in keys], F.inline(pairs))


def value_counts(df, cols, keys=()):
    """Rows per ``(*keys, column_name, value)``; NULL is one value of its own."""
    return unpivot(df, cols, keys).groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def row_count(df):
    """One row: the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def table_row_counts(named):
    """One row per table: ``table_name, row_count``, for a dict of name to DataFrame."""
    parts = [d.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, d in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_ratio(df, cols=None):
    """Per column: ``column_name, null_count, null_ratio`` in one aggregate."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(col(c).isNull()).alias(f"__x{i}") for i, c in enumerate(cols)]
    out = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__x{i}").alias("null_count")) for i, c in enumerate(cols)])
    return out.select("__n", F.inline(rows)).select(
        "column_name", "null_count", F.try_divide(F.col("null_count"), F.col("__n")).cast("double").alias("null_ratio")
    )


def grouped_profile(df, cols, keys=()):
    """Per ``(*keys, column_name)``: row_count, null_count and exact distinct_count.

    distinct_count counts NULL as one value when present. One shuffle of
    distinct values, then a second one of one row per value group.
    """
    vc = value_counts(df, cols, keys)
    return vc.groupBy(*keys, "column_name").agg(
        F.sum("count").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("null_count"),
        F.count(F.lit(1)).alias("distinct_count"),
    )


def column_profile(df, cols=None, approx=False, lg_k=14):
    """Schema and statistics per column.

    Columns: column_name, ordinal, data_type, row_count, null_count,
    null_ratio, distinct_count, distinct_ratio. With ``approx=True`` the
    distinct count comes from a mergeable HLL sketch with 2^``lg_k``
    buckets (about 0.8% standard error at 14), computed in the same single
    aggregate as the null counts, with no shuffle of values; the other
    figures stay exact.
    """
    cols = list(cols or df.columns)
    spark = df.sparkSession
    n_rows = df.agg(F.count(F.lit(1))).scalar()
    if approx:
        aggs = [F.count(F.lit(1)).alias("__n")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(col(c).isNull()).alias(f"__x{i}"))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_as_text(df, c), lg_k)).alias(f"__d{i}"))
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("__n").alias("row_count"),
                    F.col(f"__x{i}").alias("null_count"),
                    (F.col(f"__d{i}") + F.when(F.col(f"__x{i}") > 0, 1).otherwise(0)).alias("distinct_count"),
                )
                for i, c in enumerate(cols)
            ]
        )
        stats = df.agg(*aggs).select(F.inline(rows))
    else:
        stats = grouped_profile(df, cols)
    meta = spark.createDataFrame(
        [(c, i + 1, _simple_type(df.schema[c].dataType)) for i, c in enumerate(cols)],
        "column_name string, ordinal int, data_type string",
    )
    if not approx:
        # A column of an empty table has no value groups; its counts are zero.
        stats = meta.select("column_name").join(stats, "column_name", "left").select(
            "column_name",
            n_rows.alias("row_count"),
            F.coalesce("null_count", F.lit(0)).alias("null_count"),
            F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        )
    out = meta.join(stats, "column_name")
    return out.select(
        "column_name",
        "ordinal",
        "data_type",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.try_divide(F.col("null_count"), F.col("row_count")).cast("double").alias("null_ratio"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        F.try_divide(F.col("distinct_count"), F.col("row_count")).cast("double").alias("distinct_ratio"),
    )


def distinct_ratio(df, cols=None, approx=False):
    """Per column: ``column_name, distinct_count, distinct_ratio``; NULL counts as a value."""
    return column_profile(df, cols, approx=approx).select("column_name", "distinct_count", "distinct_ratio")


def top_values(df, cols, k=10):
    """The ``k`` most frequent non-NULL values per column, ties to the smaller value.

    Columns: column_name, rank, value, count, share (of all rows). The
    ranking window is limited to ``k`` rows per column, which Spark applies
    inside each task before the shuffle.
    """
    vc = value_counts(df, cols).where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    n_rows = df.agg(F.count(F.lit(1))).scalar()
    ranked = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "column_name",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / n_rows).alias("share"),
    )


def approx_top_values(df, cols, min_share=0.01, max_items=10000):
    """Frequent values per column from a frequent-items sketch, without shuffling every value.

    Each column gets an ``approx_top_k`` sketch tracking ``max_items`` items,
    merged across tasks like any partial aggregate. Reported: every value the
    sketch estimates at ``min_share`` of all rows or more, with its estimate.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    limit = max(1, int(round(1 / min_share)) * 2)
    for i, c in enumerate(cols):
        aggs.append(F.call_function("approx_top_k", col(c), F.lit(limit), F.lit(max_items)).alias(f"__t{i}"))
    sk = df.agg(*aggs)
    parts = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__t{i}").alias("items")) for i, c in enumerate(cols)]
    )
    return (
        sk.select("__n", F.inline(parts))
        .select("__n", "column_name", F.explode("items").alias("it"))
        .select("column_name", F.col("it.item").alias("value"), F.col("it.count").cast("bigint").alias("est_count"), "__n")
        .where(F.col("value").isNotNull() & (F.col("est_count") >= F.lit(min_share) * F.col("__n") * 0.75))
        .drop("__n")
    )


def value_lengths(df, cols):
    """Length statistics of text columns, in code points, over non-NULL values.

    Columns: column_name, min_len, max_len, avg_len, empty_count,
    padded_count (values starting or ending with white space). One aggregate.
    """
    aggs = []
    for i, c in enumerate(cols):
        n = F.char_length(col(c))
        aggs += [
            F.min(n).alias(f"__a{i}"),
            F.max(n).alias(f"__b{i}"),
            F.avg(n).alias(f"__c{i}"),
            F.count_if(n == 0).alias(f"__d{i}"),
            F.count_if(col(c).rlike(r"(?s)^\s|\s\z")).alias(f"__e{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__a{i}").cast("int").alias("min_len"),
                F.col(f"__b{i}").cast("int").alias("max_len"),
                F.col(f"__c{i}").cast("double").alias("avg_len"),
                F.col(f"__d{i}").cast("bigint").alias("empty_count"),
                F.col(f"__e{i}").cast("bigint").alias("padded_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def shape_histogram(df, cols, keys=(), counts=None):
    """Rows per ``(*keys, column_name, shape)`` over non-NULL values, with the shape's share.

    Shapes are computed once per distinct value of the value-count
    aggregate (pass ``counts`` to reuse one).
    """
    vc = counts if counts is not None else value_counts(df, cols, keys)
    vc = vc.where(F.col("column_name").isin(*cols) & F.col("value").isNotNull())
    counts = vc.groupBy(*keys, "column_name", shape(F.col("value")).alias("shape")).agg(F.sum("count").alias("count"))
    totals = counts.groupBy(*keys, "column_name").agg(F.sum("count").alias("__nn"))
    return counts.join(totals, [*keys, "column_name"]).select(
        *keys, "column_name", "shape", "count", (F.col("count") / F.col("__nn")).alias("share")
    )


def dominant_shapes(df, cols, keys=(), counts=None):
    """Most frequent shape per ``(*keys, column_name)``, ties to the smallest; with its coverage.

    Columns: *keys, column_name, dominant_shape, coverage (share of non-NULL values).
    """
    h = shape_histogram(df, cols, keys, counts)
    best = F.min(F.struct(F.negative(F.col("count")).alias("neg"), F.col("shape"), F.col("share")))
    return h.groupBy(*keys, "column_name").agg(best.alias("b")).select(
        *keys, "column_name", F.col("b.shape").alias("dominant_shape"), F.col("b.share").alias("coverage")
    )


def null_patterns(df, cols):
    """Rows per combination of NULL fields: ``null_mask`` ('1' for NULL per column), ``row_count``."""
    mask = F.concat(*[F.when(col(c).isNull(), "1").otherwise("0") for c in cols])
    return df.groupBy(mask.alias("null_mask")).agg(F.count(F.lit(1)).alias("row_count"))
