"""Column profiles that can be added up: one per file, merged into one per feed.

A profile holds counts, extreme lengths and two sketches: of the distinct
values, and of the ranks of numbers. Merging profiles gives the profile of all
their rows, in any order, so a new file never needs the rows of earlier ones.
"""

from pyspark.sql import functions as F

from vetta.functions.columns import col, to_double

DISTINCT_LG_K = 14
RANK_K = 1600


def profile_parts(df, cols, keys, numbers=()):
    """One mergeable profile per group and column; those of ``numbers`` also sketch the values that read as a number.

    The distinct values are sketched by hash, since the sketch itself skips
    NULL and empty text; each of them has a hash of its own and counts as one.
    """
    aggs, rows = [], []
    for i, c in enumerate(cols):
        length, value = F.length(col(c)), to_double(c)
        number = F.when(~F.isnan(value), value) if c in numbers else F.lit(None).cast("double")
        parts = {
            "null_count": F.count_if(col(c).isNull()),
            "min_len": F.min(length),
            "max_len": F.max(length),
            "distinct_sketch": F.hll_sketch_agg(F.xxhash64(col(c)), F.lit(DISTINCT_LG_K)),
            "number_count": F.count(number),
            "rank_sketch": F.kll_sketch_agg_double(number, F.lit(RANK_K)) if c in numbers else F.lit(None).cast("binary"),
        }
        aggs += [part.alias(f"{name}_{i}") for name, part in parts.items()]
        rows.append(F.struct(F.lit(c).alias("column_name"), "row_count", *[F.col(f"{name}_{i}").alias(name) for name in parts]))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), *aggs).select(*keys, F.inline(F.array(*rows)))


def merged_profile(parts, keys):
    """The profile per group of ``keys`` and column from the parts that belong to it.

    ``distinct_count`` is within 2 % and the median within 0.5 % of the rows of
    its exact place; the other figures are exact.
    """
    merged = parts.groupBy(*keys, "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.min("min_len").alias("min_len"),
        F.max("max_len").alias("max_len"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_count"),
        F.sum("number_count").alias("number_count"),
        F.kll_merge_agg_double(F.when(F.col("number_count") > 0, F.col("rank_sketch"))).alias("ranks"),
    )
    median = F.when(F.col("number_count") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    return merged.withColumn("median", median).drop("number_count", "ranks")
