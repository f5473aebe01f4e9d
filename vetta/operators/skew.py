"""Joins that stay balanced when one key holds a large share of the rows.

A join on a key that a third of the rows share sends all of them to one
task. :func:`salted_join` finds such hot keys, splits their rows on the
large side over ``salts`` sub-keys by a deterministic hash, and replicates
only the matching rows of the small side once per sub-key. Keys are hot when
they hold more than ``max(min_rows, rows / max_hot)`` rows, so at most
``max_hot`` keys are hot and the hot-key list has a proven size bound; it
is broadcast. Everything else joins as usual.
"""

from pyspark.sql import functions as F


def hot_keys(df, key, min_rows=100_000, max_hot=10_000):
    """Keys of ``df`` holding more than ``max(min_rows, rows / max_hot)`` rows (at most ``max_hot`` keys)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    limit = F.greatest(F.lit(min_rows), total / F.lit(max_hot))
    return counts.where(F.col("__n") > limit).select(key)


def salt_large_side(big, key, salt_by, hot, salts=64):
    """``big`` with ``__salt``: a hash of ``salt_by`` modulo ``salts`` for hot keys, 0 otherwise."""
    flag = F.broadcast(hot.withColumn("__hot", F.lit(True)))
    return (
        big.join(flag, key, "left")
        .withColumn("__salt", F.when(F.col("__hot"), F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts))).otherwise(F.lit(0)))
        .drop("__hot")
    )


def replicate_small_side(small, key, hot, salts=64):
    """``small`` with ``__salt``: each hot key's rows once per salt value, other rows once with 0."""
    flag = F.broadcast(hot.withColumn("__hot", F.lit(True)))
    return (
        small.join(flag, key, "left")
        .withColumn("__salt", F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
        .drop("__hot")
    )


def salted_join(big, small, key, salt_by, salts=64, how="inner", hot=None, min_rows=100_000, max_hot=10_000):
    """``big.join(small, key, how)`` with hot keys of ``big`` spread over ``salts`` tasks.

    ``salt_by`` is a column of ``big`` whose hash picks a row's sub-key, so a
    retried task salts its rows the same way. ``small`` must hold one or a
    few rows per key (a lookup table). ``hot`` may pass a precomputed list.
    A ``big`` that already carries ``__salt`` (from :func:`salt_large_side`)
    is used as it is, so a side that is joined repeatedly is salted once.
    """
    hot = hot if hot is not None else hot_keys(big, key, min_rows, max_hot)
    b = big if "__salt" in big.columns else salt_large_side(big, key, salt_by, hot, salts)
    s = replicate_small_side(small, key, hot, salts)
    return b.join(s, [key, "__salt"], how).drop("__salt")
