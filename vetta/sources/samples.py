"""Ordered samples of a table, as rows or as JSON records.

An ordered ``limit`` plans as a top-k (``TakeOrderedAndProject``): each task
keeps its own first ``n`` rows and only those reach the final merge.
"""

from pyspark.sql import functions as F

from vetta.functions.columns import col


def sample_rows(df, n=20, order_by=None):
    """The first ``n`` rows by ``order_by`` (repeatable), or any ``n`` rows when unordered."""
    if order_by:
        df = df.orderBy(*[col(c) if isinstance(c, str) else c for c in order_by])
    return df.limit(n)


def as_records(df, cols, keys=()):
    """Rows as ``*keys, record``: a JSON object of ``cols`` in order, NULLs kept as null."""
    record = F.to_json(F.struct(*[col(c) for c in cols]), {"ignoreNullFields": "false"})
    return df.select(*[col(k) for k in keys], record.alias("record"))


def sample_records(df, n=10, order_by=None, cols=None, keys=()):
    """The first ``n`` rows as JSON records with NULLs kept."""
    return as_records(sample_rows(df, n, order_by), cols or df.columns, keys)
