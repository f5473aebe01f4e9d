"""Intermediate tables of multi-step jobs, and sizes taken from the data."""

import uuid
from contextlib import contextmanager

from pyspark.sql import functions as F

from vetta.storage import checkpoint_root

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_removed(spark):
    """Spark removes the shuffle files of each query run inside the block once it has ended."""
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before)


def stored(df, name):
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    The table outlives lost executors, later steps start from it instead of
    from the step's inputs, and the step's own shuffle files are gone.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    with _shuffle_files_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(docs, column="text"):
    """The UTF-8 bytes of a text column in total."""
    return docs.agg(F.coalesce(F.sum(F.octet_length(column)), F.lit(0)).alias("n")).first()["n"]
