"""Access to the raw tables of a contact-record data-quality deployment."""

import os


# Tables large enough that their per-row work (regular expressions, casts) should use every core.
ROW_TABLES = ("contact_rows", "csv_lines", "documents", "lineitem", "orders", "events", "labeled_values")


def spread(df):
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    A table stored as a single file or row group is read by one task, which
    would also run all the per-row work before the first shuffle. Round-robin
    repartitioning to the default parallelism fixes that; when the scan is
    already split at least that finely, as with large tables, nothing is added.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark, base_dir, name):
    """Read table ``name`` stored as Parquet under ``base_dir``."""
    df = spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
    return spread(df) if name in ROW_TABLES else df


def tables(spark, base_dir, *names):
    """Read several tables at once, in the order given."""
    return tuple(read_table(spark, base_dir, n) for n in names)


def _is_directory(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark, base_dir, name):
    """Read table ``name`` as a stream of its Parquet files.

    A table stored as one file is addressed by a glob that matches exactly
    that file, since the streaming file source watches folders and globs.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    if not _is_directory(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).parquet(path)
