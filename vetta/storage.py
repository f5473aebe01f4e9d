"""Where jobs keep their results and lineage cuts.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to machine-local folders.
"""

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


def checkpoint_root(spark):
    """The session's shared checkpoint folder; an error when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d


def results_dir(spark, job, *inputs):
    """A stable folder for the results of ``job`` over ``inputs``, so reruns overwrite them."""
    tag = hashlib.sha1("|".join(str(i) for i in inputs).encode()).hexdigest()[:16]
    root = os.path.dirname(checkpoint_root(spark).rstrip("/"))
    return os.path.join(root, "vetta-results", job, tag)


def write_table(df, path, partition_by=None):
    """Overwrite the Parquet table at ``path`` with ``df`` and return it read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark, path, schema):
    """The Parquet table at ``path``, or an empty one of ``schema`` when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def process_new_files(files, out_dir, process):
    """Process the files that ``out_dir`` has no record of, all in one pass, then record them.

    ``files`` has a ``file_id`` column. ``process`` gets the new ids as a table
    and returns named result tables; each goes to ``out_dir/<name>/load=<n>``.
    The ids follow in ``out_dir/loaded/load=<n>`` once all results are written.
    A run that stops before that leaves its number free, so the next run
    overwrites what it wrote and no file counts twice.
    """
    done = read_or_empty(files.sparkSession, f"{out_dir}/loaded", "file_id bigint, load int")
    new = cut_lineage(files.select("file_id").distinct().join(done, "file_id", "left_anti"))
    if new.isEmpty():
        return
    load = done.agg(F.coalesce(F.max("load"), F.lit(0)) + 1).first()[0]
    for name, table in process(new).items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}/load={load}")
    new.write.mode("overwrite").parquet(f"{out_dir}/loaded/load={load}")


def _versions(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def upsert_table(spark, path, merge):
    """Merge into the latest committed version of the table at ``path`` and commit the next version.

    ``merge`` receives the latest stored DataFrame (or None) and returns the
    new content. Each version is written to its own folder and counts once
    its write has committed, so a reader never sees a half-written table and
    a failed run leaves the previous version in place.
    """
    versions = _versions(spark, path)
    current = spark.read.parquet(f"{path}/version={versions[-1]}") if versions else None
    nxt = (versions[-1] + 1) if versions else 1
    merge(current).write.mode("overwrite").parquet(f"{path}/version={nxt}")
    return spark.read.parquet(f"{path}/version={nxt}")


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    A reliable checkpoint writes its data in a second job; holding the rows
    in the cache meanwhile keeps that job from recomputing them. The
    checkpointed copy survives executor loss and starts a fresh lineage.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
