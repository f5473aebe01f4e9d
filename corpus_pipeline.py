"""From raw documents to a training mix: filter, deduplicate, decontaminate, interleave.

Each stage takes the documents its predecessor kept. ``run`` writes every
stage's result to the shared checkpoint folder, so a later stage never repeats
an earlier one and lost executors cost no more than the stage at hand.
"""

from pyspark.sql import functions as F

from vetta.llm import decontamination, mixing, near_dedup, quality, substring_dedup
from vetta.llm.jobs import quality_flags
from vetta.llm.steps import stored


def _tables(spark, folder, name):
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def reject_poor_quality(spark, docs, folder):
    """Drop junk and toxic documents. The labelled examples come from the folder's own tables."""
    flags = quality_flags(_tables(spark, folder, "labels"))
    return quality.judge(docs, _tables(spark, folder, "documents"), flags).where(~F.col("rejected")).select(*docs.columns)


def keep_one_of_near_duplicates(spark, docs, folder):
    """Keep the document with the smallest id of each near-duplicate component, once.

    Sets of five-word shingles differ more after an edit than shorter ones, so fewer distinct documents are dropped.
    """
    doubles = near_dedup.near_duplicates(docs, size=5).where("not kept").select("doc_id").distinct()
    once = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
    return once.join(doubles, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark, docs, folder):
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    kept = substring_dedup.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark, docs, folder):
    """Drop documents that repeat benchmark passages."""
    found = decontamination.contamination(docs, _tables(spark, folder, "benchmark")).where("contaminated").select("doc_id").distinct()
    return docs.join(stored(found, "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def interleave_sources(spark, docs, folder):
    """Give each document its place in the training mix."""
    return mixing.mix(docs)


STAGES = [
    ("reject_poor_quality", reject_poor_quality),
    ("keep_one_of_near_duplicates", keep_one_of_near_duplicates),
    ("cut_repeated_passages", cut_repeated_passages),
    ("drop_contaminated", drop_contaminated),
    ("interleave_sources", interleave_sources),
]


def run(spark, sf_dir):
    """Apply all stages to the table ``documents`` of a folder."""
    docs = _tables(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
