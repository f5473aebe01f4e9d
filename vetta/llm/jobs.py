"""The corpus preparation jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings`` of a folder."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import functions as F

from vetta.llm import decontamination, language_id, language_model, mixing, near_dedup, quality, substring_dedup, token_counts, top_k, vector_codes, vector_dedup, whitening


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out(parts):
    """Rows kept from training: those whose id hashes to remainder 2; a row without id is not held out."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == 2, F.lit(False))


def source_mix(spark, folder):
    """Where each document comes in a mix that lifts small sources."""
    return mixing.mix_order(_table(spark, folder, "documents"))


def benchmark_contamination(spark, folder):
    """Which documents repeat benchmark passages, and how much of them does."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark, folder):
    """The near-duplicate component of each document and whether it is the one to keep."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def document_likelihood(spark, folder):
    """How likely each document is under a model of the corpus, next to a word-frequency baseline."""
    held_out = _held_out(7)
    scored = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def nearest_embeddings(spark, folder):
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_embeddings(spark, folder):
    """The near-duplicate group of each embedding among those of its label."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def whitened_embeddings(spark, folder):
    """The whitened principal components of each embedding."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def embedding_codes(spark, folder):
    """A code of 16 bytes for each embedding, and what it loses."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))


def document_language(spark, folder):
    """The language of each document, learned from the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify_language(docs.select("doc_id", "text"), docs.where(~_held_out(4)).select("text", "lang"))
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")


def _digests(batches):
    for batch in batches:
        digests = [hashlib.sha256(b" ".join((t.as_buffer().to_pybytes() if t.is_valid else b"").split())).hexdigest() for t in batch.column(3).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(digests, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_passages(spark, folder):
    """How many words of each document repeat an earlier one, and a digest of the words that stay."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = kept.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words", "n_removed", "text")
    return kept.mapInArrow(_digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def quality_flags(labels):
    """The flags ``junk`` and ``toxic`` of each judged document; a document judged twice is either if one judge says so."""
    return labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0).cast("int")).alias("junk"), F.max("toxic").alias("toxic"))


def document_quality(spark, folder):
    """Whether each document is to be rejected as junk or toxic, and the score behind it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = quality.judge(docs, docs, quality_flags(_table(spark, folder, "labels")))
    return judged.select("doc_id", "reject_score", "rejected")


def token_lengths(spark, folder, model="piece_bpe_32k.model", limit=4096):
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens.

    ``model`` is a SentencePiece file; a relative name is looked up in the folder TOKENIZER_DIR.
    """
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), model), "rb") as file:
        content = file.read()
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return token_counts.count_tokens(docs, content).withColumn("over_limit", F.col("n_tokens") > limit)
