"""Checking and profiling files once as they are delivered, with results that survive restarts."""

from pyspark.sql import functions as F

from vetta.model import CONTACT_FIELDS
from vetta.operators.engine import Evaluation, load_rules
from vetta.operators.stored_profiles import merged_profile, profile_parts
from vetta.plans.feed_quality import file_verdicts
from vetta.sources.contacts import feed_rows, loaded_files
from vetta.sources.tables import tables
from vetta.storage import process_new_files, read_or_empty, results_dir

HISTORY_SCHEMA = (
    "file_id bigint, feed_id bigint, rule_id string, row_count bigint, failure_count bigint, "
    "metric_value double, threshold double, passed boolean, error string"
)
PROFILE_SCHEMA = (
    "file_id bigint, column_name string, row_count bigint, null_count bigint, min_len int, max_len int, "
    "distinct_sketch binary, number_count bigint, rank_sketch binary, load int"
)


def incremental_file_checks(spark, base_dir, out_dir=None):
    """Judge the files delivered since the last run and add their verdicts to a history table.

    All new files are judged in one pass, each by statistics of its own rows,
    so the order of delivery changes nothing. A stopped run is repeated
    without duplicates.
    """
    contact_rows, delivered_files, rule_defs, feeds = tables(spark, base_dir, "contact_rows", "delivered_files", "rule_defs", "feeds")
    out_dir = out_dir or results_dir(spark, "incremental_file_checks", base_dir)
    columns = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]

    def judge(new):
        rows = feed_rows(contact_rows.join(new, "file_id", "left_semi"), delivered_files)
        return {"history": file_verdicts(Evaluation(rows, load_rules(rule_defs, feeds), key="file_id")).select(columns)}

    with_rows = loaded_files(delivered_files).join(contact_rows.select("file_id"), "file_id", "left_semi")
    process_new_files(with_rows, out_dir, judge)
    return read_or_empty(spark, f"{out_dir}/history", HISTORY_SCHEMA).select(columns)


def incremental_feed_profile(spark, base_dir, out_dir=None):
    """Each feed's column profile, added up from one stored profile per file.

    Only files delivered since the last run are read. Of the copies of a file
    the one delivered last counts; profiles of the others stay stored, unused.
    """
    contact_rows, delivered_files = tables(spark, base_dir, "contact_rows", "delivered_files")
    return feed_profile(contact_rows, delivered_files, out_dir or results_dir(spark, "incremental_feed_profile", base_dir))


def feed_profile(contact_rows, delivered_files, out_dir):
    """Profile the files that ``out_dir`` has no profile of, and merge the profiles of each feed's current files."""

    def profile_files(new):
        rows = contact_rows.join(new, "file_id", "left_semi")
        return {"profiles": profile_parts(rows, CONTACT_FIELDS, ["file_id"], numbers=("price", "quantity"))}

    files = loaded_files(delivered_files)
    process_new_files(files.join(contact_rows.select("file_id"), "file_id", "left_semi"), out_dir, profile_files)
    profiles = read_or_empty(contact_rows.sparkSession, f"{out_dir}/profiles", PROFILE_SCHEMA)
    loaded = files.join(profiles.select("file_id").distinct(), "file_id", "left_semi")
    last = loaded.groupBy("feed_id", "file_name").agg(F.max(F.struct("delivered_at", "file_id")).alias("last"))
    columns = ["feed_id", "column_name", "row_count", "null_count", "min_len", "max_len", "distinct_count", "median"]
    return merged_profile(profiles.join(last.select("feed_id", F.col("last.file_id").alias("file_id")), "file_id"), ["feed_id"]).select(columns)
