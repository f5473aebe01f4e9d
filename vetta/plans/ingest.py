"""Loading landing-zone files into contact records."""

from pyspark.sql import functions as F

from vetta.model import CONTACT_FIELDS
from vetta.operators.engine import Evaluation, load_rules
from vetta.plans.feed_quality import file_verdicts
from vetta.sources.contacts import loaded_files
from vetta.sources.landing import ingest_landing_files, parse_landing
from vetta.sources.tables import tables
from vetta.storage import cut_lineage, process_new_files, read_or_empty, results_dir


def contact_file_ingest(spark, base_dir, out_dir=None):
    """Parse every landing file by its own header and upsert its records, resuming where a run stopped.

    Returns the loaded rows: file_id, line_no and the nine contact fields.
    """
    csv_lines, delivered_files = tables(spark, base_dir, "csv_lines", "delivered_files")
    out_dir = out_dir or results_dir(spark, "contact_file_ingest", base_dir)
    rows, _ = ingest_landing_files(spark, csv_lines, delivered_files, out_dir)
    return rows.select(F.col("file_id").cast("bigint"), F.col("line_no").cast("bigint"), *CONTACT_FIELDS)


def ingest_quarantine_report(spark, base_dir, out_dir=None):
    """Quarantined landing records per file and reason, next to the records loaded from it.

    Runs (or resumes) the landing ingest, then counts its quarantine table:
    a whole file under 'bad_header' points at a broken sender, a few
    'field_count' records at a few bad lines. Columns: file_id, feed_id,
    reason, records, loaded_records.
    """
    csv_lines, delivered_files = tables(spark, base_dir, "csv_lines", "delivered_files")
    out_dir = out_dir or results_dir(spark, "contact_file_ingest", base_dir)
    rows, bad = ingest_landing_files(spark, csv_lines, delivered_files, out_dir)
    files = delivered_files.dropDuplicates(["file_id"]).select("file_id", "feed_id")
    loaded = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("loaded_records"))
    counts = bad.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(files, "file_id", "left").join(loaded, "file_id", "left").select(
        F.col("file_id").cast("bigint"),
        "feed_id",
        "reason",
        F.col("records").cast("bigint"),
        F.coalesce("loaded_records", F.lit(0)).cast("bigint").alias("loaded_records"),
    )


GATE_SCHEMA = "file_id bigint, feed_id bigint, records bigint, bad_records bigint, failed_rules array<string>, decision string"


def judge_landing_files(files, lines, rules, bad_share=0.05):
    """Decide per landing file whether its records may be loaded: ``(decisions, records of the files to load)``.

    Each file is judged alone by its feed's rules. A file without a usable record
    is rejected; one with more than ``bad_share`` bad records, or that fails a rule of
    high severity, is left for review; all others are loaded.
    """
    parsed, bad = parse_landing(lines.join(files.select("file_id"), "file_id", "left_semi"))
    rows = cut_lineage(parsed.join(files.select("file_id", "feed_id"), "file_id").withColumn("row_id", F.xxhash64("file_id", "line_no")))
    good = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    bad = bad.where("line_no > 1").groupBy("file_id").agg(F.count(F.lit(1)).alias("bad_records"))
    failed = file_verdicts(Evaluation(rows, rules, key="file_id")).where("not passed").groupBy("file_id").agg(
        F.array_sort(F.collect_list("rule_id")).alias("failed_rules"), F.bool_or(F.coalesce(F.col("severity") == "high", F.lit(False))).alias("grave")
    )
    found = files.select("file_id", "feed_id")
    for part in (good, bad, failed):
        found = found.join(part, "file_id", "left")
    records, spoiled = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("records", "bad_records"))
    review = (spoiled > bad_share * (records + spoiled)) | F.coalesce("grave", F.lit(False))
    decisions = found.select(
        "file_id",
        "feed_id",
        records.alias("records"),
        spoiled.alias("bad_records"),
        F.coalesce("failed_rules", F.array().cast("array<string>")).alias("failed_rules"),
        F.when(records == 0, "reject").when(review, "review").otherwise("load").alias("decision"),
    )
    decisions = cut_lineage(decisions)
    return decisions, rows.join(decisions.where("decision = 'load'").select("file_id"), "file_id", "left_semi").select("file_id", "line_no", *CONTACT_FIELDS)


def landing_file_gate(spark, base_dir, out_dir=None):
    """Judge each new landing file by its feed's rules before it is loaded, and load the sound ones only.

    The decisions go to ``out_dir/decisions``, the records of loaded files to
    ``out_dir/contacts``. A file counts as done once both are written, so a run that
    stops between verdict and load is repeated without duplicates.
    """
    csv_lines, delivered_files, rule_defs, feeds = tables(spark, base_dir, "csv_lines", "delivered_files", "rule_defs", "feeds")
    out_dir = out_dir or results_dir(spark, "landing_file_gate", base_dir)
    landing = loaded_files(delivered_files).where("zone = 'landing'")

    def judge(new):
        decisions, rows = judge_landing_files(landing.join(new, "file_id", "left_semi"), csv_lines, load_rules(rule_defs, feeds))
        return {"decisions": decisions, "contacts": rows}

    process_new_files(landing, out_dir, judge)
    columns = [c.split()[0] for c in GATE_SCHEMA.split(", ")]
    return read_or_empty(spark, f"{out_dir}/decisions", GATE_SCHEMA).select(columns)
