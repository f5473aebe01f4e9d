"""Quality runs over the contact tables: each feed's current rules applied to its rows.

Every job here takes a Spark session and the folder holding the tables, and
returns a DataFrame. Rows of a feed are the stored contact rows of files in
the delivery manifest; every stored copy of a repeated row counts.
"""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetta.model import CONTACT_FIELDS, ROW_LEVEL_TYPES
from vetta.operators import rules as rule_ops
from vetta.operators.engine import Evaluation, load_rules
from vetta.sources.contacts import feed_rows
from vetta.sources.tables import tables
from vetta.storage import results_dir, upsert_table, write_table

VERDICT_COLUMNS = [
    "feed_id",
    "rule_id",
    "rule_type",
    "severity",
    "row_count",
    "failure_count",
    "metric_value",
    "threshold",
    "passed",
    "error",
]


def _inputs(spark, base_dir):
    return tables(spark, base_dir, "contact_rows", "delivered_files", "rule_defs", "feeds")


def feed_evaluation(spark, base_dir, key="feed_id"):
    """Rows of every feed with the feed's current rules compiled against them."""
    contact_rows, delivered_files, rule_defs, feeds = _inputs(spark, base_dir)
    rows = feed_rows(contact_rows, delivered_files)
    return Evaluation(rows, load_rules(rule_defs, feeds), key=key)


def current_rule_set(spark, base_dir, out_dir=None):
    """Newest version of each feed's rules, retired ones removed, severities and thresholds normalised.

    The rule export is upserted into a stored current-rule table (under
    ``out_dir`` or the shared results folder): a newer version replaces a
    rule, and reapplying the same export changes nothing. Retired rules stay in
    the stored table, where they keep late older versions from coming back, and
    are left out of the result.
    """
    (rule_defs,) = tables(spark, base_dir, "rule_defs")
    out_dir = out_dir or results_dir(spark, "current_rule_set", base_dir)

    def merge(stored):
        return rule_ops.newest_rules(rule_defs) if stored is None else rule_ops.upsert_rules(stored, rule_defs)

    stored = upsert_table(spark, f"{out_dir}/current_rules", merge)
    return rule_ops.current_rules_full(stored).select(
        "feed_id", "rule_id", "rule_key", "version", "rule_type", "target_columns", "params", "severity", "threshold"
    )


def rule_set_validation(spark, base_dir):
    """Defects of the current rule set that make a rule unevaluable or ambiguous."""
    rule_defs, feeds = tables(spark, base_dir, "rule_defs", "feeds")
    return rule_ops.rule_set_validation(rule_defs, feeds)


def rule_coverage_report(spark, base_dir):
    """Per feed and promised column: how many current rules check it."""
    rule_defs, feeds = tables(spark, base_dir, "rule_defs", "feeds")
    cur = rule_ops.current_rule_set(rule_defs).select("feed_id", F.explode(F.array_distinct("target_columns")).alias("column_name"))
    counts = cur.groupBy("feed_id", "column_name").agg(F.count(F.lit(1)).alias("rule_count"))
    promised = feeds.select("feed_id", F.explode(F.array_distinct("expected_columns")).alias("column_name"))
    return promised.join(counts, ["feed_id", "column_name"], "left").select(
        "feed_id",
        "column_name",
        F.coalesce("rule_count", F.lit(0)).cast("bigint").alias("rule_count"),
        (F.coalesce("rule_count", F.lit(0)) > 0).alias("covered"),
    )


def audit_rows(spark, base_dir, out_dir=None):
    """Every contact row of every feed, with the sorted ids of the row-level rules it breaks.

    The audit table (with each record's stored copies) is written under
    ``out_dir`` or the shared results folder, replacing an earlier run over
    the same inputs, and returned from there.
    """
    ev = feed_evaluation(spark, base_dir)
    out_dir = out_dir or results_dir(spark, "audit_rows", base_dir)
    return write_table(ev.audit(), f"{out_dir}/audit").select("row_id", "feed_id", "failed_rules")


def rule_verdicts(spark, base_dir):
    """Per feed and current rule: rows, failures, metric, threshold, pass flag and error.

    Failures are counted from the flags of every stored row, so the count is
    a partial aggregate by (feed, rule) and no row is shuffled.
    """
    ev = feed_evaluation(spark, base_dir)
    stats = ev.group_stats()
    return ev.verdicts(ev.flagged(stats), None, stats).select(VERDICT_COLUMNS)


def failure_counts(spark, base_dir):
    """Failure count of every current rule of every feed, NULL for rules that cannot run."""
    return rule_verdicts(spark, base_dir).select("feed_id", "rule_id", "failure_count")


def apply_dq_rules(spark, base_dir, out_dir=None):
    """Validate the rule set, write the audit table and the per-rule summary, return the summary.

    Results go to ``out_dir`` (by default a folder under the shared
    checkpoint folder derived from the inputs), overwriting an earlier run
    over the same inputs. The audit table is written once and the summary is
    counted from it, so the rows are scanned and flagged a single time.
    """
    out_dir = out_dir or results_dir(spark, "apply_dq_rules", base_dir)
    ev = feed_evaluation(spark, base_dir)
    stats = ev.group_stats()
    audit = write_table(ev.audit(stats), f"{out_dir}/audit")
    summary = ev.verdicts(audit, None, stats).select(VERDICT_COLUMNS)
    return write_table(summary, f"{out_dir}/summary")


def review_queue(spark, base_dir):
    """One entry per offending record and broken row-level rule, with severity and action."""
    ev = feed_evaluation(spark, base_dir)
    return _review_queue(ev, ev.audit())


def _review_queue(ev, audit):
    rules = ev.rules.select("feed_id", "rule_id", "severity", "recommended_action")
    entries = audit.select("row_id", "feed_id", "file_id", F.explode("failed_rules").alias("rule_id"))
    return entries.join(rules, ["feed_id", "rule_id"]).select(
        "row_id", "rule_id", "feed_id", "file_id", "severity", "recommended_action"
    )


def review_queue_by_severity(spark, base_dir):
    """Review-queue size per feed and severity: entries and distinct records."""
    q = review_queue(spark, base_dir)
    return q.groupBy("feed_id", "severity").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("row_id").alias("records")
    )


def failure_examples_per_rule(spark, base_dir, k=5):
    """The ``k`` smallest offending row ids per feed and rule, with the value of the rule's first target."""
    ev = feed_evaluation(spark, base_dir)
    audit = ev.audit()
    rules = ev.rules.select("feed_id", "rule_id", "first_target")
    entries = audit.select("row_id", "feed_id", F.explode("failed_rules").alias("rule_id"))
    w = Window.partitionBy("feed_id", "rule_id").orderBy("row_id")
    top = entries.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    rows = ev.rows.select("row_id", *CONTACT_FIELDS).dropDuplicates(["row_id"])
    value = F.lit(None).cast("string")
    for c in CONTACT_FIELDS:
        value = F.when(F.col("first_target") == c, F.col(c)).otherwise(value)
    return (
        top.join(rules, ["feed_id", "rule_id"])
        .join(rows, "row_id")
        .select("feed_id", "rule_id", F.col("rank").cast("int").alias("rank"), "row_id", value.alias("value"))
    )


def feed_quality_scorecard(spark, base_dir):
    """One line per feed: rules defined, evaluable and passed, and the share of records flagged."""
    contact_rows, delivered_files, rule_defs, feeds = _inputs(spark, base_dir)
    ev = Evaluation(feed_rows(contact_rows, delivered_files), load_rules(rule_defs, feeds))
    stats = ev.group_stats()
    audit = ev.audit(stats)
    v = ev.verdicts(audit, None, stats)
    by_rule = v.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("error").isNull()).alias("evaluated"),
        F.count_if(F.col("passed")).alias("passed"),
    )
    by_row = audit.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.size("failed_rules") > 0).alias("flagged_rows")
    )
    z = F.lit(0).cast("bigint")
    return (
        feeds.select("feed_id")
        .join(by_rule, "feed_id", "left")
        .join(by_row, "feed_id", "left")
        .select(
            "feed_id",
            F.coalesce("rules", z).alias("rules"),
            F.coalesce("evaluated", z).alias("evaluated"),
            F.coalesce("passed", z).alias("passed"),
            F.try_divide(F.col("passed"), F.col("evaluated")).cast("double").alias("pass_share"),
            F.coalesce("rows", z).alias("rows"),
            F.coalesce("flagged_rows", z).alias("flagged_rows"),
            F.try_divide(F.col("flagged_rows"), F.col("rows")).cast("double").alias("flagged_share"),
        )
    )


def quarantine_bad_rows(spark, base_dir, out_dir=None):
    """Rows breaking a high-severity row-level rule, with the sorted ids of those rules.

    Writes the clean and the quarantined row ids as two disjoint tables
    (under ``out_dir`` or the shared results folder) and returns the quarantine.
    """
    ev = feed_evaluation(spark, base_dir)
    high = ev.rules.where(F.col("evaluable") & (F.col("severity") == "high") & F.col("rule_type").isin(*ROW_LEVEL_TYPES))
    high = high.groupBy("feed_id").agg(F.collect_set("rule_id").alias("high"))
    reasons = F.array_sort(F.array_distinct(F.array_intersect("failed_rules", F.coalesce("high", F.array().cast("array<string>")))))
    audit = ev.audit().join(high, "feed_id", "left").withColumn("reasons", reasons).drop("high")
    out_dir = out_dir or results_dir(spark, "quarantine_bad_rows", base_dir)
    audit.cache()
    try:
        bad = F.size("reasons") > 0
        write_table(audit.where(~bad).select("row_id", "feed_id", "file_id"), f"{out_dir}/clean")
        return write_table(audit.where(bad).select("row_id", "file_id", "reasons"), f"{out_dir}/quarantine")
    finally:
        audit.unpersist()


def feed_daily_failure_trend(spark, base_dir):
    """Row-level failures per feed, business date of the delivering file and rule."""
    ev = feed_evaluation(spark, base_dir)
    flagged = ev.flagged()
    days = flagged.groupBy("feed_id", "business_date").agg(F.count(F.lit(1)).alias("row_count"))
    fails = (
        flagged.select("feed_id", "business_date", F.explode("failed_rules").alias("rule_id"))
        .groupBy("feed_id", "business_date", "rule_id")
        .agg(F.count(F.lit(1)).alias("failure_count"))
    )
    rules = ev.rules.where(F.col("evaluable") & F.col("rule_type").isin(*ROW_LEVEL_TYPES))
    return (
        days.join(rules.select("feed_id", "rule_id"), "feed_id")
        .join(fails, ["feed_id", "business_date", "rule_id"], "left")
        .select(
            "feed_id",
            "business_date",
            "rule_id",
            F.col("row_count").cast("bigint").alias("row_count"),
            F.coalesce("failure_count", F.lit(0)).cast("bigint").alias("failure_count"),
            (F.coalesce("failure_count", F.lit(0)) / F.col("row_count")).alias("failure_ratio"),
        )
    )


def file_verdicts(ev):
    """Verdicts with each file judged alone against its feed's rules (``ev`` keyed by file_id)."""
    stats = ev.group_stats()
    groups = ev.rows.select("file_id", "feed_id").distinct()
    return ev.verdicts(ev.flagged(stats), groups, stats)


def verdicts_per_file(spark, base_dir):
    """Rule verdicts per delivered file; statistics are computed within each file."""
    ev = feed_evaluation(spark, base_dir, key="file_id")
    return file_verdicts(ev).select(
        "file_id", "feed_id", "rule_id", "row_count", "failure_count", "metric_value", "threshold", "passed", "error"
    )


def previous_files(contact_rows, delivered_files):
    """Each loaded file with the file of the same feed delivered just before it."""
    from vetta.sources.contacts import loaded_files

    with_rows = contact_rows.select("file_id").distinct()
    files = loaded_files(delivered_files).join(with_rows, "file_id").select("file_id", "feed_id", "delivered_at")
    w = Window.partitionBy("feed_id").orderBy("delivered_at", "file_id")
    return files.withColumn("prev_file_id", F.lag("file_id").over(w)).where(F.col("prev_file_id").isNotNull())


def verdict_changes_between_files(spark, base_dir):
    """Rules whose verdict differs between a feed's consecutive loaded files."""
    contact_rows, delivered_files, rule_defs, feeds = _inputs(spark, base_dir)
    ev = Evaluation(feed_rows(contact_rows, delivered_files), load_rules(rule_defs, feeds), key="file_id")
    v = file_verdicts(ev).where(F.col("error").isNull() & F.col("passed").isNotNull()).select("file_id", "rule_id", "passed")
    pairs = previous_files(contact_rows, delivered_files).select("file_id", "prev_file_id", "feed_id")
    prev = v.select(F.col("file_id").alias("prev_file_id"), "rule_id", F.col("passed").alias("prev_passed"))
    return (
        pairs.join(v, "file_id")
        .join(prev, ["prev_file_id", "rule_id"])
        .where(F.col("passed") != F.col("prev_passed"))
        .select("file_id", "prev_file_id", "rule_id", "feed_id", "passed", "prev_passed")
    )


def rule_dry_run(spark, base_dir, n=20):
    """Every current rule tried on each feed's first ``n`` rows by row_id.

    Broken rules are reported one by one with their problems; the others
    are evaluated on the sample alone (statistics included). The ranking
    window is limited to ``n`` rows per feed, which Spark applies within each
    task before the shuffle, so a large feed never moves whole.
    """
    contact_rows, delivered_files, rule_defs, feeds = _inputs(spark, base_dir)
    rows = feed_rows(contact_rows, delivered_files)
    w = Window.partitionBy("feed_id").orderBy("row_id")
    sample = rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")
    ev = Evaluation(sample, load_rules(rule_defs, feeds))
    stats = ev.group_stats()
    v = ev.verdicts(ev.flagged(stats), None, stats)
    return v.select(
        "feed_id",
        "rule_id",
        F.col("error").isNull().alias("success"),
        "error",
        F.col("failure_count").alias("sample_failures"),
    )


# ----- DuckDB statements of the same results, used as test oracles ---------------------

CURRENT_RULES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY feed_id, rule_id ORDER BY version DESC, updated_at DESC, rule_key DESC) AS rk FROM rule_defs)
SELECT feed_id, rule_id, rule_key, version, rule_type, target_columns, params, lower(trim(severity)) AS severity,
       coalesce(threshold, CASE WHEN rule_type = 'unique' THEN 0.0 ELSE 0.05 END) AS threshold
FROM r WHERE rk = 1 AND NOT is_deleted
"""

RULE_COVERAGE_SQL = f"""
WITH cur AS ({CURRENT_RULES_SQL}),
t AS (SELECT feed_id, unnest(list_distinct(target_columns)) AS column_name FROM cur),
c AS (SELECT feed_id, column_name, count(*) AS n FROM t GROUP BY 1, 2),
p AS (SELECT DISTINCT feed_id, unnest(expected_columns) AS column_name FROM feeds)
SELECT p.feed_id, p.column_name, CAST(coalesce(n, 0) AS BIGINT) AS rule_count, coalesce(n, 0) > 0 AS covered
FROM p LEFT JOIN c USING (feed_id, column_name)
"""
