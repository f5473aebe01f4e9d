"""Applying a rule list to one table: audit table, failure counts, verdicts and review queue.

These are the single-table forms of the feed jobs. Every function takes the
table and a list of :class:`~vetta.operators.engine.Rule` records; the table
needs a ``row_id`` column that identifies a record (stored copies of a
record may repeat it). No rule is invented or skipped: every rule of the
list appears in the counts and verdicts, including rules with no failures
and rules that cannot run.
"""

from pyspark.sql import functions as F

from vetta.model import ROW_LEVEL_TYPES
from vetta.operators.engine import Evaluation, Rule, check_rule_list, rule_problems


def _evaluation(df, rules):
    check_rule_list(rules)
    rows = df.withColumn("feed_id", F.lit(0).cast("bigint"))
    checked = [Rule(**{**r.__dict__, "feed_id": 0, "problems": rule_problems(df, r)}) for r in rules]
    return Evaluation(rows, checked)


def flag_column(rule_id):
    """Name of the integer flag a row-level rule adds to the audit table."""
    return f"violation_{rule_id}"


def audit_rows(df, rules):
    """Every input row and column, plus ``violation_<rule_id>`` (1 or 0) per evaluable row-level rule.

    One projection adds all flags; a flag name already present in ``df`` is
    an error raised before any job runs.
    """
    ev = _evaluation(df, rules)
    ids = [r.rule_id for r in ev.rules.where("evaluable").select("rule_id", "rule_type").collect() if r.rule_type in ROW_LEVEL_TYPES]
    ids = [r.rule_id for r in rules if r.rule_id in set(ids)]
    clash = [flag_column(i) for i in ids if flag_column(i) in df.columns]
    if clash:
        raise ValueError(f"flag columns already in the table: {', '.join(clash)}")
    flagged = ev.flagged()
    return flagged.select(
        *[F.col("`" + c + "`") for c in df.columns],
        *[F.array_contains("failed_rules", i).cast("int").alias(flag_column(i)) for i in ids],
    )


def rule_verdicts(df, rules):
    """Per rule: category, type, severity, counts, metric, threshold, pass flag, recommended action and error."""
    ev = _evaluation(df, rules)
    stats = ev.group_stats()
    return ev.verdicts(ev.flagged(stats), None, stats).drop("feed_id")


def failure_counts(df, rules):
    """``rule_id, failure_count`` for every rule, NULL for rules that cannot run."""
    return rule_verdicts(df, rules).select("rule_id", "failure_count")


def review_queue(df, rules, key_cols=("row_id",)):
    """One row per offending record and broken row-level rule, with the record's keys, severity and action."""
    ev = _evaluation(df, rules)
    audit = ev.audit(carry=[c for c in key_cols if c != "row_id"])
    meta = ev.rules.select("rule_id", "severity", "recommended_action")
    entries = audit.select(*[F.col("`" + c + "`") for c in dict.fromkeys(["row_id", *key_cols])], F.explode("failed_rules").alias("rule_id"))
    return entries.join(meta, "rule_id")


def apply_dq_rules(df, rules):
    """Apply a rule list to a table: ``(audit table, per-rule verdicts)``."""
    return audit_rows(df, rules), rule_verdicts(df, rules)
