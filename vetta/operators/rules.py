"""Rule records: the current rule table and its validation.

A rule record names a feed, a rule id, a rule type, target columns,
parameters (``pattern``, ``min``, ``max``, ``inclusive``, ``cast``,
``method``, ``k``, ``op``), an optional SQL condition that is true for good
rows, a threshold on the violation ratio and a severity. Rule exports hold
every version of every rule; :func:`current_rule_set` keeps the newest
version and drops retired rules, and :func:`rule_set_validation` reports what
would keep a rule from being evaluated.
"""

from pyspark.sql import functions as F

from vetta.model import CAST_TYPES, CONTACT_FIELDS, RULE_TYPES, SEVERITIES


def param(name, params="params"):
    """First value of parameter ``name`` in an array<struct<name, value>> column, or NULL."""
    return F.get(F.transform(F.filter(F.col(params), lambda p: p["name"] == name), lambda p: p["value"]), 0)


def _newest(rule_defs):
    """The newest row per (feed_id, rule_id): highest version, then updated_at, then rule_key."""
    payload = F.struct(*[F.col(c) for c in rule_defs.columns]).alias("r")
    best = F.max(F.struct(F.col("version"), F.col("updated_at"), F.col("rule_key"), payload))
    return rule_defs.groupBy("feed_id", "rule_id").agg(best.alias("b")).select("b.r.*")


def newest_rules(rule_defs):
    """The newest version of every rule, retired ones included, severity and threshold normalised."""
    newest = _newest(rule_defs)
    default = F.when(F.col("rule_type") == "unique", F.lit(0.0)).otherwise(F.lit(0.05))
    return newest.withColumn("severity", F.lower(F.trim(F.col("severity")))).withColumn(
        "threshold", F.coalesce(F.col("threshold"), default)
    )


def current_rules_full(rule_defs):
    """The newest version of every rule that is not retired, with all fields."""
    return newest_rules(rule_defs).where(~F.coalesce(F.col("is_deleted"), F.lit(False)))


def current_rule_set(rule_defs):
    """The current rule table, one row per (feed_id, rule_id).

    Columns: feed_id, rule_id, rule_key, version, rule_type, target_columns,
    params, severity, threshold. The newest version wins (version, then
    updated_at, then rule_key); a retired newest version removes the rule.
    """
    return current_rules_full(rule_defs).select(
        "feed_id", "rule_id", "rule_key", "version", "rule_type", "target_columns", "params", "severity", "threshold"
    )


def upsert_rules(stored, new_defs):
    """Merge rule versions into a stored table (as from :func:`newest_rules`).

    Newer rows replace the stored version, older ones and repeats change
    nothing. Retired rules stay in the table, so that an older version that
    arrives late does not revive them; :func:`current_rules_full` of the
    result leaves them out.
    """
    return newest_rules(stored.select(new_defs.columns).unionByName(new_defs))


def _valid_regex(pattern):
    """True when ``pattern`` compiles as a Java regular expression (checked on the executors)."""
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return pattern.isNotNull() & compiled.isNotNull()


def rule_problems(rules, feeds, fields=CONTACT_FIELDS):
    """Every defect that makes a rule of a current rule table unevaluable or its severity unknown.

    One row per (feed_id, rule_id, problem); problems are unknown_severity,
    unknown_type, unknown_column, invalid_pattern, needs_cast and
    missing_condition.
    """
    expected = feeds.select("feed_id", F.col("expected_columns").alias("__expected"))
    known = F.array(*[F.lit(f) for f in fields])
    c = rules.join(expected, "feed_id", "left")
    bad_target = F.exists(
        F.col("target_columns"),
        lambda t: ~F.array_contains(known, t) | ~F.coalesce(F.array_contains(F.col("__expected"), t), F.lit(False)),
    )
    rt = F.col("rule_type")
    checks = [
        ("unknown_severity", ~F.coalesce(F.col("severity").isin(*SEVERITIES), F.lit(False))),
        ("unknown_type", ~F.coalesce(rt.isin(*RULE_TYPES), F.lit(False))),
        ("unknown_column", F.coalesce(bad_target, F.lit(True))),
        ("invalid_pattern", (rt == "regex") & ~_valid_regex(param("pattern"))),
        ("needs_cast", rt.isin(*CAST_TYPES) & param("cast").isNull()),
        ("missing_condition", (rt == "sql") & F.col("condition").isNull()),
    ]
    problems = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return c.select("feed_id", "rule_id", F.explode(problems).alias("problem"))


def rule_set_validation(rule_defs, feeds, fields=CONTACT_FIELDS):
    """:func:`rule_problems` of the current rules, and ``duplicate_definition`` for a version defined more than once."""
    cur = current_rules_full(rule_defs)
    copies = rule_defs.groupBy("feed_id", "rule_id", "version").agg(F.count(F.lit(1)).alias("__copies")).where("__copies > 1")
    doubled = cur.join(copies, ["feed_id", "rule_id", "version"]).select("feed_id", "rule_id", F.lit("duplicate_definition").alias("problem"))
    return rule_problems(cur, feeds, fields).unionByName(doubled)
