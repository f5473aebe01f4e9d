"""Rule evaluation: from rule records to flags, failure counts and verdicts.

Rules are data. Many feeds share few definitions (a type, its targets and its
parameters), so only the distinct definitions are compiled into Spark ``Column``
expressions. Each feed's rules are joined to its rows as a list that names the
rules behind every definition, and a row is judged by its feed's definitions
alone. The number of rules is not limited. Rows are evaluated in groups (one
feed, or one file).

Statistics that a rule needs from its whole group (dominant shapes,
quartiles, means, distinct tuples, correlations) are computed first, as
aggregates keyed by the group. Each aggregate is partial (map-side) and the
result holds one row per group, which is joined back to the rows; adaptive
execution broadcasts it while it is small.

Semantics shared by all checks: a condition is true for a good row; a
row-level rule whose condition is NULL (missing or uncastable values) does
not flag the row, while NaN fails numeric checks. Uniqueness counts rows
beyond the first per distinct target tuple, NULL being a value like any
other. Correlation fails as one failure when Pearson's coefficient leaves
its band; an undefined coefficient passes.
"""

from dataclasses import dataclass, field
from datetime import date

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    SparkRuntimeException,
)
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetta.functions.columns import CASTS, cast_text, col, is_nan, shape
from vetta.model import CAST_TYPES, ROW_LEVEL_TYPES, RULE_TYPES, SEVERITIES, default_threshold
from vetta.operators.profile import dominant_shapes, value_counts
from vetta.operators.quantiles import quartiles
from vetta.operators.skew import salted_join
from vetta.storage import cut_lineage
from vetta.operators.rules import current_rules_full, rule_set_validation

# Largest number of groups (feeds or files) whose statistics are broadcast to every task.
BROADCAST_GROUPS = 100_000

_OPS = {
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "=": lambda a, b: a == b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<>": lambda a, b: a != b,
}


@dataclass(frozen=True)
class Rule:
    """One current rule, with the problems that validation found for it."""

    feed_id: int
    rule_id: str
    rule_type: str
    targets: tuple
    params: dict = field(default_factory=dict, hash=False, compare=False)
    condition: str = None
    severity: str = None
    threshold: float = None
    problems: tuple = ()
    rule_key: int = None
    recommended_action: str = None
    rule_category: str = None

    def __post_init__(self):
        if self.threshold is None:
            object.__setattr__(self, "threshold", default_threshold(self.rule_type))

    @property
    def evaluable(self):
        return not (set(self.problems) - {"duplicate_definition"})

    @property
    def error(self):
        return ",".join(sorted(self.problems)) if not self.evaluable else None

    @property
    def cast(self):
        return self.params.get("cast")

    def number(self, name, default=None):
        v = self.params.get(name)
        try:
            return float(v) if v is not None else default
        except ValueError:
            return default


RULE_FIELDS = (
    "feed_id bigint, rule_id string, rule_category string, rule_type string, severity string, threshold double, "
    "recommended_action string, rule_key bigint, first_target string, error string, evaluable boolean"
)


@dataclass(frozen=True)
class RuleSet:
    """Rules as a table (``RULE_FIELDS`` and the number of each evaluable rule's ``definition``), and the definitions."""

    frame: object
    definitions: tuple

    @staticmethod
    def of(spark, rules):
        """The rule set of a list of :class:`Rule` records."""
        numbers, data = {}, []
        for r in rules:
            key = (r.rule_type, r.targets, tuple(sorted(r.params.items())), r.condition)
            number = numbers.setdefault(key, len(numbers)) if r.evaluable else None
            threshold = float(r.threshold) if r.threshold is not None else None
            first = r.targets[0] if r.targets else None
            data.append((r.feed_id, r.rule_id, r.rule_category, r.rule_type, r.severity, threshold, r.recommended_action, r.rule_key, first, r.error, r.evaluable, number))
        definitions = tuple(Rule(None, str(i), t, targets, dict(params), condition) for (t, targets, params, condition), i in numbers.items())
        return RuleSet(spark.createDataFrame(data, RULE_FIELDS + ", definition int"), definitions)


def rule_set(rules):
    """The rule set of a table of current rules with their ``problems`` (an array or NULL).

    The table stays distributed; the driver reads the distinct definitions only.
    """
    text = F.to_json(F.struct("rule_type", "target_columns", "params", "condition"))
    hard = F.array_sort(F.array_distinct(F.coalesce("problems", F.array().cast("array<string>"))))
    evaluable = F.size(F.array_remove(hard, "duplicate_definition")) == 0
    known = rules.columns
    fields = {
        "rule_category": F.col("rule_category") if "rule_category" in known else F.lit(None).cast("string"),
        "recommended_action": F.col("recommended_action") if "recommended_action" in known else F.lit(None).cast("string"),
        "rule_key": F.col("rule_key") if "rule_key" in known else F.lit(None).cast("bigint"),
        "first_target": F.get("target_columns", F.lit(0)),
        "error": F.when(~evaluable, F.array_join(hard, ",")),
        "evaluable": evaluable,
    }
    names = [f.split()[0] for f in RULE_FIELDS.split(", ")]
    table = rules.select(*[fields.get(n, F.col(n)).alias(n) for n in names], F.when(evaluable, text).alias("text"), "target_columns", "params", "condition")
    table = cut_lineage(table)
    distinct = table.where("evaluable").groupBy("text").agg(*[F.any_value(c).alias(c) for c in ("rule_type", "target_columns", "params", "condition")])
    definitions, numbers = [], []
    for r in distinct.orderBy("text").collect():
        params = {}
        for p in r["params"] or []:
            params.setdefault(p["name"], p["value"])
        numbers.append((r["text"], len(definitions)))
        definitions.append(Rule(None, str(len(definitions)), r["rule_type"], tuple(r["target_columns"] or ()), params, r["condition"]))
    numbers = rules.sparkSession.createDataFrame(numbers, "text string, definition int")
    return RuleSet(table.join(numbers, "text", "left").select(*names, "definition"), tuple(definitions))


def load_rules(rule_defs, feeds):
    """The current rules with their validation problems, as a :class:`RuleSet`."""
    return checked_rules(current_rules_full(rule_defs), rule_set_validation(rule_defs, feeds))


def checked_rules(rules, problems):
    """The :class:`RuleSet` of a rule table and the rows of its problems."""
    found = problems.groupBy("feed_id", "rule_id").agg(F.collect_list("problem").alias("problems"))
    return rule_set(rules.join(found, ["feed_id", "rule_id"], "left"))


def _numeric(c, cast):
    v = cast_text(c, cast)
    return F.unix_date(v).cast("double") if cast == "date" else v.cast("double")


def _bound_literal(text, cast):
    if text is None:
        return None
    if cast == "date":
        return F.to_date(F.lit(text))
    try:
        return F.lit(float(text))
    except ValueError:
        return None


class Evaluation:
    """Rules applied to a set of rows grouped by ``key`` ('feed_id' or 'file_id').

    ``rows`` must carry ``row_id``, ``feed_id``, the key and the rule targets.
    ``rules`` is a :class:`RuleSet` or a list of :class:`Rule` records.
    """

    def __init__(self, rows, rules, key="feed_id"):
        self.rows = rows
        self.key = key
        self.spark = rows.sparkSession
        found = rules if isinstance(rules, RuleSet) else RuleSet.of(self.spark, rules)
        self.rules, self.definitions = found.frame, found.definitions
        of_type = lambda *types: [(i, d) for i, d in enumerate(self.definitions) if d.rule_type in types]
        self.row_level = of_type(*ROW_LEVEL_TYPES)
        self.shape_cols = sorted({t for _, d in of_type("format") for t in d.targets})
        self.outlier_specs = sorted({self._spec(d) for _, d in of_type("outlier")}, key=str)
        self.correlated, self.unique = of_type("correlation_check"), of_type("unique")

    @staticmethod
    def _spec(d):
        return d.targets[0], d.cast, (d.params.get("method") or "iqr").lower()

    def judged_rows(self):
        """The rows with ``__ids``: for each definition the ids of the rules behind it in the row's feed, or NULL.

        One row per feed is joined. Up to ``BROADCAST_GROUPS`` feeds are broadcast;
        beyond that the join is salted.
        """
        if getattr(self, "_judged", None) is None:
            ids = self.rules.where("evaluable").groupBy("feed_id", "definition").agg(F.array_sort(F.collect_list("rule_id")).alias("ids"))
            ids = ids.groupBy("feed_id").agg(F.map_from_entries(F.collect_list(F.struct("definition", "ids"))).alias("ids"))
            places = F.sequence(F.lit(0), F.lit(max(len(self.definitions) - 1, 0)))
            ids = cut_lineage(ids.select("feed_id", F.transform(places, lambda i: F.try_element_at("ids", i)).alias("__ids")))
            if self.rows.isStreaming or ids.count() <= BROADCAST_GROUPS:
                self._judged = self.rows.join(F.broadcast(ids), "feed_id", "left")
            else:
                self._judged = salted_join(self.rows, ids, "feed_id", "row_id", how="left")
        return self._judged

    @staticmethod
    def _ids(i):
        return F.get("__ids", F.lit(i))

    # ----- statistics -------------------------------------------------------------

    def _outlier_cols(self, i):
        return f"__o{i}_a", f"__o{i}_b"

    def group_stats(self):
        """One row per group: row count, outlier statistics, correlations and dominant shapes.

        The result is small (one row per group) and is used by the flags, the
        hot-group list and the verdicts alike, so it is computed once, eagerly,
        and checkpointed to the shared checkpoint folder; later references read
        that small copy.
        """
        if getattr(self, "_stats", None) is None:
            self._stats = cut_lineage(self._group_stats())
        return self._stats

    def _group_stats(self):
        k = self.key
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, (c, cast, method) in enumerate(self.outlier_specs):
            if method == "zscore":
                x = _numeric(c, cast)
                x = F.when(~is_nan(x), x)
                aggs += [f(x).alias(n) for f, n in zip((F.avg, F.stddev_samp), self._outlier_cols(i), strict=True)]
        for j, r in self.correlated:
            x, y = _numeric(r.targets[0], r.cast), _numeric(r.targets[1], r.cast)
            ok = self._ids(j).isNotNull() & x.isNotNull() & y.isNotNull() & ~is_nan(x) & ~is_nan(y)
            xm, ym = F.when(ok, x), F.when(ok, y)
            aggs += [
                F.count(xm).alias(f"__c{j}_n"),
                F.covar_pop(xm, ym).alias(f"__c{j}_cov"),
                F.stddev_pop(xm).alias(f"__c{j}_sx"),
                F.stddev_pop(ym).alias(f"__c{j}_sy"),
            ]
        stats = (self.judged_rows() if self.correlated else self.rows).groupBy(k).agg(*aggs)
        measured = [(i, c, cast) for i, (c, cast, method) in enumerate(self.outlier_specs) if method != "zscore"]
        text = [c for c in sorted({*self.shape_cols, *[c for _, c, _ in measured]}) if isinstance(self.rows.schema[c].dataType, T.StringType)]
        # Shapes and quartiles both start from one count per text value, so each value is read and cast once.
        counts = value_counts(self.rows, text, [k]) if text else None
        if measured:
            stats = stats.join(self._quartiles(measured, text, counts), k, "left")
        if self.shape_cols:
            counts = counts if set(self.shape_cols) <= set(text) else None
            dom = dominant_shapes(self.rows, self.shape_cols, keys=[k], counts=counts)
            wide = dom.groupBy(k).agg(
                *[F.max(F.when(F.col("column_name") == c, F.col("dominant_shape"))).alias(f"__s{i}") for i, c in enumerate(self.shape_cols)]
            )
            stats = stats.join(wide, k, "left")
        return stats

    def _quartiles(self, measured, text, counts):
        """Quartiles per group of the numbered columns ``measured``, from counted values."""
        k, parts = self.key, []
        counted = [(i, c, cast) for i, c, cast in measured if c in text]
        typed = [(i, c, cast) for i, c, cast in measured if c not in text]
        if counted:
            pairs = [F.when(F.col("column_name") == c, F.struct(F.lit(i).alias("i"), _numeric("value", cast).alias("x"))) for i, c, cast in counted]
            parts.append(counts.select(k, "count", F.inline(F.array_compact(F.array(*pairs)))))
        if typed:
            pairs = F.array(*[F.struct(F.lit(i).alias("i"), _numeric(c, cast).alias("x")) for i, c, cast in typed])
            parts.append(self.rows.select(k, F.lit(1).cast("bigint").alias("count"), F.inline(pairs)))
        values = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = values.where(F.col("x").isNotNull() & ~is_nan(F.col("x"))).groupBy(k, "i", "x").agg(F.sum("count").alias("n"))
        found = quartiles(values, [k, "i"], self.rows.count())
        wide = []
        for i, _, _ in measured:
            q = F.max(F.when(F.col("i") == i, F.col("q")))
            wide += [q[n].alias(name) for n, name in enumerate(self._outlier_cols(i))]
        return found.groupBy(k).agg(*wide)

    def correlations(self, stats):
        """Per (group, correlation definition): coefficient and failure (0 or 1)."""
        parts = []
        for j, r in self.correlated:
            n, cov, sx, sy = (F.col(f"__c{j}_{s}") for s in ("n", "cov", "sx", "sy"))
            coef = F.when((n >= 2) & (sx != 0) & (sy != 0), cov / (sx * sy))
            lo, hi = r.number("min", -1.0), r.number("max", 1.0)
            fail = F.when(coef.isNotNull() & ((coef < lo) | (coef > hi)), 1).otherwise(0)
            parts.append(F.struct(F.lit(j).alias("definition"), coef.alias("coefficient"), fail.alias("__cf")))
        return stats.select(self.key, F.inline(F.array(*parts)))

    def unique_counts(self):
        """Per (group, uniqueness definition): rows minus distinct target tuples."""
        tuples = [F.when(self._ids(j).isNotNull(), F.struct(F.lit(j).alias("definition"), F.array(*[col(t).cast("string") for t in r.targets]).alias("tuple"))) for j, r in self.unique]
        exploded = self.judged_rows().select(self.key, F.inline(F.array_compact(F.array(*tuples))))
        per_tuple = exploded.groupBy(self.key, "definition", "tuple").agg(F.count(F.lit(1)).alias("n"))
        return per_tuple.groupBy(self.key, "definition").agg((F.sum("n") - F.count(F.lit(1))).alias("__uq"))

    # ----- row flags ---------------------------------------------------------------

    def _good(self, r):
        """Condition true for a good row under rule ``r``; NULL means no verdict (passes)."""
        t = r.rule_type
        if t == "not_null":
            cond = F.lit(True)
            for c in r.targets:
                cond = cond & col(c).isNotNull()
            return cond
        if t == "regex":
            pat = r.params.get("pattern")
            cond = F.lit(True)
            for c in r.targets:
                cond = cond & F.coalesce(col(c).rlike(pat), F.lit(True))
            return cond
        if t == "format":
            cond = F.lit(True)
            for c in r.targets:
                s = F.col(f"__s{self.shape_cols.index(c)}")
                cond = cond & F.coalesce(shape(col(c)) == s, F.lit(True))
            return cond
        if t == "range_check":
            lo, hi = _bound_literal(r.params.get("min"), r.cast), _bound_literal(r.params.get("max"), r.cast)
            strict = (r.params.get("inclusive") or "true").strip().lower() == "false"
            cond = F.lit(True)
            for c in r.targets:
                v = cast_text(c, r.cast)
                ok = F.lit(True)
                if lo is not None:
                    ok = ok & ((v > lo) if strict else (v >= lo))
                if hi is not None:
                    ok = ok & ((v < hi) if strict else (v <= hi))
                if r.cast == "double":
                    ok = ~is_nan(v) & ok
                cond = cond & F.when(v.isNull(), True).otherwise(F.coalesce(ok, F.lit(True)))
            return cond
        if t == "outlier":
            method = self._spec(r)[2]
            a, b = (F.col(n) for n in self._outlier_cols(self.outlier_specs.index(self._spec(r))))
            v = _numeric(r.targets[0], r.cast)
            if method == "zscore":
                kk = r.number("k", 3.0)
                inside = F.abs(v - a) <= F.lit(kk) * b
            else:
                kk = r.number("k", 1.5)
                iqr = b - a
                inside = (v >= a - F.lit(kk) * iqr) & (v <= b + F.lit(kk) * iqr)
            return F.when(v.isNull(), True).when(is_nan(v), False).otherwise(F.coalesce(inside, F.lit(True)))
        if t == "cross_column":
            op = _OPS.get((r.params.get("op") or ">").strip())
            a, b = cast_text(r.targets[0], r.cast), cast_text(r.targets[1], r.cast)
            if r.cast == "double":
                return F.when(a.isNull() | b.isNull(), True).otherwise(op(a, b) & ~is_nan(a) & ~is_nan(b))
            # A comparison with a missing value is NULL, which passes; so each value is cast once.
            return F.coalesce(op(a, b), F.lit(True))
        if t == "sql":
            return F.expr(r.condition)
        raise ValueError(f"rule {r.rule_id} of feed {r.feed_id}: {t} is not a row-level type")

    def _unclear(self, r):
        """Whether rule ``r`` can't judge a row: a value is missing or has no number or date, or the condition is NULL."""
        if r.rule_type == "sql":
            return F.expr(r.condition).isNull()
        values = [cast_text(t, r.cast if r.rule_type in CAST_TYPES else None) for t in r.targets]
        return F.exists(F.array(*[v.isNull() for v in values]), lambda missing: missing)

    def failed_rules_column(self, strict=False):
        """Sorted array of the row-level rule ids of the row's feed that the row breaks.

        With ``strict`` a row also breaks a rule that can't judge it.
        """
        bad = []
        for i, r in self.row_level:
            fails = ~F.coalesce(self._good(r), F.lit(True))
            bad.append(F.when(self._ids(i).isNotNull() & ((fails | self._unclear(r)) if strict else fails), self._ids(i)))
        return F.array_sort(F.flatten(F.array_compact(F.array(*bad)))) if bad else F.array().cast("array<string>")

    def hot_groups(self, stats, min_rows=100_000, max_hot=10_000):
        """Groups holding more than ``max(min_rows, rows / max_hot)`` rows, read off the statistics."""
        total = stats.agg(F.sum("__rows")).scalar()
        return stats.where(F.col("__rows") > F.greatest(F.lit(min_rows), total / F.lit(max_hot))).select(self.key)

    def flagged(self, stats=None, strict=False):
        """The rows with a ``failed_rules`` column (statistics joined in, then dropped).

        ``strict`` adds ``unclear_or_failed``, which also names the rules that can't judge the row.

        The statistics hold one row per group. Up to ``BROADCAST_GROUPS``
        groups (checked on the materialised statistics) they are broadcast, so
        the rows are not shuffled at all; beyond that they are joined with a
        salted join, so a feed or file holding a third of the rows is still
        spread over many tasks.
        """
        stats = self.group_stats() if stats is None else stats
        needs = [c for c in stats.columns if c.startswith("__o") or c.startswith("__s")]
        if needs:
            small = stats.select(self.key, *needs)
            if stats.count() <= BROADCAST_GROUPS:
                base = self.judged_rows().join(F.broadcast(small), self.key, "left")
            else:
                base = salted_join(self.judged_rows(), small, self.key, "row_id", how="left", hot=self.hot_groups(stats))
        else:
            base = self.judged_rows()
        out = base.withColumn("failed_rules", self.failed_rules_column())
        if strict:
            out = out.withColumn("unclear_or_failed", self.failed_rules_column(strict=True))
        return out.drop("__ids", *needs)

    def audit(self, stats=None, carry=("feed_id", "file_id")):
        """One row per distinct row_id: its group, ``failed_rules`` and ``copies`` (stored repeats).

        Repeated rows are exact copies, so one shuffle by row_id both
        deduplicates the audit table and keeps the weight every count needs.
        """
        keep = [c for c in dict.fromkeys([self.key, *carry]) if c in self.rows.columns]
        f = self.flagged(stats)
        return f.groupBy("row_id").agg(
            *[F.any_value(c).alias(c) for c in keep],
            F.any_value("failed_rules").alias("failed_rules"),
            F.count(F.lit(1)).alias("copies"),
        )

    # ----- counts and verdicts -------------------------------------------------------

    def verdicts(self, flagged, groups, stats=None):
        """One row per (group, rule of its feed): counts, metric, pass flag and error, with the rule's category and action.

        ``groups`` has one row per evaluated group: the key, and feed_id when
        the key is not the feed. ``flagged`` is the output of :meth:`flagged`
        (every stored row) or of :meth:`audit` (weighted by ``copies``).
        """
        k = self.key
        stats = self.group_stats() if stats is None else stats
        pairs = self.rules if k == "feed_id" else groups.select(k, "feed_id").join(self.rules, "feed_id")
        rowcounts = stats.select(k, F.col("__rows").alias("row_count"))
        weight = F.col("copies") if "copies" in flagged.columns else F.lit(1)
        fails = (
            flagged.select(k, F.explode("failed_rules").alias("rule_id"), weight.alias("__w"))
            .groupBy(k, "rule_id")
            .agg(F.sum("__w").alias("__rl"))
        )
        out = pairs.join(rowcounts, k, "left").join(fails, [k, "rule_id"], "left")
        if self.unique:
            out = out.join(self.unique_counts(), [k, "definition"], "left")
        else:
            out = out.withColumn("__uq", F.lit(None).cast("bigint"))
        if self.correlated:
            out = out.join(self.correlations(stats), [k, "definition"], "left")
        else:
            out = out.withColumn("coefficient", F.lit(None).cast("double")).withColumn("__cf", F.lit(None).cast("int"))
        rt = F.col("rule_type")
        n = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
        fc = (
            F.when(~F.col("evaluable"), F.lit(None))
            .when(rt == "unique", F.coalesce(F.col("__uq"), F.lit(0)))
            .when(rt == "correlation_check", F.coalesce(F.col("__cf"), F.lit(0)))
            .otherwise(F.coalesce(F.col("__rl"), F.lit(0)))
            .cast("bigint")
        )
        out = out.withColumn("row_count", n).withColumn("failure_count", fc)
        metric = (
            F.when(~F.col("evaluable"), F.lit(None))
            .when(rt == "correlation_check", F.col("coefficient"))
            .otherwise(F.try_divide(F.col("failure_count"), F.col("row_count")))
            .cast("double")
        )
        passed = (
            F.when(~F.col("evaluable"), F.lit(None))
            .when(rt == "correlation_check", F.col("failure_count") == 0)
            .when(F.col("row_count") == 0, F.lit(True))
            .otherwise(F.col("metric_value") <= F.col("threshold"))
        )
        out = out.withColumn("metric_value", metric).withColumn("passed", passed)
        lead = [k] if k == "feed_id" else [k, "feed_id"]
        return out.select(
            *lead,
            "rule_id",
            "rule_category",
            "rule_type",
            "severity",
            "row_count",
            "failure_count",
            "metric_value",
            "threshold",
            "passed",
            "recommended_action",
            "error",
        )


def apply_rules(df, rules, key_value=0):
    """Apply rules to one table: ``(audit, verdicts)``.

    ``df`` needs a unique-per-record ``row_id`` column (copies of a record
    may repeat it). ``rules`` are :class:`Rule` objects, whatever their
    feed_id; they are evaluated together as one group. audit has row_id and
    failed_rules; verdicts has the columns of :meth:`Evaluation.verdicts`.
    """
    check_rule_list(rules)
    rows = df.withColumn("feed_id", F.lit(key_value).cast("bigint"))
    rules = [Rule(**{**r.__dict__, "feed_id": key_value}) for r in rules]
    ev = Evaluation(rows, rules)
    stats = ev.group_stats()
    audit = ev.audit(stats, carry=())
    verdicts = ev.verdicts(audit, None, stats).drop("feed_id")
    return audit.drop("feed_id"), verdicts


def _is_bound(text, cast):
    """Whether a rule parameter is absent or reads as a value of the rule's cast."""
    try:
        return text is None or (date.fromisoformat(text) if cast == "date" else float(text)) is not None
    except ValueError:
        return False


def _raises(sample, rule):
    """Whether a SQL condition stops with an error on a row of ``sample``."""
    try:
        sample.select(F.expr(rule.condition).alias("ok")).agg(F.count_if(~F.col("ok"))).collect()
    except (ArithmeticException, DateTimeException, NumberFormatException, IllegalArgumentException, ArrayIndexOutOfBoundsException, SparkRuntimeException):
        return True
    return False


def rule_problems(df, rule):
    """Problems that keep ``rule`` from running on ``df``, found on the driver before any job.

    Column names and types come from the schema, patterns are compiled by
    the JVM's regex engine and SQL conditions are analysed by Spark. Casts,
    operators and numeric parameters must be ones the rule type understands.
    """
    out = []
    if rule.rule_type not in RULE_TYPES:
        out.append("unknown_type")
    if rule.severity is not None and rule.severity not in SEVERITIES:
        out.append("unknown_severity")
    missing = [t for t in rule.targets if t not in df.columns]
    if missing or not rule.targets:
        out.append("unknown_column")
    if rule.rule_type == "regex":
        try:
            df.sparkSession.sparkContext._jvm.java.util.regex.Pattern.compile(rule.params.get("pattern"))
        except Exception:
            out.append("invalid_pattern")
    if rule.rule_type in CAST_TYPES and rule.cast is None and not missing:
        text = [t for t in rule.targets if isinstance(df.schema[t].dataType, T.StringType)]
        if text:
            out.append("needs_cast")
    if rule.rule_type in CAST_TYPES:
        if rule.cast is not None and rule.cast not in CASTS:
            out.append("unknown_cast")
        if any(not _is_bound(rule.params.get(p), rule.cast if p != "k" else None) for p in ("min", "max", "k")):
            out.append("invalid_parameter")
    if rule.rule_type == "cross_column":
        if (rule.params.get("op") or ">").strip() not in _OPS:
            out.append("unknown_operator")
    if rule.rule_type in ("cross_column", "correlation_check") and len(rule.targets) != 2:
        out.append("needs_two_columns")
    if rule.rule_type == "sql":
        if rule.condition is None:
            out.append("missing_condition")
        else:
            try:
                boolean = isinstance(df.select(F.expr(rule.condition)).schema[0].dataType, T.BooleanType)
            except AnalysisException:
                boolean = False
            if not boolean:
                out.append("invalid_condition")
    return tuple(sorted(out))


def check_rule_list(rules):
    """Reject a hand-written rule list with repeated ids before any job runs."""
    seen = set()
    for r in rules:
        key = (r.feed_id, r.rule_id)
        if key in seen:
            raise ValueError(f"rule id {r.rule_id!r} appears more than once")
        seen.add(key)


def dry_run(df, rules, n=20, order_by=("row_id",)):
    """Try every rule on the first ``n`` rows by ``order_by``, reporting each broken rule on its own.

    Columns: rule_id, success, error, sample_failures. A rule with problems
    (unknown type, column or severity, a pattern that does not compile, a
    numeric rule on text without a cast, an unknown cast or operator, a bound
    that is no value, a missing, invalid or non-boolean condition, or one that
    raises an error on a sampled row) fails alone; the others are evaluated on
    the sample, statistics included.
    """
    check_rule_list(rules)
    sample = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    if "row_id" not in sample.columns:
        sample = sample.withColumn("row_id", F.monotonically_increasing_id())
    sample = cut_lineage(sample)
    checked = []
    for r in rules:
        problems = rule_problems(df, r)
        if r.rule_type == "sql" and not problems and _raises(sample, r):
            problems = ("failing_condition",)
        checked.append(Rule(**{**r.__dict__, "problems": problems}))
    _, v = apply_rules(sample, checked)
    return v.select(
        "rule_id", F.col("error").isNull().alias("success"), "error", F.col("failure_count").alias("sample_failures")
    )
