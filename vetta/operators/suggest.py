"""Rule suggestion from whole-table evidence.

The evidence is a handful of per-column aggregates (profile, semantic types,
induced patterns, dominant shapes and date-order counts), each one row per
group and column. Candidate rules are unions of filtered evidence rows and
are numbered with a window over each group's few candidates, so the work
on the data is a fixed number of aggregates whatever the size of the table.
"""

from itertools import combinations, permutations

from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vetta.functions import patterns
from vetta.functions.columns import col, is_nan, to_date
from vetta.model import CATEGORY_OF
from vetta.operators.classify import semantic_types, induce_pattern
from vetta.operators.profile import dominant_shapes, value_counts
from vetta.storage import cut_lineage

PRESET = {k: patterns.TYPE_PATTERNS[k] for k in ("email", "phone", "number", "date")}
INDUCED = ("person_name", "company", "job_title")


def _profile(counts, keys):
    """Null and distinct ratios per ``(*keys, column_name)`` from a value-count aggregate."""
    p = counts.groupBy(*keys, "column_name").agg(
        F.sum("count").alias("__rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("__nulls"),
        F.count(F.lit(1)).alias("__distinct"),
    )
    return p.select(
        *keys,
        "column_name",
        (F.col("__nulls") / F.col("__rows")).alias("null_ratio"),
        (F.col("__distinct") / F.col("__rows")).alias("distinct_ratio"),
    )


def _date_order(df, cols, keys):
    """Per group and ordered pair (later, earlier): rows with both dates, and rows where later > earlier."""
    names = {c: f"__d{i}" for i, c in enumerate(cols)}
    df = df.select(*keys, *[to_date(c).alias(names[c]) for c in cols])
    d = {c: F.col(names[c]) for c in cols}
    aggs = []
    pairs = list(permutations(cols, 2))
    for i, (a, b) in enumerate(pairs):
        both = d[a].isNotNull() & d[b].isNotNull()
        aggs += [F.count_if(both).alias(f"__b{i}"), F.count_if(both & (d[a] > d[b])).alias(f"__g{i}")]
    if not aggs:
        return None
    s = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("later"), F.lit(b).alias("earlier"), F.col(f"__b{i}").alias("both"), F.col(f"__g{i}").alias("gt"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return s.select(*keys, F.inline(rows))


def _params(**values):
    return F.array(*[F.struct(F.lit(k).alias("name"), v.cast("string").alias("value")) for k, v in values.items()])


def _numeric_evidence(df, cols, keys):
    """Observed bounds per numeric column, and the correlation of each pair of them, from one aggregate.

    NaN and NULL take no part. A pair is measured over the rows that have both
    values; a constant column correlates with nothing.
    """
    x = {c: F.when(~is_nan(col(c).cast("double")), col(c).cast("double")) for c in cols}
    pairs = list(combinations(cols, 2))
    aggs = [f(x[c]).alias(f"__{n}{i}") for i, c in enumerate(cols) for n, f in (("lo", F.min), ("hi", F.max))]
    related = []
    for i, (a, b) in enumerate(pairs):
        both = x[a].isNotNull() & x[b].isNotNull()
        xa, xb = F.when(both, x[a]), F.when(both, x[b])
        aggs += [f.alias(f"__r{i}_{n}") for n, f in (("cov", F.covar_pop(xa, xb)), ("sa", F.stddev_pop(xa)), ("sb", F.stddev_pop(xb)))]
        r = F.try_divide(F.col(f"__r{i}_cov"), F.col(f"__r{i}_sa") * F.col(f"__r{i}_sb"))
        related.append(F.struct(F.array(F.lit(a), F.lit(b)).alias("pair"), r.alias("r")))
    found = cut_lineage(df.groupBy(*keys).agg(*aggs))
    bounds = [F.struct(F.lit(c).alias("column_name"), F.col(f"__lo{i}").alias("lo"), F.col(f"__hi{i}").alias("hi")) for i, c in enumerate(cols)]
    bounds = found.select(*keys, F.inline(F.array(*bounds))).where(F.col("lo").isNotNull())
    return bounds, found.select(*keys, F.inline(F.array(*related))) if pairs else None


def suggest_rules(df, cols, keys=(), min_share=0.8, pair_share=0.8, allowed=None, counts=None, types=None):
    """Proposed rule table over ``cols``.

    Columns: *keys, rule_id, rule_category, rule_type, target_columns,
    pattern, severity, threshold, params (the rule's parameters by name).
    Evidence and rules: null ratio <= 0.05 gives not_null (high); distinct
    ratio >= 0.99 of a text or integer column gives unique (high); a numeric
    column gives range_check on its observed bounds and outlier (medium); two
    numeric columns with a correlation of at least 0.8 either way give
    correlation_check (low) around it; a text column typed email, phone, number or date gives a regex
    rule (high) with the preset pattern, and one typed person_name, company
    or job_title a regex rule with its induced pattern; a dominant shape
    covering >= 0.8 of values gives format (low); two date-typed columns where
    the later is after the earlier on >= ``pair_share`` of rows with both dates
    give cross_column (medium, op '>' and cast 'date'). Rules are numbered
    dq_01, dq_02... per group by first target position, rule type and targets.
    ``allowed`` (keys plus an ``allowed`` array of column names) limits each
    group's rules to targets it promises, before numbering. ``counts`` is an
    existing value-count aggregate of ``df`` over ``cols`` and ``keys``, and
    ``types`` an existing result of :func:`semantic_types` for them.
    """
    cols = list(cols)
    spark = df.sparkSession
    pos = spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "column_name string, __pos int")
    # One value-count aggregate feeds the profile, the types, the shapes and the
    # induced patterns; within the plan its exchange is computed once and reused.
    counts = counts if counts is not None else value_counts(df, cols, keys)
    prof = _profile(counts, keys)

    def of_type(*types):
        return [c for c in cols if isinstance(df.schema[c].dataType, types)]

    text, numbers = of_type(T.StringType), of_type(T.NumericType)
    dated = of_type(T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)
    if types is None and dated:
        types = cut_lineage(semantic_types(df, dated, keys, min_share, counts=counts))
    is_text = F.col("column_name").isin(text)
    countable = F.col("column_name").isin(of_type(T.StringType, T.IntegralType))
    none = F.array().cast("array<struct<name:string,value:string>>")

    def rule(frame, rule_type, severity, targets, pattern=None, params=none):
        return frame.select(
            *keys,
            F.lit(rule_type).alias("rule_type"),
            targets.alias("target_columns"),
            (pattern if pattern is not None else F.lit(None).cast("string")).alias("pattern"),
            F.lit(severity).alias("severity"),
            params.alias("params"),
        )

    one = F.array(F.col("column_name"))
    parts = [
        rule(prof.where(F.col("null_ratio") <= 0.05), "not_null", "high", one),
        rule(prof.where(countable & (F.col("distinct_ratio") >= 0.99)), "unique", "high", one),
    ]
    if text:
        preset = F.lit(None).cast("string")
        for t, p in PRESET.items():
            preset = F.when(F.col("semantic_type") == t, F.lit(p)).otherwise(preset)
        parts.append(rule(types.where(is_text & F.col("semantic_type").isin(*PRESET)), "regex", "high", one, preset, _params(pattern=preset)))
        induced = induce_pattern(df, text, keys, counts=counts)
        typed_induced = types.where(F.col("semantic_type").isin(*INDUCED)).join(induced, [*keys, "column_name"])
        parts.append(rule(typed_induced, "regex", "high", one, F.col("pattern"), _params(pattern=F.col("pattern"))))
        shapes = dominant_shapes(df, text, keys, counts=counts)
        parts.append(rule(shapes.where(F.col("coverage") >= min_share), "format", "low", one))
    if numbers:
        bounds, related = _numeric_evidence(df, numbers, keys)
        parts.append(rule(bounds, "range_check", "medium", one, params=_params(min=F.col("lo"), max=F.col("hi"))))
        parts.append(rule(bounds, "outlier", "medium", one))
        if related is not None:
            around = _params(min=F.col("r") - 0.1, max=F.col("r") + 0.1)
            parts.append(rule(related.where(F.abs("r") >= 0.8), "correlation_check", "low", F.col("pair"), params=around))
    # Only columns that hold dates in some group are read as dates and compared.
    found = {r["column_name"] for r in types.where(F.col("semantic_type") == "date").select("column_name").distinct().collect()} if dated else ()
    order = _date_order(df, [c for c in dated if c in found], keys)
    if order is not None:
        dates = types.where(F.col("semantic_type") == "date").select(*keys, "column_name")
        pairs = (
            order.join(dates.withColumnRenamed("column_name", "later"), [*keys, "later"])
            .join(dates.withColumnRenamed("column_name", "earlier"), [*keys, "earlier"])
            .where((F.col("both") > 0) & (F.col("gt") >= F.lit(pair_share) * F.col("both")))
        )
        parts.append(rule(pairs, "cross_column", "medium", F.array("later", "earlier"), params=_params(op=F.lit(">"), cast=F.lit("date"))))
    cand = parts[0]
    for p in parts[1:]:
        cand = cand.unionByName(p)
    if allowed is not None:
        cand = cand.join(allowed, list(keys)).where(F.forall("target_columns", lambda t: F.array_contains(F.col("allowed"), t))).drop("allowed")
    cand = cand.join(pos, F.col("target_columns")[0] == F.col("column_name")).drop("column_name")
    w = Window.partitionBy(*keys).orderBy("__pos", "rule_type", F.array_join("target_columns", "\u0001")) if keys else Window.orderBy(
        "__pos", "rule_type", F.array_join("target_columns", "\u0001")
    )
    category = F.lit(None).cast("string")
    for t, c in CATEGORY_OF.items():
        category = F.when(F.col("rule_type") == t, F.lit(c)).otherwise(category)
    return cand.select(
        *keys,
        F.format_string("dq_%02d", F.row_number().over(w)).alias("rule_id"),
        category.alias("rule_category"),
        "rule_type",
        "target_columns",
        "pattern",
        "severity",
        F.when(F.col("rule_type") == "unique", 0.0).otherwise(0.05).alias("threshold"),
        "params",
    )
