"""What columns mean, which hold personal data, and which punctuation they really use.

Classification reads every value, not a sample: one aggregate counts, per
column (and per group when keys are given), the non-NULL values and how
many match each detector, and the type follows from those counts.
"""

import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetta.functions import patterns
from vetta.functions.columns import col
from vetta.operators.profile import value_counts

DETECTOR_ORDER = ("email", "date", "number", "phone", "company", "job_title", "person_name")

# Column-name conditions for the detectors whose value patterns overlap.
NAME_RULES = {
    "company": r"company|employer",
    "job_title": r"job|occupation",
    "person_name": r"^(first_|last_|full_|customer_|contact_)?name$",
}

DIRECT = ("email", "phone", "person_name")
INDIRECT = ("company", "job_title")


def _detector_order(name):
    n = name.lower()
    order = list(DETECTOR_ORDER)
    if "phone" in n or "mobile" in n:
        order.remove("phone")
        order.insert(order.index("number"), "phone")
    return [d for d in order if d not in NAME_RULES or re.search(NAME_RULES[d], n)]


def _typed_kind(dt):
    if isinstance(dt, T.StringType):
        return None
    if isinstance(dt, T.NumericType):
        return "number"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "date"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "other"


def classify_columns(df, cols=None, keys=(), min_share=0.8, overrides=None, counts=None):
    """Semantic type and personal-data class per column, from all values.

    Columns: *keys, column_name, semantic_type, match_share, pii_category,
    pii_rows. Non-text columns take their type from the Spark type. A text
    column takes the first detector (see :data:`DETECTOR_ORDER`; ``phone``
    moves ahead of ``number`` for phone-like names, and company, job title
    and person name also need a matching column name) that matches at least
    ``min_share`` of its non-NULL values; otherwise ``text``, or
    ``unknown`` without values. email, phone and person names are direct
    identifiers, company and job title indirect ones, and a ``text`` column
    is direct when any value contains an email address or phone number.
    ``overrides`` maps a column name to a fixed semantic type.

    Detectors run once per distinct value: the rows are first reduced to
    ``(*keys, column_name, value) -> count`` (pass ``counts`` to reuse such
    an aggregate), so repeated values cost nothing extra.
    """
    cols = list(cols or df.columns)
    overrides = overrides or {}
    text_cols = [c for c in cols if _typed_kind(df.schema[c].dataType) is None]
    typed_cols = [c for c in cols if c not in text_cols]
    parts = []
    if text_cols:
        vc = counts if counts is not None else value_counts(df, text_cols, keys)
        vc = vc.where(F.col("column_name").isin(*text_cols))
        v, n = F.col("value"), F.col("count")
        aggs = [F.sum(F.when(v.isNotNull(), n).otherwise(0)).alias("__n")]
        for d in DETECTOR_ORDER:
            aggs.append(F.sum(F.when(v.rlike(patterns.TYPE_PATTERNS[d]), n).otherwise(0)).alias(f"__m_{d}"))
        aggs.append(F.sum(F.when(v.rlike(patterns.EMAIL_IN) | v.rlike(patterns.PHONE_IN), n).otherwise(0)).alias("__t"))
        ev = vc.groupBy(*keys, "column_name").agg(*aggs)
        # The type is the first detector, in the column's own order, that reaches
        # min_share: a join with a small table of (column, detector, position) and the
        # lowest qualifying position. Relational steps keep every expression small,
        # however many columns are classified.
        order = ev.sparkSession.createDataFrame(
            [(c, d, i) for c in text_cols if c not in overrides for i, d in enumerate(_detector_order(c))],
            "column_name string, detector string, position int",
        )
        per_detector = ev.select(
            *keys,
            "column_name",
            "__n",
            F.inline(F.array(*[F.struct(F.lit(d).alias("detector"), F.col(f"__m_{d}").alias("m")) for d in DETECTOR_ORDER])),
        )
        chosen = (
            per_detector.join(order, ["column_name", "detector"])
            .where((F.col("__n") > 0) & (F.col("m") >= F.lit(min_share) * F.col("__n")))
            .groupBy(*keys, "column_name")
            .agg(F.min(F.struct("position", "detector", "m")).alias("__c"))
        )
        fixed = F.lit(None).cast("string")
        for c, t in overrides.items():
            if c in text_cols:
                fixed = F.when(F.col("column_name") == c, F.lit(t)).otherwise(fixed)
        typed_ev = ev.join(chosen, [*keys, "column_name"], "left")
        st = F.coalesce(fixed, F.when(F.col("__n") == 0, "unknown"), F.col("__c.detector"), F.lit("text"))
        parts.append(
            typed_ev.select(
                *keys,
                "column_name",
                st.alias("semantic_type"),
                F.when(fixed.isNull(), F.col("__c.m") / F.col("__n")).cast("double").alias("match_share"),
                F.when(fixed.isNotNull(), F.lit(None)).when(F.col("__c.m").isNotNull(), F.col("__c.m"))
                .when(F.col("__n") > 0, F.col("__t"))
                .cast("bigint")
                .alias("__hits"),
            )
        )
    if typed_cols:
        base = df.select(*keys).distinct() if keys else df.sparkSession.range(1).select()
        typed = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(overrides.get(c, _typed_kind(df.schema[c].dataType))).alias("semantic_type"),
                    F.lit(None).cast("double").alias("match_share"),
                    F.lit(None).cast("bigint").alias("__hits"),
                )
                for c in typed_cols
            ]
        )
        parts.append(base.select(*keys, F.inline(typed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    st = F.col("semantic_type")
    cat = (
        F.when(st.isin(*DIRECT), "direct_identifier")
        .when(st.isin(*INDIRECT), "indirect_identifier")
        .when((st == "text") & (F.col("__hits") > 0), "direct_identifier")
    )
    return out.withColumn("pii_category", cat).select(
        *keys,
        "column_name",
        "semantic_type",
        "match_share",
        "pii_category",
        F.when(cat.isNotNull(), F.col("__hits")).cast("bigint").alias("pii_rows"),
    )


def semantic_types(df, cols=None, keys=(), min_share=0.8, overrides=None, counts=None):
    """Per column: ``column_name, semantic_type, match_share``."""
    return classify_columns(df, cols, keys, min_share, overrides, counts).select(*keys, "column_name", "semantic_type", "match_share")


def pii_columns(df, cols=None, keys=()):
    """Per column: ``column_name, pii_category, pii_rows``."""
    return classify_columns(df, cols, keys).select(*keys, "column_name", "pii_category", "pii_rows")


_SPECIAL = r"[^\p{L}0-9]"


def _escape_class_char(ch):
    return F.when(ch.isin("\\", "[", "]", "^", "-", "&"), F.concat(F.lit("\\"), ch)).otherwise(ch)


def induce_pattern(df, cols, keys=(), min_support=0.05, counts=None):
    """A character-class pattern per column admitting the punctuation really present.

    Characters other than letters and 0-9 are counted once per value; those
    in at least ``min_support`` of non-NULL values are kept, sorted by code
    point and escaped, giving ``^[\\p{L}0-9<kept>]+\\z``. coverage is the
    share of non-NULL values the pattern matches, NULL for a column without
    values, which keeps no punctuation. Distinct values (with their
    counts; pass ``counts`` to reuse them) are reduced to their set of
    special characters, so the rest of the work runs on a small aggregate.
    """
    vc = counts if counts is not None else value_counts(df, cols, keys)
    vc = vc.where(F.col("column_name").isin(*cols))
    sets = vc.where(F.col("value").isNotNull()).select(
        *keys,
        "column_name",
        F.array_sort(F.array_distinct(F.regexp_extract_all(F.col("value"), F.lit(_SPECIAL), 0))).alias("chars"),
        (F.col("value") == "").alias("empty"),
        "count",
    )
    g = sets.groupBy(*keys, "column_name", "chars", "empty").agg(F.sum("count").alias("n"))
    nonnull = vc.groupBy(*keys, "column_name").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)).alias("__nn"))
    if not keys:
        # An empty table has no value counts, but still one pattern per column.
        names = vc.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        nonnull = names.join(nonnull, "column_name", "left").withColumn("__nn", F.coalesce("__nn", F.lit(0)))
    per_char = g.select(*keys, "column_name", "n", F.explode("chars").alias("ch")).groupBy(*keys, "column_name", "ch").agg(F.sum("n").alias("cnt"))
    kept = (
        per_char.join(nonnull, [*keys, "column_name"])
        .where(F.col("cnt") >= F.lit(min_support) * F.col("__nn"))
        .groupBy(*keys, "column_name")
        .agg(F.array_sort(F.collect_list("ch")).alias("kept"))
    )
    base = nonnull.join(kept, [*keys, "column_name"], "left").withColumn("kept", F.coalesce("kept", F.array().cast("array<string>")))
    cov = (
        g.join(base.select(*keys, "column_name", "kept"), [*keys, "column_name"])
        .groupBy(*keys, "column_name")
        .agg(F.sum(F.when(~F.col("empty") & (F.size(F.array_except("chars", "kept")) == 0), F.col("n")).otherwise(0)).alias("__ok"))
    )
    pattern = F.concat(F.lit("^[\\p{L}0-9"), F.array_join(F.transform("kept", _escape_class_char), ""), F.lit("]+\\z"))
    out = base.join(cov, [*keys, "column_name"], "left").select(
        *keys, "column_name", pattern.alias("pattern"), F.try_divide("__ok", "__nn").cast("double").alias("coverage")
    )
    return out


def dataset_metadata(df, name, domain=None, cols=None):
    """One row: ``dataset_name, contains_pii, business_domain`` for a table.

    contains_pii is true when any column has a personal-data class; the
    domain is the caller's when given and not blank, else ``customer_data``
    when a column holds emails, phones or person names, else ``unknown``.
    """
    classes = classify_columns(df, cols)
    facts = classes.agg(
        F.coalesce(F.bool_or(F.col("pii_category").isNotNull()), F.lit(False)).alias("contains_pii"),
        F.coalesce(F.bool_or(F.col("semantic_type").isin(*DIRECT)), F.lit(False)).alias("__cust"),
    )
    given = domain if domain is not None and domain.strip() else None
    return facts.select(
        F.lit(name).alias("dataset_name"),
        "contains_pii",
        (F.lit(given) if given else F.when(F.col("__cust"), "customer_data").otherwise("unknown")).alias("business_domain"),
    )
