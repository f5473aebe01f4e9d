"""Profile, classify, suggest and apply: metadata and rule suggestion per feed."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetta.functions.columns import col
from vetta.model import CONTACT_FIELDS
from vetta.operators import classify, suggest
from vetta.operators.engine import Evaluation, rule_set
from vetta.operators.profile import value_counts
from vetta.sources.contacts import feed_rows
from vetta.sources import samples
from vetta.sources.tables import read_table, tables
from vetta.storage import results_dir, write_table


def _contacts(spark, base_dir):
    return read_table(spark, base_dir, "contact_rows")


def semantic_types(spark, base_dir):
    """Semantic type of every contact-table column, from all its values."""
    return classify.semantic_types(_contacts(spark, base_dir))


def pii_columns(spark, base_dir):
    """Personal-data class of every contact-table column, with the number of matching values."""
    return classify.pii_columns(_contacts(spark, base_dir))


def induce_pattern(spark, base_dir, cols=("name", "company", "job"), min_support=0.05):
    """Character-class pattern per name-like column, with its coverage."""
    return classify.induce_pattern(_contacts(spark, base_dir), list(cols), min_support=min_support)


def suggest_rules(spark, base_dir):
    """Proposed rule table for the contact fields, from whole-table evidence."""
    return suggest.suggest_rules(_contacts(spark, base_dir), CONTACT_FIELDS).drop("params")


def _feed_rows(spark, base_dir):
    contact_rows, delivered_files, feeds = tables(spark, base_dir, "contact_rows", "delivered_files", "feeds")
    return feed_rows(contact_rows, delivered_files), feeds


def _domain(classes, feeds):
    """Per feed: contains_pii and business_domain from the feed's own classification."""
    facts = classes.groupBy("feed_id").agg(
        F.bool_or(F.col("pii_category").isNotNull()).alias("__pii"),
        F.bool_or(F.col("semantic_type").isin("email", "phone", "person_name")).alias("__cust"),
    )
    own = F.when(F.trim(F.col("business_domain")) != "", F.col("business_domain"))
    return feeds.join(facts, "feed_id", "left").select(
        "feed_id",
        F.col("feed_code").alias("dataset_name"),
        F.coalesce("__pii", F.lit(False)).alias("contains_pii"),
        F.coalesce(own, F.when(F.col("__cust"), "customer_data"), F.lit("unknown")).alias("business_domain"),
    )


def dataset_metadata(spark, base_dir):
    """One line per feed: dataset name, whether it holds personal data, business domain."""
    rows, feeds = _feed_rows(spark, base_dir)
    classes = classify.classify_columns(rows, CONTACT_FIELDS, keys=["feed_id"])
    return _domain(classes, feeds)


def _feed_counts(rows):
    """Per feed, field and stored value: the number of rows. Profiles, types and suggestions share it."""
    return value_counts(rows, CONTACT_FIELDS, keys=["feed_id"])


def _metadata(rows, feeds, counts=None):
    counts = counts if counts is not None else _feed_counts(rows)
    classes = classify.classify_columns(rows, CONTACT_FIELDS, keys=["feed_id"], counts=counts)
    prof = counts.groupBy("feed_id", "column_name").agg(
        F.sum("count").alias("__rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("__nulls"),
        F.count(F.lit(1)).alias("__distinct"),
    ).select(
        "feed_id",
        "column_name",
        F.try_divide(F.col("__nulls"), F.col("__rows")).cast("double").alias("null_ratio"),
        F.try_divide(F.col("__distinct"), F.col("__rows")).cast("double").alias("distinct_ratio"),
    )
    grid = feeds.select("feed_id", F.explode(F.array(*[F.lit(c) for c in CONTACT_FIELDS])).alias("column_name"))
    facts = _domain(classes, feeds)
    return (
        grid.join(facts, "feed_id")
        .join(classes, ["feed_id", "column_name"], "left")
        .join(prof, ["feed_id", "column_name"], "left")
        .select(
            "feed_id",
            "dataset_name",
            "contains_pii",
            "business_domain",
            "column_name",
            F.coalesce("semantic_type", F.lit("unknown")).alias("semantic_type"),
            "match_share",
            "pii_category",
            "null_ratio",
            "distinct_ratio",
        )
    )


def _suggestions(rows, feeds, counts=None, meta=None):
    """Suggested rules per feed; ``counts`` and ``meta`` are the feeds' value counts and column metadata where they exist."""
    types = meta.select("feed_id", "column_name", "semantic_type").distinct() if meta is not None else None
    allowed = feeds.select("feed_id", F.col("expected_columns").alias("allowed"))
    return suggest.suggest_rules(rows, CONTACT_FIELDS, keys=["feed_id"], allowed=allowed, counts=counts, types=types)


def _documents(meta, sugg):
    """One nested metadata document per feed, as JSON text."""
    rule = F.struct(
        F.col("rule_type"),
        F.col("pattern").alias("expression"),
        F.col("severity"),
        F.concat(F.col("rule_type"), F.lit(" check suggested from the data")).alias("description"),
    )
    per_col = sugg.select("feed_id", F.col("target_columns")[0].alias("column_name"), rule.alias("r")).groupBy("feed_id", "column_name").agg(
        F.collect_list("r").alias("recommended_quality_rules")
    )
    cols = meta.join(per_col, ["feed_id", "column_name"], "left").select(
        "feed_id",
        "dataset_name",
        "contains_pii",
        "business_domain",
        F.struct(
            "column_name",
            "semantic_type",
            "pii_category",
            F.coalesce("recommended_quality_rules", F.array().cast("array<struct<rule_type:string,expression:string,severity:string,description:string>>")).alias(
                "recommended_quality_rules"
            ),
            "match_share",
            "null_ratio",
            "distinct_ratio",
        ).alias("c"),
    )
    docs = cols.groupBy("feed_id", "dataset_name", "contains_pii", "business_domain").agg(F.collect_list("c").alias("columns"))
    doc = F.struct(F.struct("dataset_name", "contains_pii", "business_domain").alias("dataset_metadata"), F.col("columns"))
    return docs.select("feed_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc_text"))


def metadata_generation(spark, base_dir, out_dir=None):
    """Per feed and field: dataset facts, semantic type, PII class and ratios.

    Also writes one nested metadata document per feed (JSON text) under
    ``out_dir`` or the shared results folder.
    """
    rows, feeds = _feed_rows(spark, base_dir)
    counts = _feed_counts(rows)
    out_dir = out_dir or results_dir(spark, "metadata_generation", base_dir)
    meta = write_table(_metadata(rows, feeds, counts), f"{out_dir}/columns")
    write_table(_documents(meta, _suggestions(rows, feeds, counts, meta)), f"{out_dir}/documents")
    return meta


def rule_suggestion_run(spark, base_dir, out_dir=None):
    """Suggested rules per feed, also written as rule records."""
    rows, feeds = _feed_rows(spark, base_dir)
    sugg = _suggestions(rows, feeds)
    out_dir = out_dir or results_dir(spark, "rule_suggestion_run", base_dir)
    records = sugg.select(
        "feed_id",
        "rule_id",
        F.lit(1).alias("version"),
        "rule_category",
        "rule_type",
        "target_columns",
        F.lit(None).cast("string").alias("condition"),
        "params",
        F.lit("violation_ratio").alias("evaluation_metric"),
        "threshold",
        "severity",
    )
    return write_table(records, f"{out_dir}/rules").select(
        "feed_id", "rule_id", "rule_category", "rule_type", "target_columns",
        F.get(F.transform(F.filter("params", lambda p: p["name"] == "pattern"), lambda p: p["value"]), 0).alias("pattern"),
        "severity", "threshold",
    )


def quality_run_end_to_end(spark, base_dir, out_dir=None):
    """Profile, classify, suggest and apply per feed, with no hand-written rules.

    Metadata documents, rule records, the audit table and the summary are
    written under ``out_dir``.
    """
    rows, feeds = _feed_rows(spark, base_dir)
    out_dir = out_dir or results_dir(spark, "quality_run_end_to_end", base_dir)
    counts = write_table(_feed_counts(rows), f"{out_dir}/value_counts")
    meta = write_table(_metadata(rows, feeds, counts), f"{out_dir}/columns")
    sugg = write_table(_suggestions(rows, feeds, counts, meta), f"{out_dir}/suggested_rules")
    write_table(_documents(meta, sugg), f"{out_dir}/documents")
    none = F.lit(None)
    ev = Evaluation(rows, rule_set(sugg.withColumn("condition", none.cast("string")).withColumn("problems", none.cast("array<string>"))))
    stats = ev.group_stats()
    audit = write_table(ev.audit(stats), f"{out_dir}/audit")
    v = ev.verdicts(audit, None, stats).drop("error", "rule_category", "recommended_action")
    return write_table(v, f"{out_dir}/summary")


def masked_sample_export(spark, base_dir, n=20):
    """The ordered sample with every direct-identifier field blanked.

    The per-field classification is nine rows of statistics; it is read on
    the driver to decide which fields to blank.
    """
    df = _contacts(spark, base_dir)
    pii = classify.pii_columns(df, CONTACT_FIELDS).collect()
    direct = {r["column_name"] for r in pii if r["pii_category"] == "direct_identifier"}
    s = samples.sample_rows(df, n, order_by=["row_id"])
    return s.select(
        "row_id", *[(F.lit(None).cast("string") if c in direct else col(c)).alias(c) for c in CONTACT_FIELDS]
    )


# ----- stored metadata documents ------------------------------------------------------

_DOC_RESULT = "valid boolean, error_kind string, columns string"


def _document_checker():
    """Build the per-document check as a closure, so it ships to executors by value."""
    import ast
    import json

    def parse(text):
        t = text.strip()
        try:
            doc = json.loads(t)
        except ValueError:
            try:
                doc = ast.literal_eval(t)
            except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
                return None
        return doc if isinstance(doc, dict) else None

    def is_str(v):
        return isinstance(v, str)

    def valid(doc):
        dm = doc.get("dataset_metadata")
        if not isinstance(dm, dict):
            return False
        if not (is_str(dm.get("dataset_name")) and isinstance(dm.get("contains_pii"), bool) and is_str(dm.get("business_domain"))):
            return False
        cols = doc.get("columns")
        if not isinstance(cols, list):
            return False
        for c in cols:
            if not isinstance(c, dict) or not (is_str(c.get("column_name")) and is_str(c.get("semantic_type"))):
                return False
            if "pii_category" not in c or not (c["pii_category"] is None or is_str(c["pii_category"])):
                return False
            rules = c.get("recommended_quality_rules")
            if not isinstance(rules, list):
                return False
            for r in rules:
                if not isinstance(r, dict) or not is_str(r.get("rule_type")) or not is_str(r.get("description")):
                    return False
                if r.get("expression") is not None and not is_str(r.get("expression")):
                    return False
                if r.get("severity") not in ("low", "medium", "high"):
                    return False
        return True

    def check(text):
        doc = parse(text)
        if doc is None:
            return False, "parse", None
        if not valid(doc):
            return False, "schema", None
        return True, None, json.dumps([[c["column_name"], c["semantic_type"]] for c in doc["columns"]])

    return check


check_document = _document_checker()
check_document.__doc__ = """Validate one metadata document: ``(valid, error_kind, columns_json)``.

The text, trimmed, must be one dictionary literal in JSON or Python-literal
syntax, with dataset_metadata (dataset_name, contains_pii, business_domain)
and a columns list whose items carry column_name, semantic_type,
pii_category (text or null) and recommended_quality_rules (rule_type,
optional expression, severity low/medium/high, description). columns_json
lists ``[column_name, semantic_type]`` of a valid document.
"""


def validate_documents(docs):
    """Parse and validate ``doc_text`` of each row (Arrow-batched Python, one small helper per value)."""
    import pandas as pd

    checker = _document_checker()

    @F.pandas_udf(_DOC_RESULT)
    def check(texts: pd.Series) -> pd.DataFrame:
        out = [checker(t) for t in texts]
        return pd.DataFrame(out, columns=["valid", "error_kind", "columns"])

    return docs.withColumn("__check", check(F.col("doc_text")))


def metadata_doc_validation(spark, base_dir):
    """Which stored metadata documents parse and have the required shape."""
    (docs,) = tables(spark, base_dir, "metadata_docs")
    v = validate_documents(docs)
    return v.select("doc_id", "feed_id", F.col("__check.valid").alias("valid"), F.col("__check.error_kind").alias("error_kind"))


def metadata_vs_inferred_types(spark, base_dir):
    """Semantic types claimed by valid documents against those inferred from the feed's rows."""
    (docs,) = tables(spark, base_dir, "metadata_docs")
    rows, feeds = _feed_rows(spark, base_dir)
    v = validate_documents(docs).where(F.col("__check.valid"))
    entries = v.select(
        "doc_id", "feed_id", F.posexplode(F.from_json(F.col("__check.columns"), T.ArrayType(T.ArrayType(T.StringType())))).alias("pos", "e")
    ).select("doc_id", "feed_id", "pos", F.col("e")[0].alias("column_name"), F.col("e")[1].alias("claimed"))
    first = entries.groupBy("doc_id", "feed_id", "column_name").agg(F.min(F.struct("pos", "claimed")).alias("f"))
    inferred = classify.semantic_types(rows, CONTACT_FIELDS, keys=["feed_id"])
    grid = feeds.select("feed_id", F.explode(F.array(*[F.lit(c) for c in CONTACT_FIELDS])).alias("column_name"))
    inferred = grid.join(inferred, ["feed_id", "column_name"], "left").select(
        "feed_id", "column_name", F.coalesce("semantic_type", F.lit("unknown")).alias("inferred")
    )
    out = first.join(inferred, ["feed_id", "column_name"], "left")
    return out.select(
        "doc_id",
        "feed_id",
        "column_name",
        F.col("f.claimed").alias("claimed"),
        "inferred",
        F.when(F.col("inferred").isNotNull(), F.col("f.claimed") == F.col("inferred")).alias("agrees"),
    )
