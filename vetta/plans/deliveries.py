"""Reports on file deliveries: manifest reconciliation, latency, re-sends, headers and drift."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetta.functions import sql_text as _s
from vetta.functions.columns import col, to_date
from vetta.model import CONTACT_FIELDS
from vetta.plans.feed_quality import previous_files
from vetta.sources import contacts
from vetta.sources.tables import read_table, tables
from vetta.storage import results_dir, upsert_table, write_table


def _hours(later, earlier):
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3.6e9)


def _delay_hours():
    return _hours(F.col("delivered_at"), F.col("business_date").cast("timestamp_ntz"))


def current_contact_rows(spark, base_dir, out_dir=None):
    """One current row per feed, file name and line: re-sent files replace, repeats collapse.

    The loaded rows are upserted into a stored current contact table (under
    ``out_dir`` or the shared results folder) keyed by feed, file name and
    line; a later delivery of a file replaces its lines and an earlier one
    changes nothing, so reruns leave the table as it is.
    """
    contact_rows, delivered_files = tables(spark, base_dir, "contact_rows", "delivered_files")
    out_dir = out_dir or results_dir(spark, "current_contact_rows", base_dir)

    def merge(stored):
        if stored is None:
            return contacts.current_contact_rows(contact_rows, delivered_files)
        return contacts.upsert_current_contacts(stored, contact_rows, delivered_files)

    return upsert_table(spark, f"{out_dir}/current_contacts", merge).drop("delivered_at")


def typed_contact_rows(spark, base_dir, out_dir=None):
    """The contact table with numbers and dates as such, written for rules that need them."""
    out_dir = out_dir or results_dir(spark, "typed_contact_rows", base_dir)
    return write_table(contacts.typed_contacts(read_table(spark, base_dir, "contact_rows")), f"{out_dir}/typed_contacts")


def file_manifest_reconcile(spark, base_dir):
    """Declared against loaded rows for every loaded file."""
    contact_rows, delivered_files = tables(spark, base_dir, "contact_rows", "delivered_files")
    files = contacts.loaded_files(delivered_files).where(F.col("zone") == "loaded")
    loaded = contact_rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_distinct("row_id").alias("distinct_rows")
    )
    j = files.join(loaded, "file_id", "left")
    lr = F.coalesce("loaded_rows", F.lit(0)).cast("bigint")
    dr = F.coalesce("distinct_rows", F.lit(0)).cast("bigint")
    status = (
        F.when(lr == 0, "empty")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == dr, "match")
        .otherwise("mismatch")
    )
    return j.select("file_id", "feed_id", "declared_rows", lr.alias("loaded_rows"), dr.alias("distinct_rows"), status.alias("status"))


def file_delivery_latency(spark, base_dir, late_hours=48.0):
    """Per feed: files, min / median / max delay after the business date, and late files."""
    (delivered_files,) = tables(spark, base_dir, "delivered_files")
    f = contacts.loaded_files(delivered_files).select("feed_id", _delay_hours().alias("d"))
    return f.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("d").alias("min_delay"),
        F.percentile("d", 0.5).alias("median_delay"),
        F.max("d").alias("max_delay"),
        F.count_if(F.col("d") > late_hours).alias("late_files"),
    )


def late_rows_report(spark, base_dir, max_age_days=30):
    """Per loaded file: rows whose order date is more than ``max_age_days`` before the business date."""
    contact_rows, delivered_files = tables(spark, base_dir, "contact_rows", "delivered_files")
    rows = contacts.feed_rows(contact_rows, delivered_files)
    od = to_date("order_date")
    late = F.coalesce(od < F.date_sub(F.col("business_date"), max_age_days), F.lit(False))
    g = rows.groupBy("file_id", "feed_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
    return g.select("file_id", "feed_id", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"))


def profile_drift_between_files(spark, base_dir):
    """Change of each field's null ratio from a feed's previous loaded file to the next."""
    contact_rows, delivered_files = tables(spark, base_dir, "contact_rows", "delivered_files")
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(col(c).isNull()).alias(f"__x{i}") for i, c in enumerate(CONTACT_FIELDS)]
    per_file = contact_rows.groupBy("file_id").agg(*aggs)
    ratios = per_file.select(
        "file_id",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(f"__x{i}") / F.col("__n")).alias("null_ratio")) for i, c in enumerate(CONTACT_FIELDS)])),
    )
    pairs = previous_files(contact_rows, delivered_files).select("file_id", "prev_file_id", "feed_id")
    prev = ratios.select(F.col("file_id").alias("prev_file_id"), "column_name", F.col("null_ratio").alias("prev_null_ratio"))
    return (
        pairs.join(ratios, "file_id")
        .join(prev, ["prev_file_id", "column_name"])
        .select(
            "file_id", "prev_file_id", "feed_id", "column_name", "null_ratio", "prev_null_ratio",
            (F.col("null_ratio") - F.col("prev_null_ratio")).alias("delta"),
        )
    )


def redelivered_files(spark, base_dir):
    """Files delivered again under the same name, and whether the content repeats the original.

    Content is compared by an order-independent fingerprint: the count and
    the sum of 64-bit hashes of the distinct (line_no, fields) records for
    loaded files, or of the (line_no, line) pairs for landing files. Both
    sides are aggregated per file, so no file's content is ever gathered in
    one place.
    """
    contact_rows, delivered_files, csv_lines = tables(spark, base_dir, "contact_rows", "delivered_files", "csv_lines")
    files = contacts.loaded_files(delivered_files).select("file_id", "feed_id", "file_name", "delivered_at", "zone")
    w = Window.partitionBy("feed_id", "file_name").orderBy("delivered_at", "file_id")
    ranked = files.withColumn("__rank", F.row_number().over(w)).withColumn("__copies", F.count(F.lit(1)).over(Window.partitionBy("feed_id", "file_name")))
    ranked = ranked.where(F.col("__copies") >= 2)
    originals = ranked.where(F.col("__rank") == 1).select(
        "feed_id", "file_name", F.col("file_id").alias("original_file_id"), F.col("delivered_at").alias("__odt"), F.col("zone").alias("__ozone")
    )
    later = ranked.where(F.col("__rank") > 1)

    def fingerprint(df, cols):
        h = F.xxhash64(*[F.coalesce(col(c).cast("string"), F.lit("\u0000null")) for c in cols], *[col(c).isNull() for c in cols])
        return df.groupBy("file_id").agg(F.count(F.lit(1)).alias("__cnt"), F.sum(h.cast("decimal(38,0)")).alias("__sum"))

    loaded_fp = fingerprint(contact_rows.select("file_id", "line_no", *CONTACT_FIELDS).distinct(), ["line_no", *CONTACT_FIELDS])
    landing_fp = fingerprint(csv_lines.select("file_id", "line_no", "line").distinct(), ["line_no", "line"])
    fp = loaded_fp.withColumn("__kind", F.lit("loaded")).unionByName(landing_fp.withColumn("__kind", F.lit("landing")))
    cur = later.join(fp.withColumnRenamed("__kind", "zone"), ["file_id", "zone"], "left")
    orig_fp = fp.select(F.col("file_id").alias("original_file_id"), F.col("__cnt").alias("__ocnt"), F.col("__sum").alias("__osum"), F.col("__kind").alias("__ozone"))
    j = cur.join(originals, ["feed_id", "file_name"]).join(orig_fp, ["original_file_id", "__ozone"], "left")
    same = (
        (F.col("zone") == F.col("__ozone"))
        & F.coalesce(F.col("__cnt"), F.lit(0)).eqNullSafe(F.coalesce(F.col("__ocnt"), F.lit(0)))
        & F.coalesce(F.col("__sum"), F.lit(0)).eqNullSafe(F.coalesce(F.col("__osum"), F.lit(0)))
    )
    return j.select(
        "file_id",
        "original_file_id",
        "feed_id",
        "file_name",
        _hours(F.col("delivered_at"), F.col("__odt")).alias("hours_later"),
        F.coalesce(same, F.lit(False)).alias("same_content"),
    )


def schema_drift_by_file(spark, base_dir):
    """Each landing file's header against its feed's promised columns."""
    csv_lines, delivered_files, feeds = tables(spark, base_dir, "csv_lines", "delivered_files", "feeds")
    files = contacts.loaded_files(delivered_files).where(F.col("zone") == "landing").select("file_id", "feed_id")
    header = csv_lines.where(F.col("line_no") == 1).dropDuplicates(["file_id"])
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\\x{FEFF}", ""), "\\r\\z", "")
    names = F.transform(F.split(text, ",", -1), lambda x: F.lower(F.trim(x)))
    h = header.select("file_id", names.alias("h")).join(files, "file_id").join(feeds.select("feed_id", F.col("expected_columns").alias("e")), "feed_id")
    dup = F.array_sort(F.array_distinct(F.filter(F.col("h"), lambda x: F.size(F.filter(F.col("h"), lambda y: y == x)) > 1)))
    return h.select(
        "file_id",
        "feed_id",
        F.array_sort(F.array_except("e", "h")).alias("missing"),
        F.array_sort(F.array_except("h", "e")).alias("extra"),
        dup.alias("duplicated"),
        (
            (F.array_sort(F.array_distinct("h")) == F.array_sort(F.array_distinct("e")))
            & (F.array_distinct("h") != F.col("e"))
        ).alias("reordered"),
        (F.col("h") == F.col("e")).alias("matches"),
    )


# ----- DuckDB statements of the same results, used as test oracles ---------------------

_F = ", ".join(CONTACT_FIELDS)

CURRENT_CONTACTS_SQL = f"""
WITH f AS (SELECT DISTINCT file_id, feed_id, file_name, delivered_at FROM delivered_files),
r AS (SELECT f.feed_id, f.file_name, c.line_no, c.row_id, c.file_id, {", ".join("c." + x for x in CONTACT_FIELDS)}, c.ingested_at,
             row_number() OVER (PARTITION BY f.feed_id, f.file_name, c.line_no ORDER BY f.delivered_at DESC, c.file_id DESC, c.row_id DESC) AS rk
      FROM contact_rows c JOIN f USING (file_id))
SELECT feed_id, file_name, line_no, row_id, file_id, {_F}, ingested_at FROM r WHERE rk = 1
"""

MANIFEST_RECONCILIATION_SQL = """
WITH f AS (SELECT DISTINCT file_id, feed_id, declared_rows FROM delivered_files WHERE zone = 'loaded'),
c AS (SELECT file_id, count(*) AS n, count(DISTINCT row_id) AS d FROM contact_rows GROUP BY 1)
SELECT f.file_id, f.feed_id, f.declared_rows, CAST(coalesce(n, 0) AS BIGINT) AS loaded_rows, CAST(coalesce(d, 0) AS BIGINT) AS distinct_rows,
  CASE WHEN coalesce(n, 0) = 0 THEN 'empty' WHEN declared_rows IS NULL THEN 'undeclared'
       WHEN declared_rows = coalesce(d, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM f LEFT JOIN c USING (file_id)
"""

DELIVERY_DELAYS_SQL = """
WITH f AS (SELECT DISTINCT file_id, feed_id, business_date, delivered_at FROM delivered_files),
d AS (SELECT feed_id, epoch_us(delivered_at) / 3600000000.0 - epoch_us(CAST(business_date AS TIMESTAMP)) / 3600000000.0 AS h FROM f)
SELECT feed_id, CAST(count(*) AS BIGINT) AS files, min(h) AS min_delay, quantile_cont(h, 0.5) AS median_delay, max(h) AS max_delay,
       CAST(count(*) FILTER (WHERE h > 48) AS BIGINT) AS late_files
FROM d GROUP BY 1
"""

LATE_ORDERS_SQL = f"""
WITH f AS (SELECT DISTINCT file_id, feed_id, business_date FROM delivered_files),
r AS (SELECT c.file_id, f.feed_id, f.business_date, {_s.to_date('c.order_date')} AS od FROM contact_rows c JOIN f USING (file_id))
SELECT file_id, feed_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE od < business_date - INTERVAL 30 DAY) AS BIGINT) AS late_rows,
       count(*) FILTER (WHERE od < business_date - INTERVAL 30 DAY) / count(*) AS late_share
FROM r GROUP BY 1, 2
"""

NULL_RATIO_DRIFT_SQL = f"""
WITH f AS (SELECT DISTINCT d.file_id, d.feed_id, d.delivered_at FROM delivered_files d WHERE d.file_id IN (SELECT file_id FROM contact_rows)),
p AS (SELECT file_id, feed_id, lag(file_id) OVER (PARTITION BY feed_id ORDER BY delivered_at, file_id) AS prev_file_id FROM f),
n AS ({" UNION ALL ".join(f"SELECT file_id, '{c}' AS column_name, (count(*) - count({c})) / count(*) AS r FROM contact_rows GROUP BY file_id" for c in CONTACT_FIELDS)})
SELECT p.file_id, p.prev_file_id, p.feed_id, a.column_name, a.r AS null_ratio, b.r AS prev_null_ratio, a.r - b.r AS delta
FROM p JOIN n a ON a.file_id = p.file_id JOIN n b ON b.file_id = p.prev_file_id AND b.column_name = a.column_name
WHERE p.prev_file_id IS NOT NULL
"""

HEADER_DRIFT_SQL = """
WITH f AS (SELECT DISTINCT file_id, feed_id FROM delivered_files WHERE zone = 'landing'),
h AS (SELECT file_id, list_transform(string_split(regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', ''), ','), lambda x: lower(trim(x))) AS h
      FROM (SELECT DISTINCT file_id, line FROM csv_lines WHERE line_no = 1)),
j AS (SELECT f.file_id, f.feed_id, h.h, e.expected_columns AS e FROM f JOIN h USING (file_id) JOIN feeds e USING (feed_id))
SELECT file_id, feed_id,
  list_sort(list_distinct(list_filter(e, lambda x: NOT list_contains(h, x)))) AS missing,
  list_sort(list_distinct(list_filter(h, lambda x: NOT list_contains(e, x)))) AS extra,
  list_sort(list_distinct(list_filter(h, lambda x: len(list_filter(h, lambda y: y = x)) > 1))) AS duplicated,
  (list_sort(list_distinct(h)) = list_sort(list_distinct(e)) AND list_filter(h, lambda x, i: list_position(h, x) = i) <> e) AS reordered,
  h = e AS matches
FROM j
"""
