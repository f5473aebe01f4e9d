"""Profiles of the stored contact table and the other raw tables."""

from pyspark.sql import functions as F

from vetta.functions import sql_text as _s
from vetta.functions.columns import col, email_key, strip_ws, to_double
from vetta.model import CONTACT_FIELDS
from vetta.operators import profile
from vetta.sources import samples
from vetta.sources.tables import read_table

RAW_TABLES = ("contact_rows", "delivered_files", "csv_lines", "rule_defs", "metadata_docs", "feeds", "labeled_values")


def _contacts(spark, base_dir):
    return read_table(spark, base_dir, "contact_rows")


def row_count(spark, base_dir):
    """Rows of each raw table, repeats included."""
    return profile.table_row_counts({t: read_table(spark, base_dir, t) for t in RAW_TABLES})


def null_ratio(spark, base_dir):
    """Share of NULLs in every column of the contact table."""
    return profile.null_ratio(_contacts(spark, base_dir))


def distinct_ratio(spark, base_dir):
    """Share of distinct values in every column of the contact table, NULL counting as one value."""
    return profile.distinct_ratio(_contacts(spark, base_dir))


def column_profile(spark, base_dir):
    """Type, position, nulls and distinct values of every contact-table column."""
    return profile.column_profile(_contacts(spark, base_dir))


def approx_column_profile(spark, base_dir):
    """As :func:`column_profile` with distinct counts from mergeable HLL sketches (under 1% error)."""
    return profile.column_profile(_contacts(spark, base_dir), approx=True)


def shared_table_profile(spark, base_dir, table="customer"):
    """Column profile of a typed shared table."""
    return profile.column_profile(read_table(spark, base_dir, table))


def lineitem_column_profile(spark, base_dir):
    """Column profile of the line-item table, the largest shared table: the profiling job at volume."""
    return profile.column_profile(read_table(spark, base_dir, "lineitem"))


def profile_per_file(spark, base_dir):
    """Rows, NULLs and distinct values of each contact field within each loaded file."""
    df = _contacts(spark, base_dir)
    return profile.grouped_profile(df, CONTACT_FIELDS, keys=["file_id"]).select(
        "file_id",
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"),
    )


def top_values_per_column(spark, base_dir, k=10):
    """The ``k`` most frequent stored values of each contact field."""
    return profile.top_values(_contacts(spark, base_dir), CONTACT_FIELDS, k)


def approx_top_values(spark, base_dir, min_share=0.01):
    """Values holding about ``min_share`` of rows or more, from per-column frequent-items sketches."""
    return profile.approx_top_values(_contacts(spark, base_dir), CONTACT_FIELDS, min_share)


def value_length_profile(spark, base_dir):
    """Length statistics (code points) of each contact field."""
    return profile.value_lengths(_contacts(spark, base_dir), CONTACT_FIELDS)


def shape_histogram(spark, base_dir):
    """Rows per value shape of each contact field."""
    return profile.shape_histogram(_contacts(spark, base_dir), CONTACT_FIELDS)


def null_pattern_combinations(spark, base_dir):
    """Rows per combination of missing contact fields."""
    return profile.null_patterns(_contacts(spark, base_dir), CONTACT_FIELDS)


def numeric_column_stats(spark, base_dir, cols=("price", "quantity")):
    """Counts, extremes, mean, deviation and quartiles of numeric text fields cast to double."""
    df = _contacts(spark, base_dir)
    aggs, quartiles = [], []
    for i, c in enumerate(cols):
        v = to_double(c)
        x = F.when(~F.isnan(v), v)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.count_if(F.isnan(v)).alias(f"nan{i}"),
            F.count_if(col(c).isNotNull() & v.isNull()).alias(f"bad{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
        ]
        # Counting each value first leaves one row per distinct value to the quartiles.
        counts = df.select(x.alias("x")).where("x is not null").groupBy("x").agg(F.count(F.lit(1)).alias("n"))
        quartiles.append(counts.agg(F.percentile("x", [0.25, 0.5, 0.75], F.col("n"))).scalar())
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("numeric_count"),
                F.col(f"nan{i}").cast("bigint").alias("nan_count"),
                F.col(f"bad{i}").cast("bigint").alias("unparsable_count"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                quartiles[i][0].alias("q1"),
                quartiles[i][1].alias("median"),
                quartiles[i][2].alias("q3"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def sample_rows(spark, base_dir, n=20):
    """The first ``n`` contact rows by row_id, as stored."""
    return samples.sample_rows(_contacts(spark, base_dir), n, order_by=["row_id"])


def sample_records(spark, base_dir, n=10):
    """The first ``n`` contact rows by row_id as JSON records with NULLs kept."""
    s = samples.sample_rows(_contacts(spark, base_dir), n, order_by=["row_id"])
    return samples.as_records(s, CONTACT_FIELDS, keys=["row_id"])


def duplicate_row_report(spark, base_dir):
    """Groups of rows equal in every column, with their size."""
    df = _contacts(spark, base_dir)
    cols = df.columns
    g = df.groupBy(*[col(c) for c in cols]).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return g.select("row_id", "file_id", F.col("copies").cast("bigint"))


def email_domain_profile(spark, base_dir):
    """Rows and distinct emails per domain (lower-cased); emails without a domain under NULL."""
    df = _contacts(spark, base_dir).where(F.col("email").isNotNull())
    e = F.lower(strip_ws("email"))
    at = F.locate("@", F.reverse(e))
    domain = F.when(at > 0, F.substring_index(e, "@", -1))
    domain = F.when(domain != "", domain)
    return df.groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(e).alias("distinct_emails")
    )


def cross_file_email_uniqueness(spark, base_dir):
    """Normalised emails found in two or more files of the same feed."""
    from vetta.sources.contacts import feed_rows

    df = feed_rows(_contacts(spark, base_dir), read_table(spark, base_dir, "delivered_files"))
    k = email_key("email")
    g = df.where(k.isNotNull()).groupBy("feed_id", k.alias("email")).agg(
        F.count_distinct("file_id").alias("files"), F.count(F.lit(1)).alias("rows")
    )
    return g.where(F.col("files") >= 2)


def contact_duplicate_clusters(spark, base_dir):
    """Rows that belong together through a shared email or phone, directly or through other rows.

    Email key: trimmed, lower-cased, non-empty. Phone key: the ten digits
    before the first letter (a leading 1 of eleven dropped). One row per
    row_id in a component of two or more: the component's smallest row_id
    and its size.
    """
    from vetta.functions.columns import phone_key
    from vetta.operators.clusters import components_with_size, connected_components

    df = _contacts(spark, base_dir)
    # A missing email or phone gives a null key, which links nothing.
    keys = F.array(F.concat(F.lit("e:"), email_key("email")), F.concat(F.lit("p:"), phone_key("phone")))
    node_keys = df.select(F.col("row_id").alias("node"), F.explode(keys).alias("key"))
    comps = components_with_size(connected_components(node_keys))
    return comps.select(
        F.col("node").alias("row_id"), F.col("component").alias("cluster_id"), F.col("size").cast("bigint").alias("cluster_size")
    )


# ----- DuckDB statements of the same results, used as test oracles ---------------------

_ALL_COLUMNS = ("row_id", "file_id", "line_no", *CONTACT_FIELDS, "ingested_at")


def _unpivot_sql(cols, value=lambda c: f"CAST({c} AS VARCHAR)"):
    parts = [f"SELECT '{c}' AS column_name, {value(c)} AS value FROM contact_rows" for c in cols]
    return " UNION ALL ".join(parts)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in RAW_TABLES)

COLUMN_NULL_RATIOS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"(count(*) - count({c})) / nullif(count(*), 0) AS null_ratio FROM contact_rows"
    for c in _ALL_COLUMNS
)

COLUMN_DISTINCT_RATIOS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count, "
    f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) / nullif(count(*), 0) AS distinct_ratio FROM contact_rows"
    for c in _ALL_COLUMNS
)

CONTACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{t}' AS data_type, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, (count(*) - count({c})) / nullif(count(*), 0) AS null_ratio, "
    f"CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count, "
    f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) / nullif(count(*), 0) AS distinct_ratio FROM contact_rows"
    for i, (c, t) in enumerate(
        zip(_ALL_COLUMNS, ["bigint", "bigint", "bigint", *["string"] * 9, "timestamp"])
    )
)

PER_FILE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT file_id, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count FROM contact_rows GROUP BY file_id"
    for c in CONTACT_FIELDS
)

TOP_TEN_VALUES_SQL = f"""
WITH v AS ({_unpivot_sql(CONTACT_FIELDS)}),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rk FROM c)
SELECT column_name, CAST(rk AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS count, n / (SELECT count(*) FROM contact_rows) AS share
FROM r WHERE rk <= 10
"""

VALUE_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min(length({c})) AS INTEGER) AS min_len, CAST(max(length({c})) AS INTEGER) AS max_len, "
    f"avg(length({c})) AS avg_len, CAST(count(*) FILTER (WHERE length({c}) = 0) AS BIGINT) AS empty_count, "
    f"CAST(count(*) FILTER (WHERE regexp_matches({c}, '^\\s|\\s$')) AS BIGINT) AS padded_count FROM contact_rows"
    for c in CONTACT_FIELDS
)

SHAPE_COUNTS_SQL = f"""
WITH v AS ({_unpivot_sql(CONTACT_FIELDS, value=_s.shape)}),
c AS (SELECT column_name, value AS shape, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, shape, CAST(n AS BIGINT) AS count, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c
"""

NULL_MASKS_SQL = (
    "SELECT concat("
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '1' ELSE '0' END" for c in CONTACT_FIELDS)
    + ") AS null_mask, CAST(count(*) AS BIGINT) AS row_count FROM contact_rows GROUP BY 1"
)

NUMERIC_FIELD_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(x) FILTER (WHERE NOT isnan(x)) AS BIGINT) AS numeric_count,
    CAST(count(*) FILTER (WHERE isnan(x)) AS BIGINT) AS nan_count,
    CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND x IS NULL) AS BIGINT) AS unparsable_count,
    min(x) FILTER (WHERE NOT isnan(x)) AS min, max(x) FILTER (WHERE NOT isnan(x)) AS max,
    avg(x) FILTER (WHERE NOT isnan(x)) AS mean, stddev_samp(x) FILTER (WHERE NOT isnan(x)) AS stddev,
    quantile_cont(x, 0.25) FILTER (WHERE NOT isnan(x)) AS q1, quantile_cont(x, 0.5) FILTER (WHERE NOT isnan(x)) AS median,
    quantile_cont(x, 0.75) FILTER (WHERE NOT isnan(x)) AS q3
    FROM (SELECT {c}, {_s.to_double(c)} AS x FROM contact_rows)"""
    for c in ("price", "quantity")
)

FIRST_TWENTY_ROWS_SQL = "SELECT * FROM contact_rows ORDER BY row_id LIMIT 20"

REPEATED_ROWS_SQL = f"""
SELECT row_id, file_id, CAST(count(*) AS BIGINT) AS copies FROM contact_rows
GROUP BY {", ".join(_ALL_COLUMNS)} HAVING count(*) > 1
"""

EMAIL_DOMAINS_SQL = """
WITH e AS (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e FROM contact_rows WHERE email IS NOT NULL)
SELECT CASE WHEN strpos(e, '@') > 0 AND split_part(e, '@', -1) <> '' THEN split_part(e, '@', -1) END AS domain,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT e) AS BIGINT) AS distinct_emails
FROM e GROUP BY 1
"""

EMAILS_ACROSS_FILES_SQL = """
WITH f AS (SELECT DISTINCT file_id, feed_id FROM delivered_files),
r AS (SELECT f.feed_id, c.file_id, lower(regexp_replace(c.email, '^\\s+|\\s+$', '', 'g')) AS email
      FROM contact_rows c JOIN f USING (file_id))
SELECT feed_id, email, CAST(count(DISTINCT file_id) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE email IS NOT NULL AND email <> '' GROUP BY 1, 2 HAVING count(DISTINCT file_id) >= 2
"""


def _column_profile_sql(table, typed_columns):
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{t}' AS data_type, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, (count(*) - count({c})) / nullif(count(*), 0) AS null_ratio, "
        f"CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count, "
        f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) / nullif(count(*), 0) AS distinct_ratio FROM {table}"
        for i, (c, t) in enumerate(typed_columns)
    )


CUSTOMER_COLUMN_PROFILE_SQL = _column_profile_sql(
    "customer",
    [("c_custkey", "bigint"), ("c_name", "string"), ("c_nationkey", "int"), ("c_acctbal", "double"), ("c_mktsegment", "string")],
)

LINEITEM_COLUMN_PROFILE_SQL = _column_profile_sql(
    "lineitem",
    [
        ("l_orderkey", "bigint"),
        ("l_partkey", "bigint"),
        ("l_suppkey", "bigint"),
        ("l_linenumber", "int"),
        ("l_quantity", "double"),
        ("l_extendedprice", "double"),
        ("l_discount", "double"),
        ("l_tax", "double"),
        ("l_returnflag", "string"),
        ("l_linestatus", "string"),
        ("l_shipdate", "timestamp"),
    ],
)
