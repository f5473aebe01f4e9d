"""Single checks run over the whole stored contact table.

Row-level checks return one row per distinct failing ``row_id`` (repeated
rows are exact copies) with its file and the offending value; statistics
such as dominant shapes and quartiles count every stored copy.
"""

from pyspark.sql import functions as F

from vetta.functions import patterns as _p
from vetta.functions import sql_text as _s
from vetta.functions.columns import col, shape, to_date, to_double, to_int
from vetta.operators import checks
from vetta.sources.tables import read_table


def _contacts(spark, base_dir):
    return read_table(spark, base_dir, "contact_rows")


def _failing(df, good, *values):
    return df.where(~good).select("row_id", "file_id", *values).dropDuplicates(["row_id"])


def check_not_null(spark, base_dir, cols=("name", "phone")):
    """Rows missing any of ``cols``."""
    df = _contacts(spark, base_dir)
    return _failing(df, checks.check_not_null(cols))


def check_regex(spark, base_dir, column="phone", pattern="[0-9]{4}"):
    """Rows whose value contains no match of ``pattern``."""
    df = _contacts(spark, base_dir)
    return _failing(df, checks.check_regex(column, pattern), col(column).alias("value"))


def _semantic(check, column):
    def run(spark, base_dir):
        df = _contacts(spark, base_dir)
        return _failing(df, check(column), col(column).alias("value"))

    run.__doc__ = f"Rows whose {column} fails {check.__name__}."
    run.__name__ = check.__name__
    return run


check_email = _semantic(checks.check_email, "email")
check_phone = _semantic(checks.check_phone, "phone")
check_person_name = _semantic(checks.check_person_name, "name")
check_company = _semantic(checks.check_company, "company")
check_job_title = _semantic(checks.check_job_title, "job")


def check_format(spark, base_dir, column="phone"):
    """Rows whose value's shape differs from the column's dominant shape."""
    df = _contacts(spark, base_dir)
    return _failing(df, checks.check_format(df, column), shape(col(column)).alias("shape"))


def check_range(spark, base_dir, column="price", min=0.0):
    """Rows whose price, cast to double, is NaN or not greater than ``min``."""
    df = _contacts(spark, base_dir)
    good = checks.check_range(column, min=min, inclusive=False, cast="double")
    return _failing(df, good, to_double(column).alias(column))


def check_cross_column(spark, base_dir):
    """Rows whose ship date is not later than the order date (both cast to dates)."""
    df = _contacts(spark, base_dir)
    good = checks.check_cross_column("ship_date", ">", "order_date", cast="date")
    return _failing(df, good, to_date("order_date").alias("order_date"), to_date("ship_date").alias("ship_date"))


def check_sql(spark, base_dir, condition="try_cast(quantity AS INT) < 30 OR phone IS NOT NULL"):
    """Rows for which the SQL condition is false (unknown passes)."""
    df = _contacts(spark, base_dir)
    return _failing(df, checks.check_sql(condition), to_int("quantity").alias("quantity"))


def check_outlier_iqr(spark, base_dir, column="price", k=1.5):
    """Rows whose price is NaN or outside the interquartile-range bounds."""
    df = _contacts(spark, base_dir)
    good, lo, hi = checks.check_outlier(df, column, "iqr", k)
    return _failing(df, good, to_double(column).alias(column), lo.alias("lower_bound"), hi.alias("upper_bound"))


def check_outlier_zscore(spark, base_dir, column="price", k=3.0):
    """Rows whose price is NaN or more than ``k`` sample deviations from the mean, with the z-score."""
    df = _contacts(spark, base_dir)
    good, _, _ = checks.check_outlier(df, column, "zscore", k)
    s = checks.outlier_bounds(df, column, "zscore", k)
    mean, sd = s.select("mean").scalar(), s.select("stddev").scalar()
    v = to_double(column)
    z = F.when(~F.isnan(v), (v - mean) / sd)
    return _failing(df, good, v.alias(column), z.alias("z"))


def check_unique(spark, base_dir, cols=("email",)):
    """One row: rows, distinct values (NULL one value) and surplus rows."""
    return checks.check_unique(_contacts(spark, base_dir), list(cols))


def check_correlation(spark, base_dir, a="price", b="quantity", min=0.5, max=1.0):
    """One row: complete pairs, Pearson's coefficient and whether it leaves [min, max]."""
    return checks.check_correlation(_contacts(spark, base_dir), a, b, min, max, cast="double")


def approx_outlier_bounds(spark, base_dir, column="price", k=1.5, accuracy=10000):
    """IQR bounds from estimated quartiles (rank error at most n/accuracy) and the exact outlier count."""
    df = _contacts(spark, base_dir)
    b = checks.outlier_bounds(df, column, "iqr", k, "double", approx=True, accuracy=accuracy)
    v = to_double(column)
    lo, hi = b.select("lower_bound").scalar(), b.select("upper_bound").scalar()
    n = df.agg(F.count_if(F.isnan(v) | (v < lo) | (v > hi)).alias("outliers"))
    return b.select("q1", "q3", "lower_bound", "upper_bound", n.select("outliers").scalar().cast("bigint").alias("outliers"))


# ----- DuckDB statements of the same results, used as test oracles ---------------------



def _failing_sql(cond_bad, *values):
    cols = ", ".join(["row_id", "file_id", *values])
    return f"SELECT DISTINCT {cols} FROM contact_rows WHERE {cond_bad}"


def _regex_fail_sql(column, pattern):
    return _failing_sql(f"{column} IS NOT NULL AND NOT regexp_matches({column}, '{pattern}')", f"{column} AS value")


MISSING_NAME_OR_PHONE_SQL = _failing_sql("name IS NULL OR phone IS NULL")
PHONES_WITHOUT_FOUR_DIGITS_SQL = _regex_fail_sql("phone", "[0-9]{4}")
BAD_EMAILS_SQL = _regex_fail_sql("email", _p.EMAIL)
BAD_PHONES_SQL = _regex_fail_sql("phone", _p.PHONE)
BAD_PERSON_NAMES_SQL = _regex_fail_sql("name", _p.PERSON_NAME.replace("'", "''"))
BAD_COMPANIES_SQL = _regex_fail_sql("company", _p.COMPANY)
BAD_JOB_TITLES_SQL = _regex_fail_sql("job", _p.JOB_TITLE.replace("'", "''"))
ODD_PHONE_SHAPES_SQL = f"""
WITH s AS (SELECT {_s.shape('phone')} AS shape, count(*) AS n FROM contact_rows WHERE phone IS NOT NULL GROUP BY 1),
d AS (SELECT shape FROM s ORDER BY n DESC, shape ASC LIMIT 1)
SELECT DISTINCT row_id, file_id, {_s.shape('phone')} AS shape FROM contact_rows
WHERE phone IS NOT NULL AND {_s.shape('phone')} <> (SELECT shape FROM d)
"""
NON_POSITIVE_PRICES_SQL = f"""
SELECT DISTINCT row_id, file_id, p AS price FROM (SELECT *, {_s.to_double('price')} AS p FROM contact_rows)
WHERE p IS NOT NULL AND (isnan(p) OR p <= 0)
"""
SHIPPED_BEFORE_ORDER_SQL = f"""
SELECT DISTINCT row_id, file_id, o AS order_date, s AS ship_date
FROM (SELECT *, {_s.to_date('order_date')} AS o, {_s.to_date('ship_date')} AS s FROM contact_rows)
WHERE o IS NOT NULL AND s IS NOT NULL AND s <= o
"""
LARGE_ORDERS_WITHOUT_PHONE_SQL = f"""
SELECT DISTINCT row_id, file_id, q AS quantity FROM (SELECT *, {_s.to_int('quantity')} AS q FROM contact_rows)
WHERE NOT coalesce(q < 30 OR phone IS NOT NULL, true)
"""
PRICE_IQR_OUTLIERS_SQL = f"""
WITH v AS (SELECT *, {_s.to_double('price')} AS p FROM contact_rows),
q AS (SELECT quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.75) AS q3 FROM v WHERE p IS NOT NULL AND NOT isnan(p)),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT DISTINCT row_id, file_id, p AS price, lo AS lower_bound, hi AS upper_bound FROM v, b
WHERE p IS NOT NULL AND (isnan(p) OR p < lo OR p > hi)
"""
PRICE_ZSCORE_OUTLIERS_SQL = f"""
WITH v AS (SELECT *, {_s.to_double('price')} AS p FROM contact_rows),
m AS (SELECT avg(p) AS mu, stddev_samp(p) AS sd FROM v WHERE p IS NOT NULL AND NOT isnan(p))
SELECT DISTINCT row_id, file_id, p AS price, CASE WHEN NOT isnan(p) THEN (p - mu) / sd END AS z FROM v, m
WHERE p IS NOT NULL AND (isnan(p) OR abs(p - mu) > 3 * sd)
"""
EMAIL_SURPLUS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count,
       CAST(count(*) - count(DISTINCT email) - max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS failure_count
FROM contact_rows
"""
PRICE_QUANTITY_CORRELATION_SQL = f"""
WITH v AS (SELECT {_s.to_double('price')} AS x, {_s.to_double('quantity')} AS y FROM contact_rows),
p AS (SELECT x, y FROM v WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
s AS (SELECT count(*) AS n, covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM p)
SELECT CAST(n AS BIGINT) AS pair_count,
       CASE WHEN n >= 2 AND sx <> 0 AND sy <> 0 THEN c / (sx * sy) END AS coefficient,
       CAST(CASE WHEN n >= 2 AND sx <> 0 AND sy <> 0 AND (c / (sx * sy) < 0.5 OR c / (sx * sy) > 1) THEN 1 ELSE 0 END AS INTEGER) AS failure_count
FROM s
"""
