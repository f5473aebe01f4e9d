"""Single checks as DataFrame operators.

Row-level checks return a ``Column`` that is true for a good row; NULL
means no verdict and never flags a row (use :func:`check_not_null` to
catch missing values). Dataset-level checks return a one-row DataFrame.
Statistics-based checks compute their statistics with one partial
aggregate and attach them to the rows as scalar subqueries, so no join is
planned and the statistics are computed once.
"""

from pyspark.sql import functions as F

from vetta.functions import patterns
from vetta.functions.columns import cast_text, col, is_nan, shape
from vetta.operators.quantiles import quartiles


def _c(c):
    return col(c) if isinstance(c, str) else c


def check_not_null(cols):
    """Completeness: every target is non-NULL (the empty string is a value)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _c(c).isNotNull()
    return cond


def check_regex(c, pattern, nulls="pass"):
    """The value contains a match of the Java regex ``pattern`` (anchors only if the pattern has them)."""
    m = _c(c).rlike(pattern)
    return F.coalesce(m, F.lit(nulls != "fail"))


def check_email(c):
    """Email shape, on the whole stored value."""
    return check_regex(c, patterns.EMAIL)


def check_phone(c):
    """Loose phone check: digits, white space, + - ( ) . and x only."""
    return check_regex(c, patterns.PHONE)


def check_person_name(c):
    """Letters of any script, spaces, periods, commas, apostrophes and hyphens, after a letter."""
    return check_regex(c, patterns.PERSON_NAME)


def check_company(c):
    """ASCII letters, digits, white space, comma, period, hyphen and ampersand."""
    return check_regex(c, patterns.COMPANY)


def check_job_title(c):
    """Letters, digits, spaces and . , / & ( ) ' - after a leading letter."""
    return check_regex(c, patterns.JOB_TITLE)


def check_range(c, min=None, max=None, inclusive=True, cast=None):
    """Bounds on a (cast) value. NaN fails; NULL and uncastable values pass."""
    v = cast_text(c, cast) if cast else _c(c)
    ok = F.lit(True)
    if min is not None:
        ok = ok & ((v >= F.lit(min)) if inclusive else (v > F.lit(min)))
    if max is not None:
        ok = ok & ((v <= F.lit(max)) if inclusive else (v < F.lit(max)))
    return F.when(v.isNull(), True).when(is_nan(v), False).otherwise(ok)


def check_cross_column(left, op, right, cast=None):
    """``left op right`` after an optional cast; a NULL on either side passes."""
    a = cast_text(left, cast) if cast else _c(left)
    b = cast_text(right, cast) if cast else _c(right)
    ops = {">": a > b, ">=": a >= b, "<": a < b, "<=": a <= b, "=": a == b, "!=": a != b}
    return F.when(a.isNull() | b.isNull(), True).otherwise(ops[op])


def check_sql(condition):
    """Any SQL boolean condition; only FALSE flags a row."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return F.coalesce(cond, F.lit(True))


def dominant_shape(df, c):
    """Scalar subquery: the most frequent shape of non-NULL values of ``c``, ties to the smallest."""
    counts = df.where(_c(c).isNotNull()).groupBy(shape(_c(c)).alias("s")).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min(F.struct(F.negative("n"), F.col("s")))["s"]).scalar()


def check_format(df, c, expected_shape=None):
    """The value has ``expected_shape``, or by default the column's dominant shape over ``df``."""
    target = F.lit(expected_shape) if expected_shape is not None else dominant_shape(df, c)
    return F.coalesce(shape(_c(c)) == target, F.lit(True))


def outlier_bounds(df, c, method="iqr", k=None, cast="double", approx=False, accuracy=10000):
    """One row of bounds over non-NULL, non-NaN values: ``lower_bound, upper_bound`` and the statistics.

    ``iqr``: quartiles with linear interpolation (``percentile``, exact; or
    ``percentile_approx`` when ``approx``), bounds Q1 - k*IQR and Q3 + k*IQR
    with k = 1.5. ``zscore``: mean -/+ k sample standard deviations, k = 3.
    """
    v = cast_text(c, cast) if cast else _c(c)
    x = F.when(~is_nan(v), v).cast("double")
    if method == "zscore":
        k = 3.0 if k is None else k
        s = df.agg(F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"))
        return s.select(
            "mean",
            "stddev",
            (F.col("mean") - F.lit(k) * F.col("stddev")).alias("lower_bound"),
            (F.col("mean") + F.lit(k) * F.col("stddev")).alias("upper_bound"),
        )
    k = 1.5 if k is None else k
    if approx:
        s = df.agg(F.percentile_approx(x, [0.25, 0.75], accuracy).alias("q"))
    else:
        # Counting each value first leaves one row per distinct value to the quartiles.
        values = df.select(x.alias("x")).where("x is not null").groupBy("x").agg(F.count(F.lit(1)).alias("n"))
        s = quartiles(values, [], df.count())
    iqr = F.col("q")[1] - F.col("q")[0]
    return s.select(
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q3"),
        (F.col("q")[0] - F.lit(k) * iqr).alias("lower_bound"),
        (F.col("q")[1] + F.lit(k) * iqr).alias("upper_bound"),
    )


def check_outlier(df, c, method="iqr", k=None, cast="double", approx=False):
    """The value lies within the outlier bounds of ``c`` over ``df``; NaN fails, NULL passes.

    Returns ``(condition, lower_bound, upper_bound)`` as Columns.
    """
    b = outlier_bounds(df, c, method, k, cast, approx)
    lo, hi = b.select("lower_bound").scalar(), b.select("upper_bound").scalar()
    v = cast_text(c, cast) if cast else _c(c)
    inside = F.coalesce((v >= lo) & (v <= hi), F.lit(True))
    return F.when(v.isNull(), True).when(is_nan(v), False).otherwise(inside), lo, hi


def check_unique(df, cols):
    """One row: ``row_count, distinct_count, failure_count``; NULL is a value and text compares exactly.

    Distinct tuples are counted by grouping on them, so repeated tuples are
    collapsed inside each task before any shuffle.
    """
    per_key = df.groupBy(*[_c(c).alias(f"__k{i}") for i, c in enumerate(cols)]).agg(F.count(F.lit(1)).alias("n"))
    out = per_key.agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_count"))
    return out.select(
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        (F.coalesce("row_count", F.lit(0)) - F.col("distinct_count")).cast("bigint").alias("failure_count"),
    )


def check_correlation(df, a, b, min=-1.0, max=1.0, cast="double"):
    """One row: ``pair_count, coefficient, failure_count`` for Pearson's coefficient.

    Pairs are rows where both casts are non-NULL and not NaN. The
    coefficient is population covariance over the product of population
    standard deviations, NULL with fewer than two pairs or a zero deviation.
    failure_count is 1 outside [min, max], else 0.
    """
    x = cast_text(a, cast) if cast else _c(a)
    y = cast_text(b, cast) if cast else _c(b)
    ok = x.isNotNull() & y.isNotNull() & ~is_nan(x) & ~is_nan(y)
    xm, ym = F.when(ok, x).cast("double"), F.when(ok, y).cast("double")
    s = df.agg(
        F.count(xm).alias("n"), F.covar_pop(xm, ym).alias("cov"), F.stddev_pop(xm).alias("sx"), F.stddev_pop(ym).alias("sy")
    )
    coef = F.when((F.col("n") >= 2) & (F.col("sx") != 0) & (F.col("sy") != 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    return s.select(F.col("n").cast("bigint").alias("pair_count"), coef.alias("coefficient")).select(
        "pair_count",
        "coefficient",
        F.when(F.col("coefficient").isNotNull() & ((F.col("coefficient") < min) | (F.col("coefficient") > max)), 1)
        .otherwise(0)
        .cast("int")
        .alias("failure_count"),
    )
