"""Column expressions that turn stored text into typed values and derived keys.

Every helper here returns a built-in Spark ``Column``, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetta.functions import patterns


def col(name):
    """A column reference that tolerates dots and other odd characters in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def _c(c):
    return col(c) if isinstance(c, str) else c


# Type names of numeric columns. The type is known when a query is planned, so the test costs nothing per row.
NUMERIC_TYPE = r"^(tinyint|smallint|int|bigint|float|double|decimal.*)\z"


def strip_ws(c):
    """Drop leading and trailing white space."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def to_double(c):
    """Text to double: a plain signed decimal, 'NaN' in any case, anything else NULL.

    Thousands separators, currency signs, exponents and Spark's lenient
    suffixes such as ``1d`` are not numbers here. A column that is numeric
    already keeps its values.
    """
    s = strip_ws(c)
    return (
        F.when(F.typeof(_c(c)).rlike(NUMERIC_TYPE), _c(c).try_cast("double"))
        .when(s.rlike(patterns.NUMBER), s.cast("double"))
        .when(F.lower(s) == "nan", F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def to_int(c, kind="int"):
    """Text to int: an optional sign followed only by digits; '3.0', 'ten' and '' are NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast(kind))


def to_date(c):
    """Text to date: 'yyyy-MM-dd' forming a real date, alone or followed by a space or 'T'."""
    # One look at the text, since this runs for every row and most texts are no dates.
    head = F.regexp_extract(_c(c), r"(?s)^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*|\s*)\z", 1)
    return F.call_function("try_to_date", F.nullif(head, F.lit("")), F.lit("yyyy-MM-dd"))


CASTS = {"double": to_double, "int": to_int, "date": to_date}


def cast_text(c, cast):
    """Apply a named cast ('double', 'int' or 'date') to a text column."""
    if cast is None:
        return _c(c)
    try:
        return CASTS[cast](c)
    except KeyError:
        raise ValueError(f"unknown cast {cast!r}") from None


def shape(c):
    """Value shape: each run of ASCII letters becomes 'a', then each digit '9'."""
    return F.regexp_replace(F.regexp_replace(_c(c), "[A-Za-z]+", "a"), "[0-9]", "9")


def email_key(c):
    """Email compared without case or surrounding white space; NULL when nothing remains."""
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def phone_key(c):
    """Ten-digit phone number: digits before the first letter, a leading 1 of 11 dropped."""
    head = F.regexp_extract(_c(c), r"^[^A-Za-z]*", 0)
    digits = F.regexp_replace(head, "[^0-9]", "")
    return F.nullif(F.regexp_extract(digits, r"^1?([0-9]{10})\z", 1), F.lit(""))


def is_nan(c: Column):
    """True for NaN, false otherwise (also for NULL)."""
    return F.coalesce(F.isnan(c), F.lit(False))
