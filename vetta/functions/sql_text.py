"""The text casts and shapes of :mod:`vetta.functions.columns`, written as DuckDB SQL.

They let SQL oracles state the same semantics independently of Spark.
"""


def strip(c):
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def to_double(c):
    t = strip(c)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?\\z') THEN CAST({t} AS DOUBLE) "
        f"WHEN lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) END)"
    )


def to_int(c):
    t = strip(c)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+\\z') THEN TRY_CAST({t} AS INTEGER) END)"


def to_date(c):
    t = strip(c)
    return (
        f"(CASE WHEN regexp_matches({t}, '(?s)^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?\\z') "
        f"THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END)"
    )


def shape(c):
    return f"regexp_replace(regexp_replace({c}, '[A-Za-z]+', 'a', 'g'), '[0-9]', '9', 'g')"
