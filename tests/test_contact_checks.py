"""Single checks over the contact table against independent DuckDB statements."""

import pytest

from sql_compare import assert_same
from vetta.plans import contact_checks as cc

CASES = [
    (cc.check_not_null, cc.MISSING_NAME_OR_PHONE_SQL),
    (cc.check_regex, cc.PHONES_WITHOUT_FOUR_DIGITS_SQL),
    (cc.check_email, cc.BAD_EMAILS_SQL),
    (cc.check_phone, cc.BAD_PHONES_SQL),
    (cc.check_person_name, cc.BAD_PERSON_NAMES_SQL),
    (cc.check_company, cc.BAD_COMPANIES_SQL),
    (cc.check_job_title, cc.BAD_JOB_TITLES_SQL),
    (cc.check_format, cc.ODD_PHONE_SHAPES_SQL),
    (cc.check_range, cc.NON_POSITIVE_PRICES_SQL),
    (cc.check_cross_column, cc.SHIPPED_BEFORE_ORDER_SQL),
    (cc.check_sql, cc.LARGE_ORDERS_WITHOUT_PHONE_SQL),
    (cc.check_outlier_iqr, cc.PRICE_IQR_OUTLIERS_SQL),
    (cc.check_outlier_zscore, cc.PRICE_ZSCORE_OUTLIERS_SQL),
    (cc.check_unique, cc.EMAIL_SURPLUS_SQL),
    (cc.check_correlation, cc.PRICE_QUANTITY_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_approx_outlier_bounds_within_rank_error(spark, sf001, duck):
    from vetta.functions import sql_text as s

    r = cc.approx_outlier_bounds(spark, sf001).collect()[0]
    vals = [v for (v,) in duck.execute(f"SELECT {s.to_double('price')} AS p FROM contact_rows").fetchall() if v is not None and v == v]
    vals.sort()
    n = len(vals)
    for q, frac in ((r["q1"], 0.25), (r["q3"], 0.75)):
        lo = sum(1 for v in vals if v < q)
        hi = sum(1 for v in vals if v <= q)
        assert q in vals
        assert lo - 0.01 * n <= frac * n <= hi + 0.01 * n
    outliers = sum(1 for (v,) in duck.execute(f"SELECT {s.to_double('price')} FROM contact_rows").fetchall()
                   if v is not None and (v != v or v < r["lower_bound"] or v > r["upper_bound"]))
    assert r["outliers"] == outliers
