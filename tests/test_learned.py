"""Learned semantic types (held-out accuracy) and anomaly scores (against a direct computation)."""

import math
import os

import pandas as pd
import regex
from pyspark.sql import functions as F

from vetta.model import CONTACT_FIELDS
from vetta.operators import skew
from vetta.operators.anomaly import shape_anomaly_scores
from vetta.plans import learned

EXPECTED = {
    "name": "person_name",
    "email": "email",
    "phone": "phone",
    "company": "company",
    "job": "job_title",
    "price": "number",
    "quantity": "number",
    "order_date": "date",
    "ship_date": "date",
}


def test_learned_semantic_type(spark, sf001):
    rows = {r["column_name"]: r for r in learned.learned_semantic_type(spark, sf001).collect()}
    assert {c: r["predicted_type"] for c, r in rows.items()} == EXPECTED
    assert all(r["holdout_accuracy"] >= 0.9 for r in rows.values())


def _shape(v):
    return "\u0000null" if v is None else regex.sub("[0-9]", "9", regex.sub("[A-Za-z]+", "a", v))


def test_anomaly_scores_match_direct_computation(spark, sf001):
    cr = pd.read_parquet(os.path.join(sf001, "contact_rows.parquet"))
    df = pd.read_parquet(os.path.join(sf001, "delivered_files.parquet")).drop_duplicates("file_id")
    rows = cr.merge(df[["file_id", "feed_id"]], on="file_id")
    rows = rows.astype(object).where(rows.notna(), None)
    share = {}
    for feed, g in rows.groupby("feed_id"):
        for c in CONTACT_FIELDS:
            counts = g[c].map(_shape).value_counts()
            for s, n in counts.items():
                share[(feed, c, s)] = n / len(g)
    want = {}
    for r in rows.drop_duplicates("row_id").itertuples():
        want[r.row_id] = sum(-math.log(share[(r.feed_id, c, _shape(getattr(r, c)))]) for c in CONTACT_FIELDS)
    got = {r["row_id"]: r["anomaly_score"] for r in learned.learned_row_anomaly(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9) for k in want)


def test_scores_do_not_depend_on_how_shares_are_looked_up(spark, monkeypatch):
    monkeypatch.setattr(skew.hot_keys, "__defaults__", (20, 10_000))
    values = [(i, i % 2, "x" * (i % 3), None if i % 7 else "A-1", str(10 ** (i % 5))) for i in range(300)]
    df = spark.createDataFrame([*values, values[0]], "row_id long, feed_id int, c string, a string, b string")
    joined, looked_up = (shape_anomaly_scores(df, ["c", "a", "b"], broadcast_shapes=n).orderBy("row_id").collect() for n in (0, 100))
    assert joined == looked_up and len(joined) == 300
    # Of the 151 rows of group 0, counting the copy of row 0, 23 have the shape of "A-1".
    assert {(r["top_field"], r["top_share"]) for r in joined if r["row_id"] % 14 == 0} == {("a", 23 / 151)}


def test_frequent_shapes_gather_in_no_task(spark):
    df = spark.range(20_000).select(F.col("id").alias("row_id"), F.lit(1).alias("feed_id"), F.lit("same").alias("a"))
    rows = shape_anomaly_scores(df, ["a"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and rows.count() == 20_000
