"""Semantic types, PII classes and induced patterns against a plain-Python computation."""

import json
import os

import pandas as pd
import regex

from vetta.functions import patterns
from vetta.model import CONTACT_FIELDS
from vetta.plans import metadata

ORDER = ["email", "date", "number", "phone", "company", "job_title", "person_name"]
NAME_RULES = {
    "company": r"company|employer",
    "job_title": r"job|occupation",
    "person_name": r"^(first_|last_|full_|customer_|contact_)?name$",
}


def rx(p):
    return regex.compile(p.replace(r"\z", r"\Z"))


def expected_types(values_by_col):
    out = {}
    for c, values in values_by_col.items():
        vals = [v for v in values if v is not None]
        order = list(ORDER)
        if "phone" in c or "mobile" in c:
            order.remove("phone")
            order.insert(order.index("number"), "phone")
        order = [d for d in order if d not in NAME_RULES or regex.search(NAME_RULES[d], c)]
        if not vals:
            out[c] = ("unknown", None, None, None)
            continue
        chosen = None
        for d in order:
            m = sum(1 for v in vals if rx(patterns.TYPE_PATTERNS[d]).search(v))
            if m >= 0.8 * len(vals):
                chosen = (d, m / len(vals), m)
                break
        if chosen:
            d, share, m = chosen
            cat = "direct_identifier" if d in ("email", "phone", "person_name") else "indirect_identifier" if d in ("company", "job_title") else None
            out[c] = (d, share, cat, m if cat else None)
        else:
            hits = sum(1 for v in vals if rx(patterns.EMAIL_IN).search(v) or rx(patterns.PHONE_IN).search(v))
            out[c] = ("text", None, "direct_identifier" if hits else None, hits if hits else None)
    return out


def test_types_and_pii_match_python(spark, sf001):
    cr = pd.read_parquet(os.path.join(sf001, "contact_rows.parquet"))
    cr = cr.astype(object).where(cr.notna(), None)
    want = expected_types({c: list(cr[c]) for c in CONTACT_FIELDS})
    types = {r["column_name"]: r for r in metadata.semantic_types(spark, sf001).collect()}
    pii = {r["column_name"]: r for r in metadata.pii_columns(spark, sf001).collect()}
    for c in CONTACT_FIELDS:
        st, share, cat, rows = want[c]
        assert types[c]["semantic_type"] == st
        assert (types[c]["match_share"] is None and share is None) or abs(types[c]["match_share"] - share) < 1e-12
        assert pii[c]["pii_category"] == cat and pii[c]["pii_rows"] == rows
    assert types["row_id"]["semantic_type"] == "number" and types["ingested_at"]["semantic_type"] == "date"


def test_induced_patterns_match_python(spark, sf001):
    cr = pd.read_parquet(os.path.join(sf001, "contact_rows.parquet"))
    got = {r["column_name"]: (r["pattern"], r["coverage"]) for r in metadata.induce_pattern(spark, sf001).collect()}
    for c in ("name", "company", "job"):
        vals = [v for v in cr[c] if v is not None]
        counts = {}
        for v in vals:
            for ch in set(regex.findall(r"[^\p{L}0-9]", v)):
                counts[ch] = counts.get(ch, 0) + 1
        kept = sorted(ch for ch, n in counts.items() if n >= 0.05 * len(vals))
        esc = "".join("\\" + ch if ch in "\\[]^-&" else ch for ch in kept)
        pattern = "^[\\p{L}0-9" + esc + "]+\\z"
        cov = sum(1 for v in vals if rx(pattern).match(v) and rx(pattern).match(v).end() == len(v)) / len(vals)
        assert got[c][0] == pattern
        assert abs(got[c][1] - cov) < 1e-12


def test_generated_metadata_documents_validate(spark, sf001, tmp_path):
    from vetta.plans.metadata import check_document

    out = str(tmp_path / "meta")
    rows = metadata.metadata_generation(spark, sf001, out_dir=out).collect()
    docs = spark.read.parquet(f"{out}/documents").collect()
    feeds = {r["feed_id"] for r in rows}
    assert {d["feed_id"] for d in docs} == feeds and len(rows) == 9 * len(feeds)
    for d in docs:
        valid, kind, cols = check_document(d["doc_text"])
        assert valid and kind is None
        assert sorted(c for c, _ in json.loads(cols)) == sorted(CONTACT_FIELDS)


def test_per_feed_types_match_python(spark, sf001):
    cr = pd.read_parquet(os.path.join(sf001, "contact_rows.parquet"))
    files = pd.read_parquet(os.path.join(sf001, "delivered_files.parquet")).drop_duplicates("file_id")[["file_id", "feed_id"]]
    rows = cr.merge(files, on="file_id")
    rows = rows.astype(object).where(rows.notna(), None)
    got = {(r["feed_id"], r["column_name"]): (r["semantic_type"], r["pii_category"]) for r in metadata.metadata_generation(spark, sf001, out_dir=None).collect()}
    for feed, g in rows.groupby("feed_id"):
        want = expected_types({c: list(g[c]) for c in CONTACT_FIELDS})
        for c in CONTACT_FIELDS:
            assert got[(feed, c)] == (want[c][0], want[c][2]), (feed, c)
