"""A plain-Python evaluation of feed rules, written independently of the Spark engine.

It reads the same Parquet tables with pandas and follows the rule semantics
row by row; the tests compare the Spark jobs with it.
"""

import math
import os

import pandas as pd
import regex

FIELDS = ["name", "email", "phone", "company", "job", "price", "quantity", "order_date", "ship_date"]
TYPES = ["not_null", "unique", "regex", "format", "range_check", "outlier", "cross_column", "correlation_check", "sql"]
ROW_LEVEL = {"not_null", "regex", "format", "range_check", "outlier", "cross_column", "sql"}


def java_regex(p):
    return regex.compile(p.replace(r"\z", r"\Z"))


def strip(v):
    return regex.sub(r"^\s+|\s+$", "", v)


def to_double(v):
    if v is None:
        return None
    t = strip(v)
    if regex.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return float(t)
    if t.lower() == "nan":
        return float("nan")
    return None


def to_int(v):
    if v is None:
        return None
    t = strip(v)
    if regex.fullmatch(r"[+-]?[0-9]+", t):
        n = int(t)
        return n if -(2**31) <= n < 2**31 else None
    return None


def to_date(v):
    import datetime

    if v is None:
        return None
    t = strip(v)
    if not regex.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?", t, flags=regex.S):
        return None
    try:
        return datetime.date(int(t[0:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None


CASTS = {"double": to_double, "int": to_int, "date": to_date}


def shape(v):
    return regex.sub("[0-9]", "9", regex.sub("[A-Za-z]+", "a", v))


def load(base):
    def rd(n):
        return pd.read_parquet(os.path.join(base, f"{n}.parquet"))

    return rd("contact_rows"), rd("delivered_files"), rd("rule_defs"), rd("feeds")


def nn(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def current_rules(rule_defs):
    d = rule_defs.sort_values(["feed_id", "rule_id", "version", "updated_at", "rule_key"])
    cur = d.groupby(["feed_id", "rule_id"], sort=False).tail(1)
    cur = cur[~cur["is_deleted"].astype(bool)].copy()
    cur["severity"] = cur["severity"].map(lambda s: s.strip().lower() if s is not None else None)
    cur["threshold"] = [
        t if nn(t) else (0.0 if rt == "unique" else 0.05) for t, rt in zip(cur["threshold"], cur["rule_type"])
    ]
    return cur


def params_of(p):
    out = {}
    for item in list(p) if p is not None else []:
        out.setdefault(item["name"], item["value"])
    return out


def problems(rule, rule_defs, feeds):
    out = []
    same = rule_defs[
        (rule_defs.feed_id == rule.feed_id) & (rule_defs.rule_id == rule.rule_id) & (rule_defs.version == rule.version)
    ]
    if len(same) > 1:
        out.append("duplicate_definition")
    if rule.severity not in ("low", "medium", "high"):
        out.append("unknown_severity")
    if rule.rule_type not in TYPES:
        out.append("unknown_type")
    exp = feeds[feeds.feed_id == rule.feed_id]["expected_columns"]
    expected = list(exp.iloc[0]) if len(exp) else []
    if any(t not in FIELDS or t not in expected for t in list(rule.target_columns)):
        out.append("unknown_column")
    p = params_of(rule.params)
    if rule.rule_type == "regex":
        try:
            if p.get("pattern") is None:
                raise ValueError
            java_regex(p["pattern"])
        except Exception:
            out.append("invalid_pattern")
    if rule.rule_type in ("range_check", "outlier", "cross_column", "correlation_check") and "cast" not in p:
        out.append("needs_cast")
    if rule.rule_type == "sql" and rule.condition is None:
        out.append("missing_condition")
    return sorted(out)


def quantile(vals, q):
    s = sorted(vals)
    if not s:
        return None
    pos = q * (len(s) - 1)
    lo = math.floor(pos)
    hi = math.ceil(pos)
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


def good_mask(rule, rows, sql_eval):
    """True/False per row (True also for 'no verdict')."""
    p = params_of(rule.params)
    t = list(rule.target_columns)
    rt = rule.rule_type
    n = len(rows)
    if rt == "not_null":
        return [all(rows[c].iloc[i] is not None for c in t) for i in range(n)]
    if rt == "regex":
        r = java_regex(p["pattern"])
        return [all(rows[c].iloc[i] is None or r.search(rows[c].iloc[i]) is not None for c in t) for i in range(n)]
    if rt == "format":
        out = [True] * n
        for c in t:
            vals = [v for v in rows[c] if v is not None]
            if not vals:
                continue
            counts = pd.Series([shape(v) for v in vals]).value_counts()
            top = min(counts.index[counts == counts.max()])
            out = [o and (v is None or shape(v) == top) for o, v in zip(out, rows[c])]
        return out
    if rt == "sql":
        return sql_eval(rule.condition, rows)
    cast = CASTS[p["cast"]]
    if rt == "range_check":
        lo, hi = p.get("min"), p.get("max")
        strict = (p.get("inclusive") or "true").strip().lower() == "false"
        conv = (lambda x: to_date(x)) if p["cast"] == "date" else float
        lo = conv(lo) if lo is not None else None
        hi = conv(hi) if hi is not None else None
        out = []
        for i in range(n):
            ok = True
            for c in t:
                v = cast(rows[c].iloc[i])
                if v is None:
                    continue
                if isinstance(v, float) and math.isnan(v):
                    ok = False
                    continue
                if lo is not None and not (v > lo if strict else v >= lo):
                    ok = False
                if hi is not None and not (v < hi if strict else v <= hi):
                    ok = False
            out.append(ok)
        return out
    if rt == "outlier":
        c = t[0]
        vals = [cast(v) for v in rows[c]]
        clean = [v for v in vals if v is not None and not math.isnan(v)]
        method = (p.get("method") or "iqr").lower()
        if method == "zscore":
            k = float(p.get("k", 3))
            if len(clean) < 2:
                return [not (v is not None and math.isnan(v)) for v in vals]
            mu = sum(clean) / len(clean)
            sd = math.sqrt(sum((x - mu) ** 2 for x in clean) / (len(clean) - 1))
            return [v is None or (not math.isnan(v) and abs(v - mu) <= k * sd) for v in vals]
        k = float(p.get("k", 1.5))
        if not clean:
            return [not (v is not None and math.isnan(v)) for v in vals]
        q1, q3 = quantile(clean, 0.25), quantile(clean, 0.75)
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        return [v is None or (not math.isnan(v) and lo <= v <= hi) for v in vals]
    if rt == "cross_column":
        ops = {">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b}
        op = ops[p.get("op", ">")]
        out = []
        for i in range(n):
            a, b = cast(rows[t[0]].iloc[i]), cast(rows[t[1]].iloc[i])
            out.append(a is None or b is None or op(a, b))
        return out
    if rt == "sql":
        return sql_eval(rule.condition, rows)
    raise ValueError(rt)


def sql_condition(condition, rows):
    """The one SQL condition shape the rule exports use: small orders or a known phone."""
    assert condition == "try_cast(quantity AS INT) < 30 OR phone IS NOT NULL", condition
    out = []
    for q, ph in zip(rows["quantity"], rows["phone"]):
        qi = to_int(q)
        small = None if qi is None else qi < 30
        known = ph is not None
        val = True if (small is True or known) else (None if small is None else False)
        out.append(val is not False)
    return out


def evaluate(base, group="feed_id", sample=None):
    """Verdict rows (dicts) and the audit mapping row_id -> sorted failed rule ids.

    ``group`` is the evaluated set: each feed, or each file alone. ``sample``
    keeps only each feed's first rows by row_id.
    """
    contact_rows, delivered, rule_defs, feeds = load(base)
    contact_rows = contact_rows.astype(object).where(contact_rows.notna(), None)
    files = delivered.drop_duplicates("file_id")[["file_id", "feed_id"]]
    rows = contact_rows.merge(files, on="file_id")
    if sample:
        rows = rows.sort_values(["feed_id", "row_id"]).groupby("feed_id").head(sample)
    verdicts, audit = [], {}
    for rid in rows["row_id"]:
        audit[rid] = []
    groups = [(g, f) for g, f in rows[[group, "feed_id"]].drop_duplicates().itertuples(index=False)] if group != "feed_id" else None
    for rule in current_rules(rule_defs).itertuples():
        targets = [(None, rule.feed_id)] if group == "feed_id" else [(g, f) for g, f in groups if f == rule.feed_id]
        for gid, _ in targets:
            fr = rows[rows.feed_id == rule.feed_id] if gid is None else rows[rows[group] == gid]
            _judge(rule, fr.reset_index(drop=True), rule_defs, feeds, audit, verdicts, group, gid)
    return verdicts, {k: sorted(v) for k, v in audit.items()}


def _judge(rule, fr, rule_defs, feeds, audit, verdicts, group, gid):
    """Evaluate one rule on one evaluated set ``fr``; append its verdict and flags."""
    probs = problems(rule, rule_defs, feeds)
    evaluable = not (set(probs) - {"duplicate_definition"})
    n = len(fr)
    fc = coef = None
    if evaluable:
        if rule.rule_type in ROW_LEVEL:
            good = good_mask(rule, fr, sql_condition)
            fc = sum(1 for g in good if not g)
            for rid, g in zip(fr["row_id"], good):
                if not g and rule.rule_id not in audit[rid]:
                    audit[rid].append(rule.rule_id)
        elif rule.rule_type == "unique":
            keys = [tuple(fr[c].iloc[i] for c in rule.target_columns) for i in range(n)]
            fc = n - len(set(keys))
        else:
            p = params_of(rule.params)
            cast = CASTS[p["cast"]]
            a, b = rule.target_columns[0], rule.target_columns[1]
            pairs = [(cast(x), cast(y)) for x, y in zip(fr[a], fr[b])]
            pairs = [(x, y) for x, y in pairs if nn(x) and nn(y)]
            if len(pairs) >= 2:
                mx = sum(x for x, _ in pairs) / len(pairs)
                my = sum(y for _, y in pairs) / len(pairs)
                cov = sum((x - mx) * (y - my) for x, y in pairs) / len(pairs)
                sx = math.sqrt(sum((x - mx) ** 2 for x, _ in pairs) / len(pairs))
                sy = math.sqrt(sum((y - my) ** 2 for _, y in pairs) / len(pairs))
                coef = cov / (sx * sy) if sx != 0 and sy != 0 else None
            lo, hi = float(p.get("min", -1)), float(p.get("max", 1))
            fc = 1 if coef is not None and (coef < lo or coef > hi) else 0
    if not evaluable:
        metric = passed = None
    elif rule.rule_type == "correlation_check":
        metric, passed = coef, fc == 0
    else:
        metric = fc / n if n else None
        passed = True if n == 0 else metric <= rule.threshold
    verdicts.append(
        dict(
            **({group: gid} if gid is not None else {}),
            feed_id=rule.feed_id,
            rule_id=rule.rule_id,
            rule_type=rule.rule_type,
            severity=rule.severity,
            row_count=n,
            failure_count=fc,
            metric_value=metric,
            threshold=rule.threshold,
            passed=passed,
            error=",".join(probs) if not evaluable else None,
        )
    )
