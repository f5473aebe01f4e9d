"""Connected components against a union-find over the same keys."""

import os

import pandas as pd
import regex

from vetta.operators.clusters import connected_components
from vetta.plans.contact_profile import contact_duplicate_clusters


def _email_key(v):
    if v is None:
        return None
    k = regex.sub(r"^\s+|\s+$", "", v).lower()
    return k or None


def _phone_key(v):
    if v is None:
        return None
    head = regex.match(r"[^A-Za-z]*", v).group(0)
    d = "".join(ch for ch in head if ch.isdigit() and ch.isascii())
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    return d if len(d) == 10 else None


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for rid, email, phone in rows:
        parent.setdefault(rid, rid)
        for k in (("e", _email_key(email)), ("p", _phone_key(phone))):
            if k[1] is None:
                continue
            if k in owner:
                union(rid, owner[k])
            else:
                owner[k] = rid
    comps = {}
    for rid in parent:
        comps.setdefault(find(rid), []).append(rid)
    return {rid: (min(m), len(m)) for m in comps.values() if len(m) >= 2 for rid in m}


def test_clusters_match_union_find(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "contact_rows.parquet"), columns=["row_id", "email", "phone"])
    pdf = pdf.drop_duplicates("row_id").astype(object).where(pdf.notna(), None)
    want = union_find_clusters(zip(pdf.row_id, pdf.email, pdf.phone))
    got = {r["row_id"]: (r["cluster_id"], r["cluster_size"]) for r in contact_duplicate_clusters(spark, sf001).collect()}
    assert got == want


def test_long_chain_converges(spark):
    # A path a-b-c-...: node i shares key i with node i+1.
    n = 200
    edges = [(i, f"k{i}") for i in range(n)] + [(i + 1, f"k{i}") for i in range(n)]
    df = spark.createDataFrame(edges, "node bigint, key string")
    comps = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert set(comps) == set(range(n + 1)) and set(comps.values()) == {0}


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from vetta.operators.skew import salted_join

    # One key holds most rows; the threshold is lowered so it counts as hot.
    big = spark.createDataFrame([(i, "hot" if i % 4 else f"k{i}") for i in range(400)], "node bigint, key string")
    small = spark.createDataFrame([("hot", 1), *[(f"k{i}", i) for i in range(0, 400, 4)]], "key string, v bigint")
    plain = sorted(map(tuple, big.join(small, "key").select("node", "key", "v").collect()))
    salted = salted_join(big, small, "key", "node", salts=8, min_rows=10, max_hot=5).select("node", "key", "v")
    assert sorted(map(tuple, salted.collect())) == plain
    left = salted_join(big, small.where("key = 'hot'"), "key", "node", salts=8, how="left", min_rows=10, max_hot=5)
    assert left.count() == 400


def test_components_with_a_hot_key(spark):
    # Half the nodes share one key, as a placeholder email would.
    edges = [(i, "shared") for i in range(0, 300, 2)] + [(i, f"p{i // 3}") for i in range(300)]
    df = spark.createDataFrame(edges, "node bigint, key string")
    from vetta.operators import clusters

    comps = {r["node"]: r["component"] for r in clusters.connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owner = {}
    for n, k in edges:
        find(n)
        if k in owner:
            a, b = find(n), find(owner[k])
            parent[max(a, b)] = min(a, b)
        else:
            owner[k] = n
    assert comps == {n: find(n) for n, _ in edges}


def test_each_round_has_less_left_to_merge(spark, monkeypatch):
    from vetta.operators import clusters

    # Many pairs that are merged at once, and one long chain that needs several rounds.
    edges = [(i, f"pair{i // 2}") for i in range(1000, 3000)]
    edges += [(i, f"k{i}") for i in range(200)] + [(i + 1, f"k{i}") for i in range(200)]
    sizes, stored = [], clusters.stored

    def counted(df, name):
        out = stored(df, name)
        if name == "component-links":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(clusters, "stored", counted)
    comps = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "node bigint, key string")).collect()}
    assert comps == {n: n // 2 * 2 if n >= 1000 else 0 for n, _ in edges}
    assert sizes[1] <= 400 < sizes[0] and sizes[-1] == 0
    assert all(later < earlier for earlier, later in zip(sizes, sizes[1:]))


def test_ids_that_are_text(spark):
    df = spark.createDataFrame([("b", 1), ("c", 1), ("c", 2), ("a", 2), ("d", 3), (None, 3), ("e", None)], "node string, key int")
    assert {tuple(r) for r in connected_components(df).collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")}
