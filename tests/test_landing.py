"""Landing-file parsing against Python's csv module, plus hand-made edge cases."""

import csv
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vetta.model import CONTACT_FIELDS
from vetta.sources import landing
from vetta.sources.landing import assemble_records, ingest_landing_files, parse_landing


def python_parse(lines):
    """(file_id, line_no) -> fields, and the set of quarantined records, via csv.reader."""
    rows, bad = {}, set()
    for fid, grp in lines.groupby("file_id"):
        grp = grp.drop_duplicates("line_no").sort_values("line_no")
        text = []
        for n, line in zip(grp["line_no"], grp["line"]):
            line = line[:-1] if line.endswith("\r") else line
            if n == 1 and line.startswith("﻿"):
                line = line[1:]
            text.append(line)
        reader = csv.reader(io.StringIO("\n".join(text) + "\n"), strict=True)
        prev = 0
        header = None
        for rec in reader:
            start = prev + 1
            prev = reader.line_num
            if rec == []:
                continue
            if header is None:
                header = [h.strip().lower() for h in rec]
                badh = len(set(header)) != len(header) or "" in header
                continue
            if badh or len(rec) != len(header):
                bad.add((fid, start))
                continue
            rows[(fid, start)] = tuple((rec[header.index(c)] or None) if c in header else None for c in CONTACT_FIELDS)
    return rows, bad


def test_parse_matches_python_csv(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "csv_lines.parquet"))
    want_rows, want_bad = python_parse(pd.read_parquet(os.path.join(sf001, "csv_lines.parquet")))
    rows, bad = parse_landing(lines)
    got_rows = {(r["file_id"], r["line_no"]): tuple(r[c] for c in CONTACT_FIELDS) for r in rows.collect()}
    got_bad = {(r["file_id"], r["line_no"]) for r in bad.collect()}
    assert got_bad == want_bad
    assert got_rows == want_rows


def test_quoted_line_breaks_bom_crlf_and_headers(spark):
    # Made-up landing lines exercising the dialect.
    data = [
        (1, 1, "﻿Name,EMAIL,phone\r"),
        (1, 2, 'Ann,"a@x.org",1'),
        (1, 3, '"Lee, ""Bo""","b@x.org",2'),
        (1, 4, ""),
        (1, 5, '"multi'),
        (1, 6, 'line",c@x.org,'),
        (1, 7, "short,row"),
        (2, 1, "name,name,email"),
        (2, 2, "a,b,c"),
    ]
    lines = spark.createDataFrame(data, "file_id bigint, line_no bigint, line string")
    recs = {(r["file_id"], r["line_no"]): r["text"] for r in assemble_records(lines, block_lines=2).collect()}
    assert recs[(1, 5)] == '"multi\nline",c@x.org,'
    assert (1, 4) not in recs and (1, 6) not in recs
    rows, bad = parse_landing(lines)
    got = {(r["file_id"], r["line_no"]): (r["name"], r["email"], r["phone"], r["company"]) for r in rows.collect()}
    assert got == {
        (1, 2): ("Ann", "a@x.org", "1", None),
        (1, 3): ('Lee, "Bo"', "b@x.org", "2", None),
        (1, 5): ("multi\nline", "c@x.org", None, None),
    }
    reasons = {(r["file_id"], r["line_no"]): r["reason"] for r in bad.collect()}
    assert reasons == {(1, 7): "field_count", (2, 2): "bad_header"}


def test_long_fields_stray_quotes_and_bad_headers(spark):
    # Made-up landing lines that a careless sender might deliver.
    long = "x" * 1_000_000
    data = [(1, 1, "name,email"), (1, 2, f'"{long}",a@x.org'), (1, 3, 'Ann,5" Pipes'), (1, 4, "Bo,b@x.org")]
    data += [(1, 5, '"two'), (1, 6, 'li""nes",c@x.org'), (1, 7, '"a"b,"c""d"'), (2, 1, ""), (2, 2, "a,b"), (3, 1, "name,"), (4, 1, "name,email"), (4, 2, "Cy,")]
    data += [(1, n, '"' + '""' * 5000 + '",q@x.org') for n in (8,)]
    lines = spark.createDataFrame(data, "file_id bigint, line_no bigint, line string")
    for block_lines in (2, 3, 100):
        records = {(r["file_id"], r["line_no"]) for r in assemble_records(lines, block_lines).collect()}
        assert records == {(f, n) for f, n, _ in data} - {(1, 6)}
    rows, bad = parse_landing(lines)
    got = {(r["file_id"], r["line_no"]): (r["name"], r["email"]) for r in rows.collect()}
    assert got == {
        (1, 2): (long, "a@x.org"),
        (1, 3): ("Ann", '5" Pipes'),
        (1, 4): ("Bo", "b@x.org"),
        (1, 5): ('two\nli"nes', "c@x.org"),
        (1, 7): ("ab", 'c"d'),
        (1, 8): ('"' * 5000, "q@x.org"),
        (4, 2): ("Cy", None),
    }
    assert {(r["file_id"], r["line_no"], r["reason"]) for r in bad.collect()} == {(2, 2, "bad_header"), (3, 1, "bad_header")}


def test_a_stopped_ingest_is_repeated_without_duplicates(spark, sf001, tmp_path, monkeypatch):
    lines = spark.read.parquet(os.path.join(sf001, "csv_lines.parquet"))
    files = spark.read.parquet(os.path.join(sf001, "delivered_files.parquet"))
    rows, bad = ingest_landing_files(spark, lines, files, str(tmp_path / "whole"))
    columns = ["file_id", "line_no", "name", "email"]
    want = sorted(map(str, rows.select(columns).collect())), bad.count()
    # The first run gets one file; the second, with all files, stops after writing the rows.
    out = str(tmp_path / "resumed")
    one = files.where(F.col("zone") == "landing").agg(F.min("file_id")).first()[0]
    ingest_landing_files(spark, lines, files.where(F.col("file_id") == one), out)
    parse = landing.parse_landing
    broken = F.raise_error(F.lit("made-up stop")).cast("string")
    monkeypatch.setattr(landing, "parse_landing", lambda x: (parse(x)[0], parse(x)[1].withColumn("text", broken)))
    with pytest.raises(Exception, match="made-up stop"):
        ingest_landing_files(spark, lines, files, out)
    monkeypatch.undo()
    for _ in range(2):
        rows, bad = ingest_landing_files(spark, lines, files, out)
        assert (sorted(map(str, rows.select(columns).collect())), bad.count()) == want
