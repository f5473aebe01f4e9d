import hashlib

import pytest

from vetta.llm.archives import convert, new_archive_folder, parse_arc, read_warc

# Made-up archives in the two versions of the format.
V1 = b"URL IP-address Archive-date Content-type Archive-length\n"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, names, records):
    head = b"%d 0 Test\n%s" % (version, names)
    more = b"200 - - 0 f " if version == 2 else b""
    parts = [b"filedesc://f 0.0.0.0 20010203 text/plain %s%d\n%s" % (more, len(head), head)]
    parts += [b"%s 1.2.3.4 20010203040506 text/html %s%d\n%s" % (uri, more, len(body), body) for uri, body in records]
    return b"\n".join(parts) + b"\n"


def test_round_trip_with_revisits(spark):
    big, head = b"caf\xc3\xa9\r\n\r\n\xff" * 200, b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    files = [("one", arc(1, V1, [(b"http://a/1", head + big), (b"http://a/2", head), (b"http://a/3", b"plain\n")])), ("two", arc(2, V2, [(b"http://a/4", head + big), (b"http://a/5", b"plain\n")]))]
    archives = spark.createDataFrame(files, "path string, content binary")
    folder = new_archive_folder(spark)
    convert(archives, folder)
    got = {r.uri: r for r in read_warc(spark, folder).collect()}
    assert len(got) == 5
    assert {got[u].payload_digest for u in ("http://a/1", "http://a/4")} == {hashlib.sha1(big).hexdigest()}
    assert sorted(got[u].record_type for u in ("http://a/1", "http://a/4")) == ["response", "revisit"]
    revisit, original = sorted((got["http://a/1"], got["http://a/4"]), key=lambda r: r.record_type, reverse=True)
    assert (revisit.refers_to, revisit.refers_to_uri, revisit.payload, revisit.payload_bytes) == (original.record_id, original.uri, None, len(big))
    assert bytes(original.payload) == big and original.date == "2001-02-03T04:05:06Z"
    assert bytes(got["http://a/2"].payload) == b"" and bytes(got["http://a/3"].payload) == b"plain\n"


def test_a_wrong_length_is_an_error():
    with pytest.raises(ValueError, match="declares no valid length"):
        list(parse_arc(arc(1, V1, [(b"http://a", b"x")])[:-2]))


@pytest.mark.parametrize(("version", "names"), [(1, V1), (2, V2)])
def test_a_url_with_spaces_keeps_the_other_fields(version, names):
    ((_, given, body),) = parse_arc(arc(version, names, [(b"http://a/b c  d", b"x y")]))
    assert (given["URL"], given["IP-address"], given["Archive-date"], given["Content-type"], body) == ("http://a/b c  d", "1.2.3.4", "20010203040506", "text/html", b"x y")


def test_repeated_archives_and_none(spark):
    big = b"x" * 2000
    row = ("one", arc(1, V1, [(b"http://a/1", big), (b"http://a/2", big), (b"http://a/3", b"")]))
    archives = spark.createDataFrame([row, row], "path string, content binary")
    folder, none = new_archive_folder(spark), new_archive_folder(spark)
    convert(archives, folder)
    got = sorted((r.uri, r.record_type, r.payload_bytes) for r in read_warc(spark, folder).collect())
    assert [(uri, n) for uri, _, n in got] == [(f"http://a/{i}", n) for i, n in ((1, 2000), (2, 2000), (3, 0)) for _ in range(2)]
    assert sorted(kind for _, kind, _ in got) == ["resource"] * 4 + ["revisit"] * 2
    convert(archives.limit(0), none)
    assert read_warc(spark, none).collect() == []
