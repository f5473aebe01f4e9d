"""Converting legacy ARC web archives to WARC, and reading WARC back.

Method: an ARC file starts with a version block that names the fields of the
header line each record begins with; the lines of version 1 and version 2
differ in these fields. Records are cut by their declared lengths. For each
one the equivalent WARC identifiers, timestamps, types and digests are
derived from its place and content, so converting again gives the same WARC.

Records with equal payloads are written once in full; the others become
revisits that refer to it. Only digests are grouped for that, never payloads.
"""

import base64
import hashlib
import re
import uuid

import pyarrow as pa
from pyspark.sql import functions as F

from vetta.llm.steps import stored
from vetta.storage import checkpoint_root

RECORDS_PER_FILE = 2000
_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:arc-record")
_FIELDS = {
    "URL": "uri",
    "IP-address": "ip",
    "Archive-date": "date",
    "Content-type": "mime",
    "Archive-length": "length",
}
_RECORD = "record_id string, uri string, ip string, date string, mime string, head binary, payload binary, digest string, payload_bytes long"
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_TERMINATOR = b"\r\n\r\n"


def parse_arc(content):
    """Yield ``(offset, fields, body)`` of each record after the version block; fields are named by the file itself."""
    names, at = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"], 0
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        if end < 0:
            raise ValueError(f"ARC header line without end at byte {at}")
        values = content[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        first = content.startswith(b"filedesc://", at)
        spaces = len(values) - len(names)  # only the URL, which comes first, can hold any
        if spaces >= 0:
            given = dict(zip(names, [" ".join(values[: spaces + 1]), *values[spaces + 1 :]], strict=True))
        else:
            given = {"URL": values[0], "Archive-length": values[-1]}
        if not given["Archive-length"].isdigit() or end + 1 + int(given["Archive-length"]) > len(content):
            raise ValueError(f"ARC record at byte {at} declares no valid length")
        body = content[end + 1 : end + 1 + int(given["Archive-length"])]
        if first:
            names = body.split(b"\n")[1].decode().strip().split(" ")
        else:
            yield at, given, body
        at = end + 1 + len(body)


def _timestamp(date):
    """An ARC date (``yyyyMMddhhmmss``, possibly cut short) as a WARC date."""
    full = (date or "")[:14] + "19960101000000"[len((date or "")[:14]) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def _records(payloads):
    """Parse each archive (``path``, ``content``) of a batch; payloads are left out unless wanted."""

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                for offset, given, body in parse_arc(content.as_buffer().to_pybytes()):
                    split = _HEAD_END.search(body) if body.startswith(b"HTTP/") else None
                    head, payload = (body[: split.end()], body[split.end() :]) if split else (b"", body)
                    values = {new: given.get(old) for old, new in _FIELDS.items()}
                    identifier = f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{path}:{offset}')}>"
                    rows.append((identifier, values["uri"], values["ip"], _timestamp(values["date"]), values["mime"], head, payload if payloads else b"", hashlib.sha1(payload).hexdigest(), len(payload)))
                if rows:
                    kinds = [*[pa.string()] * 5, pa.binary(), pa.binary(), pa.string(), pa.int64()]
                    names = [part.split()[0] for part in _RECORD.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return run


def _warc(batches):
    """One WARC record per row, without the blank lines that end it."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            http = bool(row["head"])
            revisit = row["refers_to"] is not None
            block = row["head"] + (b"" if revisit else row["payload"])
            digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
            header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response' if http else 'resource'}", f"WARC-Record-ID: {row['record_id']}", f"WARC-Date: {row['date']}"]
            header += [f"WARC-Target-URI: {row['uri']}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {row['payload_bytes']}"]
            if row["ip"]:
                header.append(f"WARC-IP-Address: {row['ip']}")
            if revisit:
                header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {row['refers_to']}", f"WARC-Refers-To-Target-URI: {row['refers_to_uri']}"]
            header += [f"Content-Type: {'application/http; msgtype=response' if http else row['mime'] or 'application/octet-stream'}", f"Content-Length: {len(block)}"]
            out.append("\r\n".join(header).encode() + _TERMINATOR + block)
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])


def convert(archives, path, preference=None, least_bytes=1000):
    """Write the ARC files of ``archives`` (``path``, ``content``) as gzipped WARC files to the new folder ``path``.

    Among records with equal payloads of at least ``least_bytes`` the one
    with the greatest ``preference`` (a column over ``uri`` and ``date``; the
    latest date by default) keeps its payload, ties go to the greater
    ``record_id``. A broken header line or length fails the job. An archive
    given twice is written twice, with the same records and ids. An empty
    payload is a record of its own; without archives there are no records.
    """
    archives = archives.select("path", "content")
    order = F.struct((preference if preference is not None else F.col("date")).alias("preference"), "record_id", "uri")
    brief = archives.mapInArrow(_records(False), _RECORD).where(F.col("payload_bytes") >= least_bytes)
    brief = stored(brief.select("record_id", "digest", order.alias("rank")), "digests")
    kept = brief.groupBy("digest").agg(F.max("rank").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = brief.join(kept, "digest").where("record_id <> kept.record_id").select("record_id", F.col("kept.record_id").alias("refers_to"), F.col("kept.uri").alias("refers_to_uri")).distinct()
    records = archives.mapInArrow(_records(True), _RECORD).join(revisits, "record_id", "left")
    lines = records.mapInArrow(_warc, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", _TERMINATOR.decode()).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


_READ = "record_id string, record_type string, uri string, date string, refers_to string, refers_to_uri string, payload binary, payload_bytes long, payload_digest string"


def parse_warc(content):
    """Yield the header fields (lower-case names) and the block of each record of an unpacked WARC file."""
    at = 0
    while at < len(content):
        end = content.index(_TERMINATOR, at)
        lines = content[at:end].decode().split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines[1:])}
        start = end + len(_TERMINATOR)
        size = int(fields["content-length"])
        yield fields, content[start : start + size]
        at = start + size + len(_TERMINATOR)


def _read(payloads):
    import gzip

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_warc(gzip.decompress(content.as_buffer())):
                    payload = block[_HEAD_END.search(block).end() :] if block.startswith(b"HTTP/") else block
                    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    revisit = fields["warc-type"] == "revisit"
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
                    length = int(fields["x-payload-length"]) if revisit else len(payload)
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"], fields.get("warc-refers-to"), fields.get("warc-refers-to-target-uri"), None if revisit or not payloads else payload, length, digest))
                kinds = [*[pa.string()] * 6, pa.binary(), pa.int64(), pa.string()]
                names = [part.split()[0] for part in _READ.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names) if rows else pa.RecordBatch.from_pylist([], pa.schema(list(zip(names, kinds, strict=True))))

    return run


def read_warc(spark, path, payloads=True):
    """The records of the gzipped WARC files in ``path``; a revisit has no payload of its own, but its length and digest."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_read(payloads), _READ)


def new_archive_folder(spark):
    """A new folder name for WARC files under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
