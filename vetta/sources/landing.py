"""CSV files that arrive line by line: assemble records, parse them by header, load them.

A landing file is stored as one row per physical line (``file_id, line_no,
line``). A quoted field may hold a line break, so a record can span lines.
Whether a line ends inside a quoted field depends on whether it began in one,
so both outcomes are worked out for every line. A line either leads to the
same state whatever came before, keeps the state, or swaps it; the state at
any line follows from the last line of the first kind and the number of swaps
since. That is a running aggregate, computed in two levels (per block of lines,
then per line within its block) so that no task has to order a whole file.
Records are then short groups of lines, split into fields with a regular
expression on the executors.

CSV dialect: comma separator, ``"`` quotes around a field that starts with
one, ``""`` inside quotes is one quote, a quote elsewhere is ordinary text, a
quoted field may continue on the next physical line (joined by one line feed),
one trailing carriage return per line and a leading byte-order mark are
dropped, and blank lines are skipped. Field lengths have no limit.
"""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetta.model import CONTACT_FIELDS
from vetta.sources.contacts import loaded_files
from vetta.storage import process_new_files, read_or_empty

BLOCK_LINES = 65536

# One CSV field after its leading comma (records are matched with a comma put in front, so
# every match consumes at least that comma): a quoted field with whatever follows it up to the
# next comma, or raw text up to the next comma. Possessive repeats keep the matcher from
# recursing over long fields.
QUOTED = r'"(?:[^"]++|"")*+"[^,]*+'
FIELD = rf',({QUOTED}|"[\s\S]*+|[^,]*+)'
QUOTED_PART = r'^"((?:[^"]++|"")*+)"'

# The end of a line at which a quoted field is still open: whole fields, then an open one.
OPEN_END = rf'(?:(?:{QUOTED}|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'
OPEN_FROM_OUTSIDE = "^" + OPEN_END
OPEN_FROM_INSIDE = rf'^(?:[^"]++|"")*+(?:\z|"[^,]*+,{OPEN_END})'


def clean_lines(lines):
    """Drop one trailing carriage return per line and a byte-order mark at the start of line 1."""
    line = F.regexp_replace(F.col("line"), "\r\\z", "")
    line = F.when(F.col("line_no") == 1, F.regexp_replace(line, "^\\x{FEFF}", "")).otherwise(line)
    return lines.select("file_id", "line_no", line.alias("line")).dropDuplicates(["file_id", "line_no"])


def _settled(window):
    """The state that the last line with a fixed outcome left, changed by the swaps after it, within ``window``."""
    last, swaps = F.max("__fixed").over(window), F.coalesce(F.sum("__swap").over(window), F.lit(0))
    return last.isNotNull(), F.coalesce(last["value"], F.lit(0)), swaps


def assemble_records(lines, block_lines=BLOCK_LINES):
    """Group physical lines into CSV records: ``file_id, line_no`` (first line), ``text``, ``lines``.

    Blank lines outside quotes are dropped, except the first line of a file.
    """
    l = clean_lines(lines).withColumn("__blk", F.floor(F.col("line_no") / block_lines))
    outside, inside = (F.col("line").rlike(p).cast("int") for p in (OPEN_FROM_OUTSIDE, OPEN_FROM_INSIDE))
    l = l.withColumn("__out", outside).withColumn("__in", inside)
    l = l.withColumn("__swap", ((F.col("__out") == 1) & (F.col("__in") == 0)).cast("int"))
    upto = Window.partitionBy("file_id", "__blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("file_id", "__blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    # A fixed outcome is stored less the swaps so far, so that adding all swaps gives the state.
    value = (F.col("__out") + F.sum("__swap").over(upto)) % 2
    fixed = F.when(F.col("__out") == F.col("__in"), F.struct("line_no", value.alias("value")))
    l = l.withColumn("__fixed", fixed)
    blocks = l.groupBy("file_id", "__blk").agg(F.max("__fixed").alias("__f"), F.sum("__swap").alias("__s"))
    blocks = blocks.withColumn("__swap", F.when(F.col("__f").isNull(), F.col("__s")).otherwise(F.lit(0)))
    wb = Window.partitionBy("file_id").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    wb_upto = Window.partitionBy("file_id").orderBy("__blk").rowsBetween(Window.unboundedPreceding, 0)
    value = (F.col("__f")["value"] + F.col("__s") + F.sum("__swap").over(wb_upto)) % 2
    blocks = blocks.withColumn("__fixed", F.when(F.col("__f").isNotNull(), F.struct("__blk", value.alias("value"))))
    _, state, swaps = _settled(wb)
    l = l.join(blocks.select("file_id", "__blk", ((state + swaps) % 2).alias("__before_blk")), ["file_id", "__blk"])
    known, state, swaps = _settled(before)
    l = l.withColumn("__inside", (F.when(known, state).otherwise(F.col("__before_blk")) + swaps) % 2 == 1)
    l = l.withColumn("__start", F.when(~F.col("__inside"), F.col("line_no")))
    # The record a line belongs to: the last start at or before it, looked up within the
    # block first and in earlier blocks for lines continuing a record across a boundary.
    l = l.withColumn("__start_in_blk", F.max("__start").over(upto))
    last_start = l.groupBy("file_id", "__blk").agg(F.max("__start").alias("__last"))
    last_start = last_start.withColumn("__carry", F.max("__last").over(wb)).select("file_id", "__blk", "__carry")
    l = l.join(last_start, ["file_id", "__blk"]).withColumn("__rec", F.coalesce("__start_in_blk", "__carry"))
    recs = l.groupBy("file_id", "__rec").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__parts"), F.count(F.lit(1)).alias("lines")
    )
    text = F.array_join(F.transform("__parts", lambda p: p["line"]), "\n")
    out = recs.select("file_id", F.col("__rec").alias("line_no"), text.alias("text"), "lines")
    return out.where((F.col("lines") > 1) | (F.col("text") != "") | (F.col("line_no") == 1))


def split_fields(text):
    """Fields of one CSV record: quotes removed and doubled quotes undone; other text kept as is."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)

    def unquote(f):
        quoted = F.regexp_extract(f, QUOTED_PART, 1)
        rest = F.substring(f, F.length(quoted) + 3, F.length(f))
        inner = F.concat(F.regexp_replace(quoted, '""', '"'), rest)
        return F.when(f.rlike(QUOTED_PART), inner).otherwise(f)

    return F.transform(raw, unquote)


def parse_landing(lines, fields=CONTACT_FIELDS):
    """Parse landing files by their own headers.

    Returns ``(rows, quarantine)``. rows: file_id, line_no and ``fields``
    taken by header name (NULL when the header lacks the name or the field is
    empty). quarantine: file_id, line_no, reason ('bad_header' for a whole
    file whose header repeats or lacks a name, 'field_count' for a record
    whose field count differs from its header's), text.
    """
    recs = assemble_records(lines).withColumn("__f", split_fields(F.col("text")))
    header = recs.where(F.col("line_no") == 1).select(
        "file_id", F.transform("__f", lambda x: F.lower(F.trim(x))).alias("__h")
    )
    bad_header = (F.size(F.array_distinct("__h")) != F.size("__h")) | F.exists("__h", lambda x: x == "")
    header = header.withColumn("__bad", bad_header)
    body = recs.where(F.col("line_no") > 1).join(header, "file_id")
    ok = ~F.col("__bad") & (F.size("__f") == F.size("__h"))

    def field(name):
        pos = F.array_position("__h", F.lit(name)).cast("int")
        v = F.when(pos > 0, F.element_at("__f", F.greatest(pos, F.lit(1))))
        return F.when(v != "", v).alias(name)

    rows = body.where(ok).select("file_id", "line_no", *[field(n) for n in fields])
    reason = F.when(F.col("__bad"), "bad_header").otherwise("field_count")
    quarantine = body.where(~ok).select("file_id", "line_no", reason.alias("reason"), "text")
    # A bad header without data lines stands for its file.
    alone = header.where("__bad").join(recs.where(F.col("line_no") > 1).select("file_id").distinct(), "file_id", "left_anti")
    alone = recs.where(F.col("line_no") == 1).join(alone.select("file_id"), "file_id", "left_semi")
    quarantine = quarantine.unionByName(alone.select("file_id", "line_no", F.lit("bad_header").alias("reason"), "text"))
    return rows, quarantine


def ingest_landing_files(spark, csv_lines, delivered_files, out_dir):
    """Load the landing files that are new since the last run; returns ``(rows, quarantine)`` of all runs.

    All new files are parsed in one pass over ``csv_lines``, however many there
    are. Parsed rows go to ``out_dir/contacts`` and quarantined records to
    ``out_dir/quarantine``; a stopped run is repeated without duplicates.
    """
    landing = loaded_files(delivered_files).where(F.col("zone") == "landing")

    def parse(new):
        rows, bad = parse_landing(csv_lines.join(new, "file_id", "left_semi"))
        return {"contacts": rows, "quarantine": bad}

    process_new_files(landing, out_dir, parse)
    key = "file_id bigint, line_no bigint, "
    rows = read_or_empty(spark, f"{out_dir}/contacts", key + ", ".join(f"{c} string" for c in CONTACT_FIELDS))
    return rows, read_or_empty(spark, f"{out_dir}/quarantine", key + "reason string, text string")
