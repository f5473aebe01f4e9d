"""The contact tables: which file belongs to which feed, and the rows of each feed.

The delivery manifest lists a file once per delivery record and may repeat a
record exactly, so every function here first reduces it to one row per
``file_id``. The manifest is one row per file, far smaller than the rows it
describes; joins against it are left to adaptive execution, which broadcasts
it while it is small and shuffles it once it is not.
"""

from pyspark.sql import functions as F

from vetta.functions.columns import to_date, to_double, to_int
from vetta.model import CONTACT_FIELDS


def loaded_files(delivered_files):
    """One row per delivered file: file_id, feed_id, file_name, business_date, delivered_at, declared_rows, zone."""
    return delivered_files.dropDuplicates(["file_id"])


def feed_rows(contact_rows, delivered_files):
    """Contact rows whose file is in the manifest, tagged with the file's feed and dates.

    Every copy of a repeated row is kept: counts are over stored rows.
    """
    files = loaded_files(delivered_files).select(
        "file_id", "feed_id", "file_name", "business_date", "delivered_at"
    )
    return contact_rows.join(files, "file_id")


def current_contacts(rows_with_files):
    """Reduce contact rows to the current one per (feed_id, file_name, line_no).

    ``rows_with_files`` carries the contact columns plus feed_id, file_name and
    delivered_at. The latest delivery of a file name wins (ties to the larger
    file_id); within it the largest row_id. ``delivered_at`` stays with the row. The reduction is an aggregate
    keyed by the line, so partial aggregation keeps at most one candidate per
    line and task before the shuffle, however often a file was re-sent.
    """
    payload = ["row_id", "file_id", *CONTACT_FIELDS, "ingested_at"]
    best = F.max(F.struct(F.col("delivered_at"), F.col("file_id"), F.col("row_id"), F.struct(*payload).alias("r")))
    return (
        rows_with_files.groupBy("feed_id", "file_name", "line_no")
        .agg(best.alias("b"))
        .select("feed_id", "file_name", "line_no", *[F.col("b.r." + c).alias(c) for c in payload], "b.delivered_at")
    )


def current_contact_rows(contact_rows, delivered_files):
    """The current contact table built from every delivery."""
    files = loaded_files(delivered_files).select("file_id", "feed_id", "file_name", "delivered_at")
    return current_contacts(contact_rows.join(files, "file_id"))


def upsert_current_contacts(current, new_rows, delivered_files):
    """Merge newly loaded rows into an existing current table.

    ``current`` has the output columns of :func:`current_contact_rows`;
    ``new_rows`` has the contact_rows columns. A later copy of a file replaces
    its lines, an earlier copy changes nothing, and reapplying rows is a no-op.
    ``delivered_files`` may list the new files alone: each stored row keeps the
    time at which its file was delivered.
    """
    files = loaded_files(delivered_files).select("file_id", "feed_id", "file_name", "delivered_at")
    incoming = new_rows.join(files, "file_id")
    cols = ["feed_id", "file_name", "line_no", "row_id", "file_id", *CONTACT_FIELDS, "ingested_at", "delivered_at"]
    return current_contacts(current.select(cols).unionByName(incoming.select(cols)))


def typed_contacts(contact_rows):
    """Each distinct contact record with numbers and dates as such, and the names of the fields that couldn't be read.

    ``unreadable`` lists, sorted, the fields that hold text but no value of their
    type; an empty text is unreadable, a missing value is not. No row is dropped.
    """
    typed = {"price": to_double("price"), "quantity": to_int("quantity", "bigint"), "order_date": to_date("order_date"), "ship_date": to_date("ship_date")}
    unread = [F.when(F.col(c).isNotNull() & v.isNull(), F.lit(c)) for c, v in sorted(typed.items())]
    fields = [typed.get(c, F.col(c)).alias(c) for c in CONTACT_FIELDS]
    return contact_rows.dropDuplicates(["row_id"]).select("row_id", "file_id", *fields, F.array_compact(F.array(*unread)).alias("unreadable"))
