"""Jobs that learn from the data: semantic types from labelled values, unusual rows."""

from pyspark.sql import functions as F

from vetta.functions.columns import col
from vetta.model import CONTACT_FIELDS
from vetta.operators import learn
from vetta.operators.profile import unpivot
from vetta.sources.tables import tables


def learned_semantic_type(spark, base_dir):
    """Semantic type per contact field, voted by a classifier trained on labelled values.

    The classifier trains on labelled values with value_id % 5 != 0 and is
    scored on the rest (holdout_accuracy). Every non-NULL value of each
    contact field is then classified, with the field name as column name;
    equal values of a field are classified once and vote with their number.
    """
    labeled, contact_rows = tables(spark, base_dir, "labeled_values", "contact_rows")
    train_set, held = learn.holdout_split(labeled)
    model, labels = learn.train(train_set)
    scored = learn.predict(model, labels, held.withColumnRenamed("semantic_label", "__truth"))
    acc = scored.agg(F.avg((F.col("predicted_type") == F.col("__truth")).cast("double"))).scalar()
    values = unpivot(contact_rows, CONTACT_FIELDS, value=lambda c: col(c)).where(F.col("value").isNotNull())
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("copies"))
    votes = learn.column_votes(learn.predict(model, labels, counted), weight="copies")
    return votes.select("column_name", "predicted_type", "share", acc.alias("holdout_accuracy"))


def learned_row_anomaly(spark, base_dir):
    """Every contact row of a feed scored by how unusual its combination of value shapes is.

    Columns: row_id, feed_id, file_id, anomaly_score (higher is more
    unusual), top_field and top_share (the field with the rarest shape and
    that shape's share of the feed).
    """
    from vetta.operators.anomaly import shape_anomaly_scores
    from vetta.sources.contacts import feed_rows

    contact_rows, delivered_files = tables(spark, base_dir, "contact_rows", "delivered_files")
    rows = feed_rows(contact_rows, delivered_files)
    scores = shape_anomaly_scores(rows, CONTACT_FIELDS)
    files = rows.select("row_id", "file_id").dropDuplicates(["row_id"])
    return scores.join(files, "row_id").select("row_id", "feed_id", "file_id", "anomaly_score", "top_field", "top_share")
