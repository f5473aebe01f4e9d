"""Learned semantic types: a text classifier over values and their column names.

Features are hashed tokens built with Spark functions: the lower-cased
column name, the value's shape, its words, and its character bigrams and
trigrams. A multinomial naive Bayes model from Spark ML learns the label in
a single aggregation pass; training, scoring and the per-column vote all
run as distributed jobs.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetta.functions.columns import shape

NUM_FEATURES = 1 << 18


def with_tokens(df, value="value", name="column_name"):
    """Add ``__chars`` and ``__base``: the token material of the classifier."""
    v = F.col(value)
    low = F.lower(F.coalesce(v, F.lit("")))
    words = F.filter(F.split(low, "[^\\p{L}0-9]+"), lambda w: w != "")
    base = F.concat(
        F.array(F.concat(F.lit("n:"), F.lower(F.col(name))), F.concat(F.lit("s:"), F.coalesce(shape(v), F.lit("<null>")))),
        F.transform(words, lambda w: F.concat(F.lit("w:"), w)),
        F.array(F.concat(F.lit("len:"), F.least(F.length(v), F.lit(64)).cast("string"))),
    )
    chars = F.split(F.concat(F.lit("^"), low, F.lit("$")), "")
    return df.withColumn("__chars", chars).withColumn("__base", base)


def semantic_type_pipeline(smoothing=0.1):
    """Tokens -> hashed counts -> multinomial naive Bayes (one aggregation pass) -> label index."""
    return Pipeline(
        stages=[
            NGram(n=2, inputCol="__chars", outputCol="__bi"),
            NGram(n=3, inputCol="__chars", outputCol="__tri"),
            SQLTransformer(statement="SELECT *, concat(__base, __bi, __tri) AS __tokens FROM __THIS__"),
            HashingTF(inputCol="__tokens", outputCol="__features", numFeatures=NUM_FEATURES),
            StringIndexer(inputCol="semantic_label", outputCol="__label", handleInvalid="keep"),
            NaiveBayes(featuresCol="__features", labelCol="__label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def train(labeled):
    """Fit the classifier on ``labeled`` (value, column_name, semantic_label)."""
    model = semantic_type_pipeline().fit(with_tokens(labeled))
    labels = model.stages[4].labels
    return model, labels


def predict(model, labels, df, value="value", name="column_name"):
    """``df`` with ``predicted_type``."""
    scored = model.transform(with_tokens(df, value, name).withColumn("semantic_label", F.lit(None).cast("string")))
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    out = back.transform(scored)
    return out.drop("__chars", "__base", "__bi", "__tri", "__tokens", "__features", "__label", "rawPrediction", "probability", "prediction")


def holdout_split(labeled, key="value_id", modulus=5):
    """Rows with ``key % modulus != 0`` for training, the rest held out."""
    held = (F.col(key) % modulus) == 0
    return labeled.where(~held), labeled.where(held)


def column_votes(predicted, column="column_name", weight=None):
    """Per column: the most frequent prediction (ties to the smaller label) and its share.

    A row counts once, or as often as its column ``weight`` says.
    """
    counts = predicted.groupBy(column, "predicted_type").agg(F.sum(weight or F.lit(1)).alias("n"))
    w = Window.partitionBy(column).orderBy(F.col("n").desc(), F.col("predicted_type").asc())
    totals = counts.groupBy(column).agg(F.sum("n").alias("__total"))
    top = counts.withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") == 1)
    return top.join(totals, column).select(column, "predicted_type", (F.col("n") / F.col("__total")).alias("share"))
