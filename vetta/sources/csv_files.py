"""Scanning delivered CSV files as all-text tables named after their files."""

from pyspark.sql import functions as F


def csv_scan(spark, path, **options):
    """Read CSV file(s) with a header, every column as nullable text.

    Adds ``dataset_name``: the file name without its extension, as a scanned
    file names its dataset. Options are passed to Spark's CSV reader (for
    example ``multiLine=True, escape='"'`` for quoted line breaks).
    """
    opts = {"header": "true", "inferSchema": "false", **options}
    df = spark.read.options(**opts).csv(path)
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return df.withColumn("dataset_name", name)
