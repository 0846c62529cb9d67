"""Read whole files as rows, including zero-byte files that Spark lists but never scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.session import materialize


def read_files(
    spark: SparkSession, paths: str | Sequence[str], **options: object
) -> DataFrame:
    """Return (path, content) for every file that Spark's binaryFile source lists at `paths`."""
    files = spark.read.load(paths, "binaryFile", **options)
    return files.select("path", "content").unionByName(
        materialize(find_empty_files(files))
    )


def find_empty_files(files: DataFrame) -> DataFrame:
    """Return (path, content) for the zero-byte files that a binaryFile scan skips.

    Compares listed paths with scanned paths, without opening files or moving data out of the JVM.
    """
    spark = files.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    input_paths = array_seq.unsafeWrapArray(files._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listed_df = DataFrame(
        spark._jsparkSession.createDataset(input_paths, encoder).toDF(), spark
    )
    skipped_df = listed_df.select(_path("value")).subtract(
        files.select(_path("_metadata.file_path"))
    )
    return skipped_df.withColumn("content", F.lit(b""))


def _path(uri_col: str) -> Column:
    """Normalize a file URI by dropping an empty authority and decoding percent escapes."""
    normalized_uri = F.regexp_replace(uri_col, r"^(\w+):///", "$1:/")
    return F.url_decode(F.replace(normalized_uri, F.lit("+"), F.lit("%2B"))).alias(
        "path"
    )
