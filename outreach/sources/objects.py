"""Read text objects from a storage bucket and parse those that are ID lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.identifiers import clean_id
from outreach.operators.frames import repartition_files
from outreach.sources.files import read_files

LIST_SUFFIX = ".csv"
FIELD_SEPARATOR = ";"


def read_objects(spark: SparkSession, uri: str) -> DataFrame:
    """Read every object under a prefix such as `s3a://bucket/lists` as (object_key, body).

    The key is the object's full path. Following Spark's convention, names starting with '_' or '.'
    are treated as hidden and skipped.
    """
    return read_files(spark, uri, recursiveFileLookup=True).toDF("object_key", "body")


def decode_objects(objects: DataFrame) -> DataFrame:
    """Return each object's `byte_count` and unmodified `text`, which is null for invalid UTF-8."""
    return objects.select(
        "object_key",
        F.try_validate_utf8(F.col("body").cast("string")).alias("text"),
        F.octet_length("body").cast("bigint").alias("byte_count"),
    )


def list_lines(objects: DataFrame) -> DataFrame:
    """Parse and validate the lines of the ID lists, skipping headers and empty lines.

    A valid line has an ID and a possibly empty language. `problem` holds the validation error, or
    null if there is none. A file that is not valid UTF-8 yields one row with a null line number.
    """
    list_files = repartition_files(
        objects.filter(F.col("object_key").endswith(LIST_SUFFIX))
    )
    exploded_lines = F.posexplode_outer(F.split("text", r"\r?\n")).alias(
        "position", "line"
    )
    lines = (
        decode_objects(list_files)
        .select("object_key", exploded_lines)
        .filter("line IS NULL OR (position > 0 AND line != '')")
    )
    fields = F.split("line", FIELD_SEPARATOR)
    parsed_df = lines.select(
        "object_key",
        (F.col("position") + 1).alias("line_number"),
        "line",
        clean_id(F.substring_index("line", FIELD_SEPARATOR, 1)).alias("member_id"),
        F.get(fields, 1).alias("language"),
    )
    validation_error = (
        F.when(F.col("line").isNull(), "not_utf8")
        .when(F.size(fields) != 2, "field_count")
        .when(F.col("member_id").isNull(), "bad_id")
    )
    return parsed_df.withColumn("problem", validation_error)
