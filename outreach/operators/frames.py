"""General DataFrame helpers for building complete reports and handling data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outreach.session import materialize

BROADCAST_BYTES = 64 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no Python worker is started."""
    fields = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [() for _ in fields]
    return spark.createDataFrame(
        pa.table([pa.array(c) for c in columns], fields.names), fields
    )


def build_dimension_grid(
    spark: SparkSession, schema: str, *axes: Iterable
) -> DataFrame:
    """Build the Cartesian product of `axes`, so reports can include groups that have no data."""
    return create_literal_df(spark, product(*axes), schema)


def with_membership_flag(rows: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, indicating whether a row's member_id is in `ids`, which must be distinct."""
    flagged_ids = ids.select("member_id", F.lit(True).alias(flag_col))
    return rows.join(flagged_ids, "member_id", "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its JSON size is at most BROADCAST_BYTES.

    A table whose file size already exceeds the threshold is returned without being scanned.
    """
    if int(df._jdf.queryExecution().analyzed().stats().sizeInBytes()) > BROADCAST_BYTES:
        return df
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare a lookup table with one row per key for a join whose other side may be skewed.

    The table is materialized and, if small enough, broadcast to avoid shuffling the large side.
    Otherwise both sides use plain shuffles, which is the plan shape that adaptive query execution
    needs to split a hot key across tasks.
    """
    return broadcast_if_small(materialize(df))


def repartition_files(files: DataFrame) -> DataFrame:
    """Distribute stored files evenly across cores, as they are fast to read but slow to parse.

    The scan's partitioning gives too little parallelism: a table of files has few rows, often all
    in a single row group.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(parallelism, files.rdd.getNumPartitions()))
