"""Transformations for the delivery log's CDC feed. Each change is a document's full post-image."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import timestamp_ntz_literal
from outreach.functions.documents import FAR_FUTURE_DATE
from outreach.functions.identifiers import clean_id, concat_id_parts, strip_white_space
from outreach.sources.tables import INBOX


def to_log_rows(changes: DataFrame) -> DataFrame:
    """Convert changes to the delivery log schema, plus `change_seq` and a `removed` flag."""
    return changes.withColumn(
        "beneficiary_id", concat_id_parts("beneficiary_pieces")
    ).select(
        *INBOX.columns, "change_seq", F.col("is_deleted").eqNullSafe(1).alias("removed")
    )


def get_latest_per_document(changes: DataFrame) -> DataFrame:
    """Return the row with the highest `change_seq` for each document. Supports streaming input."""
    values = F.struct(*(name for name in changes.columns if name != "document_id"))
    latest = changes.groupBy("document_id").agg(
        F.max_by(values, "change_seq").alias("latest")
    )
    return latest.select("document_id", "latest.*")


def nullify_sentinel_read_at(delivery_log: DataFrame) -> DataFrame:
    """Replace the year-9999 sentinel for a missing `read_at` with null."""
    read_at = F.col("read_at")
    return delivery_log.withColumn(
        "read_at", F.when(read_at < timestamp_ntz_literal(FAR_FUTURE_DATE), read_at)
    )


def flatten_recipient_ids(changes: DataFrame) -> DataFrame:
    """Return each change's concatenated recipient id parts (`flat_id`) and cleaned `member_id`."""
    flat_id = strip_white_space(concat_id_parts("beneficiary_pieces")).alias("flat_id")
    flattened = changes.select("change_seq", flat_id).distinct()
    return flattened.withColumn("member_id", clean_id(F.col("flat_id")))
