"""Per-recipient digital mailbox engagement and readership trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import is_bit_set, chunk_periods
from outreach.functions.identifiers import with_numeric_id, with_id_text
from outreach.functions.logic import sum_where
from outreach.operators.engagement import active_runs, get_recipient_documents
from outreach.operators.frames import build_dimension_grid, union_all
from outreach.operators.ordered import exact_median, streaks
from outreach.periods import Period
from outreach.session import materialize
from outreach.settings import Settings


def build_engagement_profiles(inbox: DataFrame, settings: Settings) -> DataFrame:
    """Summarise each recipient's digital documents: sent, read, last read and median read delay."""
    has_valid_read_time = doc.has_valid_read_time()
    documents = materialize(
        get_recipient_documents(
            inbox.filter(doc.is_digital(settings)),
            "received_at",
            F.when(has_valid_read_time, F.col("read_at")).alias("read_at"),
            doc.is_read().alias("was_read"),
            doc.is_reminder(settings).alias("reminder"),
        ).drop("document_id")
    )
    profiles = exact_median(
        documents.withColumn(
            "micros", (doc.read_delay_seconds() * 10**6).cast("bigint")
        ),
        "member_id",
        "micros",
        F.count("*").alias("documents"),
        F.count_if("was_read").alias("read_documents"),
        F.count_if("reminder").alias("reminders"),
        F.min("received_at").alias("first_received_at"),
        F.max("read_at").alias("last_read_at"),
    )
    median_hours = F.col("median") / (3600 * 10**6)
    return with_id_text(
        profiles.withColumn("median_delay_hours", median_hours).drop("median")
    )


def compute_unread_streaks(inbox: DataFrame, settings: Settings) -> DataFrame:
    """Compute streaks of consecutive unread digital documents for each recipient who has any."""
    is_valid = (
        doc.is_digital(settings)
        & F.col("is_read").isin(0, 1)
        & F.isnotnull("received_at")
    )
    rows = with_numeric_id(inbox.filter(is_valid), "beneficiary_id")
    documents = rows.select(
        "member_id", "received_at", "document_id", doc.is_read().alias("read")
    )
    return with_id_text(
        streaks(documents, "member_id", "received_at", "document_id", "read")
    )


def compute_readership_trend(
    inbox: DataFrame, settings: Settings, period: Period, months: int = 36
) -> DataFrame:
    """Compute exact counts of active, gained and lost digital readers at each recent run date.

    Readers are grouped by a bitmask of the runs in which they were active, so the log is shuffled
    once per five-year chunk rather than once per month.
    """
    zero_row = build_dimension_grid(inbox.sparkSession, "count bigint", [0])

    def count_by_bitmask(periods: Sequence[Period]) -> DataFrame:
        mask_counts = (
            active_runs(inbox, settings, periods).groupBy("active_runs").count()
        )
        run_dates = F.posexplode(F.lit([p.run_date for p in periods[1:]]))
        return union_all([mask_counts, zero_row]).select(
            "*", run_dates.alias("run", "run_date")
        )

    was_active = is_bit_set("active_runs", "run")
    is_active = is_bit_set("active_runs", F.col("run") + 1)
    metrics = {
        "active": is_active,
        "gained": is_active & ~was_active,
        "lost": was_active & ~is_active,
    }
    return (
        union_all(
            map(count_by_bitmask, chunk_periods(period.series(-months, 0), overlap=1))
        )
        .groupBy("run_date")
        .agg(
            *(
                sum_where(condition, "count").alias(name)
                for name, condition in metrics.items()
            )
        )
    )
