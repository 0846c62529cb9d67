"""Queries that run each streaming job by replaying a stored table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.queries.run import SAMPLE_RUN, RunConfig
from outreach.sources.tables import INBOX, POPULATION
from outreach.streaming.arrivals import replay
from outreach.streaming.delivery_log import DeliveryCounts, FollowUpQueue, LatestReads
from outreach.streaming.targeting import (
    OptOutSuppression,
    TargetRouting,
    WorkbookIntake,
)


def stream_delivery_counts(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Count each document in the delivery log stream once, despite late or duplicate events.

    Returns the job's table: one row per received_day and org, with documents, notified and
    reminders.
    """
    job = DeliveryCounts(spark, run.folder(spark, "delivery-counts"), run.settings)
    return replay(job, data_dir)


def stream_active_readers(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Track active digital readers from the delivery log stream.

    Returns the job's table: one row per member_id, with first_read_at, last_read_at and an
    active flag.
    """
    job = LatestReads(
        spark, run.folder(spark, "latest-reads"), run.settings, run.period
    )
    return replay(job, data_dir)


def stream_unread_reminders(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Consume the change feed to track reminders that still need a paper follow-up.

    Returns the job's queue: one row per document_id, with member_id and followup_month.
    """
    job = FollowUpQueue(spark, run.folder(spark, "follow-up-queue"), run.settings)
    job.fill(INBOX.read(spark, data_dir))
    return replay(job, data_dir)


def stream_opt_out_suppression(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Consume the signal stream to suppress targeted members as soon as they opt out.

    Returns the job's table: one row per region and member_id to suppress.
    """
    population = POPULATION.read(spark, data_dir)
    job = OptOutSuppression(run.folder(spark, "suppression"), population, run.settings)
    return replay(job, data_dir)


def stream_target_routing(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Route invitations for due members as soon as they appear in the target list stream.

    Returns the job's invitations: one row per region and member_id, with the channel.
    """
    job = TargetRouting(run.folder(spark, "routing"), run.campaign(spark, data_dir))
    return replay(job, data_dir)


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Ingest ids from incoming workbooks, loading each file exactly once.

    Returns the job's ingestion log: one row per file_path, with region, outcome, entries, rejected
    and id_count.
    """
    job = WorkbookIntake(spark, run.folder(spark, "intake"))
    return replay(job, data_dir)
