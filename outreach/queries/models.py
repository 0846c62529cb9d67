"""Scoring, segmentation and forecasting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.models import classifier, segments
from outreach.models.opt_out_risk import score_opt_out_risk
from outreach.models.projection import project_engagement
from outreach.models.propensity import fit_read_effects
from outreach.models.reminder_reading import train_and_test
from outreach.models.volumes import forecast_volumes
from outreach.queries.run import SAMPLE_RUN, RunConfig
from outreach.sinks.tables import write_table
from outreach.sources.tables import INBOX, MEMBERS, SENT_LISTS, SIGNALS


def reader_propensity_index(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Score each recipient's read propensity, controlling for the document types they receive.

    Returns one row per member_id, with documents and read_index (1 for an average reader). Writes
    the effect of each document type to `kind_effects`.
    """
    effects = fit_read_effects(INBOX.read(spark, data_dir), run.settings)
    write_table(effects.kinds, run.folder(spark, "propensity"), "kind_effects")
    return effects.recipients


def reader_segments(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Cluster recipients into four reader segments for targeted messaging.

    Returns one row per member_id, with read_share, volume, staleness and segment. Writes segment
    sizes and feature means to `segment_summary`.
    """
    features_df = segments.reading_features(
        INBOX.read(spark, data_dir), run.settings, run.run_date
    )
    segmented_df = segments.assign_segments(features_df)
    summary_df = segments.segment_summary(segmented_df)
    write_table(summary_df, run.folder(spark, "segments"), "segment_summary")
    return segmented_df


def engagement_projection(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Project engagement two years ahead using historical state transition probabilities.

    Returns one row per quarters_ahead (0 to 8) and state (reading, ignoring or idle), with the
    expected number of recipients.
    """
    return project_engagement(INBOX.read(spark, data_dir), run.settings, run.run_date)


def reminder_read_model(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Train a model to predict whether a reminder is read in time, and evaluate it on recent months.

    Saves the `model` and its `quality` metrics. Returns one row per held-out document_id, with
    member_id, the true label and the score.
    """
    inbox_df = INBOX.read(spark, data_dir)
    members_df = MEMBERS.read(spark, data_dir)
    return train_and_test(
        inbox_df, members_df, run.settings, run.period, run.folder(spark, "read-model")
    )


def opt_out_risk_model(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Score each member's opt-out risk using out-of-sample predictions.

    Returns one row per member_id, with the true label and the score. Writes evaluation metrics to
    `quality`.
    """
    input_dfs = (table.read(spark, data_dir) for table in (MEMBERS, SIGNALS, INBOX))
    scored_df = score_opt_out_risk(*input_dfs, run.settings, run.run_date)
    write_table(
        classifier.quality(scored_df), run.folder(spark, "opt-out-model"), "quality"
    )
    return scored_df


def send_volume_forecast(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Backtest a three-month send volume forecast against the last three campaigns.

    Returns one row per campaign_month, region and channel, with the actual volume and the forecast
    made with those months held out.
    """
    last_training_month = run.period.shifted(-4).campaign_month
    return forecast_volumes(
        SENT_LISTS.read(spark, data_dir), run.settings, last_training_month
    )
