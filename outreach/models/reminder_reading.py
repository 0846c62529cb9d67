"""Predict timely reads of digital reminders, for finer channel selection than the lookback rule."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.identifiers import with_numeric_id, with_id_text
from outreach.functions.logic import is_true
from outreach.models import classifier
from outreach.operators.engagement import get_recipient_documents
from outreach.periods import Period
from outreach.session import materialize
from outreach.settings import Settings
from outreach.sinks.folder import Folder
from outreach.sinks.tables import write_table

HELD_OUT_MONTHS = 6
_MODEL_DIR = "model"


def train_and_test(
    inbox: DataFrame,
    members: DataFrame,
    settings: Settings,
    period: Period,
    output_dir: str,
) -> DataFrame:
    """Train on older reminders, save the `model`, and score recent reminders as a test set.

    A one-month gap between the sets ensures every training label was final before the first test
    reminder was sent. Test metrics are written to the `quality` table alongside the model.
    """
    features = _feature_columns()
    examples = materialize(_build_examples(inbox, members, settings, features))
    train_end = period.shifted(-HELD_OUT_MONTHS - 1).campaign_month
    model = classifier.fit(examples.filter(F.col("day") < train_end), len(features))
    folder = Folder(inbox.sparkSession, output_dir)
    with folder.staging() as staging_dir:
        model.save(f"{staging_dir}/{_MODEL_DIR}")
        folder.put(f"{staging_dir}/{_MODEL_DIR}", _MODEL_DIR)
    test_start = period.shifted(-HELD_OUT_MONTHS).campaign_month
    test_end = period.run_date - timedelta(days=doc.READ_WINDOW_DAYS)
    scored = _score_examples(model, examples, test_start, test_end)
    write_table(classifier.quality(scored), output_dir, "quality")
    return scored


def score_with_saved_model(
    inbox: DataFrame,
    members: DataFrame,
    settings: Settings,
    folder: str,
    start: date,
    end: date,
) -> DataFrame:
    """Score the reminders received in [`start`, `end`) with the model saved in `folder`."""
    model = LogisticRegressionModel.load(f"{folder}/{_MODEL_DIR}")
    return _score_examples(
        model, _build_examples(inbox, members, settings, _feature_columns()), start, end
    )


def _score_examples(
    model: LogisticRegressionModel, examples: DataFrame, start: date, end: date
) -> DataFrame:
    in_range_df = examples.filter((F.col("day") >= start) & (F.col("day") < end))
    return with_id_text(classifier.score(model, in_range_df.drop("day")))


def _feature_columns() -> list[Column]:
    days_since_read = F.datediff("day", "last_read_day")
    return [
        classifier.log_odds("read", "received"),
        classifier.log_odds("reminders_read", "reminders"),
        F.log1p("received"),
        F.log1p("read"),
        F.isnotnull("last_read_day"),
        F.exp(-days_since_read / 180),
        *classifier.demographic_features(F.col("day")),
    ]


def _build_examples(
    inbox: DataFrame, members: DataFrame, settings: Settings, features: list[Column]
) -> DataFrame:
    """Label each notified reminder and add point-in-time features from before its receipt date."""
    dated_inbox = inbox.filter(F.isnotnull("received_at"))
    reminders = get_recipient_documents(
        dated_inbox.filter(doc.is_notified_reminder(settings)),
        F.to_date("received_at").alias("day"),
        is_true(doc.is_read_within(doc.READ_WINDOW_DAYS)).cast("int").alias("label"),
    )
    history = _build_recipient_history(dated_inbox, settings).join(
        classifier.member_demographics(members), "member_id", "left"
    )
    return reminders.join(history, ["member_id", "day"]).select(
        "document_id", "member_id", "day", "label", classifier.feature_array(features)
    )


def _build_recipient_history(inbox: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate receipts and reads over all prior days, for each recipient and reminder day.

    Events are pre-aggregated by day, so even a shared mailbox's window has at most one row per day.
    A read never predates its document's receipt day, so a reminder's label cannot leak into its
    features. The log's few duplicates barely affect the features, so deduplicating is not worth a
    shuffle.
    """
    days = F.array(
        F.to_date("received_at"),
        F.when(doc.has_valid_read_time(), F.to_date("read_at")),
    )
    receipts_and_reads = (
        with_numeric_id(inbox, "beneficiary_id")
        .withColumn("reminder", is_true(doc.is_notified_reminder(settings)))
        .select("member_id", "reminder", F.posexplode(days).alias("is_read", "day"))
        .dropna(subset="day")
    )
    is_read = doc.is_read()
    is_reminder = F.col("reminder")
    event_conditions = {
        "received": ~is_read,
        "read": is_read,
        "reminders": is_reminder & ~is_read,
        "reminders_read": is_reminder & is_read,
    }
    daily_counts = receipts_and_reads.groupBy("member_id", "day").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in event_conditions.items()
        )
    )
    member_window = Window.partitionBy("member_id").orderBy("day")
    prior_days = member_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_counts.select(
        "member_id",
        "day",
        (F.col("reminders") > 0).alias("has_reminder"),
        F.max(F.when(F.col("read") > 0, F.col("day")))
        .over(prior_days)
        .alias("last_read_day"),
        *(F.sum(name).over(prior_days).alias(name) for name in event_conditions),
    ).filter("has_reminder")
