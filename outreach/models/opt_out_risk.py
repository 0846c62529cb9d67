"""Predict opt-out risk so that high-risk members can be contacted less often."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.identifiers import with_numeric_id, with_id_text
from outreach.functions.logic import is_true
from outreach.models import classifier
from outreach.operators.frames import with_membership_flag, union_all
from outreach.operators.opt_outs import get_clean_opt_out_ids
from outreach.session import materialize, run_concurrently
from outreach.settings import Settings

FOLDS = 2


def score_opt_out_risk(
    members: DataFrame,
    signals: DataFrame,
    inbox: DataFrame,
    settings: Settings,
    as_of: date,
) -> DataFrame:
    """Return each member's opt-out status (`label`) and predicted opt-out probability (`score`).

    Scores are out-of-fold predictions: each fold is scored by a model trained on the other folds.
    Campaign reminders are excluded from the features because they stop after an opt-out and would
    leak the label.
    """
    non_reminders = with_numeric_id(
        inbox.filter(~is_true(doc.is_reminder(settings))), "beneficiary_id"
    )
    inbox_counts = non_reminders.groupBy("member_id").agg(
        F.count("*").alias("received"),
        F.count_if(doc.is_read()).alias("read"),
        F.count_if(F.col("channel") == settings.digital_channel).alias("digital"),
    )
    features = [
        F.isnull("received"),
        F.log1p("received"),
        F.col("read") > 0,
        classifier.log_odds("read", "received"),
        classifier.log_odds("digital", "received"),
        *classifier.demographic_features(as_of),
    ]
    opt_out_ids = get_clean_opt_out_ids(signals, settings).select(
        F.col("member_id").cast("bigint")
    )
    profiles = classifier.member_demographics(members).join(
        inbox_counts, "member_id", "left"
    )
    examples = materialize(
        with_membership_flag(profiles, opt_out_ids, "label").select(
            "member_id",
            F.col("label").cast("int"),
            F.pmod(F.xxhash64("member_id"), F.lit(FOLDS)).alias("fold"),
            classifier.feature_array(features),
        )
    )

    def score_fold(fold: int) -> DataFrame:
        model = classifier.fit(examples.filter(F.col("fold") != fold), len(features))
        return classifier.score(
            model, examples.filter(F.col("fold") == fold).drop("fold")
        )

    fold_scores = run_concurrently(
        members.sparkSession, *(partial(score_fold, f) for f in range(FOLDS))
    )
    return with_id_text(union_all(fold_scores))
