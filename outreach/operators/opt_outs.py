"""Members who have opted out of the campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.identifiers import strip_commas, with_clean_id
from outreach.settings import Settings


def is_opt_out_in_force(settings: Settings) -> Column:
    """Check whether a signal is an active opt-out.

    Signals have no timestamp, so a withdrawn opt-out never overrides an active one.
    """
    return (F.col("signal_id") == settings.opt_out_signal) & (F.col("inactive") == 0)


def get_opt_out_ids(signals: DataFrame, settings: Settings) -> DataFrame:
    """Return the suppression list for string matching: ids without commas or trailing spaces."""
    return (
        signals.filter(is_opt_out_in_force(settings) & F.col("target_id").isNotNull())
        .select(F.rtrim(strip_commas("target_id")).alias("member_id"))
        .distinct()
    )


def get_clean_opt_out_ids(signals: DataFrame, settings: Settings) -> DataFrame:
    """Return clean ids with an active opt-out, including formats that `get_opt_out_ids` misses."""
    active_opt_outs = signals.filter(is_opt_out_in_force(settings))
    return (
        with_clean_id(active_opt_outs, strip_commas("target_id"))
        .select("member_id")
        .distinct()
    )
