"""Backfill the send lists of past months in a single pass over the inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import chunk_periods, campaign_month_for_run
from outreach.functions.identifiers import with_clean_id
from outreach.operators import routing
from outreach.operators.eligibility import compute_eligibility_by_run
from outreach.operators.engagement import reads_by_run, unread_by_run
from outreach.operators.frames import union_all
from outreach.operators.targets import (
    entry_counts,
    get_targeted_ids,
    filter_campaign_entries,
)
from outreach.periods import Period, months_between
from outreach.settings import Settings, SettingsError
from outreach.sinks.tables import publish_months, read_published_lists
from outreach.sources.tables import CampaignInputs


def get_targets_by_run(
    inputs: CampaignInputs,
    settings: Settings,
    periods: Sequence[Period],
    only_due: bool,
) -> DataFrame:
    """Return the per-run eligibility of the targeted ids, with their regional `entries`."""
    tables = inputs.members, inputs.coverage, inputs.signals
    eligibility = compute_eligibility_by_run(*tables, settings, periods, only_due)
    return eligibility.join(get_targeted_ids(inputs.population, settings), "member_id")


def rebuild_send_lists(
    inputs: CampaignInputs, settings: Settings, periods: Sequence[Period]
) -> DataFrame:
    """Rebuild the send lists of consecutive runs, using the log's read status as of each run date.

    The other tables keep no history, so their current values are used. As in a single run, the
    target lists and the log are aggregated in one shuffle and joined to the members once.
    """
    engagement_dfs = (
        by_run(inputs.inbox, settings, periods)
        for by_run in (reads_by_run, unread_by_run)
    )
    bitmasks = (F.bit_or(name).alias(name) for name in ("active_runs", "unread_runs"))
    mentions = (
        with_clean_id(
            union_all(
                [filter_campaign_entries(inputs.population, settings), *engagement_dfs]
            ),
            "raw_id",
        )
        .groupBy("member_id")
        .agg(entry_counts(settings), *bitmasks)
        .filter("array_max(entries) > 0 OR unread_runs > 0")
    )
    tables = inputs.members, inputs.coverage, inputs.signals
    eligibility = compute_eligibility_by_run(
        *tables, settings, periods, settings.follow_up_scope == "all"
    )
    members = _expand_members_by_run(mentions, eligibility, len(periods))
    return routing.build_send_lists(
        routing.decide(members, settings, campaign_month_for_run(periods))
    )


def run_backfill(
    inputs: CampaignInputs,
    settings: Settings,
    output: str,
    first_month: date,
    last_run: date,
) -> DataFrame:
    """Backfill from `first_month` through `last_run`, using `last_run`'s day of month for each run.

    Other months at `output` are left unchanged. Returns the rebuilt months, read back from storage.
    """
    last_period = Period(last_run, settings.lookback_months)
    periods = last_period.series(months_between(last_run, first_month), 0)
    if not periods:
        raise SettingsError("the last run lies before the first month")
    for chunk in chunk_periods(periods):
        months = [period.campaign_month for period in chunk]
        publish_months(rebuild_send_lists(inputs, settings, chunk), output, months)
    in_backfill_range = F.col("campaign_month").between(
        periods[0].campaign_month, periods[-1].campaign_month
    )
    return read_published_lists(inputs.spark, output).filter(in_backfill_range)


def _expand_members_by_run(
    mentions: DataFrame, eligibility: DataFrame, num_runs: int
) -> DataFrame:
    """Explode `mentions` to one row per id and run in which it is eligible or needs a follow-up.

    Follow-up runs that have no eligibility row are generated from the id's first joined row.
    """
    run_bit = "zeroifnull(shiftleft(1L, run))"
    is_first_row = f"zeroifnull(member_runs) & ({run_bit} - 1) = 0"
    follow_up_mask = (
        f"if({is_first_row}, zeroifnull(unread_runs) & ~zeroifnull(member_runs), 0)"
    )
    value_columns = eligibility.drop("member_id", "run", "member_runs").columns
    return (
        mentions.join(eligibility, "member_id", "left")
        .selectExpr("*", f"{run_bit} | {follow_up_mask} AS wanted_runs")
        .selectExpr("*", f"explode(sequence(0, {num_runs - 1})) AS wanted")
        .filter("bit_get(wanted_runs, wanted) = 1")
        .selectExpr(
            "member_id",
            "wanted AS run",
            "entries",
            *(f"if(wanted = run, {name}, NULL) AS {name}" for name in value_columns),
            "bit_get(active_runs, wanted) AS recent_reads",
            "bit_get(unread_runs, wanted) AS unread_reminders",
        )
    )
