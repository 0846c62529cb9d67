"""Screening participation reports for invited members, based on the registry of reported tests.

A campaign month spans from one run date to the next. Contacts and tests are first aggregated to one
row per member and campaign month, which bounds each member's history by the number of months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions.dates import month_index, month_start, run_date_in_month
from outreach.functions.identifiers import with_clean_id
from outreach.functions.logic import is_true
from outreach.operators import send_lists
from outreach.operators.frames import build_dimension_grid, union_all
from outreach.operators.routing import EBOX, PAPER
from outreach.operators.targets import MEMBER_KEY
from outreach.periods import Period, add_months
from outreach.plans.campaign import Campaign

# Attribution window: tests within this many months are attributed to the invitation.
RESPONSE_MONTHS = 6
SCREENING_INTERVAL_MONTHS = 24
# Placeholder the registry uses when the test date is unknown.
UNKNOWN_DATE_SENTINEL = date(1900, 1, 1)


def uptake(sent_lists: DataFrame, screenings: DataFrame, period: Period) -> DataFrame:
    """Compute invitation counts and uptake by campaign_month, channel and letter_followed.

    `screened_early` counts members tested before the next run, when follow-up letters are selected.
    Excludes campaigns whose RESPONSE_MONTHS window is still open, and the earliest campaign on
    record, whose follow-up letters cannot be distinguished from invitations.
    """
    member_window = Window.partitionBy("member_id").orderBy(
        month_index("campaign_month")
    )

    def any_in_month_range(flag: str, start: int, end: int) -> Column:
        return is_true(F.bool_or(flag).over(member_window.rangeBetween(start, end)))

    (first_month,) = sent_lists.agg(month_start(F.min("campaign_month"))).first()
    month = F.col("campaign_month")
    last_month = period.shifted(-RESPONSE_MONTHS).campaign_month
    outcome_columns = {
        "channel": F.when(F.col(EBOX), EBOX).otherwise(PAPER),
        "letter_followed": F.col(EBOX) & any_in_month_range(PAPER, 1, 1),
        "screened": any_in_month_range("tested", 0, RESPONSE_MONTHS - 1),
    }
    return (
        _build_monthly_event_history(sent_lists, screenings, period)
        .withColumns(outcome_columns)
        .filter(F.col("invited") & (month > first_month) & (month <= last_month))
        .groupBy(month, "channel", "letter_followed")
        .agg(
            F.count("*").alias("invited"),
            F.count_if("screened").alias("screened"),
            F.count_if("tested").alias("screened_early"),
        )
        .withColumn("uptake", F.col("screened") / F.col("invited"))
    )


def compute_screening_status(
    campaign: Campaign, sent_lists: DataFrame, screenings: DataFrame
) -> DataFrame:
    """Summarize each cohort member's tests and the campaigns sent to them since their last test.

    `state` is "up_to_date" within SCREENING_INTERVAL_MONTHS of a test, "overdue" after that, and
    "untested" if the member has no test.
    """
    run_date = campaign.run_date
    test_date = F.col("test_date")
    last_test = F.col("last_test_date")
    tests = with_clean_id(
        screenings.filter((test_date > UNKNOWN_DATE_SENTINEL) & (test_date < run_date)),
        "member_id",
    )
    prior_lists = sent_lists.filter(
        F.col("campaign_month") < campaign.period.campaign_month
    )
    contacts = send_lists.get_valid_entries(prior_lists).select(
        "member_id", "campaign_month"
    )
    histories = (
        union_all([tests.select("member_id", test_date), contacts])
        .distinct()
        .groupBy("member_id")
        .agg(
            F.count(test_date).alias("tests"),
            F.max(test_date).alias("last_test_date"),
            F.collect_list(run_date_in_month("campaign_month", run_date)).alias("runs"),
        )
    )
    state = (
        F.when(last_test.isNull(), "untested")
        .when(
            last_test >= add_months(run_date, -SCREENING_INTERVAL_MONTHS), "up_to_date"
        )
        .otherwise("overdue")
    )
    unanswered_runs = F.filter(
        "runs", lambda run: last_test.isNull() | (run > last_test)
    )
    return campaign.cohort.join(histories, "member_id", "left").select(
        *MEMBER_KEY,
        F.zeroifnull("tests").alias("tests"),
        last_test,
        state.alias("state"),
        F.zeroifnull(F.array_size(unanswered_runs))
        .cast("bigint")
        .alias("unanswered_campaigns"),
    )


def compute_invitation_lift(
    campaign: Campaign, sent_lists: DataFrame, screenings: DataFrame, months: int = 17
) -> DataFrame:
    """Compare the test rates of recently invited and other members for each past campaign_month.

    Invitations are scheduled by birth month, so `waiting` members are a fair control group for
    those `prompted` within RESPONSE_MONTHS. `expected_tested` applies the control group's test rate
    to the prompted group, and `lift` is the ratio of the actual to the expected count.
    """
    report_months = [
        period.campaign_month for period in campaign.period.series(-months, -1)
    ]
    month = F.col("campaign_month")
    members = campaign.cohort.filter(F.col("birth_month").between(1, 12)).select(
        "member_id"
    )
    histories = _build_monthly_event_history(
        sent_lists, screenings, campaign.period
    ).groupBy("member_id")
    histories = histories.agg(
        *(
            F.collect_list(F.when(F.col(flag), month)).alias(flag)
            for flag in ("invited", "tested")
        )
    )
    window_start = F.add_months(month, 1 - RESPONSE_MONTHS)
    monthly_flags = (
        members.distinct()
        .join(histories, "member_id", "left")
        .withColumn("campaign_month", F.explode(F.lit(report_months)))
        .select(
            month,
            is_true(
                F.exists("invited", lambda x: x.between(window_start, month))
            ).alias("prompted"),
            F.array_contains("tested", month).alias("tested"),
        )
    )
    groups = {"prompted": F.col("prompted"), "waiting": ~F.col("prompted")}
    groups |= {
        f"{name}_tested": condition & F.col("tested")
        for name, condition in groups.items()
    }
    expected = F.try_divide(
        F.col("prompted").cast("double") * F.col("waiting_tested"), "waiting"
    )
    return (
        union_all(
            [
                monthly_flags,
                build_dimension_grid(
                    campaign.inputs.spark, "campaign_month date", report_months
                ),
            ]
        )
        .groupBy(month)
        .agg(*(F.count_if(condition).alias(name) for name, condition in groups.items()))
        .withColumn("expected_tested", expected)
        .withColumn("lift", F.try_divide("prompted_tested", "expected_tested"))
    )


def _build_monthly_event_history(
    sent_lists: DataFrame, screenings: DataFrame, period: Period
) -> DataFrame:
    """Aggregate events to ebox, paper, invited and tested flags by member_id and campaign_month."""
    test_date = F.col("test_date")
    is_before_run = (test_date < run_date_in_month(test_date, period.run_date)).cast(
        "int"
    )
    tests = with_clean_id(screenings.filter(test_date.isNotNull()), "member_id").select(
        "member_id",
        F.add_months(month_start(test_date), -is_before_run).alias("campaign_month"),
        test_date,
    )
    channel_flags = (
        F.count_if(F.col("channel") == channel) > 0 for channel in (EBOX, PAPER)
    )
    events = (
        union_all([send_lists.get_valid_entries(sent_lists), tests])
        .groupBy("member_id", "campaign_month")
        .agg(*channel_flags, F.count(test_date) > 0)
        .toDF("member_id", "campaign_month", EBOX, PAPER, "tested")
    )
    is_first_letter = F.col(PAPER) & ~send_lists.has_prior_month_digital(F.col(EBOX))
    return events.withColumn("invited", F.col(EBOX) | is_first_letter)
