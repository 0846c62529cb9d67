"""Reports on members excluded by the campaign rules, including unintended exclusions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import timestamp_ntz_literal
from outreach.functions.identifiers import strip_white_space, with_clean_id
from outreach.functions.logic import is_true, sum_where
from outreach.operators import eligibility
from outreach.operators.frames import build_dimension_grid, union_all
from outreach.operators.opt_outs import get_clean_opt_out_ids, get_opt_out_ids
from outreach.operators.regions import home_region, resolve_region_value
from outreach.operators.targets import MEMBER_KEY
from outreach.periods import Period
from outreach.plans.campaign import Campaign
from outreach.settings import Settings


def measure_rule_impact(
    members: DataFrame,
    coverage: DataFrame,
    signals: DataFrame,
    settings: Settings,
    period: Period,
) -> DataFrame:
    """Count the records `failing` each eligibility rule in each region's provinces.

    `failing_alone` counts the records that would pass without the rule. This is an upper bound on
    the members gained, since a member can have several records or be eligible through another one.
    Records are pre-aggregated by id and rule outcome before any join.
    """
    record_rules = {
        "member_class": eligibility.is_invited_class(settings),
        "end_date": eligibility.is_active_through_month_end(period),
        "status": eligibility.has_effective_status(settings, period),
    }
    rules = [*record_rules, "coverage", "opt_out"]
    is_covered = resolve_region_value(settings, eligibility.is_covered)
    opt_out_ids = get_opt_out_ids(signals, settings).toDF("opted_out")
    outcomes = (
        members.withColumn("region", home_region(settings))
        .dropna(subset=MEMBER_KEY)
        .groupBy(
            eligibility.stored_id(),
            "region",
            *(
                is_true(condition).alias(name)
                for name, condition in record_rules.items()
            ),
        )
        .count()
        .join(eligibility.summarize_coverage(coverage, settings), "stored_id", "left")
        .join(opt_out_ids, F.col("stored_id") == F.col("opted_out"), "left")
        .withColumns({"coverage": is_covered, "opt_out": F.isnull("opted_out")})
        .groupBy("region", *rules)
        .agg(F.sum("count").alias("records"))
        .withColumn("failed_rules", sum((~F.col(name)).cast("int") for name in rules))
        .unpivot(["region", "records", "failed_rules"], rules, "rule", "passes")
    )
    grid = build_dimension_grid(
        members.sparkSession, "region string, rule string", settings.region_names, rules
    )
    fails_rule = ~F.col("passes")
    metrics = {
        "records": F.lit(True),
        "failing": fails_rule,
        "failing_alone": fails_rule & (F.col("failed_rules") == 1),
    }
    return (
        union_all([outcomes, grid])
        .groupBy("region", "rule")
        .agg(
            *(
                sum_where(condition, "records").alias(name)
                for name, condition in metrics.items()
            )
        )
    )


def profile_coverage_codes(coverage: DataFrame, settings: Settings) -> DataFrame:
    """Profile each coverage code: its `verdict`, three-digit format check, row and member counts.

    Codes are compared as strings, so a malformed code can be allowed or barred by accident.
    """
    code = F.col("coverage_code")
    verdict = (
        F.when(code.isNull(), "missing")
        .when(eligibility.is_allowed_code(settings), "allowed")
        .when(code < settings.lowest_code, "too_low")
        .otherwise("barred")
    )
    return coverage.groupBy(code).agg(
        verdict.alias("verdict"),
        is_true(code.rlike(r"\A[0-9]{3}\z")).alias("well_formed"),
        F.count("*").alias("row_count"),
        F.count_distinct(eligibility.stored_id()).alias("members"),
    )


def find_code_near_misses(
    inbox: DataFrame, settings: Settings, period: Period
) -> DataFrame:
    """Find recipients who miss the digital channel or a follow-up only due to code formatting.

    The rules are re-evaluated ignoring case and surrounding whitespace in the log's codes, and
    with the digital channel also recognised in a comma-separated list.
    """

    def normalize(name: str) -> Column:
        return F.upper(strip_white_space(name))

    def canonicalize(name: str, expected: str) -> Column:
        return F.when(
            (F.col(name) == expected) | (normalize(name) == expected.upper()), expected
        )

    channels = F.split(normalize("channel"), r"\s*,\s*")
    is_digital = (F.col("channel") == settings.digital_channel) | F.array_contains(
        channels, settings.digital_channel.upper()
    )
    is_reminder = normalize("doc_name").startswith(settings.reminder_prefix.upper())
    is_active = is_true(doc.is_recent_read(settings, period))
    is_unread = is_true(doc.is_unread_reminder(settings, period))
    is_recent = doc.is_read_before(doc.FAR_FUTURE_DATE) & (
        F.col("read_at") >= timestamp_ntz_literal(period.lookback_start)
    )
    candidates = inbox.filter(
        is_recent | (doc.is_unread() & doc.is_in_data_month(period))
    )
    normalized = candidates.withColumns(
        {"active": is_active, "unread": is_unread}
    ).withColumns(
        {
            "org": canonicalize("org", settings.org),
            "notify_status": canonicalize("notify_status", settings.notified_status),
            "channel": F.when(is_digital, settings.digital_channel),
            "doc_name": F.when(is_reminder, settings.reminder_prefix),
        }
    )
    return (
        with_clean_id(normalized.filter(is_active | is_unread), "beneficiary_id")
        .groupBy("member_id")
        .agg(
            (F.bool_or(is_active) & ~F.bool_or("active")).alias("missed_reader"),
            (F.bool_or(is_unread) & ~F.bool_or("unread")).alias("missed_follow_up"),
        )
        .filter("missed_reader OR missed_follow_up")
    )


def find_unnotified_recipients(
    inbox: DataFrame, settings: Settings, period: Period
) -> DataFrame:
    """Find recipients whose reminders from last month are all unnotified and unread.

    Only notified reminders trigger a follow-up, so these recipients get no other contact this year.
    """
    reminders = inbox.filter(
        doc.is_from_campaign_org(settings)
        & doc.is_reminder(settings)
        & doc.is_in_data_month(period)
    )
    return (
        with_clean_id(reminders, "beneficiary_id")
        .groupBy("member_id")
        .agg(
            F.count_distinct("document_id").alias("reminders"),
            F.max("received_at").alias("last_received_at"),
            F.bool_or(is_true(doc.is_notified(settings) | doc.is_read())).alias(
                "reached"
            ),
        )
        .filter("NOT reached")
        .drop("reached")
    )


def find_unrecognised_opt_outs(campaign: Campaign) -> DataFrame:
    """Find members still in the cohort because they opted out under a differently formatted id.

    Unlike a send list audit, this detects them before the month in which they are due.
    """
    opt_out_ids = get_clean_opt_out_ids(campaign.inputs.signals, campaign.settings)
    missed_opt_outs = campaign.cohort.join(opt_out_ids, "member_id", "left_semi")
    return missed_opt_outs.select(*MEMBER_KEY, "birth_month")


def find_uninvited_members(campaign: Campaign, sent_lists: DataFrame) -> DataFrame:
    """Find cohort members who were not on any region's lists in the last twelve campaigns.

    `never_due` flags members without a valid birth month, who will never be due in any campaign.
    """
    this_month = campaign.period.campaign_month
    history = with_clean_id(
        sent_lists.filter(F.col("campaign_month") < this_month), "member_id"
    )
    last_contacts = history.groupBy("member_id").agg(
        F.trunc(F.max("campaign_month"), "month").alias("last_month")
    )
    in_last_year = F.col("last_month") >= campaign.period.shifted(-12).campaign_month
    never_due = ~is_true(F.col("birth_month").between(1, 12))
    return (
        campaign.cohort.join(last_contacts, "member_id", "left")
        .filter(~is_true(in_last_year))
        .select(*MEMBER_KEY, "birth_month", "last_month", never_due.alias("never_due"))
    )
