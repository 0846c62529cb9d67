"""Pre- and post-release audits of the current month's send lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.identifiers import strip_white_space, with_clean_id
from outreach.functions.logic import any_of, is_true
from outreach.operators import routing
from outreach.operators.changes import to_log_rows, get_latest_per_document
from outreach.operators.eligibility import is_current
from outreach.operators.frames import prepare_lookup_table, union_all
from outreach.operators.opt_outs import get_clean_opt_out_ids
from outreach.operators.targets import MEMBER_KEY, get_targeted_ids
from outreach.plans.campaign import Campaign
from outreach.session import materialize


def build_decision_trace(campaign: Campaign) -> DataFrame:
    """Return the first rule that excludes each targeted id, or its channel if it is invited.

    `follow_up` flags members who get a letter for an unread reminder regardless of the outcome.
    """
    has_current = F.bool_or(is_true(is_current(campaign.settings, campaign.period)))
    records_by_member = campaign.inputs.members.groupBy(
        strip_white_space("member_id").alias("member_id")
    )
    outcome = (
        F.when(F.isnull("has_current"), "unknown_member")
        .when(~F.col("has_current"), "not_current")
        .when(~F.col("matched"), "not_eligible")
        .when(~F.col("resident"), "other_province")
        .when(F.col("opted_out"), "opted_out")
        .when(~F.col("invited"), "not_due")
        .when(F.col(routing.EBOX), routing.EBOX)
        .otherwise(routing.PAPER)
    )
    return (
        campaign.decisions.filter("targeted")
        .join(
            records_by_member.agg(has_current.alias("has_current")), "member_id", "left"
        )
        .select(
            *MEMBER_KEY, outcome.alias("outcome"), F.col("not_read").alias("follow_up")
        )
    )


def find_opt_out_breaches(campaign: Campaign) -> DataFrame:
    """Return the send list rows that violate an active opt-out, with the `cause`.

    Either the opt-out's id was in a format the campaign did not match, or the row is a follow-up,
    which bypasses opt-outs.
    """
    opt_out_ids = get_clean_opt_out_ids(campaign.inputs.signals, campaign.settings)
    cause = F.when(F.col("in_cohort"), "id_spelling").otherwise("unread_follow_up")
    send_lists = routing.build_send_lists(campaign.decisions, cause.alias("cause"))
    breaches = send_lists.join(opt_out_ids, "member_id", "left_semi")
    return breaches.select("region", "channel", "member_id", "cause")


def find_double_sends(campaign: Campaign) -> DataFrame:
    """Return members on multiple send lists this month, with a flag per list and `home_region`."""
    list_flags = {
        f"{region.lower()}_{channel}": F.bool_or(
            (F.col("region") == region) & F.col(channel)
        )
        for region in campaign.settings.region_names
        for channel in routing.CHANNELS
    }
    region_names = F.lit(campaign.settings.region_names)
    home_region_index = F.when(
        F.col("in_cohort"), F.array_position(region_names, F.col("region")).cast("int")
    )
    home_region_count = F.count(home_region_index)
    home_region = (
        F.when(home_region_count == 0, "none")
        .when(home_region_count > 1, "both")
        .otherwise(F.element_at(region_names, F.max(home_region_index)))
    )
    list_count = (F.count_if(routing.EBOX) + F.count_if(routing.PAPER)).cast("int")
    return (
        campaign.decisions.filter("in_cohort OR not_read")
        .groupBy("member_id")
        .agg(
            list_count.alias("list_count"),
            *(flag.alias(name) for name, flag in list_flags.items()),
            home_region.alias("home_region"),
        )
        .filter("list_count > 1")
    )


def draw_review_sample(send_lists: DataFrame, size: int, seed: int) -> DataFrame:
    """Draw a simple random sample of `size` ids from each send list, with sampling weights.

    Selects the ids with the smallest seeded hashes, so the sample is independent of row order and
    partitioning. Spark applies the top-k limit within each task before the shuffle.
    """
    list_key = ["region", "channel"]
    recipients = materialize(send_lists.select(*list_key, "member_id"))
    sample_hash = F.xxhash64(F.lit(seed), *list_key, "member_id")
    rank = F.row_number().over(
        Window.partitionBy(*list_key).orderBy(sample_hash, "member_id")
    )
    sample = recipients.withColumn("rank", rank).filter(F.col("rank") <= size)
    list_sizes = recipients.groupBy(*list_key).agg(F.count("*").alias("list_size"))
    weight = F.col("list_size") / F.least("list_size", F.lit(size))
    return sample.join(list_sizes, list_key).select(
        *list_key, "member_id", "list_size", weight.alias("weight")
    )


def compute_list_corrections(campaign: Campaign, changes: DataFrame) -> DataFrame:
    """Return the rows to "add" to or "remove" from the send lists after applying the change feed.

    Only recipients whose reading state changed are routed, once with the old state and once with
    the new state.
    """
    targeted_ids = get_targeted_ids(campaign.inputs.population, campaign.settings)
    state_changes = _diff_reading_states(campaign, changes)
    decisions = campaign.decide(state_changes.join(targeted_ids, "member_id", "left"))
    correction = F.when(F.col("balance") > 0, "add").otherwise("remove")
    return (
        routing.build_send_lists(decisions, "sign")
        .groupBy("region", "channel", "member_id")
        .agg(F.sum("sign").alias("balance"))
        .filter("balance != 0")
        .select("region", "channel", "member_id", correction.alias("correction"))
    )


def _diff_reading_states(campaign: Campaign, changes: DataFrame) -> DataFrame:
    """Return before (`sign` -1) and after (`sign` 1) rows for each recipient whose state changes.

    The state consists of the 0/1 flags `recent_reads` and `unread_reminders`. Both rows are
    computed in a single scan of the log.
    """
    conditions = {
        "recent_reads": doc.is_recent_read(campaign.settings, campaign.period),
        "unread_reminders": doc.is_unread_reminder(campaign.settings, campaign.period),
    }

    def select_flagged_documents(log: DataFrame) -> DataFrame:
        flags = (condition.alias(name) for name, condition in conditions.items())
        return log.filter(any_of(conditions.values())).select(
            "document_id", "beneficiary_id", *flags
        )

    def aggregate_state(row_filter: Column) -> Column:
        aggregates = {
            name: F.bool_or(is_true(row_filter & F.col(name))) for name in conditions
        }
        return F.struct(
            *(value.cast("int").alias(name) for name, value in aggregates.items())
        )

    changed_ids = prepare_lookup_table(
        changes.select("document_id", F.lit(True).alias("outdated")).distinct()
    )
    existing_documents = select_flagged_documents(campaign.inputs.inbox).join(
        changed_ids, "document_id", "left"
    )
    upserts = select_flagged_documents(
        get_latest_per_document(to_log_rows(changes)).filter("NOT removed")
    )
    document_versions = union_all(
        [existing_documents, upserts.withColumn("from_feed", F.lit(True))]
    )
    before, after = F.col("before"), F.col("after")
    signed_states = F.array(
        before.withField("sign", F.lit(-1)), after.withField("sign", F.lit(1))
    )
    return (
        with_clean_id(document_versions, "beneficiary_id")
        .groupBy("member_id")
        .agg(
            aggregate_state(F.isnull("from_feed")).alias("before"),
            aggregate_state(F.isnull("outdated")).alias("after"),
        )
        .filter(before != after)
        .select("member_id", F.inline(signed_states))
    )
