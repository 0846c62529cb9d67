"""Monthly campaign queries: batch jobs, intermediate stages and validation counts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.dates import with_period_boundaries
from outreach.operators import eligibility, engagement, opt_outs, routing, targets
from outreach.operators.targets import MEMBER_KEY
from outreach.plans import target_lists
from outreach.plans.backfill import run_backfill
from outreach.plans.monthly import (
    SharedSteps,
    read_run_ledger,
    release_regions,
    run_monthly_batch,
)
from outreach.queries.run import SAMPLE_RUN, RunConfig
from outreach.reports import funnel
from outreach.settings import BRUSSELS, WALLONIE, Settings
from outreach.sinks.tables import write_table
from outreach.sinks.workbooks import read_exported_lists
from outreach.sources.tables import (
    COVERAGE,
    INBOX,
    MEMBERS,
    POPULATION,
    SIGNALS,
    WORKBOOKS,
    CampaignInputs,
)
from outreach.streaming.arrivals import replay
from outreach.streaming.delivery_log import LatestReads

# A second campaign config for the sample extract: another sender's invoices, in a custom region.
INVOICE_RUN = RunConfig(
    Settings(
        org="ORG2",
        opt_out_signal="NOMAIL",
        digital_channel="inbox",
        reminder_prefix="INVOICE",
        lookback_months=23,
        regions=(
            replace(
                WALLONIE,
                name="Other",
                provinces=(3, 5, 6, 10),
                keep_missing_code=True,
                any_target_list=True,
            ),
        ),
    ),
    run_date=date(2026, 1, 31),
)


def campaign_all_regions(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Run the monthly batch for all regions, from the five input tables to the exported workbooks.

    Writes a digital workbook, a paper workbook and CSVs of validation and stage counts per region,
    then a CSV manifest of the workbooks. Returns the exported rows: campaign_month, region,
    channel, member_id.
    """
    inputs = CampaignInputs.read(spark, data_dir)
    output_dir = run.folder(spark, "campaign")
    return run_monthly_batch(
        inputs, run.settings, output_dir, run.run_date
    ).send_lists()


def campaign_brussels(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Run the monthly batch for Brussels only.

    Brussels includes members without a coverage code, and filters on province after merging each
    member's records. Outputs and return value are the same as for `campaign_all_regions`.
    """
    return campaign_all_regions(spark, data_dir, run.with_regions(BRUSSELS))


def campaign_wallonie(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Run the monthly batch for Wallonie only.

    Wallonie requires a coverage code, and keeps each member's first record within its provinces.
    Outputs and return value are the same as for `campaign_all_regions`.
    """
    return campaign_all_regions(spark, data_dir, run.with_regions(WALLONIE))


def campaign_custom_preset(
    spark: SparkSession, data_dir: str, run: RunConfig = INVOICE_RUN
) -> DataFrame:
    """Run the monthly batch with a custom config, by default for another sender's invoices.

    Region, sender, opt-out signal, document prefix and lookback all come from the run's settings.
    Outputs and return value are the same as for `campaign_all_regions`.
    """
    return campaign_all_regions(spark, data_dir, run)


def campaign_from_workbooks(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Run the monthly batch with targets loaded directly from the source .xlsx files.

    Files that are corrupt or have no id column are skipped and listed in `quarantined_files`. The
    other outputs and the return value are the same as for `campaign_all_regions`.
    """
    output_dir = run.folder(spark, "campaign")
    targets_df = target_lists.load_workbook_targets(
        WORKBOOKS.read(spark, data_dir), output_dir
    )
    inputs = CampaignInputs.read(
        spark, data_dir, population=target_lists.to_population_rows(targets_df)
    )
    return run_monthly_batch(
        inputs, run.settings, output_dir, run.run_date
    ).send_lists()


def campaign_from_reader_table(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Run the monthly batch from the stream-maintained reader table, avoiding a full lookback scan.

    First ingests new log files (all files on the first run) into the `latest_reads` table. The
    batch then only needs the log from last month onward. Outputs and return value are the same as
    for `campaign_all_regions`.
    """
    output_dir = run.folder(spark, "campaign")
    latest_reads = LatestReads(
        spark, f"{output_dir}/latest_reads", run.settings, run.period
    )
    replay(latest_reads, data_dir)
    condensed_inbox_df = latest_reads.condense(INBOX.read(spark, data_dir))
    inputs = CampaignInputs.read(spark, data_dir, inbox=condensed_inbox_df)
    return run_monthly_batch(
        inputs, run.settings, output_dir, run.run_date
    ).send_lists()


def campaign_restart(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Simulate recovery from an interrupted batch and return the lists in the output directory.

    Seeds the directory with last month's lists and an earlier run for this month, then interrupts
    the current run after its first region and restarts it. The restart must leave last month's
    output unchanged and fully overwrite this month's earlier run. Each run writes its own outputs,
    but shared steps are computed once.
    """
    campaign = run.campaign(spark, data_dir)
    output_dir = run.folder(spark, "campaign")
    prior_run_dates = run.period.shifted(-1).run_date, run.period.campaign_month
    shared_steps = SharedSteps(
        campaign.inputs, run.settings, [*prior_run_dates, run.run_date]
    )
    run_batch = partial(
        run_monthly_batch,
        campaign.inputs,
        run.settings,
        output_dir,
        shared=shared_steps,
    )
    for run_date in prior_run_dates:
        run_batch(run_date).raise_errors()
    next(release_regions(campaign, output_dir, shared=shared_steps))
    run_batch(run.run_date).raise_errors()
    return read_exported_lists(spark, output_dir).drop("file_name")


def campaign_run_ledger(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Run two consecutive monthly batches and compare their recorded stage counts.

    Last month's batch reads its targets from the stored lists, and this month's from the source
    workbooks. Returns one row per campaign_month, region and stage, with row_count, id_count,
    bad_rows and the month-over-month id_change.
    """
    run = replace(run, output=run.folder(spark, "campaign"))
    campaign_all_regions(
        spark, data_dir, replace(run, run_date=run.period.shifted(-1).run_date)
    )
    campaign_from_workbooks(spark, data_dir, run)
    return read_run_ledger(spark, run.output)


def campaign_cohort_scoped(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Build the month's send lists with follow-up letters restricted to each region's cohort.

    This excludes recipients who opted out or live outside the region. Returns one row per
    campaign_month, region, channel and member_id; nothing is exported.
    """
    scoped_run = replace(run, settings=replace(run.settings, follow_up_scope="cohort"))
    return scoped_run.campaign(spark, data_dir).send_lists


def campaign_single_contact(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Build the month's send lists, excluding opt-outs and deduplicating to one contact per member.

    Unlike `campaign_cohort_scoped`, this keeps follow-ups for recipients outside the cohort.
    Returns one row per member_id, with campaign_month, region and channel; nothing is exported.
    """
    campaign = run.campaign(spark, data_dir)
    opt_out_ids_df = opt_outs.get_clean_opt_out_ids(
        campaign.inputs.signals, run.settings
    )
    return routing.build_single_contact_lists(campaign.decisions, opt_out_ids_df)


def campaign_backfill(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Backfill the last twelve months of send lists from a point-in-time view of the log.

    Each month ignores reads after its run date. Writes the lists to `send_lists`, overwriting only
    those months, and returns them as stored.
    """
    inputs = CampaignInputs.read(spark, data_dir)
    output_dir = f"{run.folder(spark, 'backfill')}/send_lists"
    first_month = run.period.shifted(-11).campaign_month
    return run_backfill(inputs, run.settings, output_dir, first_month, run.run_date)


def validation_summary(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Compute the counts used to approve each region's send lists, without exporting anything.

    Returns one row per region: the cohort size (`base`), `opted_out`, the list sizes `ebox_send`
    and `paper_send`, and counts for the two paper routing reasons, `no_ebox` and `not_read`.
    """
    return run.campaign(spark, data_dir).validation


def stage_funnel(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Count rows at each stage of the monthly job, to help debug unexpected list sizes.

    Returns one row per region and stage, from the member extract to the paper list, with row_count,
    id_count and bad_rows.
    """
    return funnel.build_stage_funnel(run.campaign(spark, data_dir))


def campaign_calendar(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Compute period boundaries, treating each distinct document delivery date as a run date.

    Returns one row per run_date, with the date bounds for affiliations, reads and unread reminders,
    the birth month that is due, and the file name suffix.
    """
    run_dates_df = INBOX.read(spark, data_dir).select(
        F.to_date("received_at").alias("run_date")
    )
    return with_period_boundaries(
        run_dates_df.dropna().distinct(), run.settings.lookback_months
    )


def opt_out_ids(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Get the ids that opted out of this campaign, in the format used as its join key.

    Returns one row per member_id. Only commas and trailing spaces are removed.
    """
    return opt_outs.get_opt_out_ids(SIGNALS.read(spark, data_dir), run.settings)


def eligible_members(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Get the members eligible for an invitation under each region's rules.

    Returns one row per region and member_id, with province, coverage_code, birth_ymd and opt_out.
    """
    input_dfs = (table.read(spark, data_dir) for table in (MEMBERS, COVERAGE, SIGNALS))
    return eligibility.get_eligible_members(*input_dfs, run.settings, run.period)


def eligible_members_collapsed(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Get the members eligible under the Brussels rules, regardless of province.

    Returns one row per member_id, with opt_out and the first non-null province, coverage_code and
    birth_ymd, which may come from different records.
    """
    return eligible_members(spark, data_dir, run.with_regions(BRUSSELS)).drop("region")


def eligible_members_ranked(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Get the members eligible in Wallonie, where a coverage code is required.

    Returns one row per member_id, with the province, coverage_code, birth_ymd and opt_out of the
    member's first qualifying record.
    """
    return eligible_members(spark, data_dir, run.with_regions(WALLONIE)).drop("region")


def target_population(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Merge each region's target lists, normalizing and deduplicating the ids.

    Returns one row per region and member_id, with entry_count. Writes per-file counts of entries
    without a valid id to `target_rejects`.
    """
    population_df = POPULATION.read(spark, data_dir)
    write_table(
        targets.target_rejects(population_df),
        run.folder(spark, "targets"),
        "target_rejects",
    )
    return targets.build_target_population(population_df)


def contactable_cohort(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Get each region's full-year invitation cohort as of the run date.

    The cohort consists of eligible residents on the region's target lists who have not opted out.
    Returns one row per region and member_id, with province, birth_ymd and birth_month, which
    determines the invitation month.
    """
    cohort_df = run.campaign(spark, data_dir).cohort
    return cohort_df.select(*MEMBER_KEY, "province", "birth_ymd", "birth_month")


def active_readers(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Get the recipients who actively use their digital mailbox and so do not need a letter.

    Returns one row per member_id with a digital read in the lookback window, with last_read_at.
    """
    return engagement.active_readers(
        INBOX.read(spark, data_dir), run.settings, run.period
    )


def unread_recipients(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Get the recipients who need a follow-up letter because last month's reminder is unread.

    Only counts reminders the recipient was notified of. Returns one row per member_id, with the
    unread_documents count.
    """
    return engagement.get_unread_recipients(
        INBOX.read(spark, data_dir), run.settings, run.period
    )


def ebox_send_list(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Build the digital send lists, including the read timestamp that qualifies each member.

    Returns one row per region and member_id, with last_read_at.
    """
    ebox_df = run.campaign(spark, data_dir).decisions.filter("ebox")
    return ebox_df.select(*MEMBER_KEY, "last_read_at")


def paper_send_list(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Build the paper send lists, with reason flags so the printer can select the letter text.

    Returns one row per region and member_id. `no_ebox` flags a first invitation and `not_read` a
    follow-up; both can be true.
    """
    paper_df = run.campaign(spark, data_dir).decisions.filter("paper")
    return paper_df.select(*MEMBER_KEY, "no_ebox", "not_read")
