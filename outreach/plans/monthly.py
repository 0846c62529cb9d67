"""The monthly batch: compute decisions, export each region's lists and counts, and check the files.

A run overwrites only its own month's outputs, so an interrupted run can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import month_index
from outreach.functions.logic import any_of
from outreach.operators.frames import union_all
from outreach.operators.routing import (
    RELEASE_COLUMNS,
    build_send_lists,
    compute_validation_counts,
)
from outreach.operators.send_lists import get_expected_lists
from outreach.periods import Period
from outreach.plans.campaign import Campaign
from outreach.reports import funnel
from outreach.session import materialize, run_concurrently
from outreach.settings import Settings
from outreach.sinks.folder import Folder
from outreach.sinks.tables import publish_lists
from outreach.sinks.workbooks import export_lists
from outreach.sources.tables import CampaignInputs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegionResult:
    """A region's send lists and counts, or the error that caused it to fail."""

    region: str
    send_lists: DataFrame | None = None
    counts: dict[str, int] = field(default_factory=dict)
    stages: list[dict] = field(default_factory=list)
    error: Exception | None = None


@dataclass(frozen=True)
class BatchResult:
    """The result of each region, and whether each expected workbook exists."""

    regions: list[RegionResult]
    files: dict[str, bool]

    @property
    def succeeded(self) -> bool:
        return all(self.files.values()) and not any(
            result.error for result in self.regions
        )

    def raise_errors(self) -> None:
        """Raise the errors of any failed regions as an `ExceptionGroup`."""
        errors = [result.error for result in self.regions if result.error]
        if errors:
            raise ExceptionGroup("the batch is incomplete", errors)

    def send_lists(self) -> DataFrame:
        """Return the union of all exported lists. Raises if any region failed."""
        self.raise_errors()
        return union_all(result.send_lists for result in self.regions)


@dataclass(frozen=True)
class _PreparedCampaign(Campaign):
    """A campaign whose monthly eligibility is supplied by the caller."""

    eligibility: DataFrame


class SharedSteps:
    """Intermediate results cached across batches for a set of run dates with unchanged inputs.

    The delivery log is scanned once, eligibility is computed once per campaign month, and decisions
    once per run date. The materialized tables last as long as the caller's `table_scope`.
    """

    def __init__(
        self, inputs: CampaignInputs, settings: Settings, days: Iterable[date]
    ) -> None:
        self._inputs, self._settings = inputs, settings
        self._periods = {day: Period(day, settings.lookback_months) for day in days}
        self._months: dict[date, tuple[DataFrame, ...]] = {}
        self._decided: dict[date, dict[str, RegionResult]] = {}

    def decide(self, campaign: Campaign) -> dict[str, RegionResult]:
        """Return each region's lists and counts. Other inputs, settings or dates bypass the cache."""
        inputs = campaign.inputs
        settings = campaign.settings
        run_date = campaign.run_date
        if (
            inputs is not self._inputs
            or settings != self._settings
            or run_date not in self._periods
        ):
            return _compute_region_results(campaign)
        if run_date not in self._decided:
            eligibility, extract_counts = self._member_steps(campaign)
            filtered_inputs = replace(inputs, inbox=self._relevant_log)
            prepared_campaign = _PreparedCampaign(
                filtered_inputs, settings, run_date, eligibility
            )
            self._decided[run_date] = _compute_region_results(
                prepared_campaign, extract_counts
            )
        return self._decided[run_date]

    @cached_property
    def _relevant_log(self) -> DataFrame:
        """The materialized log rows that are a recent read or an unread reminder on any run date."""
        rules = doc.is_recent_read, doc.is_unread_reminder
        conditions = (
            rule(self._settings, period)
            for rule in rules
            for period in self._periods.values()
        )
        return materialize(
            self._inputs.inbox.filter(any_of(conditions)).drop("document_id")
        )

    def _member_steps(self, campaign: Campaign) -> tuple[DataFrame, ...]:
        """Return the month's eligibility and extract counts, materialized if run dates share them."""
        month = campaign.period.campaign_month
        if month not in self._months:
            # Drop coverage_code: no decision uses it, and computing it requires a sort.
            steps = campaign.eligibility.drop(
                "coverage_code"
            ), funnel.compute_extract_counts(campaign)
            num_runs = sum(
                period.campaign_month == month for period in self._periods.values()
            )
            self._months[month] = (
                tuple(map(materialize, steps)) if num_runs > 1 else steps
            )
        return self._months[month]


def run_monthly_batch(
    inputs: CampaignInputs,
    settings: Settings,
    output: str,
    run_date: date | None = None,
    history: str | None = None,
    shared: SharedSteps | None = None,
) -> BatchResult:
    """Export every region's send lists to `output` for `run_date`, which defaults to today.

    If `history` is set, the lists are also published to the sent lists table at that path. A failed
    region is reported in the result and does not stop the others. Batches given the same `shared`
    steps reuse the intermediate results, but each still writes all its own outputs.
    """
    campaign = Campaign(inputs, settings, run_date or date.today())
    regions = list(release_regions(campaign, output, history, shared))
    return BatchResult(regions, _check_files(campaign, regions, output))


def release_regions(
    campaign: Campaign,
    output: str,
    history: str | None = None,
    shared: SharedSteps | None = None,
) -> Iterator[RegionResult]:
    """Export and yield one region at a time. The batch stops if the caller stops iterating."""
    decide = shared.decide if shared else _compute_region_results
    single_pass_results = _try_decide_all_regions(campaign, decide)
    for region in campaign.settings.region_names:
        try:
            results = single_pass_results or decide(
                replace(campaign, settings=campaign.settings.only(region))
            )
            result = results[region]
            _release(campaign, result, output, history)
        except Exception as error:
            log.exception("%s failed", region)
            result = RegionResult(region, error=error)
        yield result


def read_run_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the stage counts of every run in `output` and add the month-over-month `id_change`."""
    schema = f"campaign_month date, region string, {funnel.STAGE_SCHEMA}"
    path_glob = f"{output}/*_Stages_??_????.csv"
    counts = spark.read.csv(path_glob, schema, header=True, escape='"', mode="FAILFAST")
    month_window = Window.partitionBy("region", "stage").orderBy(
        month_index("campaign_month")
    )
    previous_count = F.max("id_count").over(month_window.rangeBetween(-1, -1))
    return counts.withColumn("id_change", F.col("id_count") - previous_count)


def _try_decide_all_regions(
    campaign: Campaign, decide: Callable[[Campaign], dict[str, RegionResult]]
) -> dict[str, RegionResult]:
    """Compute all regions in a single pass, or return an empty dict to fall back to one at a time."""
    if len(campaign.settings.regions) == 1:
        return {}
    try:
        return decide(campaign)
    except Exception:
        log.exception("the joint pass failed; trying each region on its own")
        return {}


def _compute_region_results(
    campaign: Campaign, extract_counts: DataFrame | None = None
) -> dict[str, RegionResult]:
    """Materialize the decisions once and derive each region's lists and counts from them."""
    if extract_counts is None:
        extract_counts = funnel.compute_extract_counts(campaign)
    columns = *RELEASE_COLUMNS, *funnel.COUNTED_COLUMNS
    # Downcast the flag and the month, which each fit in one byte.
    downcasts = {
        name: F.col(name).cast("tinyint") for name in ("opt_out", "birth_month")
    }
    decisions, extract_rows = run_concurrently(
        campaign.inputs.spark,
        lambda: materialize(
            campaign.all_decisions.select(*columns).withColumns(downcasts)
        ),
        lambda: extract_counts.collect(),
    )
    send_lists = build_send_lists(decisions)
    results = {}
    for row in compute_validation_counts(
        decisions, campaign.settings, funnel.stage_counts()
    ).collect():
        counts = row.asDict()
        region = counts.pop("region")
        stages = [s.asDict() for s in extract_rows + counts.pop("stages")]
        region_lists = send_lists.filter(F.col("region") == region)
        results[region] = RegionResult(region, region_lists, counts, stages)
    return results


def _release(
    campaign: Campaign, result: RegionResult, output: str, history: str | None
) -> None:
    """Export a region's ebox and paper lists and write its counts to the same folder."""
    region = result.region
    counts = result.counts
    month = campaign.period.campaign_month
    expected_lists = get_expected_lists([month], [region])
    max_list_size = max(counts["ebox_send"], counts["paper_send"])
    export_lists(result.send_lists, expected_lists, output, max_list_size)
    if history:
        publish_lists(result.send_lists, history, expected_lists)
    report = [{"region": region, "run_date": campaign.run_date, **counts}]
    folder = Folder(campaign.inputs.spark, output)
    folder.write_csv(f"{region}_Validation_{month:%m_%Y}.csv", report)
    stages = [
        {"campaign_month": month, "region": region, **stage} for stage in result.stages
    ]
    folder.write_csv(f"{region}_Stages_{month:%m_%Y}.csv", stages)
    log.info(
        "%s %s", region, ", ".join(f"{name}={count}" for name, count in counts.items())
    )
    if not counts["base"]:
        log.warning("%s has nobody in its cohort; check its target lists", region)


def _check_files(
    campaign: Campaign, regions: list[RegionResult], output: str
) -> dict[str, bool]:
    """Report which expected workbooks exist. A failed region's files may be from an earlier run."""
    month = campaign.period.campaign_month
    folder = Folder(campaign.inputs.spark, output)
    failed_regions = {result.region for result in regions if result.error}
    report = [
        {
            "file_name": expected_list.file_name,
            "status": "present" if folder.has(expected_list.file_name) else "missing",
            "region_failed": expected_list.region in failed_regions,
        }
        for expected_list in get_expected_lists([month], campaign.settings.region_names)
    ]
    folder.write_csv(
        f"{'_'.join(campaign.settings.region_names)}_Files_{month:%m_%Y}.csv", report
    )
    for row in report:
        log.info("%s: %s", row["file_name"], row["status"])
    return {row["file_name"]: row["status"] == "present" for row in report}
