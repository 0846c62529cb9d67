"""Process opt-outs, list entries and workbooks as they arrive, instead of once a month.

Suppression and routing need no streaming state: they deduplicate against their output table, which
is never larger than the static table that each batch already joins to. A plain distinct can then
remove duplicate ids map-side before the shuffle, which streaming deduplication does not.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.identifiers import clean_id, strip_commas
from outreach.operators import routing
from outreach.operators.frames import broadcast_if_small, union_all
from outreach.operators.opt_outs import is_opt_out_in_force
from outreach.operators.regions import explode_regions
from outreach.operators.targets import (
    MEMBER_KEY,
    build_target_population,
    get_targeted_ids,
    filter_campaign_entries,
    with_cohort_flags,
)
from outreach.plans.campaign import Campaign
from outreach.session import ScratchTables, materialize, run_concurrently
from outreach.settings import Settings
from outreach.sinks.batches import AppendOnlyTable
from outreach.sources import workbooks
from outreach.sources.files import find_empty_files
from outreach.sources.tables import POPULATION, SIGNALS, WORKBOOKS
from outreach.streaming.job import StreamJob

_MEMBER_SCHEMA = "region string, member_id string"


class OptOutSuppression(StreamJob):
    """Write one suppression entry per targeted member and region from a stream of signals.

    Active opt-outs with an invalid id go to `quarantine`, once per distinct raw value.
    """

    source = SIGNALS

    def __init__(self, path: str, population: DataFrame, settings: Settings) -> None:
        super().__init__(population.sparkSession, path)
        self._settings = settings
        self._targets = materialize(
            build_target_population(population).select(*MEMBER_KEY)
        )
        self._suppressed = AppendOnlyTable(
            self.spark, f"{path}/suppressed", _MEMBER_SCHEMA
        )
        self.quarantine = AppendOnlyTable(
            self.spark, f"{path}/quarantine", "target_id string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        invalid_raw_id = F.when(F.isnull("member_id"), F.col("target_id"))
        return (
            stream.filter(is_opt_out_in_force(self._settings))
            .withColumn("member_id", clean_id(strip_commas("target_id")))
            .select("member_id", invalid_raw_id.alias("target_id"))
        )

    def store(self, batch: DataFrame, batch_label: str) -> None:
        entries = self._targets.join(batch.select("member_id").distinct(), "member_id")
        invalid_ids = batch.filter("member_id IS NULL").select("target_id").distinct()
        run_concurrently(
            self.spark,
            partial(self._suppressed.add_new, entries, batch_label),
            partial(self.quarantine.add_new, invalid_ids, batch_label),
        )

    def read(self) -> DataFrame:
        return self._suppressed.read()


class TargetRouting(StreamJob):
    """Write one invitation per due member when they first appear in the stream of list entries.

    Eligible members and their channels are precomputed once from the campaign's other tables.
    """

    source = POPULATION

    def __init__(self, path: str, campaign: Campaign) -> None:
        super().__init__(campaign.inputs.spark, path)
        self._settings = campaign.settings
        members = campaign.eligibility.join(campaign.active, "member_id", "left")
        candidates = with_cohort_flags(
            members.withColumn("entries", F.lit(1)), self._settings
        )
        should_invite = F.col("in_cohort") & routing.is_due(
            campaign.period.campaign_month
        )
        channel = F.when(F.isnull("last_read_at"), routing.PAPER).otherwise(
            routing.EBOX
        )
        self._channels = materialize(
            candidates.filter(should_invite).select(
                *MEMBER_KEY, channel.alias("channel")
            )
        )
        schema = f"{_MEMBER_SCHEMA}, channel string"
        self._invitations = AppendOnlyTable(self.spark, f"{path}/invitations", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_campaign_entries(stream, self._settings)

    def store(self, batch: DataFrame, batch_label: str) -> None:
        targets = explode_regions(
            get_targeted_ids(batch, self._settings), self._settings
        )
        invitations = self._channels.join(
            targets.filter("entries > 0"), MEMBER_KEY, "left_semi"
        )
        self._invitations.add_new(invitations, batch_label, key=MEMBER_KEY)

    def read(self) -> DataFrame:
        return self._invitations.read()


class WorkbookIntake(StreamJob):
    """Ingest each incoming workbook once and record its outcome and counts in a ledger.

    Cleaned ids go to `targets` with their region and file, and unusable files to `quarantine`.
    Spark's file stream skips zero-byte files, so these are listed separately from each region's
    directory in `folders`.
    """

    source = WORKBOOKS

    def __init__(
        self, spark: SparkSession, path: str, folders: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(spark, path)
        self._folders = folders or {}
        file_fields = "file_path string, region string"
        count_fields = "entries bigint, rejected bigint, id_count bigint"
        self._ledger = AppendOnlyTable(
            spark, f"{path}/ledger", f"{file_fields}, outcome string, {count_fields}"
        )
        self.targets = AppendOnlyTable(
            spark, f"{path}/targets", f"{file_fields}, member_id string"
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", f"{file_fields}, outcome string, reason string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, batch_label: str) -> None:
        files = union_all([batch, *starmap(self._empty_files, self._folders.items())])
        processed = (
            self._ledger.read()
            .select("file_path")
            .join(files, "file_path", "left_semi")
        )
        with ScratchTables(self.spark) as scratch:
            new_files = files.join(
                broadcast_if_small(scratch.store(processed)), "file_path", "left_anti"
            )
            # Deduplicate in case the same file arrives twice in one batch.
            scanned = scratch.store(
                workbooks.scan_workbooks(new_files, workbooks.ID_HEADER).distinct()
            )
            ids = (
                workbooks.extract_id_entries(scanned)
                .select("file_path", *MEMBER_KEY)
                .dropna()
                .distinct()
            )
            run_concurrently(
                self.spark,
                partial(self.targets.add, ids, batch_label),
                partial(
                    self.quarantine.add,
                    workbooks.get_unusable_files(scanned),
                    batch_label,
                ),
            )
            # Write the ledger last, so a file is only marked loaded once all its ids are stored.
            self._ledger.add(workbooks.build_file_ledger(scanned), batch_label)

    def read(self) -> DataFrame:
        return self._ledger.read()

    def _empty_files(self, region: str, folder: str) -> DataFrame:
        listing = self.spark.read.load(
            folder, "binaryFile", pathGlobFilter=workbooks.WORKBOOK_GLOB
        )
        return workbooks.to_workbook_files(find_empty_files(listing), region)
