"""Run configuration shared by the queries."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from outreach.periods import Period
from outreach.plans.campaign import Campaign
from outreach.session import generate_unique_path
from outreach.settings import Region, Settings
from outreach.sources.tables import CampaignInputs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunConfig:
    """Settings, run date and output directory (None generates a unique path each time)."""

    settings: Settings
    run_date: date
    output: str | None = None

    @property
    def period(self) -> Period:
        return Period(self.run_date, self.settings.lookback_months)

    def with_regions(self, *regions: Region) -> RunConfig:
        return replace(self, settings=replace(self.settings, regions=regions))

    def campaign(
        self, spark: SparkSession, data_dir: str, **overrides: DataFrame
    ) -> Campaign:
        """Build a campaign from the tables in `data_dir`, replacing any passed in `overrides`."""
        return Campaign(
            CampaignInputs.read(spark, data_dir, **overrides),
            self.settings,
            self.run_date,
        )

    def folder(self, spark: SparkSession, job_name: str) -> str:
        """Return the output directory. Call once per job, as each call may generate a new path."""
        path = self.output or generate_unique_path(spark, job_name)
        log.info("writing to %s", path)
        return path


# Configuration for the sample extract's reminder campaign, as of the extraction date.
SAMPLE_RUN = RunConfig(
    Settings(
        org="ORG1",
        opt_out_signal="OPTOUT",
        digital_channel="inbox",
        reminder_prefix="REMIND",
    ),
    run_date=date(2026, 5, 15),
)
