"""The stages of one month's campaign as lazily evaluated DataFrames."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from outreach.operators import engagement, routing
from outreach.operators.eligibility import compute_member_eligibility
from outreach.operators.targets import get_targeted_ids, with_cohort_flags
from outreach.periods import Period
from outreach.settings import Settings
from outreach.sources.tables import CampaignInputs


@dataclass(frozen=True)
class Campaign:
    """The stages of a run as DataFrames covering all regions. Nothing is computed or written.

    members, coverage, signals -> eligibility -+
    population, inbox ----------> mentions ----+-> decisions -> send_lists, validation
    """

    inputs: CampaignInputs
    settings: Settings
    run_date: date

    @property
    def period(self) -> Period:
        return Period(self.run_date, self.settings.lookback_months)

    @cached_property
    def eligibility(self) -> DataFrame:
        """One row per member who is eligible in at least one region."""
        tables = self.inputs.members, self.inputs.coverage, self.inputs.signals
        return compute_member_eligibility(*tables, self.settings, self.period)

    @cached_property
    def mentions(self) -> DataFrame:
        """One row per id that is targeted, is an active digital reader or has an unread reminder."""
        tables = self.inputs.population, self.inputs.inbox
        return routing.mentions(*tables, self.settings, self.period)

    @cached_property
    def decisions(self) -> DataFrame:
        """Each region's routing decision for every id that is targeted or has an unread reminder."""
        return self.decide(
            self.mentions.filter("array_max(entries) > 0 OR unread_reminders > 0")
        )

    @cached_property
    def all_decisions(self) -> DataFrame:
        """Routing decisions for every id in `eligibility` or `mentions`, needed for stage counts."""
        all_members = self.mentions.join(self.eligibility, "member_id", "full")
        return routing.decide(all_members, self.settings, self.period.campaign_month)

    @cached_property
    def send_lists(self) -> DataFrame:
        """One row per campaign_month, region, channel and member_id."""
        return routing.build_send_lists(self.decisions)

    @cached_property
    def validation(self) -> DataFrame:
        """The six validation counts per region."""
        decisions = self.decisions.select(*routing.RELEASE_COLUMNS)
        return routing.compute_validation_counts(decisions, self.settings).drop(
            "rejected_targets"
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """The targeted and eligible residents of each region who have not opted out.

        Unlike `decisions`, this does not read the delivery log.
        """
        targeted_ids = get_targeted_ids(self.inputs.population, self.settings)
        eligible_targets = targeted_ids.join(self.eligibility, "member_id")
        return with_cohort_flags(eligible_targets, self.settings).filter("in_cohort")

    @cached_property
    def active(self) -> DataFrame:
        """The recipients classified as active digital readers."""
        return engagement.active_readers(self.inputs.inbox, self.settings, self.period)

    def decide(self, mentions: DataFrame) -> DataFrame:
        """Return the routing decisions for a filtered or modified version of `mentions`."""
        members = mentions.join(self.eligibility, "member_id", "left")
        return routing.decide(members, self.settings, self.period.campaign_month)
