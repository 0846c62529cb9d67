"""Send list file naming and validation of previously sent lists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.functions.dates import month_index, month_start
from outreach.functions.identifiers import with_clean_id
from outreach.operators.frames import create_literal_df, prepare_lookup_table
from outreach.operators.routing import CHANNELS, EBOX, PAPER

LIST_KEY = ["campaign_month", "region", "channel"]

# Channel labels used in file names.
_CHANNEL_LABELS = {EBOX: "eBox", PAPER: "Paper"}
FILE_NAME_PATTERN = r"(.+)_(eBox|Paper)_Send_([0-9]{2}_[0-9]{4})\.xlsx"


class SendList(NamedTuple):
    """A campaign output list, identified by month, region and channel."""

    campaign_month: date
    region: str
    channel: str

    @property
    def file_name(self) -> str:
        label = _CHANNEL_LABELS[self.channel]
        month = self.campaign_month
        return f"{self.region}_{label}_Send_{month.month:02d}_{month.year:04d}.xlsx"


def parse_list_file_name(file_name: Column) -> list[Column]:
    """Parse campaign_month, region and channel from a `SendList.file_name`."""
    region, label, month = (
        F.regexp_extract(file_name, FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    channel = F.coalesce(*(F.when(label == v, k) for k, v in _CHANNEL_LABELS.items()))
    values = (F.to_date(month, "MM_yyyy"), region, channel)
    return [value.alias(name) for name, value in zip(LIST_KEY, values, strict=True)]


def get_expected_lists(
    months: Iterable[date], regions: Iterable[str]
) -> list[SendList]:
    """Return a digital and a paper list for every month and region."""
    return [SendList(*key) for key in product(months, regions, CHANNELS)]


def send_lists_to_df(spark: SparkSession, send_lists: Sequence[SendList]) -> DataFrame:
    """Create a DataFrame with one row per send list, including its `file_name`."""
    schema = "campaign_month date, region string, channel string, file_name string"
    return create_literal_df(
        spark, ((*send_list, send_list.file_name) for send_list in send_lists), schema
    )


def truncate_campaign_month(sent_lists: DataFrame) -> DataFrame:
    """Truncate `campaign_month` to the first day of the month."""
    return sent_lists.withColumn("campaign_month", month_start("campaign_month"))


def get_sent_months(sent_lists: DataFrame) -> DataFrame:
    """Return the distinct campaign months, at most twelve rows per year of history."""
    return truncate_campaign_month(sent_lists).select("campaign_month").distinct()


def get_valid_entries(sent_lists: DataFrame) -> DataFrame:
    """Return rows that have a clean id, with `campaign_month` truncated. Duplicates are kept."""
    return with_clean_id(truncate_campaign_month(sent_lists), "member_id")


def has_prior_month_digital(is_digital: Column) -> Column:
    """Check whether the member had a digital send the previous month, making a letter a follow-up.

    Deduplicate the rows first, so each member's window is bounded by the number of months.
    """
    member_window = Window.partitionBy("member_id").orderBy(
        month_index("campaign_month")
    )
    return F.count_if(is_digital).over(member_window.rangeBetween(-1, -1)) > 0


def compute_list_sizes(sent_lists: DataFrame) -> DataFrame:
    """Count the total rows, non-null ids and distinct raw ids in each list."""
    return sent_lists.groupBy(*LIST_KEY).agg(
        F.count("*").alias("row_count"),
        F.count("member_id").alias("filled_rows"),
        F.count_distinct("member_id").alias("id_count"),
    )


def repair_lists_with_duplicates(sent_lists: DataFrame) -> DataFrame:
    """Return only the lists that contain duplicate ids, with duplicates and null ids removed."""
    lists_with_duplicates = (
        compute_list_sizes(sent_lists)
        .filter("filled_rows > id_count")
        .select(*LIST_KEY)
    )
    non_null_entries = sent_lists.filter("member_id IS NOT NULL")
    return non_null_entries.join(
        prepare_lookup_table(lists_with_duplicates), LIST_KEY, "left_semi"
    ).distinct()
