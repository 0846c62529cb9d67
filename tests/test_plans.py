"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest

from outreach.plans.delivery_log import load_archive, filter_new_documents
from outreach.queries import (
    audits,
    campaign,
    exclusions,
    models,
    planning,
    quality,
    reading,
)
from tests.support.tables import document, make_dataframe

LAZY_QUERIES = [
    campaign.campaign_cohort_scoped,
    campaign.validation_summary,
    campaign.paper_send_list,
    audits.target_decision_trace,
    audits.double_send_audit,
    audits.contact_frequency,
    audits.paper_followup_audit,
    exclusions.eligibility_rule_impact,
    planning.campaign_year_plan,
    planning.lookback_sensitivity,
    planning.eligibility_changes,
    quality.id_quality_report,
    reading.active_reader_trend,
    reading.unread_streaks,
    models.engagement_projection,
]


@pytest.fixture(scope="module")
def plan(spark, sample_dir):
    """Return a function that renders a query's physical plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return (
        lambda query: query(session, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(plan, query):
    assert not re.search("EvalPython|InArrow|CartesianProduct|Broadcast", plan(query))


def test_all_regions_share_one_scan_of_each_member_table(plan):
    plan_text = plan(campaign.validation_summary)
    scanned_tables = sorted(re.findall(r"/(\w+)\.parquet", plan_text))
    assert scanned_tables == [
        "coverage",
        "inbox",
        "inbox",
        "members",
        "population",
        "signals",
    ]
    assert "SortAggregate" not in plan_text and "Window" not in plan_text


def test_every_input_is_aggregated_before_shuffle(plan):
    ancestors, scan_ancestors = [], []
    for indent, node in re.findall(
        r"^([ :+-]*)(\w+)", plan(campaign.validation_summary), re.M
    ):
        ancestors = [(depth, name) for depth, name in ancestors if depth < len(indent)]
        if node == "FileScan":
            scan_ancestors.append(ancestors[-1][1])
        elif node in ("Exchange", "HashAggregate"):
            ancestors.append((len(indent), node))
    assert scan_ancestors == ["HashAggregate"] * 6


def test_monthly_plan_joins_need_no_extra_shuffle(plan):
    plan_text = plan(campaign.paper_send_list)
    exchange_children = re.findall(r"Exchange .*\n[ :+-]*(\w+)", plan_text)
    assert exchange_children == ["HashAggregate"] * 5


def test_log_scan_uses_predicate_pushdown_and_column_pruning(plan):
    readers_plan = plan(campaign.active_readers)
    assert "EqualTo(org,ORG1)" in readers_plan
    assert "GreaterThanOrEqual(read_at,2024-11-15T00:00)" in readers_plan
    assert "doc_name" not in readers_plan
    assert "StringStartsWith(doc_name,REMIND)" in plan(campaign.unread_recipients)


def test_near_miss_date_filters_are_pushed_down(plan):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", plan(exclusions.log_code_near_misses)
    )
    assert "GreaterThanOrEqual(read_at,2024-11-15T00:00)" in pushed_filters
    assert "GreaterThanOrEqual(received_at,2026-04-01T00:00)" in pushed_filters


@pytest.mark.parametrize(
    "query", [reading.approx_heavy_recipients, reading.unread_streaks]
)
def test_plan_has_one_scan_one_shuffle_and_no_coalesce(plan, query):
    nodes = re.findall("FileScan|Exchange|Coalesce", plan(query))
    assert nodes == ["Exchange", "FileScan"]


def test_incremental_load_prunes_archive_partitions(spark, plan, output):
    documents = [
        document(1, "7", received="2026-03-05"),
        document(2, "7", received="2026-04-05"),
    ]
    load_archive(make_dataframe(spark, "inbox", documents), output)

    def build_incremental_query(session, _):
        incoming_df = session.sql(
            "SELECT 3 AS document_id, DATE '2026-04-01' AS received_month"
        )
        return filter_new_documents(
            incoming_df, session.read.parquet(f"{output}/archive")
        )

    assert re.search(
        r"PartitionFilters: \[[^\]]*received_month#\d+ = 2026-04-01",
        plan(build_incremental_query),
    )
