"""Check that evaluating regional rule sets together matches evaluating each one separately."""

from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from outreach.operators.eligibility import get_eligible_members
from outreach.queries import rules_sql as rules
from outreach.settings import Region
from outreach.sources.tables import COVERAGE, MEMBERS, SIGNALS
from tests.support.compare import rows, run_sql
from tests.support.tables import PERIOD, SETTINGS, make_dataframe, member

PROVINCES = (5, 10)
REGIONS = [
    Region(f"Zone {index}", PROVINCES, *options)
    for index, options in enumerate(
        product(["collapse", "rank"], [True, False], [True, False])
    )
]


@pytest.fixture(scope="module")
def decided_together(spark, awkward_dir):
    tables = (table.read(spark, awkward_dir) for table in (MEMBERS, COVERAGE, SIGNALS))
    return rows(
        get_eligible_members(*tables, replace(SETTINGS, regions=tuple(REGIONS)), PERIOD)
    )


@pytest.mark.parametrize("region", REGIONS, ids=lambda region: region.name)
def test_each_rule_combination_matches_reference_sql(
    decided_together, awkward_dir, region
):
    conditions = ["true"]
    if region.province_before_merge:
        conditions.append(f"province IN {PROVINCES}")
    if not region.keep_missing_code:
        conditions.append("coverage_code IS NOT NULL")
    joined_sql = f"(FROM {rules.current_records_with_coverage(rules.THIS_RUN)} WHERE {' AND '.join(conditions)})"
    merged_sql = (
        rules.collapsed(joined_sql)
        if region.merge == "collapse"
        else rules.ranked(joined_sql)
    )
    sql = f"SELECT '{region.name}', * EXCLUDE (run_date) FROM {merged_sql}"

    expected = rows(run_sql(awkward_dir, sql))
    assert expected
    assert [row for row in decided_together if row[0] == region.name] == expected


def test_skewed_member_id_does_not_cause_join_explosion(spark):
    def replicate_row(row):
        columns = {name: F.lit(value) for name, value in row.items()}
        return spark.range(300_000).toDF("row_seq").withColumns(columns)

    coverage_df = replicate_row({"member_id": "7 ", "coverage_code": "110"})
    tables = (
        replicate_row(member("7")),
        coverage_df,
        make_dataframe(spark, "signals", []),
    )
    eligible = get_eligible_members(*tables, SETTINGS, PERIOD)
    assert rows(eligible) == [("Brussels", "7", 10, "110", 19600410, 0)]
