import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from outreach.operators.opt_outs import get_clean_opt_out_ids
from outreach.operators.routing import build_single_contact_lists
from outreach.operators.send_lists import SendList
from outreach.plans import monthly
from outreach.plans.backfill import rebuild_send_lists, run_backfill
from outreach.plans.campaign import Campaign
from outreach.plans.monthly import run_monthly_batch
from outreach.queries.campaign import campaign_restart
from outreach.reports.audits import draw_review_sample
from outreach.reports.funnel import build_stage_funnel
from outreach.sinks.tables import read_published_lists
from outreach.sources.tables import INBOX, MEMBERS, CampaignInputs, SchemaError
from tests.support.cases import EXPECTED_COUNTS, EXPECTED_LISTS
from tests.support.compare import rows
from tests.support.tables import (
    PERIOD,
    RUN_DATE,
    SETTINGS,
    document,
    make_dataframe,
    member,
)
from tests.support.workbooks import read_id_column

MAY = date(2026, 5, 1)


@pytest.fixture(scope="module")
def inputs(spark, cases_dir):
    return CampaignInputs.read(spark, cases_dir)


def read_report(output_dir, file_name):
    return list(csv.DictReader(Path(output_dir, file_name).read_text().splitlines()))


def test_boundary_cases_produce_expected_lists_and_counts(inputs):
    campaign = Campaign(inputs, SETTINGS, RUN_DATE)
    assert rows(campaign.send_lists) == [(MAY, *row) for row in EXPECTED_LISTS]
    assert rows(campaign.validation) == EXPECTED_COUNTS


def test_send_lists_ignore_duplicates_and_row_order(inputs):
    shuffled_inputs = CampaignInputs(
        *(df.union(df).repartition(3) for df in vars(inputs).values())
    )
    send_lists = Campaign(shuffled_inputs, SETTINGS, RUN_DATE).send_lists
    assert rows(send_lists.drop("campaign_month")) == EXPECTED_LISTS


def test_cohort_scope_excludes_opt_outs_and_non_cohort_members(inputs):
    campaign = Campaign(inputs, replace(SETTINGS, follow_up_scope="cohort"), RUN_DATE)
    excluded = set(EXPECTED_LISTS) ^ set(
        rows(campaign.send_lists.drop("campaign_month"))
    )
    assert excluded == {
        *(("Brussels", "paper", key) for key in ("1022", "1031")),
        *(("Wallonie", "paper", key) for key in ("1022", "1023", "1031")),
    }


def test_single_contact_lists_use_member_region_and_exclude_opt_outs(spark):
    members = [
        member("1"),
        member("2", province=4),
        member("3", province=4, birth_ymd=19600810),
    ]
    inputs = CampaignInputs(
        make_dataframe(spark, "members", [*members, member("4")]),
        make_dataframe(
            spark,
            "coverage",
            [{"member_id": key, "coverage_code": "110"} for key in "23"],
        ),
        make_dataframe(
            spark,
            "signals",
            [{"target_id": "04", "signal_id": "OPTOUT", "inactive": 0}],
        ),
        make_dataframe(
            spark,
            "population",
            [
                {"raw_id": key, "region": name}
                for key in "1234"
                for name in SETTINGS.region_names
            ],
        ),
        make_dataframe(
            spark,
            "inbox",
            [document(int(key), key, read="2026-04-11") for key in "12"]
            + [document(10 + int(key), key) for key in "2345"],
        ),
    )
    decisions = Campaign(inputs, SETTINGS, RUN_DATE).decisions
    assert rows(
        build_single_contact_lists(
            decisions, get_clean_opt_out_ids(inputs.signals, SETTINGS)
        )
    ) == [
        (MAY, "Brussels", "ebox", "1"),
        (MAY, "Brussels", "paper", "5"),
        (MAY, "Wallonie", "paper", "2"),
        (MAY, "Wallonie", "paper", "3"),
    ]


def test_conform_ignores_column_case_and_accepts_ids_as_arrays(inputs):
    split_ids_df = inputs.inbox.withColumn(
        "beneficiary_id", F.split("beneficiary_id", "")
    )
    uppercase_df = split_ids_df.toDF(*map(str.upper, split_ids_df.columns)).withColumn(
        "EXTRA", F.lit(1)
    )
    assert INBOX.conform(uppercase_df).columns == inputs.inbox.columns
    assert rows(INBOX.conform(uppercase_df)) == rows(inputs.inbox)


def test_conform_casts_numeric_strings_leniently(inputs):
    raw_values = F.explode(F.lit(["10", " 4 ", "5.0", "n/a", "NaN", "1e99"]))
    conformed_df = MEMBERS.conform(
        inputs.members.limit(1).withColumn("province", raw_values)
    )
    assert [row.province for row in conformed_df.collect()] == [
        10,
        4,
        5,
        None,
        None,
        None,
    ]


def test_conform_nulls_strings_that_are_not_decimal_integers(inputs):
    raw_values = F.explode(F.lit(["10d", "10f", "10.7", "0.9", "0x1.4p3", "1e1"]))
    conformed_df = MEMBERS.conform(
        inputs.members.limit(1).withColumn("province", raw_values)
    )
    assert [row.province for row in conformed_df.collect()] == [None] * 5 + [10]


def test_missing_column_raises_schema_error(inputs):
    with pytest.raises(SchemaError, match="members lacks the columns: province"):
        MEMBERS.conform(inputs.members.drop("province"))


def test_batch_exports_lists_counts_and_file_check_report(inputs, output):
    result = run_monthly_batch(inputs, SETTINGS, output, RUN_DATE)

    assert result.succeeded
    assert sorted(result.files) == sorted(
        path.name for path in Path(output).glob("[!.]*.xlsx")
    )
    assert "Wallonie_eBox_Send_05_2026.xlsx" in result.files
    exported = [
        (region, channel, member_id)
        for region in SETTINGS.region_names
        for channel in ("ebox", "paper")
        for member_id in read_id_column(
            Path(output, SendList(MAY, region, channel).file_name).read_bytes()
        )
    ]
    assert exported == EXPECTED_LISTS
    for region, *counts in EXPECTED_COUNTS:
        (row,) = read_report(output, f"{region}_Validation_05_2026.csv")
        assert list(row.values()) == [region, "2026-05-15", *map(str, counts), "1"]
    file_report = read_report(output, "Brussels_Wallonie_Files_05_2026.csv")
    assert [row["status"] for row in file_report] == ["present"] * 4


def test_each_run_records_stage_counts_without_extra_inbox_scans(spark, inputs, output):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    april = Campaign(inputs, SETTINGS, date(2026, 4, 15))
    for run_date in (RUN_DATE, april.run_date):
        run_monthly_batch(inputs, SETTINGS, output, run_date)
    instrumented_inputs = replace(
        inputs, inbox=inputs.inbox.mapInArrow(count_rows, inputs.inbox.schema)
    )
    run_monthly_batch(instrumented_inputs, SETTINGS, output, RUN_DATE)

    # One scan for read documents and one for unread reminders.
    assert rows_scanned.value == 2 * inputs.inbox.count()
    april_funnel, may_funnel = (
        rows(build_stage_funnel(c)) for c in (april, replace(april, run_date=RUN_DATE))
    )
    assert rows(monthly.read_run_ledger(spark, output)) == [
        *((date(2026, 4, 1), *row, None) for row in april_funnel),
        *(
            (MAY, *row, row[3] - prev[3])
            for prev, row in zip(april_funnel, may_funnel, strict=True)
        ),
    ]


def test_restart_scans_inbox_once_and_member_tables_once_per_month(
    spark, inputs, cases_dir, monkeypatch
):
    rows_scanned = {
        name: spark.sparkContext.accumulator(0)
        for name in ("inbox", "members", "signals")
    }

    def instrument_table(name):
        df = getattr(inputs, name)
        counter = rows_scanned[name]

        def count_rows(batches):
            for batch in batches:
                counter.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    def record_release(campaign, result, *targets, original_release=monthly._release):
        release_calls.append(f"{campaign.run_date:%m-%d} {result.region}")
        original_release(campaign, result, *targets)

    instrumented_inputs = replace(
        inputs, **{name: instrument_table(name) for name in rows_scanned}
    )
    release_calls = []
    monkeypatch.setattr(CampaignInputs, "read", lambda *_: instrumented_inputs)
    monkeypatch.setattr(monthly, "_release", record_release)
    result_rows = rows(campaign_restart(spark, cases_dir))

    assert [row[1:] for row in result_rows if row[0] == MAY] == EXPECTED_LISTS
    assert release_calls == [
        *("04-15 Brussels", "04-15 Wallonie", "05-01 Brussels", "05-01 Wallonie"),
        *("05-15 Brussels", "05-15 Brussels", "05-15 Wallonie"),
    ]
    # Each month scans the members table twice: for eligibility and for the extract counts.
    scan_counts = {
        name: counter.value / getattr(inputs, name).count()
        for name, counter in rows_scanned.items()
    }
    assert scan_counts == {"inbox": 1, "members": 4, "signals": 2}


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_shared_steps_preserve_results_on_edge_case_and_duplicate_rows(
    spark, request, tables
):
    def collect_results(region_results):
        return [
            (rows(result.send_lists), result.counts, result.stages)
            for result in region_results.values()
        ]

    source_inputs = CampaignInputs.read(spark, request.getfixturevalue(tables))
    duplicated_inputs = CampaignInputs(
        *(df.union(df) for df in vars(source_inputs).values())
    )
    run_dates = date(2026, 4, 15), MAY, RUN_DATE
    shared_steps = monthly.SharedSteps(duplicated_inputs, SETTINGS, run_dates)
    for run_date in (*run_dates, date(2026, 2, 1)):
        campaign = Campaign(duplicated_inputs, SETTINGS, run_date)
        assert collect_results(shared_steps.decide(campaign)) == collect_results(
            monthly._compute_region_results(campaign)
        )


def test_run_date_defaults_to_today(inputs, output):
    result = run_monthly_batch(inputs, SETTINGS.only("Brussels"), output)
    assert result.files[f"Brussels_eBox_Send_{date.today():%m_%Y}.xlsx"]


def test_corrupt_population_partition_fails_only_its_region(
    spark, inputs, output, tmp_path
):
    inputs.population.write.partitionBy("region").parquet(str(tmp_path / "targets"))
    population = spark.read.parquet(str(tmp_path / "targets"))
    for file in tmp_path.glob("targets/region=Brussels/*.parquet"):
        # Deliberately corrupted for the test.
        file.write_bytes(bytes(file.stat().st_size))

    result = run_monthly_batch(
        replace(inputs, population=population), SETTINGS, output, RUN_DATE
    )

    assert not result.succeeded
    assert [region.error is None for region in result.regions] == [False, True]
    file_report = read_report(output, "Brussels_Wallonie_Files_05_2026.csv")
    assert [row["status"] for row in file_report] == [
        "missing",
        "missing",
        "present",
        "present",
    ]
    with pytest.raises(ExceptionGroup):
        result.send_lists()


def test_stale_output_files_do_not_mask_failure(inputs, output, monkeypatch):
    def raise_disk_full(*args):
        raise OSError("no space left")

    run_monthly_batch(inputs, SETTINGS.only("Brussels"), output, RUN_DATE)
    monkeypatch.setattr(monthly, "export_lists", raise_disk_full)
    result = run_monthly_batch(inputs, SETTINGS.only("Brussels"), output, RUN_DATE)

    assert all(result.files.values()) and not result.succeeded
    assert (
        read_report(output, "Brussels_Files_05_2026.csv")[0]["region_failed"] == "True"
    )


def test_backfill_overwrites_only_requested_months_even_with_empty_lists(
    spark, inputs, output
):
    initial_rows = rows(
        run_backfill(inputs, SETTINGS, output, date(2026, 5, 1), date(2026, 6, 15))
    )
    assert {row[0].month for row in initial_rows} == {5, 6}

    no_target_inputs = replace(inputs, population=inputs.population.limit(0))
    assert run_backfill(
        no_target_inputs, SETTINGS, output, date(2026, 6, 1), date(2026, 6, 15)
    ).isEmpty()
    assert rows(read_published_lists(spark, output)) == [
        (MAY, *row) for row in EXPECTED_LISTS
    ]


@pytest.mark.parametrize("scope", ["all", "cohort"])
def test_backfill_matches_individual_runs_without_later_reads(
    spark, awkward_dir, scope
):
    settings = replace(SETTINGS, follow_up_scope=scope)
    periods = PERIOD.series(-4, 0)
    inputs = CampaignInputs.read(spark, awkward_dir)
    inputs = replace(
        inputs, inbox=inputs.inbox.filter("is_read = 0 OR year(read_at) < 2026")
    )
    backfill_rows = rows(rebuild_send_lists(inputs, settings, periods))
    for period in (periods[0], periods[-1]):
        expected = rows(Campaign(inputs, settings, period.run_date).send_lists)
        assert [
            row for row in backfill_rows if row[0] == period.campaign_month
        ] == expected


def test_review_sample_is_deterministic_and_uniform(spark):
    send_lists = spark.range(1030).select(
        F.lit("Brussels").alias("region"),
        F.when(F.col("id") < 1000, "paper").otherwise("ebox").alias("channel"),
        F.col("id").cast("string").alias("member_id"),
    )
    sample = rows(draw_review_sample(send_lists, size=50, seed=1))

    assert sample == rows(
        draw_review_sample(send_lists.repartition(7), size=50, seed=1)
    )
    assert sample != rows(draw_review_sample(send_lists, size=50, seed=2))
    assert [row[3:] for row in sample] == [(30, 1.0)] * 30 + [(1000, 20.0)] * 50
    assert 10 <= sum(int(row[2]) < 500 for row in sample) <= 40
