"""Test reports on small synthetic datasets against manually computed results."""

from datetime import date

import pytest

from outreach.queries import effects, exclusions, screening
from outreach.queries.run import SAMPLE_RUN
from outreach.reports.planning import find_eligibility_changes, build_year_plan
from outreach.reports.readers import compute_readership_trend
from outreach.settings import BRUSSELS
from tests.support.compare import rows
from tests.support.tables import (
    PERIOD,
    SETTINGS,
    at,
    document,
    make_dataframe,
    member,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: rows(query(spark, write_tables(tmp_path, **tables)))


def month(year_month):
    return date.fromisoformat(f"{year_month}-01")


def sent(campaign_month, channel, *member_ids, region="Brussels"):
    common_fields = {
        "campaign_month": month(campaign_month),
        "region": region,
        "channel": channel,
    }
    return [{**common_fields, "member_id": member_id} for member_id in member_ids]


def cohort(*members):
    population = [
        {"raw_id": record["member_id"], "region": "Brussels"} for record in members
    ]
    return {"members": members, "population": population}


def screenings(*records):
    return [
        {"member_id": member_id, "test_date": day and at(day).date()}
        for member_id, day in records
    ]


def opt_out(target_id, inactive=0):
    return {"target_id": target_id, "signal_id": "OPTOUT", "inactive": inactive}


def test_follow_up_effect_counts_only_recipients_unread_on_run_date(answer):
    read_times = {
        "1": "2026-03-10",
        "2": "2026-03-15",
        "3": "2026-04-13 23:59",
        "4": "2026-04-14",
        "5": None,
        "6": "2026-03-20",
        "7": None,
    }
    inbox = [
        document(int(key), key, read_at, "2026-02-20")
        for key, read_at in read_times.items()
    ]
    inbox.append(document(8, "8", received="2026-04-20"))
    letters = sent("2026-03", "paper", *"2345") + sent("2026-05", "paper", "8")
    assert answer(effects.follow_up_effect, inbox=inbox, sent_lists=letters) == [
        (month("2026-03"), False, 2, 1, 0.5),
        (month("2026-03"), True, 4, 2, 0.5),
    ]


def test_follow_up_letters_do_not_count_as_channel_switches(answer):
    history = [
        *sent("2024-06", "ebox", "1", "2"),
        *sent("2024-06", "paper", "3", "4"),
        *sent("2025-06", "ebox", "1", "3"),
        *sent("2025-06", "paper", "2", "4"),
    ]
    for year in (2024, 2025):
        for region in SETTINGS.region_names:
            history += sent(f"{year}-07", "paper", "1", region=region)
    assert answer(effects.channel_switches, sent_lists=history) == [
        (month("2025-06"), "Brussels", 1, 1, 1, 1)
    ]


def test_backtest_groups_reminders_by_latest_prior_read(answer):
    def make_news(document_id, member_id, read_at):
        return document(
            document_id, member_id, read_at, received="2025-01-01", doc_name="NEWS"
        )

    inbox = [
        *(
            make_news(10, "1", "2025-01-31"),
            make_news(11, "1", "2025-11-30"),
            make_news(12, "2", "2025-11-01"),
        ),
        document(1, "1", "2026-02-09", received="2026-01-10"),
        document(2, "2", "2026-02-10", received="2026-01-10"),
        document(3, "3", "2026-01-10 12:00", received="2026-01-10"),
        document(4, "4", received="2026-04-20"),
    ]
    assert answer(effects.lookback_rule_backtest, inbox=inbox) == [
        (None, 1, 1, 1.0),
        (2, 2, 1, 0.5),
    ]


def test_rule_impact_counts_failing_records_per_rule(answer):
    members = [
        member("1"),
        member("1", member_class="X"),
        member("2", end_ymd=20260530, status="O"),
        member("3"),
        member("4"),
        member("5", province=4),
        member("6", province=1, status="O"),
    ]
    coverage = [{"member_id": "3", "coverage_code": "750"}]
    tables = {"members": members, "coverage": coverage, "signals": [opt_out("4")]}
    assert answer(exclusions.eligibility_rule_impact, **tables) == [
        ("Brussels", "coverage", 5, 1, 1),
        ("Brussels", "end_date", 5, 1, 0),
        ("Brussels", "member_class", 5, 1, 1),
        ("Brussels", "opt_out", 5, 1, 1),
        ("Brussels", "status", 5, 1, 0),
        ("Wallonie", "coverage", 1, 1, 1),
        *(
            ("Wallonie", r, 1, 0, 0)
            for r in ("end_date", "member_class", "opt_out", "status")
        ),
    ]


def test_malformed_coverage_codes_are_classified_lexicographically(answer):
    member_codes = [
        ("1", "110"),
        ("1 ", "110"),
        ("2", "7500"),
        ("3", "80"),
        ("4", " 11"),
        ("5", None),
    ]
    coverage = [
        {"member_id": member_id, "coverage_code": code}
        for member_id, code in member_codes
    ]
    assert answer(exclusions.coverage_code_profile, coverage=coverage) == [
        (None, "missing", False, 1, 1),
        (" 11", "too_low", False, 1, 1),
        ("110", "allowed", True, 2, 1),
        ("7500", "barred", False, 1, 1),
        ("80", "allowed", False, 1, 1),
    ]


def test_near_miss_is_reported_only_without_exact_match(answer):
    inbox = [
        document(1, "1", "2026-01-01", channel="INBOX"),
        document(2, "2", "2026-01-01", channel="post, inbox"),
        document(3, "2", "2026-02-01"),
        document(4, "3", doc_name=" remind", notify_status="delivered"),
        document(5, "4", "2020-01-01", org="org1"),
        document(6, "5", doc_name="PAYREMIND"),
    ]
    assert answer(exclusions.log_code_near_misses, inbox=inbox) == [
        ("1", True, False),
        ("3", False, True),
    ]


def test_unnotified_recipients_have_no_delivered_notifications_or_reads(answer):
    failed_status = {"notify_status": "FAILED"}
    inbox = [
        *[document(1, "1", **failed_status)] * 2,
        document(2, "01", received="2026-04-20", notify_status=None),
        document(3, "2", **failed_status),
        document(4, "2"),
        document(5, "3", "2026-04-11", **failed_status),
        document(6, "4", received="2026-03-31", **failed_status),
    ]
    assert answer(exclusions.unnotified_recipients, inbox=inbox) == [
        ("1", 2, at("2026-04-20"))
    ]


def test_opt_out_is_unrecognised_when_id_matches_only_numerically(answer):
    signals = [
        opt_out("1,001"),
        opt_out("01002"),
        opt_out("1,003.00"),
        opt_out("01004", 1),
    ]
    tables = cohort(*(member(str(member_id)) for member_id in range(1001, 1005)))
    assert answer(exclusions.unrecognised_opt_outs, signals=signals, **tables) == [
        ("Brussels", "1002", 4),
        ("Brussels", "1003", 4),
    ]


def test_uninvited_members_are_absent_from_last_twelve_monthly_lists(answer):
    tables = cohort(member("1"), member("2"), member("3", birth_ymd=19600010))
    history = sent("2025-05", "paper", "01", region="Wallonie") + sent(
        "2025-04", "ebox", "2"
    )
    history += sent("2026-05", "ebox", "2")
    assert answer(exclusions.uninvited_members, sent_lists=history, **tables) == [
        ("Brussels", "2", 4, month("2025-04"), False),
        ("Brussels", "3", 0, None, True),
    ]


def test_uptake_counts_invitations_and_screenings_within_six_months(answer):
    history = [
        *sent("2025-01", "ebox", "9"),
        *sent("2025-02", "ebox", "1", "01", "2"),
        *sent("2025-02", "paper", "1", "3", "4", "9"),
        *sent("2025-03", "paper", "2"),
        *sent("2025-12", "paper", "5"),
    ]
    screening_dates = [
        ("1", "2025-02-15"),
        ("2", "2025-08-14"),
        ("3", "2025-08-15"),
        ("4.0", "2025-03-15"),
    ]
    tables = {
        "sent_lists": history,
        "screenings": screenings(*screening_dates, ("3", "2025-02-14")),
    }
    assert answer(screening.screening_uptake, **tables) == [
        (month("2025-02"), "ebox", False, 1, 1, 1, 1.0),
        (month("2025-02"), "ebox", True, 1, 1, 0, 1.0),
        (month("2025-02"), "paper", False, 2, 1, 0, 0.5),
    ]


def test_screening_status_counts_campaigns_since_last_valid_screening(answer):
    screening_rows = screenings(
        *[
            ("1", "2024-05-15"),
            ("01", "2024-05-15"),
            ("1", "2023-06-01"),
            ("2", "2024-05-14"),
        ],
        *[("3", "1900-01-01"), ("3", "2026-05-15"), ("3", None)],
    )
    history = [
        row for year in (2024, 2025, 2026) for row in sent(f"{year}-05", "x", *"1231")
    ]
    tables = cohort(*map(member, "1234")) | {
        "sent_lists": history,
        "screenings": screening_rows,
    }
    assert answer(screening.member_screening_status, **tables) == [
        ("Brussels", "1", 2, date(2024, 5, 15), "up_to_date", 1),
        ("Brussels", "2", 1, date(2024, 5, 14), "overdue", 2),
        ("Brussels", "3", 0, None, "untested", 2),
        ("Brussels", "4", 0, None, "untested", 0),
    ]


def test_lift_compares_invited_with_not_yet_invited_members(answer):
    history = sent("2025-07", "ebox", "1", "2") + sent("2025-06", "ebox", "3")
    history += sent("2025-07", "paper", "3")
    screening_rows = screenings(
        ("1", "2025-12-15"), ("2", "2026-01-14"), ("3", "2026-01-01")
    )
    tables = cohort(*map(member, "123456")) | {
        "sent_lists": history,
        "screenings": screening_rows,
    }
    result = answer(screening.invitation_lift, **tables)
    assert len(result) == 17
    assert result[0] == (month("2024-12"), 0, 6, 0, 0, 0.0, None)
    assert result[12] == (month("2025-12"), 2, 4, 2, 1, 0.5, 4.0)


def test_plans_and_trends_support_more_months_than_fit_in_one_bitmask(spark, tmp_path):
    members = [
        member("1", end_ymd=20310630),
        member("2", status_ymd=20310801, birth_ymd=19600910),
    ]
    campaign = SAMPLE_RUN.campaign(spark, write_tables(tmp_path, **cohort(*members)))
    plan = rows(build_year_plan(campaign, months=70))
    invitation_months = [
        *(date(year, 5, 1) for year in range(2026, 2032)),
        date(2031, 10, 1),
    ]
    assert len(plan) == 140 and [row[0] for row in plan if row[2]] == invitation_months

    tables = campaign.inputs.members, campaign.inputs.coverage
    assert rows(
        find_eligibility_changes(*tables, SETTINGS, BRUSSELS, PERIOD, months=70)
    ) == [
        ("1", month("2031-07"), "leaves"),
        ("2", month("2031-08"), "enters"),
    ]

    inbox_df = make_dataframe(spark, "inbox", [document(1, "1", "2024-04-01")])
    trend = rows(compute_readership_trend(inbox_df, SETTINGS, PERIOD, months=70))
    assert len(trend) == 70 and sum(row[1] for row in trend) == 18
    assert [row for row in trend if row[2] or row[3]] == [
        (date(2024, 4, 15), 1, 1, 0),
        (date(2025, 10, 15), 0, 0, 1),
    ]
