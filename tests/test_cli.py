from pathlib import Path

import pyarrow.parquet as pq
import pytest

from outreach import cli
from outreach.queries.catalog import all_queries
from outreach.sinks.tables import read_published_lists
from outreach.sinks.workbooks import read_exported_lists
from outreach.sources.tables import INBOX
from outreach.streaming.delivery_log import FollowUpQueue
from outreach.streaming.targeting import WorkbookIntake
from tests.support.cases import EXPECTED_COUNTS, EXPECTED_LISTS
from tests.support.compare import rows
from tests.support.tables import (
    SETTINGS,
    make_arrow_table,
    make_change_record,
    document,
)
from tests.support.workbooks import make_workbook

EXAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "examples" / "reminders.toml"
RUN_ARGS = ["--settings", EXAMPLE_SETTINGS_PATH, "--run-date", "2026-05-15"]


@pytest.fixture
def outreach(spark, output, monkeypatch):
    """Return a CLI runner that uses the test Spark session and writes to `output`."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--output", output])


def read_exported_rows(spark, output):
    return rows(
        read_exported_lists(spark, output).select("region", "channel", "member_id")
    )


def test_campaign_uses_readers_table_from_stream(
    spark, outreach, output, cases_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    readers_dir = str(tmp_path / "readers")
    campaign_args = [
        "campaign",
        *RUN_ARGS,
        "--data",
        cases_dir,
        "--readers",
        readers_dir,
    ]
    with pytest.raises(SystemExit):
        outreach(*campaign_args)

    INBOX.read(spark, cases_dir).write.parquet(landing_dir)
    cli.main(
        [
            "stream",
            "latest-reads",
            *map(str, RUN_ARGS),
            "--landing",
            landing_dir,
            "--output",
            readers_dir,
        ]
    )
    assert outreach(*campaign_args) == 0
    assert read_exported_rows(spark, output) == EXPECTED_LISTS


def test_each_region_publishes_its_lists_to_history(
    spark, outreach, cases_dir, tmp_path
):
    history_dir = str(tmp_path / "sent")
    campaign_args = [
        "campaign",
        *RUN_ARGS,
        "--data",
        cases_dir,
        "--publish",
        history_dir,
    ]
    for region in SETTINGS.region_names:
        assert outreach(*campaign_args, "--region", region) == 0
    assert (
        rows(read_published_lists(spark, history_dir).drop("campaign_month"))
        == EXPECTED_LISTS
    )


def test_missing_required_setting_fails_fast(
    outreach, output, cases_dir, tmp_path, capsys
):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        EXAMPLE_SETTINGS_PATH.read_text().replace('org = "ORG1"', "")
    )
    with pytest.raises(SystemExit) as exc_info:
        outreach("campaign", "--settings", settings_path, "--data", cases_dir)
    assert exc_info.value.code == 2
    assert "missing settings: org" in capsys.readouterr().err
    assert not Path(output).exists()


def test_error_names_missing_input_table(outreach, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        outreach("campaign", *RUN_ARGS, "--data", tmp_path)
    assert exc_info.value.code == 2
    assert "members.parquet does not exist" in capsys.readouterr().err


def test_backfill(spark, outreach, output, cases_dir):
    assert (
        outreach("backfill", *RUN_ARGS, "--data", cases_dir, "--first-month", "2025-05")
        == 0
    )
    months = read_published_lists(spark, output).select("campaign_month").distinct()
    assert [str(month) for (month,) in rows(months)] == [
        "2025-05-01",
        "2025-06-01",
        "2026-05-01",
    ]


def test_query(spark, outreach, output, cases_dir):
    assert outreach("query", "validation_summary", *RUN_ARGS, "--data", cases_dir) == 0
    assert rows(spark.read.parquet(f"{output}/validation_summary")) == EXPECTED_COUNTS


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_list_describes_one_query_in_full(capsys):
    assert cli.main(["list", "active_readers"]) == 0
    assert "last_read_at" in capsys.readouterr().out


def test_load_objects(spark, outreach, output, tmp_path):
    (tmp_path / "bucket").mkdir()
    (tmp_path / "bucket" / "extra.csv").write_text("EXID;LANG\n7;FR\n")
    assert outreach("load-objects", tmp_path / "bucket") == 0
    assert rows(spark.read.parquet(f"{output}/listed_ids"))[0][:3] == ("7", 1, 1)


def test_stream(spark, outreach, output, cases_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(
        make_arrow_table("inbox_changes", [make_change_record(1, document(99, "7"))]),
        landing_dir / "new",
    )
    path_args = ["--data", cases_dir, "--landing", landing_dir]
    assert outreach("stream", "follow-up-queue", *RUN_ARGS, *path_args) == 0
    queued_ids = FollowUpQueue(spark, output, SETTINGS).read().select("member_id")
    assert [key for (key,) in rows(queued_ids)] == ["1022", "1023", "1024", "1031", "7"]


def test_intake(spark, outreach, output, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.xlsx").write_bytes(make_workbook("EXID", "7"))
    assert outreach("intake", f"--workbooks=Brussels={tmp_path}/landing") == 0
    assert rows(WorkbookIntake(spark, output).read())[0][1:] == (
        "Brussels",
        "loaded",
        1,
        0,
        1,
    )


def test_intake_rejects_two_folders_for_one_region(outreach, capsys):
    with pytest.raises(SystemExit):
        outreach("intake", "--workbooks=Brussels=a", "--workbooks=Brussels=b")
    assert "one folder per region" in capsys.readouterr().err
