import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from outreach.queries import streams, streams_sql
from outreach.queries.run import SAMPLE_RUN
from outreach.settings import SettingsError
from outreach.sinks import batches
from outreach.sinks.batches import AppendOnlyTable
from outreach.sources.tables import INBOX
from outreach.streaming.arrivals import (
    read_parquet_stream,
    replay,
    read_workbook_stream,
)
from outreach.streaming.delivery_log import DeliveryCounts, FollowUpQueue, LatestReads
from outreach.streaming.targeting import (
    OptOutSuppression,
    TargetRouting,
    WorkbookIntake,
)
from tests.support.compare import assert_same_table, rows, run_sql
from tests.support.tables import (
    PERIOD,
    SETTINGS,
    make_arrow_table,
    at,
    make_change_record,
    document,
    make_dataframe,
)
from tests.support.workbooks import make_workbook


@pytest.fixture(params=["before storing", "after storing"])
def run_with_stop(request, spark, tmp_path):
    """Run a job on two micro-batches, interrupt the second, and resume with a new job instance."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(make_job, first_batch, second_batch):
        def write_and_stream(name, records):
            pq.write_table(
                make_arrow_table(job.source.name, records),
                landing_dir / f"{name}.parquet",
            )
            return read_parquet_stream(spark, job.source, str(landing_dir))

        def store_with_failure(batch, label):
            if request.param == "after storing":
                original_store(batch, label)
            raise InterruptedError

        job = make_job()
        job.catch_up(write_and_stream("first", first_batch))
        original_store, job.store = job.store, store_with_failure
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job.catch_up(write_and_stream("second", second_batch))
        resumed_job = make_job()
        resumed_job.catch_up(write_and_stream("repeats", second_batch + first_batch))
        return resumed_job

    return run


def test_delivery_counts_deduplicate_documents(spark, output, run_with_stop):
    late_document = document(
        3, "7", received="2020-01-01", doc_name="NEWS", notify_status=None
    )
    job = run_with_stop(
        lambda: DeliveryCounts(spark, output, SETTINGS),
        [document(1, "7"), document(1, "7"), document(8, "7", org=None)],
        [
            document(1, "7"),
            document(2, "x"),
            late_document,
            document(9, "7", received=None),
        ],
    )
    assert rows(job.read()) == [
        (at("2020-01-01").date(), "ORG1", 1, 0, 0),
        (at("2026-04-10").date(), "ORG1", 2, 2, 2),
    ]
    assert rows(job.quarantine.read().select("document_id")) == [(8,), (9,)]


def test_out_of_order_read_does_not_overwrite_latest_read(spark, output, run_with_stop):
    job = run_with_stop(
        lambda: LatestReads(spark, output, SETTINGS, PERIOD),
        [document(1, "7", read="2026-01-01"), document(2, "8", read="2024-11-14")],
        [document(3, "07", read="2020-01-01"), document(4, "9")],
    )
    assert rows(job.read()) == [
        ("7", at("2020-01-01"), at("2026-01-01"), True),
        ("8", at("2024-11-14"), at("2024-11-14"), False),
    ]


def test_campaign_using_latest_reads_scans_only_last_month_of_log(
    spark, cases_dir, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    latest_reads = LatestReads(session, output, SETTINGS, PERIOD)
    replay(latest_reads, cases_dir, batches=2)
    condensed_df = latest_reads.condense(INBOX.read(session, cases_dir))

    mentions_df = SAMPLE_RUN.campaign(session, cases_dir, inbox=condensed_df).mentions
    plan_lines = (
        mentions_df._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    (inbox_scan,) = (line for line in plan_lines if "inbox.parquet" in line)
    assert "GreaterThanOrEqual(received_at,2026-04-01T00:00)" in inbox_scan


def test_out_of_order_change_does_not_restore_removed_queue_entry(
    spark, output, run_with_stop
):
    def make_job():
        queue = FollowUpQueue(spark, output, SETTINGS)
        queue.fill(
            make_dataframe(
                spark, "inbox", [document(i, str(i)) for i in (1, 2, 3, 4, 4)]
            )
        )
        return queue

    job = run_with_stop(
        make_job,
        [
            make_change_record(10, document(1, "1"), is_deleted=1),
            make_change_record(11, document(2, "2", read="2026-05-16")),
            make_change_record(12, document(3, "3", read="2026-05-16")),
        ],
        [
            make_change_record(seq, document(i, str(i)))
            for seq, i in ((1, 1), (2, 2), (13, 3), (14, 5))
        ],
    )
    assert rows(job.read()) == [(i, str(i), at("2026-05-01").date()) for i in (3, 4, 5)]


def test_opt_out_is_recorded_once_per_region(spark, output, run_with_stop):
    def make_signals(*ids, inactive=0):
        return [
            {"target_id": i, "signal_id": "OPTOUT", "inactive": inactive} for i in ids
        ]

    population_rows = [
        ("Brussels", "1001"),
        ("Wallonie", "1001.0"),
        ("Wallonie", "2"),
        ("Wallonie", "3"),
    ]
    population_df = make_dataframe(
        spark, "population", [{"region": r, "raw_id": i} for r, i in population_rows]
    )
    job = run_with_stop(
        lambda: OptOutSuppression(output, population_df, SETTINGS),
        make_signals("1,001", "n/a", "99"),
        make_signals("01001", "2", "n/a", None) + make_signals("1001", "3", inactive=1),
    )
    assert rows(job.read()) == [
        ("Brussels", "1001"),
        ("Wallonie", "1001"),
        ("Wallonie", "2"),
    ]
    assert rows(job.quarantine.read()) == [(None,), ("n/a",)]


def test_target_routing_deduplicates_invitations(
    spark, cases_dir, output, run_with_stop
):
    def make_entries(*ids):
        return [{"raw_id": raw_id, "region": "Brussels"} for raw_id in ids]

    job = run_with_stop(
        lambda: TargetRouting(output, SAMPLE_RUN.campaign(spark, cases_dir)),
        make_entries("1001", "1001.0", "1020"),
        make_entries("01001", "1002", "1007", "junk"),
    )
    assert rows(job.read()) == [
        ("Brussels", "1001", "paper"),
        ("Brussels", "1002", "ebox"),
    ]


def test_workbooks_are_loaded_exactly_once_across_restart(
    spark, tmp_path, output, monkeypatch
):
    original_add = AppendOnlyTable.add

    def fail_before_ledger_write(table, batch, label):
        if "entries" in batch.columns:
            raise InterruptedError
        original_add(table, batch, label)

    def run_ingestion():
        job = WorkbookIntake(spark, output)
        job.catch_up(read_workbook_stream(spark, {"Brussels": str(landing_dir)}))
        return job

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.xlsx").write_bytes(
        make_workbook("exid", "1", "01", " ", None, "2")
    )
    run_ingestion()
    (landing_dir / "b.xlsx").write_bytes(make_workbook("EXID", "3"))
    # Deliberately corrupted for the test.
    (landing_dir / "c.xlsx").write_bytes(make_workbook("EXID", "4")[:50])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendOnlyTable, "add", fail_before_ledger_write)
        run_ingestion()
    job = run_ingestion()

    assert [row[2:] for row in rows(job.read())] == [
        ("loaded", 4, 1, 2),
        ("loaded", 1, 0, 1),
        ("unreadable", 0, 0, 0),
    ]
    assert [row[2] for row in rows(job.targets.read())] == ["1", "2", "3"]
    assert [row[0][-6:] for row in rows(job.quarantine.read())] == ["c.xlsx"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_workbook_is_loaded_regardless_of_mtime_and_region_order(
    spark, tmp_path, output
):
    region_dirs = {region: tmp_path / region for region in SETTINGS.region_names}
    for region_dir in region_dirs.values():
        region_dir.mkdir()
        (region_dir / "new.xlsx").write_bytes(make_workbook("EXID", "1"))
    job = WorkbookIntake(spark, output)
    job.catch_up(
        read_workbook_stream(
            spark, {region: str(region_dirs[region]) for region in region_dirs}
        )
    )

    backdated_file = region_dirs["Wallonie"] / "OLD.XLSX"
    backdated_file.write_bytes(make_workbook("EXID", "2"))
    os.utime(backdated_file, (at("2020-01-01").timestamp(),) * 2)
    job.catch_up(
        read_workbook_stream(
            spark, {r: str(region_dirs[r]) for r in reversed(region_dirs)}
        )
    )

    loaded_rows = rows(job.targets.read().select("region", "member_id"))
    assert loaded_rows == [("Brussels", "1"), ("Wallonie", "1"), ("Wallonie", "2")]


def write_log(data_dir, records, files):
    inbox_dir = data_dir / "inbox.parquet"
    inbox_dir.mkdir(exist_ok=True)
    for file_index in range(files):
        pq.write_table(
            make_arrow_table("inbox", records[file_index::files]),
            inbox_dir / f"[{file_index}].parquet",
        )


def count_committed_batches(output):
    return len(list(Path(output).glob("checkpoint/commits/[0-9]*")))


@pytest.mark.parametrize("partitioned", [False, True], ids=["one file", "partitioned"])
def test_replay_runs_in_multiple_micro_batches(
    spark, awkward_dir, tmp_path, output, partitioned
):
    data_dir = str(tmp_path) if partitioned else awkward_dir
    if partitioned:
        INBOX.read(spark, awkward_dir).write.parquet(
            INBOX.path(data_dir), partitionBy="is_read"
        )

    counts_df = streams.stream_delivery_counts(
        spark, data_dir, replace(SAMPLE_RUN, output=output)
    )

    assert_same_table(
        counts_df.toArrow(), run_sql(awkward_dir, streams_sql.STREAM_DELIVERY_COUNTS)
    )
    assert count_committed_batches(output) == 3


@pytest.mark.parametrize("files", [1, 2, 3, 8])
def test_replay_ingests_rewritten_files_and_skips_unchanged_files(
    spark, tmp_path, output, files
):
    def replay_and_count_readers():
        return replay(
            LatestReads(spark, output, SETTINGS, PERIOD), str(tmp_path), 2
        ).count()

    records = [document(i, str(i), read="2026-04-11") for i in range(48)]
    write_log(tmp_path, records[:16], files)
    assert replay_and_count_readers() == replay_and_count_readers() == 16
    assert count_committed_batches(output) == 2
    assert spark.read.parquet(f"{output}/landing").count() == 16

    write_log(tmp_path, records, files)
    assert replay_and_count_readers() == 48


def test_interrupted_replay_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, output, monkeypatch
):
    original_add = AppendOnlyTable.add

    def fail_between_table_writes(table, batch, label):
        if label == "batch1" and "word" in batch.columns:
            raise InterruptedError
        original_add(table, batch, label)

    write_log(tmp_path, [document(i, "7") for i in range(100)], files=3)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendOnlyTable, "add", fail_between_table_writes)
        replay(DeliveryCounts(spark, output, SETTINGS), str(tmp_path))
    counts_df = replay(
        DeliveryCounts(spark, output, SETTINGS), str(tmp_path), batches=1
    )
    assert rows(counts_df) == [(at("2026-04-10").date(), "ORG1", 100, 100, 100)]


def test_heavily_duplicated_row_is_counted_once_and_updates_only_its_day(spark, output):
    job = DeliveryCounts(spark, output, SETTINGS)
    previous_day_df = make_dataframe(
        spark, "inbox", [document(1, "7", received="2026-04-09")]
    )
    duplicates_df = make_dataframe(spark, "inbox", [document(2, "7")] * 50_000)
    for batch_id, batch in enumerate([previous_day_df, duplicates_df]):
        job.store(job.transform(batch), f"batch{batch_id}")
    assert [row[2] for row in rows(job.read())] == [1, 1]
    assert spark.read.parquet(f"{output}/counts/*batch1").count() == 1


def test_stale_latest_reads_table_is_rejected(spark, tmp_path, output):
    records = [document(1, "7", read="2026-04-11"), document(2, "8", read="2026-05-01")]
    write_log(tmp_path, records[:1], files=1)
    latest_reads = LatestReads(spark, output, SETTINGS, PERIOD)
    replay(latest_reads, str(tmp_path))
    latest_reads.condense(make_dataframe(spark, "inbox", records[:1]))
    with pytest.raises(SettingsError, match="behind the log for 1 readers"):
        latest_reads.condense(make_dataframe(spark, "inbox", records))


def test_empty_file_is_quarantined_once(spark, tmp_path, output):
    region_dirs = {"Brussels": str(tmp_path / "in box")}
    Path(region_dirs["Brussels"]).mkdir()
    job = WorkbookIntake(spark, output, region_dirs)
    for name, content in (
        ("empty.xlsx", b""),
        ("full.xlsx", make_workbook("EXID", "1")),
    ):
        Path(region_dirs["Brussels"], name).write_bytes(content)
        job.catch_up(read_workbook_stream(spark, region_dirs))
        assert [row[0] for row in rows(job.quarantine.read())] == [
            f"file:{tmp_path}/in box/empty.xlsx"
        ]
    assert [row[2] for row in rows(job.read())] == ["unreadable", "loaded"]


def test_append_only_table_reads_bounded_number_of_directories(
    spark, output, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 3)
    table = AppendOnlyTable(spark, output, "id bigint")
    for batch_id in [*range(7), 1]:
        table.add_new(spark.range(batch_id, batch_id + 2), f"batch{batch_id}")
    assert rows(table.read()) == [(row_id,) for row_id in range(8)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
