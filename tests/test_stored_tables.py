from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from outreach.operators.frames import create_literal_df
from outreach.operators.send_lists import SendList
from outreach.plans.delivery_log import StoredLog, load_archive
from outreach.plans.target_lists import StoredTargets
from outreach.reports.quality import validate_member_records
from outreach.sinks import batches
from outreach.sinks.batches import KeyedTable, RangePartitionedTable
from outreach.sinks.tables import publish_lists, read_published_lists, write_table
from outreach.sources.tables import INBOX, SENT_LISTS
from tests.support.compare import rows
from tests.support.tables import (
    SETTINGS,
    make_change_record,
    document,
    make_dataframe,
    member,
)
from tests.support.workbooks import delivered, make_workbook

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def failing(df):
    """Return a DataFrame with the same schema that raises a task error when evaluated."""
    return df.repartition(2).filter(F.assert_true(F.spark_partition_id() < 0).isNull())


def test_failed_write_preserves_existing_table(spark, output):
    write_table(spark.range(3), output, "numbers")
    with pytest.raises(SPARK_ERRORS):
        write_table(failing(spark.range(5)), output, "numbers")
    assert spark.read.parquet(f"{output}/numbers").count() == 3
    assert [path.name for path in Path(output).iterdir()] == ["numbers"]

    assert write_table(spark.range(5), output, "numbers").count() == 5
    assert len(list(Path(output).glob("_superseded/*/numbers"))) == 1


def test_publish_lists_preserves_other_partitions(spark, output):
    ebox, paper = (
        (date(2026, 5, 1), "Brussels", channel) for channel in ("ebox", "paper")
    )
    publish_lists(
        create_literal_df(spark, [(*ebox, "1"), (*paper, "2")], SENT_LISTS.schema),
        output,
    )
    ebox_partition = Path(
        output, "campaign_month=2026-05-01/region=Brussels/channel=ebox"
    )
    original_files = set(ebox_partition.iterdir())

    updated_df = create_literal_df(spark, [(*paper, "3")], SENT_LISTS.schema)
    with pytest.raises(SPARK_ERRORS):
        publish_lists(failing(updated_df), output)
    assert rows(read_published_lists(spark, output)) == [(*ebox, "1"), (*paper, "2")]
    publish_lists(updated_df, output)
    assert rows(read_published_lists(spark, output)) == [(*ebox, "1"), (*paper, "3")]
    assert set(ebox_partition.iterdir()) == original_files

    publish_lists(updated_df.limit(0), output, expected=[SendList(*paper)])
    assert rows(read_published_lists(spark, output)) == [(*ebox, "1")]


def test_keyed_table_applies_batches_idempotently_and_compacts(
    spark, output, monkeypatch
):
    def make_batch(*records):
        return create_literal_df(
            spark, records, "key int, value string, removed boolean"
        )

    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, output, "key int, value string", ["key"])
    assert rows(table.read()) == []
    table.fill(make_batch((1, "a", None), (2, "b", None), (3, "c", None)))
    table.add(make_batch((1, None, False), (2, None, True)), "first")
    table.add(make_batch((4, "d", None), (2, "back", False)), "second")
    table.add(make_batch((9, "repeat", False)), "first")
    table.fill(make_batch((9, "repeat", None)))
    assert rows(table.read()) == [(1, None), (2, "back"), (3, "c"), (4, "d")]

    table.add(make_batch((3, None, True)), "third")
    assert rows(table.read()) == [(1, None), (2, "back"), (4, "d")]
    assert all("snapshot-through" in file for file in table.read().inputFiles())


def test_range_partitioned_table_rewrites_only_changed_partitions(
    spark, output, monkeypatch
):
    def make_batch(*records):
        return create_literal_df(
            spark, records, "key bigint, value string, removed boolean"
        )

    def get_snapshot_by_partition():
        partition_dirs = (Path(file).parent for file in table.read().inputFiles())
        return {
            int(d.name.partition("=")[2]): int(d.parent.name[:9])
            for d in partition_dirs
        }

    monkeypatch.setattr(batches, "RANGE_BITS", 2)
    table = RangePartitionedTable(
        spark, output, "key bigint, value string", key="key", order="value"
    )
    assert rows(table.read()) == []
    table.fill(make_batch(*((key, "old", None) for key in (0, 0, 1, 4, 5, 8))))
    table.add(
        make_batch((4, "new", None), (8, None, True), (-1, "below", None)), "first"
    )
    table.add(make_batch((4, "newer", False), (2**62 + 4, "far", None)), "second")
    expected = [
        (-1, "below"),
        (0, "old"),
        (1, "old"),
        (4, "newer"),
        (5, "old"),
        (2**62 + 4, "far"),
    ]
    assert rows(table.read()) == expected

    table.compact()
    assert rows(table.read()) == expected
    assert get_snapshot_by_partition() == {0: 0, 1: 3, 2: 3, 4095: 3}

    table.add(make_batch((8, "back", None)), "third")
    table.compact()
    assert rows(table.read()) == sorted([*expected, (8, "back")])
    assert get_snapshot_by_partition() == {0: 0, 1: 3, 2: 5, 4095: 3}


def test_archive_reload_appends_only_new_documents(spark, output):
    initial_docs = [document(1, "7"), document(1, "7"), document(2, "junk")]
    new_docs = [
        document(3, "8", received="2026-05-02"),
        document(4, "8", read="2026-04-09"),
    ]
    load_archive(make_dataframe(spark, "inbox", initial_docs), output)
    stored_df = load_archive(
        make_dataframe(spark, "inbox", initial_docs + new_docs), output
    )

    expected_outcomes = [
        (1, "loaded"),
        (2, "bad_id"),
        (3, "loaded"),
        (4, "bad_read_at"),
    ]
    assert rows(stored_df.select("document_id", "outcome")) == expected_outcomes
    april_df = spark.read.parquet(f"{output}/archive/received_month=2026-04-01")
    assert rows(INBOX.conform(april_df)) == rows(
        make_dataframe(spark, "inbox", initial_docs[:1])
    )
    assert rows(spark.read.parquet(f"{output}/quarantine").select("document_id")) == [
        (2,),
        (4,),
    ]


def test_stored_log_recovers_from_failed_merge_and_ignores_stale_changes(spark, output):
    def merge_and_read(*changes):
        log = StoredLog(spark, output)
        log.fill(
            make_dataframe(spark, "inbox", [document(i, "10") for i in (1, 1, 2, 3)])
        )
        log.merge(make_dataframe(spark, "inbox_changes", changes))
        return rows(log.read().select("document_id", "beneficiary_id"))

    change_feed = [
        make_change_record(5, document(1, "15")),
        make_change_record(6, document(2, "16"), is_deleted=1),
    ]
    initial_rows = merge_and_read()
    with pytest.raises(SPARK_ERRORS):
        StoredLog(spark, output).merge(
            failing(make_dataframe(spark, "inbox_changes", change_feed))
        )
    assert merge_and_read() == initial_rows == [(1, "10"), (2, "10"), (3, "10")]

    assert (
        merge_and_read(*change_feed)
        == merge_and_read(*change_feed)
        == [(1, "15"), (3, "10")]
    )
    StoredLog(spark, output).compact()
    late_changes = [make_change_record(i, document(i, f"1{i}")) for i in (1, 2, 3)]
    assert merge_and_read(*late_changes) == [(1, "15"), (3, "13")]
    assert merge_and_read(make_change_record(7, document(2, "17"))) == [
        (1, "15"),
        (2, "17"),
        (3, "13"),
    ]


def test_deliveries_are_merged_in_order_exactly_once(spark, output):
    def make_delivery(*ids):
        # Deliberately corrupted for the test.
        corrupt_file = delivered("w.xlsx", b"PK", "Wallonie")
        return make_dataframe(
            spark,
            "workbooks",
            [delivered("b.xlsx", make_workbook("EXID", *ids)), corrupt_file],
        )

    def get_member_states():
        return {row.member_id: row.state for row in targets.read().collect()}

    initial_targets = [
        ("Brussels", "1"),
        ("Brussels", "2"),
        ("Brussels", "3"),
        ("Wallonie", "9"),
    ]
    targets = StoredTargets(spark, output)
    targets.fill(
        make_dataframe(
            spark,
            "population",
            [{"region": r, "raw_id": i} for r, i in initial_targets],
        )
    )

    assert targets.merge(make_delivery("3", "4"))
    assert get_member_states() == {
        "1": "dropped",
        "2": "dropped",
        "3": "kept",
        "4": "added",
        "9": "kept",
    }
    assert targets.merge(make_delivery("1", "4"))
    assert not targets.merge(make_delivery("3", "4"))
    assert get_member_states() == {
        "1": "added",
        "2": "dropped",
        "3": "dropped",
        "4": "kept",
        "9": "kept",
    }
    quarantined_df = spark.read.parquet(f"{output}/deliveries/*/quarantined_files")
    assert (
        rows(quarantined_df.select("file_path", "outcome"))
        == [("w.xlsx", "unreadable")] * 2
    )


def test_each_record_is_written_once_as_valid_or_quarantined(spark, output):
    records = [member("1"), member("TMP-2", province=99, end_ymd=None)]
    violations_df = validate_member_records(
        make_dataframe(spark, "members", records), SETTINGS, output
    )
    assert rows(violations_df) == [
        (1, "bad_end_ymd", None),
        (1, "bad_id", "TMP-2"),
        (1, "bad_province", "99"),
    ]
    for table_name, expected_id in (
        ("sound_records", "1"),
        ("quarantined_records", "TMP-2"),
    ):
        assert rows(
            spark.read.parquet(f"{output}/{table_name}").select("member_id")
        ) == [(expected_id,)]
