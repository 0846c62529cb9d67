"""Skew-aware operators that split hot keys match a naive per-key computation."""

import random
import statistics
from collections import defaultdict
from itertools import combinations, groupby
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from outreach.operators import frames
from outreach.operators.engagement import count_documents
from outreach.operators.frames import (
    create_literal_df,
    prepare_lookup_table,
    repartition_files,
)
from outreach.operators.ordered import (
    as_of_join,
    exact_median,
    deduplicate_and_sort,
    streaks,
    deduplicate_hot_keys,
)
from outreach.reports.quality import compute_list_overlap
from outreach.session import ScratchTables, materialize, run_concurrently, table_scope
from tests.support.compare import rows
from tests.support.tables import make_dataframe


@pytest.fixture
def finely_split(spark):
    """Return a session that keeps many small partitions, simulating a hot key on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 37)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def group_by_key(records):
    groups = defaultdict(list)
    for key, *values in records:
        groups[key].append(values)
    return sorted(groups.items())


@pytest.mark.parametrize("break_share", [0, 0.01, 0.4, 0.97])
@pytest.mark.parametrize("heavy_rows", [100, 10_000], ids=["two heavy keys", "none"])
def test_streaks_continue_across_partitions(finely_split, break_share, heavy_rows):
    rng = random.Random(5)
    records = [
        (
            rng.choice([0, 50, rng.randrange(100)]),
            rng.randrange(60),
            i,
            rng.random() < break_share,
        )
        for i in range(1200)
    ]
    expected = []
    for key, events in group_by_key(records):
        events.sort()
        runs = [
            list(run)
            for is_break, run in groupby(events, lambda e: e[2])
            if not is_break
        ]
        if runs:
            longest_run = max(runs, key=len)
            current_length = 0 if events[-1][2] else len(runs[-1])
            expected.append(
                (key, len(runs), len(longest_run), longest_run[0][0], current_length)
            )
    with_duplicates = records + records[::4]
    df = create_literal_df(
        finely_split, with_duplicates, "key int, time int, tie int, breaks boolean"
    )
    assert rows(streaks(df, "key", "time", "tie", "breaks", heavy_rows)) == expected


@pytest.mark.parametrize("distinct_values", [2, 10**9])
def test_median_is_exact_for_hot_keys(spark, distinct_values):
    rng = random.Random(6)
    group_sizes = [1, 2, 3, 100, 101, 102, 5000, 20001]
    records = [
        (k, rng.randrange(distinct_values)) for k in group_sizes for _ in range(k)
    ]
    null_records = [(0, None), (1, None), *[(5000, None)] * 3000]
    df = create_literal_df(spark, records + null_records, "key int, value bigint")
    expected = [
        (key, statistics.median(v for (v,) in values))
        for key, values in group_by_key(records)
    ]
    medians_df = exact_median(df.repartition(5), "key", "value", heavy_rows=100)
    assert rows(medians_df) == [(0, None), *expected]


def test_hot_keys_are_deduplicated_before_sorting(finely_split):
    records = [
        (key, key % 50 or None) for key in [*range(300), *range(100), *[7] * 5000]
    ]
    df = create_literal_df(finely_split, records, "key int, time int")

    deduplicated_df = deduplicate_hot_keys(df, "key", heavy_rows=1000)
    assert deduplicated_df.count() == 399
    expected = rows(df.select("time", "key").distinct())
    assert (
        deduplicate_and_sort(deduplicated_df, "time", "key")
        .select("time", "key")
        .collect()
        == expected
    )


def test_count_documents_deduplicates_ids_across_bigint_range(spark):
    ids = [*range(-70, 200), -(2**63), 2**63 - 1, 2**32, 2**32 + 32]
    log_df = create_literal_df(
        spark, [(i,) for i in ids + ids[::3]], "document_id bigint"
    ).repartition(3)
    document_id = F.col("document_id")
    counts_df = count_documents(
        log_df, {"negative": document_id < 0}, even=document_id % 2 == 0
    )
    assert rows(counts_df) == [(False, 203, 102), (True, 71, 36)]


def test_as_of_join_matches_same_day_version_and_keeps_all_events(spark):
    events_df = create_literal_df(
        spark, [(1, 4), (1, 5), (1, 5), (1, 9), (2, 9)], "key int, day int"
    )
    history = [(1, 5, "a"), (1, 7, "b"), (3, 1, "c")]
    versions_df = create_literal_df(spark, history, "key int, day int, v string")
    assert rows(as_of_join(events_df, versions_df, "key", "day", "v")) == [
        (1, 4, None),
        (1, 5, "a"),
        (1, 5, "a"),
        (1, 9, "b"),
        (2, 9, None),
    ]


def test_overlap_with_one_id_on_hundreds_of_lists(spark):
    lists = {f"list{n:03}": {"1", str(10 + n % 7), str(100 + n)} for n in range(300)}
    entries = [
        {"raw_id": i, "source_file": name} for name, ids in lists.items() for i in ids
    ]
    assert rows(compute_list_overlap(make_dataframe(spark, "population", entries))) == [
        (
            a,
            b,
            3,
            3,
            len(lists[a] & lists[b]),
            len(lists[a] & lists[b]) / len(lists[a] | lists[b]),
        )
        for a, b in combinations(lists, 2)
    ]


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    def is_broadcast(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr(frames, "BROADCAST_BYTES", 5000)
    assert is_broadcast(prepare_lookup_table(spark.range(10)))
    assert not is_broadcast(prepare_lookup_table(spark.range(10_000)))


def test_single_row_group_files_are_repartitioned_across_all_cores(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.range(2000, numPartitions=1).write.parquet(output)
    counts_df = (
        repartition_files(session.read.parquet(output))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in counts_df.collect()) <= 500


def test_broadcast_size_check_does_not_scan_large_files(spark, output, monkeypatch):
    spark.range(10_000).write.parquet(output)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 5000)
    unreadable_df = spark.read.parquet(output).filter(
        F.isnull(F.assert_true(F.col("id") < 0))
    )
    assert frames.broadcast_if_small(unreadable_df) is unreadable_df


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchTables(spark) as scratch:
        (file_uri,) = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).parents[1].exists()


def test_table_scope_deletes_only_tables_created_by_its_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with table_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert scoped_df.count() == 3
    assert not Path(urlparse(scoped_df.inputFiles()[0]).path).exists()
    assert unscoped_df.count() == 3
