"""Export send lists as single-column workbooks for the mailing house.

A list that exceeds the sheet row limit continues in `<name>_part2.xlsx`, `<name>_part3.xlsx` and so
on. The first file acts as a commit marker: it is removed first and published last when the list is
replaced, so a list is complete if and only if that file exists.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.functions import xlsx
from outreach.operators.frames import create_literal_df, prepare_lookup_table, union_all
from outreach.operators.ordered import cumulative_window
from outreach.operators.routing import CHANNELS
from outreach.operators.send_lists import (
    FILE_NAME_PATTERN,
    LIST_KEY,
    SendList,
    truncate_campaign_month,
    get_valid_entries,
    get_expected_lists,
    parse_list_file_name,
)
from outreach.session import materialize
from outreach.sinks.folder import Folder
from outreach.sources.files import read_files
from outreach.sources.workbooks import (
    ID_HEADER,
    LOADED,
    to_workbook_files,
    scan_workbooks,
)

IDS_PER_SHEET = xlsx.SHEET_ROWS - 1

_PART_SUFFIX_PATTERN = r"_part[0-9]+(?=\.xlsx$)"
_LINE_END = b"\n"
# Object stores implement rename as a copy, so publish several lists in parallel.
_PARALLEL_RENAMES = 8


def export_lists(
    df: DataFrame,
    lists: Sequence[SendList],
    path: str,
    max_list_size: int | None = None,
    ids_per_file: int = IDS_PER_SHEET,
) -> None:
    """Export each of `lists` with its member IDs from `df`, archiving its previous files.

    An empty list produces a header-only file. Workbooks are built on the executors, at most one
    sheet of IDs at a time. Passing a known upper bound as `max_list_size` avoids an extra pass
    over `df`.
    """
    if not lists:
        return
    spark = df.sparkSession
    list_lookup = create_literal_df(
        spark,
        ((*send_list, list_index) for list_index, send_list in enumerate(lists)),
        "campaign_month date, region string, channel string, list int",
    )
    ids = df.join(F.broadcast(list_lookup), LIST_KEY).select("list", "member_id")
    if max_list_size is None:
        max_list_size = ids.groupBy("list").count().agg(F.max("count")).first()[0] or 0
    parts = _assign_part_numbers(ids, max_list_size, ids_per_file)
    first_parts = list_lookup.select("list", F.lit(1).alias("part"))
    folder = Folder(spark, path)
    with folder.staging() as staging_dir:
        staged_paths = _stage_workbooks(union_all([parts, first_parts]), staging_dir)
        existing_files = _group_files_by_list(folder)

        def publish_list(list_index: int, send_list: SendList) -> None:
            folder.supersede(existing_files[send_list.file_name])
            for part, source in sorted(staged_paths[list_index].items(), reverse=True):
                folder.put(source, _part_file_name(send_list.file_name, part))

        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(publish_list, range(len(lists)), lists))


def export_history(sent_lists: DataFrame, regions: Sequence[str], path: str) -> None:
    """Export all the regions' lists for each month present, with IDs cleaned and deduplicated."""
    entries = sent_lists.filter(
        F.col("region").isin(*regions) & F.col("channel").isin(*CHANNELS)
    )
    list_sizes = truncate_campaign_month(entries).groupBy(*LIST_KEY).count()
    months, max_list_size = list_sizes.agg(
        F.collect_set("campaign_month"), F.max("count")
    ).first()
    export_lists(
        get_valid_entries(entries).distinct(),
        get_expected_lists(months, regions),
        path,
        max_list_size,
    )


def read_exported_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read all complete lists at `path`, with each list's first file as the `file_name` column.

    Unlike a corrupt input workbook, a corrupt export raises an error.
    """
    folder = Folder(spark, path)
    committed_paths = [
        folder / name
        for first_file, names in _group_files_by_list(folder).items()
        if first_file in names
        for name in names
    ]
    scanned_df = scan_workbooks(
        to_workbook_files(read_files(spark, committed_paths), ""), ID_HEADER
    )
    load_error = F.raise_error(F.concat_ws(": ", "file_path", "reason"))
    is_entry = F.when(F.col("outcome") != LOADED, load_error).otherwise(
        F.col("outcome").isNull()
    )
    file_name = F.regexp_replace(
        F.substring_index("file_path", "/", -1), _PART_SUFFIX_PATTERN, ""
    )
    return (
        scanned_df.filter(is_entry)
        .select(file_name.alias("file_name"), F.col("cell_text").alias("member_id"))
        .select(*parse_list_file_name(F.col("file_name")), "member_id", "file_name")
    )


def _part_file_name(file_name: str, part: int) -> str:
    return (
        file_name if part == 1 else f"{file_name.removesuffix('.xlsx')}_part{part}.xlsx"
    )


def _group_files_by_list(folder: Folder) -> dict[str, list[str]]:
    """Group workbook names by their list's first file name, which sorts first in its group."""
    files_by_list = defaultdict(list)
    for name in folder.names():
        first_file = re.sub(_PART_SUFFIX_PATTERN, "", name)
        if re.fullmatch(FILE_NAME_PATTERN, first_file):
            files_by_list[first_file].append(name)
    return files_by_list


def _assign_part_numbers(
    ids: DataFrame, max_list_size: int, ids_per_file: int
) -> DataFrame:
    """Assign each ID a `part` number within its list, filling every file except the last.

    IDs are ranked within hash buckets of roughly one file each, then offset by the cumulative count
    of the preceding buckets, so no task has to sort an entire list.
    """
    if max_list_size <= ids_per_file:
        return ids.withColumn("part", F.lit(1))
    bucket = F.pmod(F.xxhash64("member_id"), F.lit(max_list_size // ids_per_file + 1))
    bucketed_df = materialize(ids.withColumn("bucket", bucket))
    offset = F.sum("count").over(cumulative_window(["list"], "bucket")) - F.col("count")
    bucket_offsets = (
        bucketed_df.groupBy("list", "bucket").count().withColumn("start", offset)
    )
    rank = F.row_number().over(
        Window.partitionBy("list", "bucket").orderBy("member_id")
    )
    return (
        bucketed_df.join(prepare_lookup_table(bucket_offsets), ["list", "bucket"])
        .withColumn("part", F.ceil((F.col("start") + rank) / ids_per_file).cast("int"))
        .select("list", "part", "member_id")
    )


def _stage_workbooks(ids: DataFrame, staging_dir: str) -> dict[int, dict[int, str]]:
    """Write one workbook per list and part under `staging_dir`, and return their paths.

    Uses Spark's text writer so that the cluster's file systems, credentials and commit protocol all
    apply. That writer appends a line feed to every value; the workbook declares this byte as its
    ZIP comment, so the file remains valid.
    """

    def build_workbook(group: pa.Table) -> pa.Table:
        member_ids = group["member_id"].drop_null().sort().to_pylist()
        content = xlsx.write_column(
            ID_HEADER, member_ids, comment=_LINE_END
        ).removesuffix(_LINE_END)
        return group.select(["list", "part"])[:1].append_column(
            "content", pa.array([content])
        )

    target = Folder(ids.sparkSession, f"{staging_dir}/workbooks")
    (
        ids.groupBy("list", "part")
        .applyInArrow(build_workbook, "list int, part int, content binary")
        .select(
            F.concat_ws("-", "list", "part").alias("file"),
            F.col("content").cast("string"),
        )
        .write.partitionBy("file")
        .text(target.path, compression="none", lineSep=_LINE_END.decode())
    )
    staged_paths = defaultdict(dict)
    for name in target.names(depth=2):
        list_index, part = map(int, re.match(r"file=(\d+)-(\d+)/", name).groups())
        staged_paths[list_index][part] = target / name
    return staged_paths
