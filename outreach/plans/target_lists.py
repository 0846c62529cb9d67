"""Load delivered target lists and merge them into the current lists."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.logic import is_true
from outreach.operators.frames import prepare_lookup_table
from outreach.operators.targets import MEMBER_KEY, build_target_population
from outreach.session import materialize, run_concurrently
from outreach.sinks.batches import KeyedTable
from outreach.sinks.tables import write_table
from outreach.sources import objects, workbooks

log = logging.getLogger(__name__)


def load_workbook_cells(files: DataFrame, output: str) -> DataFrame:
    """Load all cells of each workbook's first sheet. Unreadable files go to `quarantined_files`."""
    scanned_df = materialize(workbooks.scan_workbooks(files))
    write_table(workbooks.get_unusable_files(scanned_df), output, "quarantined_files")
    return workbooks.extract_sheet_cells(scanned_df)


def load_workbook_targets(files: DataFrame, output: str) -> DataFrame:
    """Load the entries in the workbooks' id columns, each with its cleaned `member_id` or null.

    Unusable files go to `quarantined_files` with the reason. Entries without a valid id are also
    written to `rejected_entries` with their file and row.
    """
    scanned_df = materialize(workbooks.scan_workbooks(files, workbooks.ID_HEADER))
    entries = workbooks.extract_id_entries(scanned_df)
    quarantined_df, _ = run_concurrently(
        files.sparkSession,
        partial(
            write_table,
            workbooks.get_unusable_files(scanned_df),
            output,
            "quarantined_files",
        ),
        partial(
            write_table, entries.filter("member_id IS NULL"), output, "rejected_entries"
        ),
    )
    if not quarantined_df.isEmpty():
        log.warning("some workbooks are unusable; see %s/quarantined_files", output)
    return entries


def to_population_rows(entries: DataFrame) -> DataFrame:
    """Convert workbook entries to the population table's schema."""
    return entries.select("raw_id", "region", F.col("file_path").alias("source_file"))


def summarize_delivered_targets(entries: DataFrame) -> DataFrame:
    """Return the entry count, file count and first file path per region and valid id."""
    return (
        entries.filter("member_id IS NOT NULL")
        .groupBy(*MEMBER_KEY, "file_path")
        .count()
        .groupBy(*MEMBER_KEY)
        .agg(
            F.sum("count").alias("entry_count"),
            F.count("*").alias("file_count"),
            F.min("file_path").alias("first_file"),
        )
    )


def load_object_texts(objects_df: DataFrame, output: str) -> DataFrame:
    """Every object as one text. Those that are not UTF-8 are listed in `undecodable_objects`."""
    decoded_df = objects.decode_objects(objects_df)
    write_table(
        decoded_df.filter("text IS NULL").drop("text"), output, "undecodable_objects"
    )
    return decoded_df


def load_object_lists(objects_df: DataFrame, output: str) -> DataFrame:
    """Write the bucket's id lists to `list_lines` and `quarantined_lines`; return counts per id."""
    lines = objects.list_lines(objects_df)
    valid_df = lines.filter("problem IS NULL").drop("line", "problem")
    invalid_df = lines.filter("problem IS NOT NULL").select(
        "object_key", "line_number", "line", "problem"
    )
    loaded_df, _ = run_concurrently(
        objects_df.sparkSession,
        partial(write_table, valid_df, output, "list_lines"),
        partial(write_table, invalid_df, output, "quarantined_lines"),
    )
    return (
        loaded_df.groupBy("member_id", "object_key")
        .count()
        .groupBy("member_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.count("*").alias("object_count"),
            F.min("object_key").alias("first_object"),
        )
    )


class StoredTargets:
    """The current target lists, with each id's state after the latest delivery."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        schema = "region string, member_id string, state string, targeted boolean"
        self._table = KeyedTable(spark, f"{path}/targets", schema, MEMBER_KEY)

    def fill(self, population: DataFrame) -> None:
        """Run the initial load from the current target lists, unless it has already been done."""
        targets = build_target_population(population).select(*MEMBER_KEY)
        self._table.fill(
            targets.withColumns({"state": F.lit("kept"), "targeted": F.lit(True)})
        )

    def merge(self, files: DataFrame) -> bool:
        """Merge a delivery of workbooks. Return False if the same files were already merged.

        A delivery replaces only the lists of regions for which it has a valid id, so a region whose
        files are all unusable keeps its targets. Dropped ids are soft-deleted (`targeted` is false).
        """
        fingerprint = _fingerprint(files)
        if self._table.has(fingerprint):
            log.info("delivery %s was merged before", fingerprint)
            return False
        entries = load_workbook_targets(files, f"{self._path}/deliveries/{fingerprint}")
        incoming_df = entries.select(*MEMBER_KEY).dropna()
        replaced_regions = incoming_df.select(
            "region", F.lit(True).alias("replaced")
        ).distinct()
        existing_df = self.read().join(
            prepare_lookup_table(replaced_regions), "region", "left"
        )
        joined_df = existing_df.join(
            incoming_df.withColumn("delivered", F.lit(True)).distinct(),
            MEMBER_KEY,
            "full",
        )
        state = (
            F.when(F.col("delivered") & ~is_true("targeted"), "added")
            .when(
                F.col("delivered") | (F.col("targeted") & ~is_true("replaced")), "kept"
            )
            .otherwise("dropped")
        )
        merged_df = joined_df.select(*MEMBER_KEY, state.alias("state"))
        self._table.replace(
            merged_df.withColumn("targeted", F.col("state") != "dropped"), fingerprint
        )
        return True

    def read(self) -> DataFrame:
        return self._table.read()


def _fingerprint(files: DataFrame) -> str:
    """Return an order-independent fingerprint of the files' paths, regions and contents."""
    file_hash = F.xxhash64("file_path", "region", "content").cast("decimal(38, 0)")
    file_count, hash_sum = files.agg(F.count("*"), F.sum(file_hash)).first()
    return f"{file_count}files-{int(hash_sum or 0) % 2**64:016x}"
