"""Read .xlsx workbooks in parallel. Corrupt files are reported without failing the job."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outreach.functions import xlsx
from outreach.functions.identifiers import clean_id
from outreach.operators.frames import repartition_files, union_all
from outreach.sources.files import read_files

WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"
ID_HEADER = "EXID"
LOADED = "loaded"
UNREADABLE = "unreadable"
NO_ID_COLUMN = "no_id_column"

_SCAN_SCHEMA = (
    "file_path string, region string, outcome string, reason string, "
    "sheet_row int, sheet_column int, column_name string, cell_text string"
)
_ROWS_PER_BATCH = 20_000


def read_workbook_files(
    spark: SparkSession, paths: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Read each region's .xlsx files, directories or globs as (file_path, region, content)."""
    return union_all(
        to_workbook_files(read_files(spark, path, pathGlobFilter=WORKBOOK_GLOB), region)
        for region, path in paths.items()
    )


def to_workbook_files(files: DataFrame, region: str) -> DataFrame:
    """Convert batch or streaming `binaryFile` rows to the workbook schema for one region."""
    return files.select(
        F.col("path").alias("file_path"), F.lit(region).alias("region"), "content"
    )


def scan_workbooks(workbooks: DataFrame, target_column: str | None = None) -> DataFrame:
    """Open every workbook once and read its first sheet, with row 1 as the header.

    The result has one status row per file (`outcome` set) and one row per cell (`outcome` null);
    the functions below separate them. If `target_column` is set, only the leftmost column with that
    uppercase name is returned, and a file without it has the outcome NO_ID_COLUMN.
    """
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_file(file_path: str, region: str, content: bytes) -> Iterator[tuple]:
        def make_status_row(outcome: str, reason: str | None = None) -> tuple:
            return file_path, region, outcome, reason, None, None, None, None

        def should_keep_cell(cell: xlsx.Cell) -> bool:
            row, column, text = cell
            if row == 1:
                headers[column] = text.upper()
            return row > 1 and target_column in (
                None,
                headers.get(column, target_column),
            )

        headers: dict[int, str] = {}
        try:
            cells = xlsx.load_first_sheet_cells(content, should_keep_cell)
        except xlsx.UnreadableWorkbook as error:
            yield make_status_row(UNREADABLE, str(error))
            return
        target_idx = min(
            (c for c, name in headers.items() if name == target_column), default=None
        )
        if target_column and target_idx is None:
            yield make_status_row(
                NO_ID_COLUMN, f"row 1 of the first sheet has no {target_column}"
            )
            return
        yield make_status_row(LOADED)
        for row, column, text in cells:
            if target_idx in (None, column):
                yield file_path, region, None, None, row, column, headers.get(
                    column
                ), text

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in parse_file(**file)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    files = workbooks.select("file_path", "region", "content")
    return repartition_files(files).mapInArrow(scan_partition, schema)


def extract_sheet_cells(scanned: DataFrame) -> DataFrame:
    """Return the non-empty cells below the header, each with its position and column name."""
    return scanned.filter("outcome IS NULL").select(
        "file_path", "sheet_row", "sheet_column", "column_name", "cell_text"
    )


def extract_id_entries(scanned: DataFrame) -> DataFrame:
    """Return each cell of an id column scan as `raw_id` with its cleaned `member_id` or null."""
    return scanned.filter("outcome IS NULL").select(
        "file_path",
        "region",
        "sheet_row",
        F.col("cell_text").alias("raw_id"),
        clean_id(F.col("cell_text")).alias("member_id"),
    )


def get_unusable_files(scanned: DataFrame) -> DataFrame:
    """Return the files that failed to load, with the reason for each."""
    return scanned.filter(F.col("outcome") != LOADED).select(
        "file_path", "region", "outcome", "reason"
    )


def build_file_ledger(scanned: DataFrame) -> DataFrame:
    """Summarize an id column scan per file: outcome and entry, rejected and distinct id counts."""
    is_entry = F.col("outcome").isNull()
    return (
        scanned.withColumn("member_id", clean_id(F.col("cell_text")))
        .groupBy("file_path", "region")
        .agg(
            F.max("outcome").alias("outcome"),
            F.count_if(is_entry).alias("entries"),
            F.count_if(is_entry & F.col("member_id").isNull()).alias("rejected"),
            F.count_distinct("member_id").alias("id_count"),
        )
    )
