import zipfile
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from outreach.functions import xlsx
from outreach.operators.frames import create_literal_df
from outreach.operators.send_lists import SendList
from outreach.plans.target_lists import load_workbook_targets
from outreach.queries.campaign import campaign_from_workbooks, campaign_run_ledger
from outreach.queries.campaign_sql import CAMPAIGN_ALL_REGIONS
from outreach.queries.streams import stream_workbook_intake
from outreach.sinks.folder import Folder
from outreach.sinks.workbooks import export_lists, read_exported_lists
from outreach.sources.tables import SENT_LISTS
from outreach.sources.workbooks import read_workbook_files, scan_workbooks
from tests.support.compare import assert_same_table, reference_clean_id, rows, run_sql
from tests.support.tables import read_table_rows, write_tables
from tests.support.workbooks import (
    read_first_sheet,
    read_id_column,
    make_workbook,
    make_workbook_from_xml,
)

EBOX_LIST = SendList(date(2026, 5, 1), "North_East 2", "ebox")
PAPER_LIST = EBOX_LIST._replace(channel="paper")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def entries(data_dir):
    """Return (region, normalized ID or None, file_path) for each entry in the input workbooks."""
    return [
        (file["region"], reference_clean_id(raw_id), file["file_path"])
        for file in read_table_rows(data_dir, "workbooks")
        for raw_id in read_id_column(file["content"]) or []
    ]


def test_read_first_sheet_preserves_cell_positions_and_text():
    content = make_workbook_from_xml(
        '<row r="2"><c r="B2"><v>4.0001E9</v></c><c r="C2"/><c r="AB2" t="s"><v>1</v></c></row>'
        '<row><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>x</v></c><c t="s"><v>2</v></c></row>'
        '<row r="9"><c r="A9" t="inlineStr"><is><t> </t></is></c><c t="b"><v>1</v></c></row>',
        "<si><t>a_x000D_&amp;_x005F_x0041_</t></si>"
        "<si><r><t>12</t></r><r><t>34 </t></r><rPh><t>hint</t></rPh></si><si><t/></si>",
    )
    assert xlsx.read_first_sheet(content) == [
        (2, 2, "4.0001E9"),
        (2, 28, "1234 "),
        (3, 1, "a\r&_x0041_"),
        (3, 2, "x"),
        (9, 1, " "),
        (9, 2, "1"),
    ]


def test_read_first_sheet_preserves_all_cells_across_chunks():
    texts = [f"{number} é" * (number % 7 + 1) for number in range(5000)]
    content = make_workbook_from_xml(
        "".join(
            f'<row><c t="s"><v>{index}</v></c></row>' for index in range(len(texts))
        ),
        "".join(f"<si><t>{text}</t></si>" for text in texts),
    )
    assert xlsx.read_first_sheet(content) == [
        (row, 1, t) for row, t in enumerate(texts, start=1)
    ]


# All of these are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"EXID\n1\n",
        make_workbook("EXID", "1")[:-30],
        make_workbook("EXID", "1").replace(b"EXID", b"EXIT"),
        make_workbook_from_xml('<row r="1"><c r="A1"><v>1</v></row>'),
        make_workbook_from_xml(
            '<row r="1"><c r="A1" t="s"><v>-1</v></c></row>', "<si><t>a</t></si>"
        ),
        make_workbook_from_xml('<row r="99999999999"><c><v>1</v></c></row>'),
    ],
    ids=["empty", "text", "cut", "checksum", "xml", "string index", "row number"],
)
def test_corrupt_file_raises_unreadable_workbook(content):
    with pytest.raises(xlsx.UnreadableWorkbook):
        xlsx.read_first_sheet(content)


def test_campaign_from_workbooks_matches_sql_on_extracted_rows(
    spark, data_dir, tmp_path
):
    shared_tables = {
        n: read_table_rows(data_dir, n)
        for n in ("members", "coverage", "signals", "inbox")
    }
    population = [
        {"region": r, "raw_id": i, "source_file": p} for r, i, p in entries(data_dir)
    ]
    expected = run_sql(
        write_tables(tmp_path, population=population, **shared_tables),
        CAMPAIGN_ALL_REGIONS,
    )
    assert_same_table(campaign_from_workbooks(spark, data_dir).toArrow(), expected)


def test_intake_ledger_records_every_file(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "workbooks"):
        raw_ids = read_id_column(file["content"])
        failure_reason = (
            "unreadable"
            if read_first_sheet(file["content"]) is None
            else "no_id_column"
        )
        ids = [reference_clean_id(raw_id) for raw_id in raw_ids or []]
        counts = (len(ids), ids.count(None), len(set(ids) - {None}))
        outcome = failure_reason if raw_ids is None else "loaded"
        expected.append((file["file_path"], file["region"], outcome, *counts))
    assert rows(stream_workbook_intake(spark, data_dir)) == sorted(expected)


def export_paper(spark, output, ids):
    paper_df = create_literal_df(
        spark, [(*PAPER_LIST, str(i)) for i in ids], SENT_LISTS.schema
    )
    export_lists(paper_df, [EBOX_LIST, PAPER_LIST], output, ids_per_file=10)


def count_ids_per_file(output):
    files = Path(output).glob("[!.]*.xlsx")
    return {
        f.stem.removeprefix("North_East 2_"): len(read_id_column(f.read_bytes()))
        for f in files
    }


def test_export_writes_valid_zip_archive_with_text_cells(spark, output):
    export_paper(spark, output, [9007199254740993])
    content = Path(output, PAPER_LIST.file_name).read_bytes()
    assert content == xlsx.write_column("EXID", ["9007199254740993"], comment=b"\n")
    assert read_first_sheet(content) == {(1, 1): "EXID", (2, 1): "9007199254740993"}
    with zipfile.ZipFile(Path(output, PAPER_LIST.file_name)) as archive:
        assert archive.testzip() is None
        assert b"<v>" not in archive.read("xl/worksheets/sheet1.xml")
    assert read_first_sheet(Path(output, EBOX_LIST.file_name).read_bytes()) == {
        (1, 1): "EXID"
    }


def test_export_splits_long_list_and_supersedes_stale_part_files(spark, output):
    export_paper(spark, output, range(100, 125))
    assert count_ids_per_file(output) == {
        "eBox_Send_05_2026": 0,
        "Paper_Send_05_2026": 10,
        "Paper_Send_05_2026_part2": 10,
        "Paper_Send_05_2026_part3": 5,
    }
    expected = [(*PAPER_LIST, str(i), PAPER_LIST.file_name) for i in range(100, 125)]
    assert rows(read_exported_lists(spark, output)) == expected

    export_paper(spark, output, range(10))
    assert count_ids_per_file(output) == {
        "eBox_Send_05_2026": 0,
        "Paper_Send_05_2026": 10,
    }
    assert len(list(Path(output).glob("_superseded/*/[!.]*.xlsx"))) == 4


def test_retried_write_task_leaves_no_orphan_files(spark, output, monkeypatch):
    original_write_column = xlsx.write_column
    calls = []

    def fail_on_third_file(*args, **kwargs):
        calls.append(args)
        if len(calls) == 3 and TaskContext.get().attemptNumber() == 0:
            Path(f"{output}.failed").touch()
            raise ConnectionResetError
        return original_write_column(*args, **kwargs)

    monkeypatch.setattr(xlsx, "write_column", fail_on_third_file)
    export_paper(spark, output, range(100, 195))

    assert Path(f"{output}.failed").exists()
    assert sorted(count_ids_per_file(output).values()) == [0, 5, *[10] * 9]
    exported_rows = rows(read_exported_lists(spark, output).select("member_id"))
    assert exported_rows == [(str(i),) for i in range(100, 195)]


def test_partial_export_is_not_visible_to_readers(spark, output, monkeypatch):
    original_put = Folder.put

    def fail_on_second_part(folder, source, name):
        if "part2" in name:
            raise InterruptedError
        original_put(folder, source, name)

    export_paper(spark, output, range(100, 125))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "put", fail_on_second_part)
        export_paper(spark, output, range(200, 225))
    assert read_exported_lists(spark, output).isEmpty()

    export_paper(spark, output, range(300, 312))
    exported_rows = rows(read_exported_lists(spark, output).select("member_id"))
    assert exported_rows == [(str(i),) for i in range(300, 312)]


def test_reading_corrupt_export_raises(spark, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / PAPER_LIST.file_name).write_bytes(make_workbook("EXID", "1")[:-30])
    with pytest.raises(PySparkException, match="Paper_Send"):
        read_exported_lists(spark, str(tmp_path)).collect()


def test_zero_byte_input_file_is_quarantined(spark, tmp_path, output):
    (tmp_path / "empty.xlsx").touch()
    (tmp_path / "full.xlsx").write_bytes(make_workbook("EXID", "1"))
    targets_df = load_workbook_targets(
        read_workbook_files(spark, {"Brussels": str(tmp_path)}), output
    )
    assert targets_df.count() == 1
    (quarantined_row,) = rows(spark.read.parquet(f"{output}/quarantined_files"))
    assert quarantined_row[:3] == (
        f"file:{tmp_path}/empty.xlsx",
        "Brussels",
        "unreadable",
    )


def test_reading_zero_byte_export_raises(spark, tmp_path):
    (tmp_path / EBOX_LIST.file_name).touch()
    with pytest.raises(PySparkException, match="BadZipFile"):
        read_exported_lists(spark, str(tmp_path)).collect()


def test_run_ledger_counts_workbook_entries(spark, awkward_dir):
    ledger_df = campaign_run_ledger(spark, awkward_dir).filter("stage = 'targets'")
    april_row, _, may_row, _ = rows(ledger_df)
    ids = [
        member_id
        for region, member_id, _ in entries(awkward_dir)
        if region == "Brussels"
    ]
    distinct_count = len(set(ids) - {None})
    assert may_row[3:] == (
        len(ids),
        distinct_count,
        ids.count(None),
        distinct_count - april_row[4],
    )


def test_read_first_sheet_raises_when_memory_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(xlsx, "MAX_HELD_BYTES", 10_000)
    content = make_workbook("EXID", *map(str, range(1000)))
    assert len(xlsx.read_first_sheet(content, lambda cell: cell[0] <= 10)) == 10
    with pytest.raises(xlsx.UnreadableWorkbook, match="bytes of memory"):
        xlsx.read_first_sheet(content)


@pytest.mark.parametrize("only_column", [None, "EXID"])
def test_scan_reads_all_rows_of_oversized_workbook(spark, monkeypatch, only_column):
    monkeypatch.setattr(xlsx, "MAX_HELD_BYTES", 10_000)
    texts = ["EXID", *(f"é{number}" for number in range(1000))]
    shared_strings_xml = "".join(f"<si><t>{text}</t></si>" for text in reversed(texts))
    rows_xml = "".join(
        f'<row><c t="s"><v>{index}</v></c></row>' for index in range(1000, -1, -1)
    )
    # Deliberately corrupted for the test: the last row's shared string index is out of range.
    corrupt_content = make_workbook_from_xml(
        f'{rows_xml}<row><c t="s"><v>1001</v></c></row>', shared_strings_xml
    )
    records = [
        ("whole", "Brussels", make_workbook_from_xml(rows_xml, shared_strings_xml)),
        ("damaged", "Brussels", corrupt_content),
    ]
    files_df = spark.createDataFrame(
        records, "file_path string, region string, content binary"
    )
    scanned_df = scan_workbooks(files_df, only_column)
    assert Counter(
        rows(scanned_df.select("file_path", "outcome", "sheet_row", "cell_text"))
    ) == {
        ("damaged", "unreadable", None, None): 1,
        ("whole", "loaded", None, None): 1,
        **{
            ("whole", None, row, text): 1 for row, text in enumerate(texts[1:], start=2)
        },
    }
