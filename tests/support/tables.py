"""Helpers for building input tables from a few synthetic rows."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from outreach.queries.run import SAMPLE_RUN
from outreach.sources import tables

SETTINGS = SAMPLE_RUN.settings
RUN_DATE = SAMPLE_RUN.run_date
PERIOD = SAMPLE_RUN.period
TABLES = {t.name: t for t in vars(tables).values() if isinstance(t, tables.Table)}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(name, rows):
    """Build the named table from dicts. row_seq defaults to the row index, other fields to null."""
    schema = pa.schema(
        [(c, _ARROW_TYPES[dtype]) for c, dtype in TABLES[name].columns.items()]
    )
    return pa.Table.from_pylist(
        [{"row_seq": i, **row} for i, row in enumerate(rows)], schema
    )


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name].schema)


def write_tables(data_dir, **rows_by_table):
    """Write all tables to `data_dir` as Parquet, empty where no rows are given."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def at(iso_timestamp):
    return iso_timestamp and datetime.fromisoformat(iso_timestamp)


def member(member_id, **changes):
    """Build a current record for a Brussels member who is due in the sample run."""
    return {
        "member_id": member_id,
        "province": 10,
        "birth_ymd": 19600410,
        "end_ymd": 99991231,
        "status": "A",
        "status_ymd": 20000101,
        "member_class": "B",
        **changes,
    }


def document(document_id, beneficiary_id, read=None, received="2026-04-10", **changes):
    """Build a digital reminder with a delivered notification, unread unless given a `read` time."""
    return {
        "document_id": document_id,
        "beneficiary_id": beneficiary_id,
        "org": "ORG1",
        "is_read": int(read is not None),
        "channel": "inbox",
        "read_at": at(read),
        "received_at": at(received),
        "doc_name": "REMIND_2604_FR",
        "notify_status": "DELIVERED",
        **changes,
    }


def make_change_record(change_seq, inbox_row, is_deleted=0):
    """Build a CDC record that sets a document's state to `inbox_row`."""
    return inbox_row | {
        "change_seq": change_seq,
        "is_deleted": is_deleted,
        "beneficiary_pieces": list(inbox_row["beneficiary_id"]),
    }
