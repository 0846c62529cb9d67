"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.identifiers import concat_id_parts
from outreach.session import run_concurrently


class SchemaError(ValueError):
    """Raised when an input is missing a declared column."""


@dataclass(frozen=True)
class Table:
    """An input table's name and the column types that jobs can rely on."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path, which may be a single file or a directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.conform(spark.read.parquet(self.path(data_dir)))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns of `df`, matching names case-insensitively."""
        actual = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
        missing = [name for name in self.columns if name not in actual]
        if missing:
            raise SchemaError(f"{self.name} lacks the columns: {', '.join(missing)}")
        if df.dtypes == list(self.columns.items()):
            return df
        return df.select(
            *(
                _cast_column(*actual[name], dtype).alias(name)
                for name, dtype in self.columns.items()
            )
        )


def _cast_column(name: str, source_type: str, kind: str) -> Column:
    """Cast a column from `source_type` to its declared type, `kind`.

    A string stored as an array of parts, as some databases export ids, is concatenated. A province,
    flag or packed date stored as a string becomes null unless it is a whole decimal number, and
    null fails every rule.
    """
    if kind == "string" and source_type.startswith("array"):
        return concat_id_parts(name)
    if kind == "int" and source_type == "string":
        number = F.col(name).try_cast("decimal(38, 18)")
        return F.when(number == F.floor(number), number.try_cast(kind))
    return F.col(name).cast(kind)


_DOCUMENT_STATE = {
    "org": "string",
    "is_read": "int",
    "channel": "string",
    "read_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "doc_name": "string",
    "notify_status": "string",
}

MEMBERS = Table(
    "members",
    {
        "row_seq": "bigint",
        "member_id": "string",
        "province": "int",
        "birth_ymd": "int",
        "end_ymd": "int",
        "status": "string",
        "status_ymd": "int",
        "member_class": "string",
    },
)
COVERAGE = Table(
    "coverage", {"row_seq": "bigint", "member_id": "string", "coverage_code": "string"}
)
SIGNALS = Table(
    "signals", {"target_id": "string", "signal_id": "string", "inactive": "int"}
)
POPULATION = Table(
    "population", {"raw_id": "string", "region": "string", "source_file": "string"}
)
INBOX = Table(
    "inbox", {"document_id": "bigint", "beneficiary_id": "string", **_DOCUMENT_STATE}
)
INBOX_CHANGES = Table(
    "inbox_changes",
    {
        "change_seq": "bigint",
        "document_id": "bigint",
        "is_deleted": "int",
        "beneficiary_pieces": "array<string>",
        **_DOCUMENT_STATE,
    },
)
WORKBOOKS = Table(
    "workbooks", {"file_path": "string", "region": "string", "content": "binary"}
)
TEXT_OBJECTS = Table("text_objects", {"object_key": "string", "body": "binary"})
SENT_LISTS = Table(
    "sent_lists",
    {
        "campaign_month": "date",
        "region": "string",
        "channel": "string",
        "member_id": "string",
    },
)
SCREENINGS = Table(
    "screenings", {"report_id": "bigint", "member_id": "string", "test_date": "date"}
)


@dataclass(frozen=True)
class CampaignInputs:
    """The five input tables used to build a month's send lists."""

    members: DataFrame
    coverage: DataFrame
    signals: DataFrame
    population: DataFrame
    inbox: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, **given: DataFrame
    ) -> CampaignInputs:
        """Read each table from `data_dir`, unless a DataFrame in `given` overrides it."""
        loaders = (
            (
                partial(table.conform, given[table.name])
                if table.name in given
                else partial(table.read, spark, data_dir)
            )
            for table in (MEMBERS, COVERAGE, SIGNALS, POPULATION, INBOX)
        )
        return cls(*run_concurrently(spark, *loaders))

    @property
    def spark(self) -> SparkSession:
        return self.members.sparkSession
