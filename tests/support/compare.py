"""Independent reference implementations and helpers for comparing results."""

import importlib
import math
import re
import unicodedata
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa

_WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c).startswith("Z")
)


def reference_clean_id(raw_id):
    """Normalize an ID using exact arithmetic in Python, returning None if it is invalid."""
    stripped = (raw_id or "").strip(_WHITE_SPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped):
        return None
    mantissa, _, exponent = stripped.lower().partition("e")
    max_exp = len(mantissa) + 20
    number = int(
        Fraction(mantissa)
        * Fraction(10) ** max(-max_exp, min(max_exp, int(exponent or 0)))
    )
    return str(number) if -(2**63) <= number < 2**63 else None


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def get_expected_sql(query):
    """Return a query's reference SQL from its companion `_sql` module, or None."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and comparing floats to 9 digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same_value(a, b):
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
