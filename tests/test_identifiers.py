import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outreach.functions.identifiers import (
    WHITE_SPACE,
    clean_id,
    strict_id,
    strip_white_space,
)
from outreach.operators.frames import build_dimension_grid
from tests.support.compare import reference_clean_id

# Maps each raw ID to its expected (lenient, strict) parsed values.
ID_FORMAT_CASES = {
    "123": ("123", "123"),
    "  00123 ": ("123", "123"),
    "+123": ("123", "123"),
    "\t123\r\n": ("123", "123"),
    "123\n": ("123", "123"),
    "123\N{NO-BREAK SPACE}": ("123", "123"),
    "123.0": ("123", None),
    "123.9": ("123", None),
    "123.": ("123", None),
    ".5": ("0", None),
    "-5.5": ("-5", None),
    "-0.5": ("0", None),
    "-0": ("0", "0"),
    "1.23e2": ("123", None),
    "12345E-2": ("123", None),
    "0." + "9" * 60: ("0", None),
    "7." + "9" * 20: ("7", None),
    "9" * 3000 + "e-2990": ("9" * 10, None),
    "-9223372036854775808." + "9" * 30: ("-9223372036854775808", None),
    "1e-999999999": ("0", None),
    "0" * 500 + "7": ("7", "7"),
    "0." + "0" * 300 + "7e301": ("7", None),
    "0e" + "9" * 400: ("0", None),
    "1e-" + "9" * 400: ("0", None),
    "9007199254740993": ("9007199254740993", "9007199254740993"),
    "9223372036854775807.9": ("9223372036854775807", None),
    "-9223372036854775808": ("-9223372036854775808", "-9223372036854775808"),
}
INVALID_IDS = [
    *(
        None,
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "1.2.3",
        "1 2",
        "1,234",
        "123d",
        "NaN",
        "inf",
        "0x1F",
    ),
    *(
        "9223372036854775808",
        "1e19",
        "1e" + "9" * 400,
        "\x00123",
        "\N{FULLWIDTH DIGIT ONE}",
    ),
    *("1e2147483647", "9" * 19 + ".9", "9999999999999998000"),
]


def run_id_cleaning(spark, raw_ids):
    text_col = F.col("text")
    result_df = build_dimension_grid(spark, "text string", raw_ids).select(
        text_col, clean_id(text_col), strict_id(text_col)
    )
    return {raw: (lenient, strict) for raw, lenient, strict in result_df.collect()}


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_known_id_formats(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = ID_FORMAT_CASES | dict.fromkeys(INVALID_IDS, (None, None))
    assert run_id_cleaning(session, expected) == expected


NUMBER_LIKE = st.from_regex(
    r"\s?[+-]?[0-9]{0,21}(\.[0-9]{0,21})?([eE][+-]?[0-9]{1,2})?\s?", fullmatch=True
) | st.text("019+-.eE \t,x", max_size=8)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(NUMBER_LIKE, min_size=40, max_size=80))
def test_clean_id_matches_exact_arithmetic_and_is_idempotent(spark, texts):
    expected = {text: reference_clean_id(text) for text in texts}
    expected |= {value: value for value in expected.values()}
    assert {
        text: ids[0] for text, ids in run_id_cleaning(spark, expected).items()
    } == expected


def test_stripping_and_parsing_handle_whitespace_consistently(spark):
    text_col = F.col("text")
    padded_df = build_dimension_grid(
        spark, "text string", [f"{space}7{space}" for space in WHITE_SPACE]
    )
    assert set(
        padded_df.select(strip_white_space(text_col), clean_id(text_col)).collect()
    ) == {("7", "7")}
