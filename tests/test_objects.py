from outreach.plans.target_lists import load_object_lists, load_object_texts
from outreach.sources.objects import read_objects
from tests.support.compare import rows
from tests.support.tables import make_dataframe

# Bodies containing the byte 0xFF are deliberately invalid UTF-8.
OBJECTS = {
    "a+b 50%.csv": b"\xef\xbb\xbfEXID;LANG\r\n007;FR\r\n\r\n8\r\nx;NL\r\n9;FR;moved\n7.0;",
    "deep/empty note.txt": b"",
    "deep/er/latin.csv": b"EXID;LANG\n1;\xff\n",
    "note.txt": b" two\nlines\xff",
}


def stored(spark):
    return make_dataframe(
        spark,
        "text_objects",
        [{"object_key": k, "body": v} for k, v in OBJECTS.items()],
    )


def test_reads_entire_bucket_including_empty_objects(spark, tmp_path):
    for key, body in OBJECTS.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(body)
    expected = [(f"file:{tmp_path}/{key}", body) for key, body in OBJECTS.items()]
    objects_df = read_objects(spark, str(tmp_path))
    assert rows(objects_df) == expected
    assert "LocalRelation" not in objects_df._jdf.queryExecution().analyzed().toString()


def test_texts_round_trip_and_undecodable_objects_are_reported(spark, output):
    texts = {
        key: text for key, text, _ in rows(load_object_texts(stored(spark), output))
    }
    undecodable_keys = [
        key for key, _ in rows(spark.read.parquet(f"{output}/undecodable_objects"))
    ]
    assert undecodable_keys == ["deep/er/latin.csv", "note.txt"]
    for key, body in OBJECTS.items():
        assert texts[key] == (None if key in undecodable_keys else body.decode())


def test_malformed_lines_are_quarantined_with_line_number_and_reason(spark, output):
    assert rows(load_object_lists(stored(spark), output)) == [
        ("7", 2, 1, "a+b 50%.csv")
    ]
    assert rows(spark.read.parquet(f"{output}/list_lines")) == [
        ("a+b 50%.csv", 2, "7", "FR"),
        ("a+b 50%.csv", 7, "7", ""),
    ]
    assert rows(spark.read.parquet(f"{output}/quarantined_lines")) == [
        ("a+b 50%.csv", 4, "8", "field_count"),
        ("a+b 50%.csv", 5, "x;NL", "bad_id"),
        ("a+b 50%.csv", 6, "9;FR;moved", "field_count"),
        ("deep/er/latin.csv", None, None, "not_utf8"),
    ]
