import pytest

from outreach.llm.__main__ import QUERIES, main


def test_query_writes_output_table(spark, sample_dir, output):
    main(["page_texts", "--data", sample_dir, "--output", output])
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    assert spark.read.parquet(f"{output}/page_texts").count() == pages.count()


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)
