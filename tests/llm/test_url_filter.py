"""All URLs in these tests are synthetic."""

import random

import pyarrow as pa
import pytest

from outreach.llm import queries, queries_sql
from outreach.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from outreach.llm.url_model import FEATURES, UrlModel
from outreach.operators.frames import create_literal_df
from tests.llm.support import (
    read_sample_table,
    run_duckdb_query,
    stored,
    with_clashing_columns,
)
from tests.support.compare import assert_same_table, rows

LABELLED = "url string, blocked boolean"
PAGES = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "HTTP://WWW.Example.NET/en/x?a=://b",
    "http://example.net/EN/",
    "http://example.net",
    "http://example.net?x=/en/",
    "http://badexample.net/en/#top",
    "http://example.com:80/de/",
    "://ÉÄ.ORG/fr/\n😀",
    "http://planet/" + "long/" * 20_000,
]


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlModel.fit(create_literal_df(spark, [], LABELLED))


def test_features_match_hand_computed_values(spark, untrained):
    urls = create_literal_df(
        spark, [(1, "x://a-1.b.org/p/q.html?a=1&b#c?d&e"), (2, "aabc")], PAGES
    )
    full, short = (
        untrained.with_features(urls).sort("page_id").select(*FEATURES).collect()
    )
    assert full[:7] == (34, 9, 3, 1, 2, 2 / 34, 1 / 9) and full[8:] == (2, 3, 0, 0.5, 4)
    assert short.entropy == pytest.approx(1.5)


def test_model_trained_on_bounded_sample_classifies_held_out_urls(spark):
    rng = random.Random(1)

    def make_example():
        is_deep, has_spam_tld, has_digits = (
            rng.random() < prob for prob in (0.5, 0.5, 0.2)
        )
        host = f"{'s' * rng.randint(3, 30)}{rng.randrange(10**6) if has_digits else ''}"
        path = "/".join("p" * rng.randint(1, 9) for _ in range(5 if is_deep else 1))
        url = f"http://{host}.{'top' if has_spam_tld else 'org'}/{path}"
        return url, has_digits or (is_deep and has_spam_tld)

    train_rows = [make_example() for _ in range(3000)] + [
        (None, True),
        ("http://a.org/", None),
    ]
    model = UrlModel.fit(
        create_literal_df(spark, train_rows, LABELLED), trees=5, training_rows=600
    )
    scored = model.score(
        create_literal_df(spark, [make_example() for _ in range(500)], LABELLED)
    )
    assert scored.filter("blocked = (block_probability > 0.5)").count() >= 490
    assert "UDF" not in scored._jdf.queryExecution().executedPlan().toString()


def test_filter_handles_rule_ties_and_edge_case_rows(spark, untrained):
    rules = [
        UrlRule(BLOCK, "org", "/ab"),
        UrlRule(ALLOW, "a.org"),
        UrlRule(ALLOW, "org", "/abc"),
    ]
    input_rows = [(None, None), *[(1, "x://a.org/ab")] * 2, (2, "x://a.org/abc")]
    pages = with_clashing_columns(create_literal_df(spark, input_rows, PAGES))
    assert rows(filter_urls(pages, rules, untrained)) == [
        (None, "", "", None, ALLOW, 0.5),
        *[(1, "a.org", "/ab", "org/ab", BLOCK, 0.5)] * 2,
        (2, "a.org", "/abc", "org/abc", ALLOW, 0.5),
    ]
    assert filter_urls(create_literal_df(spark, [], PAGES), [], untrained).isEmpty()


def test_url_verdicts_matches_sql_and_blocks_spam_hosts(spark, sample_dir, tmp_path):
    urls = [*read_sample_table(sample_dir, "pages")["url"].to_pylist(), *EDGE_CASE_URLS]
    pages = pa.table({"page_id": range(len(urls)), "url": urls})
    result = queries.url_verdicts(spark, stored(tmp_path, pages=pages)).toArrow()
    expected = run_duckdb_query(queries_sql.URL_RULE_MATCHES, pages=pages)
    assert_same_table(result.select(range(4)), expected)
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for _, host, _, rule, verdict, _ in rows(result)[: -len(EDGE_CASE_URLS)]:
        assert verdict == verdict_by_rule.get(rule, BLOCK if "-" in host else ALLOW)
