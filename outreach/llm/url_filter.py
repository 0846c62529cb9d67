"""URL filtering with allowlist and blocklist rules, falling back to a trained model."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.url_model import UrlModel, extract_host, extract_path

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, adult, pharma spam, advertising and link-farm sites.
SPAM_WORDS = tuple(
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a lower-case host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    max_probability: float = 0.5,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and block_probability per (page_id, url) row.

    The longest matching rule applies, with ties broken by list order. If no rule matches, the page
    is blocked when the model's probability exceeds `max_probability`. A url that is null or has
    no `://` gets an empty host and path, and falls back to the model. Rows are evaluated
    independently, regardless of id, and other columns are ignored.
    """
    url = F.col("url")
    scored = model.score(pages.select("page_id", "url"))
    model_verdict = F.when(
        F.col("block_probability") > max_probability, BLOCK
    ).otherwise(ALLOW)
    return (
        scored.withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("fit", _longest_matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("fit.name").alias("rule"),
            F.coalesce("fit.verdict", model_verdict).alias("verdict"),
            "block_probability",
        )
    )


def label_urls_from_lists(
    pages: DataFrame, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weakly labelled (url, blocked) training examples from an unlabelled crawl.

    A url is labelled blocked if its matching rule blocks it or its host contains a spam word as a
    whole word. All other URLs are negative examples. The lists are not model inputs, so the model
    learns the lexical patterns of listed URLs.
    """
    host = extract_host(F.col("url"))
    path = extract_path(F.col("url"))
    is_spam = host.rlike(
        "|".join(rf"(?<![a-z]){re.escape(w)}(?![a-z])" for w in spam_words)
    )
    is_listed = _longest_matching_rule(host, path, rules)["verdict"].eqNullSafe(BLOCK)
    return pages.select(
        "url", (is_listed | is_spam if spam_words else is_listed).alias("blocked")
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""

    def match_rule(rule: UrlRule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the verdict of {rule.name} is neither {ALLOW} nor {BLOCK}"
            )
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        decision = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & path.startswith(rule.path), decision)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, longest_first), no_match)
