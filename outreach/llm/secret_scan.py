"""Credential detection and masking, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean query on a trigram index, and the regex runs only on
texts that match the query. A rule with no required trigrams runs on every text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.llm import trigram_index
from outreach.llm.documents import to_keyed_rows, row_key, restore_documents
from outreach.llm.tasks import Stages

MASK = "[SECRET]"

Measure = Callable[[Column], Column]


class SecretRule(NamedTuple):
    """A Java regex whose `group` captures the secret and must end where the match ends.

    The pattern must not match the empty string. Matches are leftmost and non-overlapping. Those
    with a secret shorter than `min_length` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return doc_id and `spans` for each row, with spans sorted by start and then by rule order.

    A span holds the kind, start and end of a match, and the secret_start of the secret within it.
    Offsets are zero-based code points, with an exclusive end. Spans of different kinds may overlap.
    A null or empty text has no spans. Each row gets the spans of its own text, even if its id is
    null or duplicated, and other columns are ignored. `index` may be a stored `build_index` result
    for the same documents; otherwise the trigrams required by the rules are indexed first.
    """
    span = F.struct("start", "rule", "kind", "end", "secret_start")
    by_text = _find_spans(docs, rules, index, F.length).groupBy("key")
    span_lookup = Stages(docs.sparkSession).lookup(
        by_text.agg(F.collect_list(span).alias("spans"))
    )
    spans = F.transform(F.sort_array("spans"), lambda span: span.dropFields("rule"))
    rows = docs.select(row_key().alias("key")).join(span_lookup, "key", "left")
    return rows.select("key.doc_id", F.coalesce(spans, F.array()).alias("spans"))


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each secret detected by `find_secrets` with `mask`, keeping all rows and columns.

    Overlapping or adjacent secrets share one mask. A null text stays null, and n_chars is
    recomputed. In texts containing a secret, invalid UTF-8 bytes become replacement characters.
    """
    window = Window.partitionBy("key").orderBy("secret_start", "rule")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("secret_start")
    )
    starts_new_mask = F.isnull("covered") | (F.col("covered") < F.col("secret_start"))
    gaps = F.sort_array(F.collect_list(F.when(starts_new_mask, gap)))
    spans = _find_spans(docs, rules, None, F.octet_length).withColumn(
        "covered", prev_max_end
    )
    gaps_by_key = spans.groupBy("key").agg(
        gaps.alias("gaps"), F.max("end").alias("last")
    )

    def apply_mask(data: Column) -> Column:
        parts = F.transform(
            "gaps", lambda g: F.substr(data, g.start + 1, g.secret_start - g.start)
        )
        all_parts = F.array_append(parts, F.substr(data, F.col("last") + 1))
        return F.array_join(all_parts.cast("array<string>"), mask)

    # Slicing bytes avoids a scan to each offset. As a lambda argument, they are copied only once.
    text = F.col("row.text")
    masked = F.transform(F.array(F.make_valid_utf8(text).cast("binary")), apply_mask)[0]
    rows = to_keyed_rows(docs).join(
        Stages(docs.sparkSession).lookup(gaps_by_key), "key", "left"
    )
    return restore_documents(rows, F.when(F.isnull("gaps"), text).otherwise(masked))


def _find_spans(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    measure: Measure,
) -> DataFrame:
    """Return one row per match, with offsets from a running sum of match and gap lengths."""
    if not rules:
        raise ValueError("at least one rule is needed")
    texts, is_candidate = _find_candidates(docs, rules, index)
    by_rule = F.array(*map(partial(_measure_matches, measure), rules, is_candidate))
    matches = (
        texts.select("key", F.posexplode(by_rule).alias("rule", "matches"))
        .select("key", "rule", F.posexplode("matches").alias("number", "match"))
        .select("key", "rule", "number", "match.*")
        .distinct()
    )
    window = Window.partitionBy("key", "rule").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(window).cast("int")
    return (
        matches.withColumn("end", end)
        .filter("secret IS NOT NULL")
        .select(
            "key",
            "rule",
            F.lit([rule.kind for rule in rules])[F.col("rule")].alias("kind"),
            (F.col("end") - F.col("length")).alias("start"),
            "end",
            (F.col("end") - F.col("secret")).alias("secret_start"),
        )
    )


def _find_candidates(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> tuple[DataFrame, list[Column]]:
    """Return the (key, text) rows and a trigram prefilter predicate for each rule."""
    queries = [trigram_index.trigram_query(rule.pattern) for rule in rules]
    indexable = [query for query in queries if query != trigram_index.MATCH_ALL]
    bitmap_cols = trigram_index.bitmap_block(), trigram_index.bitmap_bit()
    texts = docs.select(row_key().alias("key"), "text", *bitmap_cols)
    if indexable:
        if index is None:
            index = trigram_index.build_index(
                docs, {t for q in indexable for t in q.trigrams()}
            )
        bitmaps = trigram_index.candidate_bitmaps(index, indexable)
        texts = texts.join(Stages(docs.sparkSession).lookup(bitmaps), "block", "left")

    def matches_query(query: trigram_index.Query) -> Column:
        if query not in indexable:
            return F.lit(True)
        return F.col("bitmaps")[indexable.index(query)].bitwiseAND(F.col("bit")) != 0

    return texts, [matches_query(query) for query in queries]


def _measure_matches(
    measure: Measure, rule: SecretRule, is_candidate: Column
) -> Column:
    """Return the lengths of each match, its preceding gap and its secret (null if too short).

    The result is null for texts with no match.
    """

    def lengths(parts: Column, min_length: int = 0) -> Column:
        return F.transform(
            parts, lambda part: F.when(F.length(part) >= min_length, measure(part))
        )

    text = F.make_valid_utf8("text")
    pattern = F.lit(rule.pattern)
    match_lengths = F.arrays_zip(
        lengths(F.split(text, pattern)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, 0)).alias("length"),
        lengths(F.regexp_extract_all(text, pattern, rule.group), rule.min_length).alias(
            "secret"
        ),
    )
    return F.when(
        is_candidate, F.when(F.col("text").rlike(rule.pattern), match_lengths)
    )
