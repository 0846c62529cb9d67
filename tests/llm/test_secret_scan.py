"""All credentials in these tests are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outreach.llm import queries
from outreach.llm.secret_scan import RULES, SecretRule, find_secrets, mask_secrets
from outreach.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    candidate_bitmaps,
    trigram_query,
)
from tests.llm.support import documents, stored, with_clashing_columns
from tests.support.compare import rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "abc", "Bca", "[ab]", "[^a]", ".", r"\b", "(?=ab)", "(?!abc)"]
    ),
    lambda inner: (
        st.builds("{}{}".format, inner, inner)
        | st.builds("({}|{})".format, inner, inner)
        | st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{0,2}"])
        )
    ),
    max_leaves=6,
)


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


@settings(deadline=None, max_examples=500)
@given(PATTERNS, st.lists(st.text("abcB ", max_size=9), min_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = trigram_query(pattern)
    assert all(matches_query(query, text) for text in texts if re.search(pattern, text))


def test_only_rules_without_required_trigrams_fall_back_to_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert trigram_query("(?i)API_?key").trigrams() == set(
        "api pi_ i_k _ke key pik ike".split()
    )
    for java_only_pattern in (
        r"\p{L}abc",
        "abc[x[yz]]",
        "abc[a-z&&x]",
        r"\Qa.c\E",
        r"a\vbc",
    ):
        assert trigram_query(java_only_pattern) == MATCH_ALL


def test_saved_index_returns_candidates_and_supports_custom_rules(spark, output):
    docs_df = documents(
        spark, [(-1, "é PIN=1"), (3, "pin in="), (4, "pin"), (70, "none")]
    )
    build_index(docs_df).write.parquet(output)
    index_df = spark.read.parquet(output)
    rule = SecretRule("pin", r"PIN=(\d+)", group=1)
    candidates_df = candidate_bitmaps(index_df, [trigram_query(rule.pattern)])
    assert rows(candidates_df) == [(-1, [-(2**63)]), (0, [1 << 3])]
    spans_df = find_secrets(docs_df, [rule], index_df).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert rows(spans_df) == [(-1, 2, "pin", 7, 6)]


def test_query_matches_reference_regex_scan(spark, corpus, tmp_path):
    def build_expected_row(doc_id, text):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, is_valid) in enumerate(REFERENCE_RULES)
            for match in filter(is_valid, re.finditer(pattern, text or ""))
        )
        serialized_spans = ",".join(span[2] for span in spans)
        counts = (
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rng = random.Random(1)
    fragments = [*"=: \"'\n😀é", "ToKen", "api_key", "ſecret", "abcde"]
    fragments += [HEX, HEX[:23], ACCESS, ACCESS[:19]]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [
        "token: token: abcdefgh",
        f"é {HEX}" * 20_000,
        *corpus["text"].to_pylist(),
    ]
    input_dir = stored(
        tmp_path, documents=pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    assert rows(queries.secret_spans(spark, input_dir)) == [
        build_expected_row(*row) for row in enumerate(texts)
    ]


def test_masks_only_known_secret_formats(spark):
    secrets = [
        "ghp_" + "Z" * 36,
        "xoxb-" + "Z" * 12,
        "sk_live_" + "Z" * 24,
        "AIza" + "Z" * 35,
        ".".join(["eyJ" + "Z" * 10] * 3),
        "-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----",
        ACCESS + HEX[10:] + HEX,
    ]
    expected_by_input = {f"é {secret} 😀": "é [SECRET] 😀" for secret in secrets} | {
        f'token = "{HEX}" and {HEX}': 'token = "[SECRET]" and [SECRET]',
        f"{HEX} Bearer {'Z' * 20}": "[SECRET] Bearer [SECRET]",
        "db://me:made-up@host.example": "db://me:[SECRET]@host.example",
        "a token of thanks, password: short": "a token of thanks, password: short",
    }
    masked_df = mask_secrets(
        documents(spark, expected_by_input).selectExpr("*", "0L AS n_chars")
    )
    assert rows(masked_df) == [
        (i, text, len(text)) for i, text in enumerate(expected_by_input.values())
    ]


def test_masks_very_long_text_with_many_secrets(spark):
    text = "\n".join(f"é token=made-up-{number}" for number in range(100_000))
    assert rows(mask_secrets(documents(spark, [text]))) == [
        (0, "\n".join(["é token=[SECRET]"] * 100_000))
    ]


def test_invalid_utf8_does_not_shift_mask_offsets(spark):
    text_expr = f"concat(string(unhex('FFE282')), ' {HEX} end') AS text"
    masked_df = mask_secrets(spark.range(1).selectExpr("id AS doc_id", text_expr))
    assert rows(masked_df) == [(0, "\ufffd\ufffd [SECRET] end")]


@pytest.mark.parametrize(
    "odd", [[], [(None, None), (None, HEX), (1, ""), (1, HEX), (1, HEX)]]
)
def test_handles_edge_case_rows(spark, odd):
    docs_df = with_clashing_columns(documents(spark, odd))
    masked_df = mask_secrets(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert rows(masked_df.select("doc_id", "text")) == [
        (i, text and "[SECRET]") for i, text in odd
    ]
    span_counts_df = find_secrets(docs_df).selectExpr("doc_id", "size(spans)")
    assert rows(span_counts_df) == [(i, int(bool(text))) for i, text in odd]
