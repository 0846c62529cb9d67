import base64
import hashlib
import os
import random
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from outreach.llm import queries
from outreach.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from outreach.operators.frames import create_literal_df
from tests.llm.support import documents, with_clashing_columns
from tests.support.compare import rows


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.from_file(path)


@pytest.fixture(scope="module")
def library(path):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("ab 'sl\n\t1é\x1c\xa0"), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_splitting_matches_tiktoken(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(code)}'s" for code in chunk)
        for chunk in batched(code_points, 1000)
    ]
    assert vocabulary.encode(
        pa.array(texts)
    ).to_pylist() == library.encode_ordinary_batch(texts)


def test_long_pieces_with_tied_ranks_match_tiktoken(vocabulary, library):
    texts = [
        "a" * 40_001,
        " " * 3000,
        "".join(random.Random(1).choices("abé漢", k=5000)),
    ]
    assert vocabulary.encode(
        pa.array(texts)
    ).to_pylist() == library.encode_ordinary_batch(texts)


def test_merges_leftmost_lowest_rank_pair_first_and_preserves_whole_tokens():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 300,
        b"ab": 256,
        b"xyz": 400,
    }
    ids = Vocabulary(ranks).encode(pa.array(["aaa", "aab", "xyz", "xyzz"]))
    assert ids.to_pylist() == [[300, 97], [97, 256], [400], list(b"xyzz")]
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_encode_and_decode_handle_edge_case_rows(spark, vocabulary, library):
    texts = [(None, None), (1, ""), (2, "<|endoftext|>"), (2, "<|endoftext|>")]
    encoded = encode_documents(
        with_clashing_columns(documents(spark, texts)), vocabulary
    )
    assert rows(encoded) == [
        (i, library.encode_ordinary(text or "")) for i, text in texts
    ]
    assert encode_documents(documents(spark, []), vocabulary).isEmpty()

    token_rows = enumerate([None, [], [-1], [10**6], [0, None], [0]])
    ids = create_literal_df(spark, token_rows, "doc_id bigint, token_ids array<int>")
    decoded = [row[2] for row in rows(decode_documents(ids, vocabulary))]
    assert decoded == [None, b"", None, None, None, b"!"]


def test_round_trip_query_digests_match_tiktoken(spark, corpus, corpus_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text or "")
        payloads = ",".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(item.encode()).hexdigest() for item in payloads),
        )

    actual = rows(queries.token_round_trip(spark, corpus_dir))
    assert actual == [build_expected_row(**row) for row in corpus.to_pylist()]
