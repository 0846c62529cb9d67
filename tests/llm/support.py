"""Synthetic documents and simple reference implementations for testing the corpus operators."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq

from outreach.operators.frames import create_literal_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_STOP_WORDS = "the of and to in is that for with as".split()

# Edge cases for tokenization, lowercasing and code point counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  TWO",
    "ÉCOLE école İ ß\u00a0joined\u2003words \x1c\x85 \x00",
    "😀 e\u0301 漢字 😀 e\u0301 漢字\n\n😀\n😀",
]


def generate_text(seed, num_words=80):
    """Generate random sentences in which word trigrams are unlikely to repeat."""
    rng = random.Random(seed)

    def generate_word(position):
        if position % 3 == 0:
            return rng.choice(_STOP_WORDS)
        letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        return letters + "." * (position % 12 == 11)

    return " ".join(map(generate_word, range(num_words)))


def replace_words(text, seed, num_replacements):
    """Replace `num_replacements` randomly chosen words in `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame from (doc_id, text) pairs, or from texts with ids numbered from 0."""
    pairs = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    return create_literal_df(spark, pairs, "doc_id bigint, text string")


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' intermediate columns."""
    names = """row key node count hash lines words cell shard block size quality kept spans digest
        root goes gaps last host path rule suffix label features n_tokens total token_ids vector"""
    return df.selectExpr("*", *(f"'x' AS `{name}`" for name in [*names.split(), "a.b"]))


def lower_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def find_connected_components(ids, has_edge):
    """Return each node's degree and the smallest id in its connected component."""
    nodes = range(len(ids))
    neighbors = [[j for j in nodes if j != i and has_edge(i, j)] for i in nodes]
    component_ids = {}
    for start in sorted(nodes, key=ids.__getitem__):
        stack = [start]
        while stack:
            if (i := stack.pop()) not in component_ids:
                component_ids[i] = ids[start]
                stack += neighbors[i]
    return [(len(neighbors[i]), component_ids[i]) for i in nodes]


def read_sample_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def stored(data_dir, **tables):
    """Write Arrow tables to `data_dir` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_duckdb_query(sql, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
