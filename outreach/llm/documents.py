"""Word tokenization and row keys for document tables with arbitrary extra columns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.arrays import offsets

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he his in is it not of on or she that the
    they this to was we were which will with you
    als auch auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def row_key() -> Column:
    """Build a composite join key of doc_id and text hash, usable with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a `row` struct alongside its `key` to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), row_key().alias("key"))


def restore_documents(keyed_rows: DataFrame, text: Column) -> DataFrame:
    """Flatten keyed rows into documents, replacing the text and recomputing n_chars if present."""
    docs = keyed_rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


class HashedWords(NamedTuple):
    """Dictionary-encoded words: `positions` indexes into `hashes`, the distinct words' hashes."""

    lengths: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Tokenize like `words`, lowercase ASCII letters and hash each word. Null text has no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    word_counts = np.diff(
        offsets(is_word.to_numpy(zero_copy_only=False))[tokens.offsets]
    )
    encoded = tokens.values.filter(is_word).cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return HashedWords(word_counts, encoded.indices.to_numpy(), hashes.view(np.int64))
