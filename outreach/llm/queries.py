"""Queries that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm.bpe import Vocabulary, decode_documents, encode_documents
from outreach.llm.embedding_dedup import find_embedding_groups
from outreach.llm.html_text import extract_main_text
from outreach.llm.jaccard_join import find_jaccard_groups
from outreach.llm.language_model import score_corpus
from outreach.llm.line_dedup import dedup_lines
from outreach.llm.packing import pack_documents
from outreach.llm.quality import score_document_quality
from outreach.llm.secret_scan import BASE_RULES, find_secrets
from outreach.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    label_urls_from_lists,
)
from outreach.llm.url_model import UrlModel

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus.

    One row per doc_id. `held_out` marks the seventh excluded from training, `score` is the log10
    probability, and `base_score` is the log10 probability under a unigram baseline.
    """
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    return score_corpus(read_table(spark, data_dir, "documents"), ~is_held_out).select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings linked by a cosine similarity of at least 0.95.

    One row per vec_id, with n_links, component_id, whether it is kept, and the audited recall.
    """
    return find_embedding_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 1,024 to 8,192 words.

    One row per chunk: doc_id, token_start, n_tokens, sequence_id, offset and capacity.
    """
    return pack_documents(read_table(spark, data_dir, "documents"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.9.

    Uses three-word shingles. One row per doc_id, with n_shingles, component_id and n_links.
    """
    groups = find_jaccard_groups(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate.

    One row per page_id, with url, text and n_chars.
    """
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, along with the main signals.

    One row per doc_id, with base_failed, kept and the posterior probability `quality`.
    """
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_document_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and of their decoded bytes.

    One row per doc_id, with n_tokens, ids_sha256 and decoded_sha256. The vocabulary is read from
    `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Vocabulary.from_file(os.path.join(vocabulary_dir, VOCABULARY_FILE))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    serialized_ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by URL rule, falling back to a tree model trained on the allow/block lists.

    One row per page_id, with host, path, rule, verdict and block_probability.
    """
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(
        pages, URL_RULES, UrlModel.fit(label_urls_from_lists(pages, URL_RULES))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document.

    One row per doc_id, with all `spans` as kind:start:end, plus counts and a digest of the spans
    matched by the three base rules.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document.

    One row per doc_id, with the remaining text, n_lines, n_removed_lines and n_removed_chars.
    """
    return dedup_lines(read_table(spark, data_dir, "documents"))
