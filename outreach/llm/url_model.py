"""Gradient-boosted tree classifier on lexical URL features, evaluated as a SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.tasks import Stages

TRAINING_ROWS = 50_000
FEATURES = (
    "url_length",
    "host_length",
    "host_depth",
    "host_hyphens",
    "path_depth",
    "digit_ratio",
    "host_digit_ratio",
    "entropy",
    "parameters",
    "suffix_length",
    "suffix_share",
    "suffix_block_rate",
    "extension_length",
)

# Prior weight, in examples, for smoothing each suffix's block rate towards the overall rate.
_SUFFIX_PRIOR = 20
_TRAINING_PARTITIONS = 4


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lower-casing ASCII letters."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble compiled to SQL for the log-odds of blocking, with host suffix statistics."""

    log_odds: str
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        trees: int = 12,
        max_depth: int = 4,
        training_rows: int = TRAINING_ROWS,
    ) -> UrlModel:
        """Train on (url, blocked) rows, dropping those with a null in either column.

        Suffix statistics use all distinct rows. The trees train on a hash-based sample of at most
        `training_rows`. If either class is missing, every URL gets the smoothed block rate.
        """
        spark = labelled_urls.sparkSession
        with Stages(spark) as stages:
            examples = labelled_urls.select(
                "url", F.col("blocked").cast("int").alias("label")
            )
            examples = stages.store(examples.dropna().distinct())
            n_rows, n_blocked = examples.agg(
                F.count("*"), F.count_if(F.col("label") == 1)
            ).first()
            base_rate = (n_blocked + 1) / (n_rows + 2)
            smoothed = (F.sum("label") + _SUFFIX_PRIOR * base_rate) / (
                F.count("*") + _SUFFIX_PRIOR
            )
            suffixes = examples.groupBy(
                _host_suffix(extract_host(F.col("url"))).alias("suffix")
            ).agg(
                (F.count("*") / max(n_rows, 1)).alias("suffix_share"),
                smoothed.alias("suffix_block_rate"),
            )
            baseline = cls(
                f"ln({base_rate / (1 - base_rate)!r}D)",
                Stages(spark).lookup(suffixes),
                base_rate,
            )
            if n_blocked in (0, n_rows):
                return baseline
            sample = examples.orderBy(F.xxhash64("url"), "url", "label").limit(
                training_rows
            )
            features_df = baseline.with_features(
                sample.repartition(_TRAINING_PARTITIONS)
            )
            vectors = array_to_vector(F.array(*FEATURES)).alias("features")
            estimator = GBTClassifier(
                maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
            )
            model = estimator.fit(stages.store(features_df.select("label", vectors)))
        terms = (
            f"{2 * weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
            for tree, weight in zip(model.trees, model.treeWeights, strict=True)
        )
        return cls(" + ".join(terms), baseline.suffixes, base_rate)

    def score(self, urls: DataFrame) -> DataFrame:
        """Add the `block_probability` of each row's `url`."""
        rows = urls.select(F.struct("*").alias("row"), "url")
        probability = 1 / (1 + F.exp(-F.expr(self.log_odds)))
        scored = F.col("row").withField("block_probability", probability)
        return self.with_features(rows).select(scored.alias("row")).select("row.*")

    def with_features(self, urls: DataFrame) -> DataFrame:
        """Add the FEATURES columns for each row's `url`, treating null as an empty string."""
        url = F.coalesce("url", F.lit(""))
        host, path = F.col("host"), F.col("path")
        query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
        lexical_features = {
            "suffix": _host_suffix(host),
            "url_length": F.length(url),
            "host_length": F.length(host),
            "host_depth": F.regexp_count(host, F.lit("[^.]+")),
            "host_hyphens": F.regexp_count(host, F.lit("-")),
            "path_depth": F.regexp_count(path, F.lit("[^/]+")),
            "digit_ratio": _digit_ratio(url),
            "host_digit_ratio": _digit_ratio(host),
            "entropy": _entropy(url),
            "parameters": F.regexp_count(query, F.lit("[^&]+")),
            "suffix_length": F.length(_host_suffix(host)),
            "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*)\z", 1)),
        }
        return (
            urls.withColumns({"host": extract_host(url), "path": extract_path(url)})
            .withColumns(lexical_features)
            .join(self.suffixes, "suffix", "left")
            .fillna({"suffix_share": 0.0, "suffix_block_rate": self.block_rate})
        )


def _host_suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _digit_ratio(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - frequency * F.log2(frequency)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in an MLlib regression tree's debug string to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"({line.removeprefix('Predict: ')}D)"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if({FEATURES[int(feature)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"
