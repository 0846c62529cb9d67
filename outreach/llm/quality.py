"""Document quality scoring with weak supervision, using only built-in Spark functions.

Each rule votes or abstains, and no single rule rejects a document. A label model estimates each
rule's accuracy from the whole corpus, and a document is kept if it is likely to be good. Only the
vote pattern counts are collected to the driver, and k rules produce at most 3^k patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.documents import STOP_WORDS, WORD, text_or_empty, words
from outreach.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from outreach.llm.tasks import Stages

MAX_RULES = 12

# Fraction of the corpus at which a vote pattern containing a BAD vote gets half weight.
_HALF_WEIGHT_SHARE = 0.03


class Rule(NamedTuple):
    """Two SQL conditions on the columns of `text_signals`. If neither holds, the rule abstains."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("length", "n_words >= 100", "n_words < 20"),
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters <= 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Rule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule(
        "stop_words", "n_stop_words >= 0.15 * n_words", "n_stop_words < 0.06 * n_words"
    ),
    Rule(
        "repeats", "n_repeat_words <= 0.2 * n_words", "n_repeat_words > 0.4 * n_words"
    ),
    Rule("lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "variety", "n_distinct >= 5 * sqrt(n_words)", "n_distinct < 3 * sqrt(n_words)"
    ),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars NOT BETWEEN 2.5 * n_words AND 14 * n_words",
    ),
)

# Texts that are too short to score or mostly repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def text_signals(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return `passthrough_cols` followed by the quality signals for each row's full text.

    n_dup_lines counts non-blank lines that duplicate an earlier line, n_repeat_words counts words
    covered by a word trigram that occurs more than once, and n_distinct counts distinct words.
    """
    text = F.col("text")

    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, f"{pattern}+", ""))

    input_df = docs.select(*passthrough_cols, text_or_empty().alias("text"))
    tokenized = input_df.withColumns(
        {
            "words": words(text),
            "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)),
        }
    )
    tokenized = tokenized.withColumn("windows", _sorted_word_trigrams(F.col("words")))
    tokenized = tokenized.withColumn(
        "repeats", _repeated_trigram_starts(F.col("windows"))
    )
    repeats = F.col("repeats")
    repeated_positions = F.concat(
        repeats, *(_shift_positions(repeats, shift) for shift in (1, 2))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_chars_excluding("[^#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
        "n_lines": F.size("lines"),
        "n_distinct": F.size(F.array_distinct("words")),
        "n_stop_words": F.size(
            F.filter("words", lambda word: word.isin(sorted(STOP_WORDS)))
        ),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_non_letters": count_chars_excluding(r"[\p{L}\s\p{M}]"),
    }
    signals = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select(*input_df.columns[:-1], *signals)


def score_document_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return doc_id, the `text_signals`, votes, quality, base_failed and kept for each row.

    `quality` is the posterior probability that the text is good, and `base_failed` flags rows that
    meet BASE_FAILURE_CONDITION. A null or empty text has no words and fails. Each row is scored and
    counted separately, even if its id is null or duplicated. The `min_quality` threshold is
    inclusive. Other columns are ignored.
    """
    scored, _ = fit_rules(
        text_signals(docs, F.col("doc_id").cast("long")), rules, min_quality
    )
    return scored


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows kept by `score_document_quality`, with all columns. No text is shuffled."""
    scored, _ = fit_rules(
        text_signals(docs, F.struct("*").alias("row")), rules, min_quality
    )
    return scored.filter("kept").select("row.*")


def fit_rules(
    signals: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return the scored `text_signals` and the fitted label model with per-rule accuracies."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    votes = (
        F.when(F.expr(rule.bad), BAD).when(F.expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    )
    voted = (
        Stages(signals.sparkSession).store(signals).withColumn("votes", F.array(*votes))
    )
    patterns = {
        tuple(votes): count for votes, count in voted.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(_downweight_frequent_patterns(patterns), len(rules))
    scored = voted.withColumns(
        {
            "quality": model.posterior_column(F.col("votes")),
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
        }
    )
    is_kept = ~F.col("base_failed") & (F.col("quality") >= min_quality)
    return scored.withColumn("kept", is_kept), model


def _downweight_frequent_patterns(patterns: dict[tuple, int]) -> dict[tuple, float]:
    """Downweight frequent patterns with a BAD vote so one defect type cannot dominate the fit."""
    soft_cap = _HALF_WEIGHT_SHARE * sum(patterns.values())
    return {
        votes: n / (1 + n / soft_cap) if BAD in votes else n
        for votes, n in patterns.items()
    }


def _sorted_word_trigrams(words: Column) -> Column:
    """Return the hash and start of every word trigram, sorted so that duplicates are adjacent."""

    def hash_trigram(word: Column, start: Column) -> Column:
        digest = F.xxhash64(word, words[start + 1], words[start + 2])
        return F.struct(digest.alias("hash"), start.alias("start"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_words, hash_trigram))


def _repeated_trigram_starts(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        previous = F.get(trigrams, index - 1)
        following = F.get(trigrams, index + 1)
        return (trigram["hash"] == previous["hash"]) | (
            trigram["hash"] == following["hash"]
        )

    return F.filter(trigrams, is_duplicate)["start"]


def _shift_positions(positions: Column, shift: int) -> Column:
    return F.transform(positions, lambda position: position + shift)
