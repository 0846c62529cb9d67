"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Trigrams are stored in reverse: the word first, then its two preceding words. A single traversal
therefore visits every n-gram order needed to score a token.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from outreach.llm.arrays import offsets, repeat_over_runs, run_starts
from outreach.llm.elias_fano import EliasFano, PackedIntegers
from outreach.llm.lexicon import WordCounts

ORDER = 3


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet smoothing: p(w | h) = (c(hw) + a p(w | shorter h)) / (c(h) + a).

    The lower-order weight a is `prior` plus `caution` times the expected count of h under
    independence. A context therefore has more influence when it is both frequent and more common
    than chance. Logarithms are quantised to `steps` levels per power of ten.
    """

    prior: float = 20.0
    caution: float = 8.0
    steps: int = 128

    def __post_init__(self) -> None:
        if self.prior <= 0 or self.caution < 0 or self.steps < 1:
            raise ValueError(
                "prior and steps must be positive, and caution not negative"
            )

    def weight(self, expected_count: np.ndarray) -> np.ndarray:
        return self.prior + self.caution * expected_count

    def quantise(self, probability: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(probability) * self.steps).astype(np.int64)


def build_trie(
    trigrams: Sequence[np.ndarray],
    trigram_counts: np.ndarray,
    unigram_counts: WordCounts,
    end_id: int,
    smoothing: Smoothing,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from sorted, distinct trigrams (w[i], w[i-1], w[i-2]).

    A shard holds all trigrams that end in a given bigram, but not those that start with it. The
    division by c(h) + a is therefore stored with the bigram h, as a back-off weight applied to the
    token that completes the bigram. Trigram probabilities are stored relative to that weight.
    """
    word, prev_word, prev2_word = trigrams
    arrays, parents = {}, np.zeros(1, np.int64)
    for depth in range(ORDER):
        nodes = run_starts(*trigrams[: depth + 1])
        pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
        arrays[f"pointers{depth}"] = EliasFano.encode(pointers)
        arrays[f"words{depth}"] = EliasFano.encode(
            _to_monotone_sequence(trigrams[depth][nodes], pointers)
        )
        parents = nodes

    bigram_starts = run_starts(word, prev_word)
    bigram_counts = np.add.reduceat(trigram_counts, bigram_starts)
    word_counts = unigram_counts[word[bigram_starts]]
    prev_counts = unigram_counts[prev_word[bigram_starts]]
    prev_prob = prev_counts / unigram_counts.tokens
    weight = smoothing.weight(prev_counts)
    bigram = (bigram_counts + weight * unigram_counts.probability(word_counts)) / (
        prev_counts + weight
    )

    # Contexts never cross a document boundary.
    weight = smoothing.weight(prev_prob * word_counts)
    backoff = np.where(
        word[bigram_starts] == end_id, 1, weight / (bigram_counts + weight)
    )
    weight = smoothing.weight(
        repeat_over_runs(prev_prob, bigram_starts, len(trigram_counts))
        * unigram_counts[prev2_word]
    )
    trigram = repeat_over_runs(bigram, bigram_starts, len(trigram_counts)) + np.where(
        prev_word == end_id, 0, trigram_counts / weight
    )

    values = {"bigram": bigram, "backoff": backoff, "trigram": trigram}
    return arrays | {
        k: PackedIntegers.encode(smoothing.quantise(v)) for k, v in values.items()
    }


class Trie:
    """Reader that queries the arrays from `build_trie` directly in their on-disk encoding."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._pointers = [
            EliasFano(arrays[f"pointers{depth}"]) for depth in range(ORDER)
        ]
        self._words = [EliasFano(arrays[f"words{depth}"]) for depth in range(ORDER)]
        self._bigram = PackedIntegers(arrays["bigram"])
        self._backoff = PackedIntegers(arrays["backoff"])
        self._trigram = PackedIntegers(arrays["trigram"])

    def charges(self, trigrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and quantised log scores of sorted trigrams that end in a known bigram."""
        word, prev_word, prev2_word = trigrams
        rows, unigram_nodes = self._children(0, np.zeros(len(word), np.int64), word)
        found, bigram_nodes = self._children(1, unigram_nodes, prev_word[rows])
        rows = rows[found]
        found, trigram_nodes = self._children(2, bigram_nodes, prev2_word[rows])
        scores = self._bigram[bigram_nodes]
        scores[found] = self._trigram[trigram_nodes]
        return rows, scores + self._backoff[bigram_nodes]

    def _children(
        self, depth: int, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each (parent, word) pair and return the matching indices and child nodes."""
        query_starts = run_starts(parents, words)
        query_parents = parents[query_starts]
        context_starts = run_starts(query_parents)
        pointers = self._pointers[depth]
        level = self._words[depth]
        base = repeat_over_runs(
            level[pointers[query_parents[context_starts]]],
            context_starts,
            len(query_parents),
        )
        last = repeat_over_runs(
            pointers[query_parents[context_starts] + 1],
            context_starts,
            len(query_parents),
        )
        position, is_equal = level.successor(base + 1 + words[query_starts])
        nodes = np.where(is_equal & (position <= last), position - 1, -1)
        nodes = repeat_over_runs(nodes, query_starts, len(words))
        found = np.flatnonzero(nodes >= 0)
        return found, nodes[found]


def unseen_pair_score_terms(
    word: np.ndarray, prev_word: np.ndarray, counts: WordCounts, smoothing: Smoothing
) -> np.ndarray:
    """Return quantised log scores for bigrams not seen in training."""
    prev_counts = counts[prev_word]
    weight = smoothing.weight(prev_counts)
    return smoothing.quantise(
        counts.probability(counts[word]) * weight / (prev_counts + weight)
    )


def _to_monotone_sequence(words: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Offset each context's word ids past the previous context's last value, and prepend a zero."""
    bases = offsets(words[pointers[1:] - 1] + 1)[:-1]
    return np.concatenate([[0], np.repeat(bases, np.diff(pointers)) + words + 1])
