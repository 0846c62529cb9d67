"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching items, in increasing order in both sequences.

    Match the common prefix and suffix, then the longest increasing subsequence of unique common
    items between them. Align the gaps between those matches in the same way.
    """
    matches: list[Pair] = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        left_lo, left_hi, right_lo, right_hi = pending_ranges.pop()
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_lo] == right[right_lo]
        ):
            matches.append((left_lo, right_lo))
            left_lo, right_lo = left_lo + 1, right_lo + 1
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_hi - 1] == right[right_hi - 1]
        ):
            left_hi, right_hi = left_hi - 1, right_hi - 1
            matches.append((left_hi, right_hi))
        if left_lo == left_hi or right_lo == right_hi:
            continue
        left_unique, right_unique = _unique_positions(
            left, left_lo, left_hi
        ), _unique_positions(right, right_lo, right_hi)
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_unique[item])
                for item, pos in left_unique.items()
                if item in right_unique
            ]
        )
        if anchors:
            matches += anchors
            boundaries = [(left_lo - 1, right_lo - 1), *anchors, (left_hi, right_hi)]
            pending_ranges += [
                (a + 1, b, c + 1, d) for (a, c), (b, d) in pairwise(boundaries)
            ]
    return sorted(matches)


def _unique_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    """Map each item that occurs exactly once in `items[start:end]` to its index, in index order."""
    positions: dict[Hashable, int | None] = {}
    for pos in range(start, end):
        positions[items[pos]] = None if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs whose second elements increase.

    Uses patience sorting: each pair is placed on the leftmost valid pile, with a back-pointer to
    the top of the previous pile.
    """
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
