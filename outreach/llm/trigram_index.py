"""A trigram index for prefiltering the texts a regular expression can match (Cox, 2012).

Posting lists are stored as bitmaps over 64 consecutive doc_ids, so intersection and union are
bitwise operations and a full posting list never has to be held in memory.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Collection, Sequence
from functools import reduce
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A pattern fragment is expanded into exact strings only if it matches at most this many.
_MAX_EXACT_STRINGS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Java regex syntax that Python accepts but interprets differently.
_JAVA_ONLY_SYNTAX = re.compile(r"\\v|\\0|\(\?[a-z]*[uUx]|\[(?:\\.|[^\]\\])*(?:\[|&&)")


class Query(NamedTuple):
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    parts: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        return {
            t for p in self.parts for t in ([p] if isinstance(p, str) else p.trigrams())
        }


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Return the query a lower-cased text must satisfy for `pattern` to match, or MATCH_ALL."""
    try:
        with warnings.catch_warnings(action="error"):
            return (
                MATCH_ALL
                if _JAVA_ONLY_SYNTAX.search(pattern)
                else _build_sequence_query(_parser.parse(pattern))
            )
    except (re.error, FutureWarning):
        return MATCH_ALL


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build (trigram, block, bitmap) postings of lower-cased texts, only for `trigrams` if set."""
    data = F.col("data")
    texts = docs.select(
        bitmap_block(), bitmap_bit(), F.lower("text").cast("binary").alias("data")
    )
    starts = F.when(F.length(data) >= 3, F.sequence(F.lit(1), F.length(data) - 2))
    # Slice bytes rather than characters to avoid scanning up to each offset.
    trigram = F.substring(data, F.col("start"), 3).cast("string")
    occurrences = texts.withColumn("start", F.explode(starts)).withColumn(
        "trigram", trigram
    )
    if trigrams is not None:
        occurrences = occurrences.filter(F.col("trigram").isin(sorted(trigrams)))
    postings = occurrences.groupBy(
        F.col("trigram").cast("binary").alias("trigram"), "block"
    )
    return postings.agg(F.bit_or("bit").alias("bitmap"))


def candidate_bitmaps(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return `bitmaps` of matching texts, one per query, for each `block` that has a candidate.

    `queries` must not contain MATCH_ALL.
    """

    def evaluate(query: Query | str) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.col("postings")[query], F.lit(0))
        parts = map(evaluate, query.parts)
        return reduce(
            lambda a, b: a.bitwiseAND(b) if query.needs_all else a.bitwiseOR(b), parts
        )

    trigram = F.col("trigram").cast("string")
    filtered_index = index.filter(
        trigram.isin(sorted(set().union(*map(Query.trigrams, queries))))
    )
    postings = F.map_from_entries(F.collect_list(F.struct(trigram, "bitmap")))
    blocks = filtered_index.groupBy("block").agg(postings.alias("postings"))
    bitmaps = blocks.select("block", F.array(*map(evaluate, queries)).alias("bitmaps"))
    return bitmaps.filter(F.exists("bitmaps", lambda bitmap: bitmap != 0))


def bitmap_block() -> Column:
    """Return a row's bitmap block. Null or duplicate ids share a bit, with no false negatives."""
    return F.expr("shiftright(coalesce(bigint(doc_id), 0), 6)").alias("block")


def bitmap_bit() -> Column:
    return F.expr("shiftleft(1L, int(coalesce(bigint(doc_id), 0) & 63))").alias("bit")


def _build_sequence_query(nodes: Sequence[tuple]) -> Query:
    """Build an AND query from a sequence's exact-string fragments and the nodes between them."""
    parts, prefixes = [], {""}
    for opcode, value in nodes:
        exact_strings = _exact_strings([(opcode, value)])
        if exact_strings and len(prefixes) * len(exact_strings) <= _MAX_EXACT_STRINGS:
            prefixes = {
                prefix + suffix for prefix in prefixes for suffix in exact_strings
            }
            continue
        parts.append(_query_for_strings(prefixes))
        prefixes = exact_strings or {""}
        if exact_strings:
            continue
        if opcode is syntax.BRANCH:
            parts.append(
                _any_of([_build_sequence_query(branch) for branch in value[1]])
            )
        elif opcode is syntax.SUBPATTERN or (opcode in _REPEATS and value[0] > 0):
            parts.append(_build_sequence_query(value[-1]))
    parts = [
        part for part in [*parts, _query_for_strings(prefixes)] if part != MATCH_ALL
    ]
    return parts[0] if len(parts) == 1 else Query(True, tuple(parts))


def _exact_strings(nodes: Sequence[tuple]) -> set[str] | None:
    """Return all strings a sequence matches, lower-cased, or None if not a small ASCII set."""
    strings = {""}
    for opcode, value in nodes:
        if opcode is syntax.LITERAL and value < 128:
            choices = [{chr(value).lower()}]
        elif opcode is syntax.IN:
            choices = [_exact_strings([member]) for member in value]
        elif opcode is syntax.BRANCH:
            choices = [_exact_strings(branch) for branch in value[1]]
        elif opcode is syntax.SUBPATTERN:
            choices = [_exact_strings(value[-1])]
        elif opcode in _REPEATS and value[1] <= _MAX_EXACT_STRINGS:
            choices = [
                _exact_strings([*value[2]] * n) for n in range(value[0], value[1] + 1)
            ]
        else:
            return None
        if None in choices:
            return None
        strings = {
            prefix + suffix for prefix in strings for suffix in set().union(*choices)
        }
        if len(strings) > _MAX_EXACT_STRINGS:
            return None
    return strings


def _query_for_strings(strings: set[str]) -> Query:
    return _any_of(
        [
            Query(True, tuple(s[i : i + 3] for i in range(len(s) - 2)))
            for s in sorted(strings)
        ]
    )


def _any_of(queries: list[Query]) -> Query:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return queries[0] if len(queries) == 1 else Query(False, tuple(queries))
