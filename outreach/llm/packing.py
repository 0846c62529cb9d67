"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.documents import text_or_empty, words
from outreach.llm.tasks import Columns, Record, Stages, repartition_evenly, map_groups

PIECES_PER_GROUP = 50_000


def training_costs(lengths: Sequence[int], model_width: int = 4096) -> dict[int, float]:
    """Estimate a causal transformer's cost per sequence length: per-token cost plus attention."""
    return {length: length * (1 + length / (12 * model_width)) for length in lengths}


DEFAULT_COSTS = training_costs([1024, 2048, 4096, 8192])


class Packing(NamedTuple):
    """The sequence index and offset of each piece, and the capacity of each sequence."""

    sequences: list[int]
    offsets: list[int]
    capacities: list[int]


def pack_documents(
    docs: DataFrame,
    n_tokens: Column | None = None,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return one row per piece: doc_id, token_start, n_tokens, sequence_id, offset and capacity.

    `costs` maps each allowed sequence length to its cost. Only documents that exceed the maximum
    length are split, into full sequences and a remainder. Pieces are hash-partitioned into groups
    of about `group_pieces`, which are packed independently. Row order does not affect the result.

    The default token count is the word count plus an end token, so a null or empty text counts as
    one token. Documents with a null or non-positive `n_tokens` produce no pieces. Rows with null or
    duplicate ids are still packed. Pieces of equal length are packed in ascending id order. Other
    columns are ignored.
    """
    costs = dict(costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "costs needs at least one length, and lengths and costs must be positive"
        )
    max_length = max(costs)
    token_count = F.size(words(text_or_empty())) + 1 if n_tokens is None else n_tokens
    lengths = docs.select(
        F.col("doc_id").cast("long"), token_count.cast("long").alias("total")
    )
    lengths = lengths.groupBy("doc_id", "total").agg(F.count("*").alias("copies"))
    lengths = Stages(docs.sparkSession).store(lengths).filter("total > 0")
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("total") - 1, F.lit(max_length).cast("long")
    )
    pieces = lengths.withColumn("token_start", F.explode(starts))
    n_groups = math.ceil((pieces.agg(F.sum("copies")).first()[0] or 1) / group_pieces)
    # Spread copies of a piece round-robin across groups to avoid skew from heavily duplicated rows.
    salts = F.sequence(F.lit(0), F.least("copies", F.lit(n_groups)) - 1)
    first_group = F.pmod(F.xxhash64("doc_id", "total", "token_start"), F.lit(n_groups))
    pieces = pieces.withColumn("turn", F.explode(salts)).select(
        "doc_id",
        "token_start",
        F.least(F.col("total") - F.col("token_start"), F.lit(max_length)).alias(
            "n_tokens"
        ),
        F.ceil((F.col("copies") - F.col("turn")) / n_groups).alias("copies"),
        ((first_group + F.col("turn")) % n_groups).cast("int").alias("group"),
    )

    def pack_group(group_id: int, group_rows: Iterator[Record]) -> Iterator[Columns]:
        rows = sorted(group_rows, key=lambda row: -row["n_tokens"])
        expanded_rows = (row.values() for row in rows for _ in range(row["copies"]))
        doc_ids, token_starts, sizes, *_ = zip(*expanded_rows, strict=True)
        sequences, offsets, capacities = find_cheapest_packing(sizes, costs)
        sequence_ids = [sequence * n_groups + group_id for sequence in sequences]
        yield doc_ids, token_starts, sizes, sequence_ids, offsets, [
            capacities[s] for s in sequences
        ]

    schema = "doc_id long, token_start long, n_tokens long, sequence_id long, offset long, capacity long"
    partitioned = repartition_evenly(pieces, "group", n_groups)
    return map_groups(
        partitioned, ["group"], pack_group, schema, ["doc_id", "token_start"]
    )


def find_cheapest_packing(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Try each allowed length as the minimum for new sequences and return the cheapest packing.

    Expects `sizes` in descending order. Short sequences cost less per token, but long ones need
    less padding, so the best trade-off depends on the sizes.
    """
    packings = (pack_best_fit(sizes, costs, min_length) for min_length in sorted(costs))
    return min(
        packings,
        key=lambda packing: sum(costs[length] for length in packing.capacities),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], shortest: int = 0
) -> Packing:
    """Assign each piece to the open sequence with the least free space that can hold it.

    If none can, open a sequence of the length with the lowest cost per token, counting only the
    tokens left to fill it. Finally, shrink each sequence to the cheapest length that fits.
    """
    lengths, remaining_tokens = sorted(costs), sum(sizes)
    open_sequences: list[tuple[int, int]] = []
    sequences, offsets, used = [], [], []
    for size in sizes:
        best_fit = bisect_left(open_sequences, (size, 0))
        if best_fit < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_fit)
        else:
            candidates = lengths[bisect_left(lengths, max(size, shortest)) :]
            _, free_space = min(
                (costs[length] / min(length, remaining_tokens), length)
                for length in candidates
            )
            sequence = len(used)
            used.append(0)
        sequences.append(sequence)
        offsets.append(used[sequence])
        used[sequence] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence))
    capacities = [
        min(lengths[bisect_left(lengths, tokens) :], key=costs.get) for tokens in used
    ]
    return Packing(sequences, offsets, capacities)
