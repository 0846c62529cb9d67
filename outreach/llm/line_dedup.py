"""Deduplicate blocks of lines across documents using pairwise alignment.

An anchor is a hash that is unlikely to recur by chance. It covers either one long line, or a short
line together with the lines that follow or precede it. Each anchor pairs its document with the
first document that contains it, so a passage shared by a million documents yields a million pairs
and none need to be dropped. The context around each pair's anchors is aligned with patience diff,
and the common blocks are deleted from the later document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.documents import (
    WHITE_SPACE,
    WORD,
    to_keyed_rows,
    row_key,
    restore_documents,
)
from outreach.llm.patience import align
from outreach.llm.tasks import Columns, Record, Stages, map_blocks

MIN_BLOCK_CHARS = 30

# Number of context lines on each side of an anchor to include in the alignment.
_MARGIN = 3
_KEY = "struct<doc_id: long, hash: long>"


def dedup_lines(docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """Return doc_id, deduplicated `text`, n_lines, n_removed_lines and n_removed_chars per row.

    A block of lines is removed if it has at least `min_block_chars` characters and also appears in
    a document with a smaller doc_id. Lines are trimmed before comparison. Blank lines are ignored
    when matching and removed along with the preceding line. Blocks that repeat only within a single
    document are kept.

    A null text stays null and has zero lines. Null ids sort first. Rows with the same id and text
    are treated as one document and get the same result; other ties on id are broken by a hash of
    the text. Other columns are ignored.
    """
    rows = _with_remaining_text(docs, min_block_chars)
    counts = {
        "n_lines": F.size(F.split("row.text", "\n")),
        "n_removed_lines": F.size(F.array_remove("goes", False)),
        "n_removed_chars": F.length("row.text") - F.length("text"),
    }
    count_cols = (
        F.greatest(n, F.lit(0)).cast("long").alias(name) for name, n in counts.items()
    )
    return rows.select("key.doc_id", "text", *count_cols)


def drop_repeated_lines(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Deduplicate text as in `dedup_lines`, keeping all input columns and updating n_chars.

    Documents that lose all their words are dropped. Those that had none to begin with are kept.
    """
    rows = _with_remaining_text(docs, min_block_chars)
    return restore_documents(
        rows.filter(F.isnull("goes") | F.col("text").rlike(WORD)), F.col("text")
    )


def _with_remaining_text(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return keyed rows with the new `text` and line deletion mask `goes` (null if unchanged)."""
    if min_chars < 1:
        raise ValueError("min_block_chars must be positive")
    spark = docs.sparkSession
    with Stages(spark) as stages:
        fingerprints = stages.store(_line_fingerprints(docs))
        deletions = _align_pairs(_pairs(fingerprints, min_chars, stages), min_chars)
        masks = Stages(spark).store(_build_deletion_masks(fingerprints, deletions))
    is_deleted = F.col("goes")
    text = F.col("row.text")
    deduped_text = F.array_join(
        F.filter(F.split(text, "\n"), lambda _, i: ~is_deleted[i]), "\n"
    )
    # The masks grow with the corpus, so force a sort-merge join to avoid broadcasting them.
    rows = to_keyed_rows(docs).join(masks.hint("merge"), "key", "left")
    return rows.withColumn(
        "text", F.when(is_deleted.isNull(), text).otherwise(deduped_text)
    )


def _line_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each document's n_lines and the number, size and hash of its non-blank `lines`."""

    def fingerprint(line: Column, line_number: Column) -> Column:
        fields = {
            "number": line_number,
            "size": F.length(line),
            "hash": F.xxhash64(line),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    split_docs = docs.filter("text IS NOT NULL").select(
        row_key().alias("key"), trimmed.alias("all")
    )
    lines = F.filter(F.transform("all", fingerprint), lambda line: line["size"] > 0)
    return split_docs.select(
        "key", F.size("all").alias("n_lines"), lines.alias("lines")
    ).distinct()


def _anchors(fingerprints: DataFrame, min_chars: int) -> DataFrame:
    """Return the start position `at`, line count `span` and `hash` of each anchor.

    Anchors are the shortest runs of at least `min_chars` characters that start or end at each line.
    They cover every duplicate block: either a line is in the anchor at the start of the block, or
    the anchor ending at that line is inside the block. The line is therefore detected regardless of
    which earlier document contains the block.
    """

    def make_run(size: Column, span: Column, digest: Column) -> Column:
        return F.struct(size.alias("size"), span.alias("span"), digest.alias("hash"))

    def extend_run(acc: Column, pos: Column) -> Column:
        line = F.col("lines")[pos]
        digest = F.xxhash64(acc["hash"], line["hash"])
        extended = make_run(acc["size"] + line["size"], acc["span"] + 1, digest)
        return F.when(acc["size"] >= min_chars, acc).otherwise(extended)

    def build_forward_anchor(line: Column, pos: Column) -> Column:
        last = F.least(
            F.greatest(pos, pos + min_chars - line["size"]), F.size("lines") - 1
        )
        run = F.aggregate(
            F.sequence(pos, last),
            make_run(F.lit(0), F.lit(0), line["hash"]),
            extend_run,
        )
        return run.withField("at", pos)

    def build_backward_anchor(line: Column, pos: Column) -> Column:
        def finish_run(run: Column) -> Column:
            # A run that needs its last line to reach min_chars is already a forward anchor.
            is_new = run["size"] - line["size"] >= min_chars
            return F.when(is_new, run.withField("at", pos - run["span"] + 1))

        # Use a different hash seed so the run cannot match a forward run with its lines reversed.
        initial = make_run(F.lit(0), F.lit(0), F.bitwise_not(line["hash"]))
        positions = F.sequence(
            pos, F.greatest(pos - min_chars + line["size"], F.lit(0))
        )
        return F.when(
            line["size"] < min_chars,
            F.aggregate(positions, initial, extend_run, finish_run),
        )

    candidates = F.concat(
        F.transform("lines", build_forward_anchor),
        F.transform("lines", build_backward_anchor),
    )
    runs = fingerprints.select("key", F.inline(candidates))
    return runs.filter(F.col("size") >= min_chars).select("key", "at", "span", "hash")


def _pairs(fingerprints: DataFrame, min_chars: int, stages: Stages) -> DataFrame:
    """Return the shared anchors and context lines for each (document, earlier document) pair."""

    def add_context(
        pairs: DataFrame, join_key: str, side: str, *fields: str
    ) -> DataFrame:
        def context_range(start: Column, span: Column) -> Column:
            last = F.least(start + span + _MARGIN, F.size("lines")) - 1
            return F.sequence(F.greatest(start - _MARGIN, F.lit(0)), last)

        positions = F.array_distinct(
            F.flatten(F.zip_with(f"{side}_anchors", "spans", context_range))
        )
        lines = F.transform(f"{side}_places", lambda pos: F.col("lines")[pos])
        return (
            pairs.join(
                fingerprints.select(F.col("key").alias(join_key), "lines"), join_key
            )
            .withColumn(f"{side}_places", F.sort_array(positions))
            .withColumns({f"{side}_{field}": lines[field] for field in fields})
            .drop("lines")
        )

    anchors = _anchors(fingerprints, min_chars)
    anchor_stats = anchors.groupBy("hash").agg(
        F.min(F.struct("key", "at")).alias("first"), F.count("*").alias("count")
    )
    repeated_anchors = stages.store(anchor_stats.filter("count > 1").drop("count"))
    duplicates = anchors.join(repeated_anchors, "hash").filter("key != first.key")
    seeds = F.sort_array(
        F.collect_list(F.struct("at", "span", F.col("first.at").alias("there")))
    )
    pairs = duplicates.groupBy("key", F.col("first.key").alias("partner")).agg(
        seeds.alias("seeds")
    )
    pairs = pairs.selectExpr(
        "key",
        "partner",
        "seeds.at our_anchors",
        "seeds.there their_anchors",
        "seeds.span spans",
    )
    pairs = add_context(pairs, "partner", "their", "hash").drop("partner")
    return add_context(pairs, "key", "our", "hash", "size")


def _align_pairs(pairs: DataFrame, min_chars: int) -> DataFrame:
    def align_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        rows = batch.drop_columns(["key"]).to_pylist()
        yield batch["key"], [sorted(_find_common_lines(row, min_chars)) for row in rows]

    return map_blocks(pairs, align_batch, f"key {_KEY}, deleted array<int>")


def _find_common_lines(pair: Record, min_chars: int) -> set[int]:
    """Return the later document's line positions in common blocks of at least `min_chars`."""
    our_positions = pair["our_places"]
    their_positions = pair["their_places"]
    aligned = enumerate(align(pair["our_hash"], pair["their_hash"]))
    # Gaps and islands: position minus rank is constant for lines consecutive in both documents.
    ranked = (
        (our_positions[i] - rank, their_positions[j] - rank, i)
        for rank, (i, j) in aligned
    )
    common: set[int] = set()
    for _, run in groupby(ranked, lambda entry: entry[:2]):
        block = [i for _, _, i in run]
        if sum(pair["our_size"][i] for i in block) >= min_chars:
            common.update(our_positions[i] for i in block)

    # Alignment preserves order, so find moved or repeated blocks by extending their anchors.
    our_hashes = dict(zip(our_positions, pair["our_hash"], strict=True))
    their_hashes = dict(zip(their_positions, pair["their_hash"], strict=True))
    anchors = zip(
        pair["our_anchors"], pair["their_anchors"], pair["spans"], strict=True
    )
    for our_start, their_start, span in anchors:
        if not common.issuperset(range(our_start, our_start + span)):
            common.update(range(our_start, our_start + span))
            for step, pos in ((1, our_start + span), (-1, our_start - 1)):
                while (
                    pos in our_hashes
                    and pos not in common
                    and our_hashes[pos]
                    == their_hashes.get(pos + their_start - our_start)
                ):
                    common.add(pos)
                    pos += step
    return common


def _build_deletion_masks(fingerprints: DataFrame, deletions: DataFrame) -> DataFrame:
    """Build the per-line deletion mask `goes` for each document that has deleted lines."""

    def build_masks(batch: pa.RecordBatch) -> Iterator[Columns]:
        masks = []
        for row in batch.drop_columns(["key"]).to_pylist():
            mask = [False] * row["n_lines"]
            line_nums = [*row["number"], row["n_lines"]]
            for i in row["deleted"]:
                mask[line_nums[i] : line_nums[i + 1]] = [True] * (
                    line_nums[i + 1] - line_nums[i]
                )
            masks.append(mask)
        yield batch["key"], masks

    positions = F.array_distinct(F.flatten(F.collect_list("deleted")))
    changed_docs = fingerprints.join(
        deletions.groupBy("key").agg(positions.alias("deleted")), "key"
    )
    mask_inputs = changed_docs.select("key", "n_lines", "lines.number", "deleted")
    return map_blocks(mask_inputs, build_masks, f"key {_KEY}, goes array<boolean>")
