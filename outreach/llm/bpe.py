"""Byte-level BPE encoding and decoding using the ranks from a `.tiktoken` file.

A segment tree over the byte positions of a piece tracks its leftmost lowest-ranked pair. Each merge
updates three leaves, so a piece of n bytes is encoded in O(n log n). Merging is vectorized across
the distinct pieces in a batch of texts, with one merge per piece per step.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.arrays import offsets, concat_ranges
from outreach.llm.tasks import Columns, map_blocks

# GPT-2 style pre-tokenization pattern, which splits text into pieces before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters, then numbers, added in Unicode 17 and 18. The `regex` package recognizes them, but
# tiktoken follows Unicode 16 and splits them as symbols.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
_RECENT_CHAR_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_RECENT_CODE_POINTS}]"
)

_NO_MERGE = (1 << 31) - 1
_POSITIONS_PER_CHUNK = 1 << 16
_SMALL_BATCH_PIECES = 12

IntOrArray = np.ndarray | int


class Vocabulary:
    """A BPE vocabulary whose ranks are also token ids. All 256 single bytes must have a rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._empty = max(token_by_rank) + 1
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(self._empty + 1)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = {
            self._pair(ranks[token[:split_at]], ranks[token[split_at:]]): rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(self._merges, dtype=np.int64)
        self._pair_ranks = np.array([*self._merges.values(), _NO_MERGE])

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without special tokens. Nulls are treated as empty."""
        texts = texts.fill_null("")
        flagged_texts = zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _RECENT_CHAR_CLASS),
            strict=True,
        )
        split_texts = [
            pa.array(self._split(text, flag.as_py()), pa.binary())
            for text, flag in flagged_texts
        ]
        pieces = pa.concat_arrays(split_texts).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        text_offsets = encoded.offsets.take(
            offsets([len(text_pieces) for text_pieces in split_texts])
        )
        return pa.ListArray.from_arrays(text_offsets, encoded.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < self._empty), flat_ids, self._empty)
        )
        list_offsets = offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(list_offsets, tokens, mask=ids.is_null()), b""
        )

    def _split(self, text: str, has_recent_characters: bool) -> list[str]:
        if not has_recent_characters:
            return self._pattern.findall(text)
        masked_text = regex.sub(_RECENT_CHAR_CLASS, "\ufffd", text)
        return [
            text[slice(*match.span())] for match in self._pattern.finditer(masked_text)
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Look up single-token pieces directly and merge the rest in chunks of similar length."""
        direct_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        starts = offsets(lengths)
        # Pad to the next power of two, which leaves at least one empty position after each piece.
        heights = np.where(direct_ids < 0, np.frexp(lengths)[1], 0)
        piece_indices = [np.flatnonzero(heights == 0)]
        ids = [direct_ids[direct_ids >= 0]]
        token_counts = [direct_ids[heights == 0] >= 0]
        for height in np.unique(heights[heights > 0]).tolist():
            bucket = np.flatnonzero(heights == height)
            chunk_size = max(1, _POSITIONS_PER_CHUNK >> height)
            for chunk in np.split(bucket, range(chunk_size, len(bucket), chunk_size)):
                padded_ids = np.full((len(chunk), 1 << height), self._empty)
                byte_mask = np.arange(1 << height) < lengths[chunk, None]
                padded_ids[byte_mask] = self._byte_ids[
                    data[concat_ranges(starts[chunk], lengths[chunk])]
                ]
                self._merge(padded_ids.ravel(), height)
                token_mask = padded_ids != self._empty
                piece_indices.append(chunk)
                ids.append(padded_ids[token_mask])
                token_counts.append(token_mask.sum(axis=1))
        values = np.concatenate(ids).astype(np.int32)
        encoded = pa.ListArray.from_arrays(
            offsets(np.concatenate(token_counts)), values
        )
        return encoded.take(np.argsort(np.concatenate(piece_indices)))

    def _merge(self, ids: np.ndarray, height: int) -> None:
        """Apply BPE in place to pieces of 2^height positions, clearing each merge's right token."""
        positions = np.arange(len(ids))
        following = np.roll(positions, -1)
        preceding = np.roll(positions, 1)
        levels = [self._ranks(ids, ids[following]) << 32 | positions]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        linked_list = (ids, following, preceding)
        roots = levels[-1]
        sentinel = _NO_MERGE << 32

        vectorized_merger = _BpeMerger(
            *linked_list, levels, self._empty, self._ranks, np.minimum
        )
        pending = np.arange(len(roots))
        while len(pending := pending[roots[pending] < sentinel]) > _SMALL_BATCH_PIECES:
            vectorized_merger.merge(roots[pending])

        level_views = list(map(memoryview, levels))
        scalar_merger = _BpeMerger(
            *map(memoryview, linked_list), level_views, self._empty, self._rank, min
        )
        for piece in pending.tolist():
            while (root := level_views[-1][piece]) < sentinel:
                scalar_merger.merge(root)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(self._pair(left, right))]

    def _rank(self, left: int, right: int) -> int:
        return self._merges.get(self._pair(left, right), _NO_MERGE)

    def _pair(self, left: IntOrArray, right: IntOrArray) -> IntOrArray:
        return left * (self._empty + 1) + right


@dataclass(frozen=True)
class _BpeMerger:
    """Merge state for a chunk of pieces: a linked list of tokens and the segment tree levels.

    Each node packs a rank and a position into one integer, so ties go to the leftmost pair. The
    same code runs on arrays, for many pieces at once, and on scalars, which are faster for a few.
    """

    ids: np.ndarray | memoryview
    following: np.ndarray | memoryview
    preceding: np.ndarray | memoryview
    levels: list[np.ndarray] | list[memoryview]
    empty: int
    rank: Callable[[IntOrArray, IntOrArray], IntOrArray]
    minimum: Callable[[IntOrArray, IntOrArray], IntOrArray]

    def merge(self, root: IntOrArray) -> None:
        """Merge the pair stored at the root of a piece's segment tree."""
        ids = self.ids
        token = root >> 32
        left = root & 0xFFFFFFFF
        prev_pos = self.preceding[left]
        right = self.following[left]
        next_pos = self.following[right]
        ids[left], ids[right] = token, self.empty
        self.following[left], self.preceding[next_pos] = next_pos, left
        self._update(right, _NO_MERGE)
        self._update(left, self.rank(token, ids[next_pos]))
        self._update(prev_pos, self.rank(ids[prev_pos], token))

    def _update(self, position: IntOrArray, rank: IntOrArray) -> None:
        min_key = self.levels[0][position] = rank << 32 | position
        for child_level, parent_level in pairwise(self.levels):
            min_key = self.minimum(min_key, child_level[position ^ 1])
            position = position >> 1
            parent_level[position] = min_key


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id and the full text's `token_ids` per row. Null or empty text has no tokens.

    Rows are encoded independently, regardless of their ids, and other columns are ignored. There is
    no shuffle, and only the vocabulary is sent to the tasks.
    """

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["doc_id"], vocabulary.encode(batch["text"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_blocks(texts, encode_batch, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id, token_ids and `decoded` bytes per row. Null or unknown ids decode to null."""

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["doc_id"], batch["token_ids"], vocabulary.decode(batch["token_ids"])

    ids = encoded.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return map_blocks(
        ids, decode_batch, "doc_id long, token_ids array<int>, decoded binary"
    )
