"""Small numpy building blocks for the work inside tasks."""

from __future__ import annotations

import numpy as np


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def repeat_over_runs(values: np.ndarray, starts: np.ndarray, rows: int) -> np.ndarray:
    """One value per run, repeated for each row of that run."""
    return np.repeat(values, np.diff(starts, append=rows))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive slices of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive slices, the number of its slice."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after the other."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """The stable order of integer rows, by the first column and then the next.

    Where they fit, value and position share one word, as sorting is far quicker than argsort.
    """
    positions = np.arange(len(columns[0]))
    bits = len(positions).bit_length()
    order = None
    for column in reversed(columns):
        values = column if order is None else column[order]
        if values.min(initial=0) < 0 or int(values.max(initial=0)) >> (63 - bits):
            step = np.argsort(values, kind="stable")
        else:
            step = values.astype(np.int64)
            step <<= bits
            step |= positions
            step.sort()
            step &= (1 << bits) - 1
        order = step if order is None else order[step]
    return order


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """A non-negative 63-bit hash of each row of 64-bit integers."""
    state = np.zeros(len(columns[0]), np.uint64)
    # The multipliers are those of SplitMix64.
    for column in columns:
        state += column.view(np.uint64)
        state *= np.uint64(0xBF58476D1CE4E5B9)
    state ^= state >> np.uint64(31)
    state *= np.uint64(0x94D049BB133111EB)
    state >>= np.uint64(1)
    return state.view(np.int64)
