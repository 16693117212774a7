"""Texts of an Arrow batch as flat byte arrays: words, spans and their hashes.

Everything here works on runs of rows of a few megabytes at once, so memory is
bounded by the longest single text, not by the batch.
"""

from __future__ import annotations

import gc
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

WHITE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def kept(name: str, made_from: str, make: Callable):
    """An object that a worker process keeps from task to task, while ``made_from`` is the same."""
    module = sys.modules.setdefault("_estate_llm_kept", types.ModuleType("_estate_llm_kept"))
    held = module.__dict__
    if held.get(name, (None,))[0] != made_from:
        held.pop(name, None)
        held[name] = (made_from, make())
    return held[name][1]


def let_go(*but: str) -> None:
    """Frees what earlier tasks left in this worker process with ``kept``, ``but`` for some names.

    Workers outlive their tasks, so the tokenizers of one operator would
    otherwise take memory from all operators after it.
    """
    held = vars(sys.modules.get("_estate_llm_kept", types.ModuleType("_estate_llm_kept")))
    names = [x for x in held if not x.startswith("__") and x not in but]
    for name in names:
        del held[name]
    if names:
        # Such objects may refer to each other.
        gc.collect()
        pa.default_memory_pool().release_unused()


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``rows`` rows."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def text_blocks(
    column: pa.Array, limit: int = 1 << 21
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes: first row, row after the last, bytes, row offsets.

    NULL counts as an empty text.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if n == 0:
        return
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + n + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, every[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def text_slices(batch: pa.RecordBatch, column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``limit`` bytes of text in the column."""
    blocks = text_blocks(batch.column(column), limit)
    return (batch.slice(row, end - row) for row, end, _, _ in blocks)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and where each row's words start in that list.

    Words are runs of bytes other than space, tab and the line breaks.
    """
    blank = np.zeros(256, bool)
    blank[list(WHITE)] = True
    inside = ~blank[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    held = kept("powers", "", dict)
    if len(held.get("up", ())) < n:
        size = 1 << max(n.bit_length(), 19)
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            held[name] = np.multiply.accumulate(steps)
    return held["up"], held["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with every output bit depending on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def hash_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any span."""
    values = mixed(np.arange(1, 257, dtype=np.uint64))[data]
    values *= _powers(len(data))[0][: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans' bytes; equal bytes give equal hashes in every batch."""
    return mixed((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])
