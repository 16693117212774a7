"""Log probabilities of texts by an interpolated, modified Kneser-Ney bigram model.

Spark counts words and word pairs; every range of hashes is one sorted array in a
file of the shared folder, which workers map into memory.  Each word's number is
its place in the sorted hashes, and a pair is found by the mixed bits of both
numbers, so a lookup is one binary search in one range.  Counts travel as sorted
arrays that each task has already added up, so a frequent word or pair costs no
more than a rare one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from estate_analytics.llm.arrays import (
    hash_sums,
    kept,
    lower_ascii,
    mixed,
    span_hashes,
    text_blocks,
    word_bounds,
)
from estate_analytics.workspace import new_run_dir

# The hash of the mark that ends every text.
END = np.uint64(0x2545F4914F6CDD1D)
# Counts added up in a task before they are sent on.
HELD = 4_000_000
RANGED = "part int, keys binary, counts binary"


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, with the end mark after each text, and each text's first token."""
    lowered = lower_ascii(data)
    starts, ends, rows = word_bounds(lowered, offsets)
    hashes = np.full(len(starts) + len(rows) - 1, END, np.uint64)
    texts = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    hashes[np.arange(len(starts)) + texts] = span_hashes(hash_sums(lowered), starts, ends)
    return hashes, rows + np.arange(len(rows))


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts[:0]


def ranged(found: Iterator[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of the keys, added up and cut into 2^bits ranges of the key."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []

    def sent() -> pa.RecordBatch:
        cuts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        bounds = np.concatenate([[0], np.searchsorted(keys, cuts), [len(keys)]])
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
        columns = [pa.array([i for i, _, _ in parts], pa.int32())]
        for values in (keys, counts.astype(np.uint32)):
            columns.append(pa.array([values[a:b].tobytes() for _, a, b in parts], pa.binary()))
        return pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts"])

    def add() -> None:
        nonlocal keys, counts
        new = np.concatenate(waiting) if waiting else keys[:0]
        ones = np.ones(len(new), np.int64)
        keys, counts = added_up(np.concatenate([keys, new]), np.concatenate([counts, ones]))
        waiting.clear()

    for some in found:
        waiting.append(some)
        if sum(map(len, waiting)) >= HELD // 4:
            add()
            if len(keys) >= HELD:
                yield sent()
                keys, counts = keys[:0], counts[:0]
    add()
    if len(keys):
        yield sent()


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """The range and its counts, from what all tasks have sent for it."""
    keys = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    counts = [np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()]
    merged = added_up(np.concatenate(keys), np.concatenate(counts).astype(np.int64))
    return table.column("part")[0].as_py(), *merged


def _write(folder: str, name: str, values: np.ndarray) -> None:
    """One array as a file; a task that runs twice puts the same file in place again."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    own = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(own) as out:
        out.write(np.ascontiguousarray(values).data)
    system.move(own, f"{path}/{name}")


def _mapped(folder: str, name: str, kind: type) -> np.ndarray:
    """A file's array, mapped into memory; files in other stores are copied to the worker first."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    import shutil
    import tempfile

    with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, kind, "r")


class SortedRanges:
    """Places of keys in sorted arrays that each hold one range of the keys."""

    def __init__(self, folder: str, name: str, sizes: dict[int, int], bits: int) -> None:
        self.bits = bits
        self.parts = {i: _mapped(folder, f"{name}-{i}", np.uint64) for i in sizes}
        ends = np.cumsum([sizes.get(i, 0) for i in range(1 << bits)])
        self.starts = np.concatenate([[0], ends])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key over all ranges, or -1."""
        order = np.argsort(keys)
        ordered = keys[order]
        cuts = np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)
        bounds = np.concatenate([[0], np.searchsorted(ordered, cuts), [len(keys)]])
        places = np.full(len(keys), -1, np.int64)
        for i, part in self.parts.items():
            wanted = ordered[bounds[i] : bounds[i + 1]]
            if len(wanted):
                at = np.searchsorted(part, wanted)
                found = part[np.minimum(at, len(part) - 1)] == wanted
                places[bounds[i] : bounds[i + 1]] = np.where(found, at + self.starts[i], -1)
        out = np.empty_like(places)
        out[order] = places
        return out


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key for two word numbers; different pairs have different keys."""
    return mixed(before.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64))


def unmixed(x: np.ndarray) -> np.ndarray:
    """The value that ``mixed`` turns into x."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    x ^= x >> np.uint64(33)
    x *= np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


class LanguageModel(NamedTuple):
    """Where the arrays lie, and the few numbers that hold for all of them."""

    folder: str
    bits: int
    words: dict[int, int]
    pairs: dict[int, int]
    tokens: int
    pair_discounts: list[float]
    word_discounts: list[float]
    pair_kinds: int
    word_rest: float


def _discounts(n: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from n[k-1] items seen k times."""
    one, two, three, four = (max(x, 0) for x in n)
    if not (one and two and three):
        return [0.0, 0.5, 0.75, 0.9]
    share = one / (one + 2 * two)
    rough = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return [0.0, *(min(max(x, 0.05), k - 0.05) for k, x in enumerate(rough, 1))]


def learn_model(df: DataFrame, text: str = "text") -> LanguageModel:
    """Counts all words and pairs of ``df`` and writes the model to the shared folder.

    The driver gets a row of totals for each range.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "language-model")
    folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"
    bits = max(5, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())
    texts = df.select(text)

    def reduced(rows: DataFrame, function: Callable, kinds: str) -> list:
        return rows.groupBy("part").applyInArrow(function, kinds).collect()

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (x for batch in batches for x in text_blocks(batch.column(0)))
        return ranged((token_hashes(data, offsets)[0] for _, _, data, offsets in blocks), bits)

    def keep_words(table: pa.Table) -> pa.Table:
        part, keys, counts = _merged(table)
        _write(folder, f"words-{part}", keys)
        _write(folder, f"counts-{part}", counts)
        return pa.table({"part": [part], "size": [len(keys)], "total": [int(counts.sum())]})

    totals = reduced(
        texts.mapInArrow(words_of, RANGED), keep_words, "part long, size long, total long"
    )
    words = {x.part: x.size for x in totals}

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept("words", folder, lambda: SortedRanges(folder, "words", words, bits))

        def found() -> Iterator[np.ndarray]:
            for batch in batches:
                for _, _, data, offsets in text_blocks(batch.column(0)):
                    hashes, rows = token_hashes(data, offsets)
                    numbers = known.find(hashes)
                    inside = np.ones(len(hashes), bool)
                    inside[rows[:-1]] = False
                    after = np.flatnonzero(inside)
                    yield pair_keys(numbers[after - 1], numbers[after])

        return ranged(found(), bits)

    size = sum(words.values())
    shift = np.uint64(61 - max(size, 1).bit_length())

    def keep_pairs(table: pa.Table) -> pa.Table:
        """Writes a range of pairs; sends on how many pairs each word begins, by count, and ends."""
        part, keys, counts = _merged(table)
        _write(folder, f"pairs-{part}", keys)
        _write(folder, f"times-{part}", np.minimum(counts, 255).astype(np.uint8))
        often = counts >= 255
        _write(folder, f"often-{part}", np.concatenate([keys[often], counts[often].astype(np.uint64)]))
        both = unmixed(keys)
        begins = (both >> np.uint64(32)) << np.uint64(3) | np.minimum(counts, 5).astype(np.uint64)
        ends = (both & np.uint64(0xFFFFFFFF)) << np.uint64(3)
        noted = [x for x in ranged(iter([np.concatenate([begins, ends]) << shift]), bits)]
        out = pa.Table.from_batches(noted)
        return out.append_column("source", pa.array([(part << 40) + len(keys)] * len(out), pa.int64()))

    def keep_kinds(table: pa.Table) -> pa.Table:
        """Writes, for a range of words, the pairs they begin by count and the pairs they end."""
        part, keys, counts = _merged(table)
        keys >>= shift
        number, kind = (keys >> np.uint64(3)).astype(np.int64), (keys & np.uint64(7)).astype(np.int64)
        lowest = int(number.min())
        kinds = np.zeros((int(number.max()) - lowest + 1, 6), np.uint32)
        np.add.at(kinds, (number - lowest, kind), counts.astype(np.uint32))
        _write(folder, f"kinds-{part}", kinds)
        preceded = [int((kinds[:, 0] == k).sum()) for k in (1, 2, 3, 4)]
        row = {"part": part, "lowest": lowest, "several": int((kinds[:, 0] > 2).sum())}
        row |= {f"seen{k}": int(kinds[:, k].sum(dtype=np.int64)) for k in (1, 2, 3, 4, 5)}
        row |= {f"preceded{k}": x for k, x in enumerate(preceded, 1)}
        sources = sorted(set(table.column("source").to_pylist()))
        return pa.table({**{k: [v] for k, v in row.items()}, "sources": pa.array([sources])})

    noted = texts.mapInArrow(pairs_of, RANGED).groupBy("part").applyInArrow(
        keep_pairs, f"{RANGED}, source long"
    )
    names = ["part", "lowest", "several", *(f"seen{k}" for k in range(1, 6))]
    names += [f"preceded{k}" for k in range(1, 5)]
    rows = reduced(noted, keep_kinds, ", ".join(f"{x} long" for x in names) + ", sources array<long>")
    pairs = {x >> 40: x & ((1 << 40) - 1) for row in rows for x in row.sources}

    def add(name: str) -> int:
        return sum(row[name] for row in rows)

    word_discounts = _discounts([add(f"preceded{k}") for k in range(1, 5)])
    rest = sum(
        d * n
        for d, n in zip(
            word_discounts[1:], (add("preceded1"), add("preceded2"), add("several")), strict=True
        )
    )
    layout = np.array([(x.part, x.lowest) for x in rows], np.int64).reshape(-1, 2)
    _write(folder, "layout", layout)
    return LanguageModel(
        folder,
        bits,
        words,
        pairs,
        sum(x.total for x in totals),
        _discounts([add(f"seen{k}") for k in range(1, 5)]),
        word_discounts,
        sum(pairs.values()),
        rest,
    )


def gathered(
    numbers: np.ndarray, parts: list[tuple[int, np.ndarray]], width: int
) -> np.ndarray:
    """The rows of the numbered words; a part's first row is that of its lowest number.

    Zeros for words in no part, the sum for those in several.
    """
    order = np.argsort(numbers)
    ordered = numbers[order]
    rows = np.zeros((len(numbers), width), np.int64)
    for lowest, part in parts:
        begin, end = np.searchsorted(ordered, (lowest, lowest + len(part)))
        if end > begin:
            rows[begin:end] += part[ordered[begin:end] - lowest]
    out = np.empty_like(rows)
    out[order] = rows
    return out


class Scorer:
    """The model's arrays, mapped into memory."""

    def __init__(self, model: LanguageModel) -> None:
        folder, self.model = model.folder, model
        self.words = SortedRanges(folder, "words", model.words, model.bits)
        self.pairs = SortedRanges(folder, "pairs", model.pairs, model.bits)
        self.size = int(self.words.starts[-1])
        self.times = {i: _mapped(folder, f"times-{i}", np.uint8) for i in model.pairs}
        self.counts = [
            (int(self.words.starts[i]), _mapped(folder, f"counts-{i}", np.int64)[:, None])
            for i in model.words
        ]
        layout = _mapped(folder, "layout", np.int64).reshape(-1, 2) if model.pairs else []
        self.kinds = [
            (int(lowest), _mapped(folder, f"kinds-{part}", np.uint32).reshape(-1, 6))
            for part, lowest in layout
        ]

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """How often each pair was seen."""
        places = self.pairs.find(keys)
        counts = np.zeros(len(keys), np.int64)
        part = np.searchsorted(self.pairs.starts, places, side="right") - 1
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange((1 << self.model.bits) + 1))
        for i, times in self.times.items():
            chosen = order[bounds[i] : bounds[i + 1]]
            chosen = chosen[places[chosen] >= 0]
            if not len(chosen):
                continue
            counts[chosen] = times[places[chosen] - self.pairs.starts[i]]
            often = chosen[counts[chosen] == 255]
            if len(often):
                table = _mapped(self.model.folder, f"often-{i}", np.uint64)
                half = len(table) // 2
                counts[often] = table[half:][np.searchsorted(table[:half], keys[often])]
        return counts

    def log10(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's log10 probability, and how often it was seen as a word."""
        model = self.model
        words = self.words.find(hashes)
        known = words >= 0
        # Unknown words have number -1, which is in no part.
        seen = gathered(words, self.counts, 1)[:, 0]
        kinds = gathered(words, self.kinds, 6)
        ends = kinds[:, 0]
        cut = np.array(model.word_discounts)[np.minimum(ends, 3)]
        even = 1 / (self.size + 1)
        chance = (ends - cut + model.word_rest * even) / max(model.pair_kinds, 1)
        if not model.pair_kinds:
            chance = np.full(len(words), even)
        follows = np.ones(len(words), bool)
        follows[first] = False
        after = np.flatnonzero(follows)
        after = after[known[after - 1]]
        before = words[after - 1]
        both = known[after]
        times = np.zeros(len(after), np.int64)
        times[both] = self.pair_counts(pair_keys(before[both], words[after][both]))
        discounts = np.array(model.pair_discounts)
        spare = kinds[after - 1, 1:] @ np.array([*discounts[1:], discounts[3], discounts[3]])
        lower = times - discounts[np.minimum(times, 3)] + spare * chance[after]
        chance[after] = lower / seen[after - 1]
        return np.log10(chance), seen


def score_texts(
    df: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, n_tokens, n_known, base_score, score and perplexity of each whole text.

    Scores are log10 probabilities; base_score is that of single words with one
    added to each count.  A NULL text is its end mark alone.
    """
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = kept("scorer", model.folder, lambda: Scorer(model))
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                hashes, rows = token_hashes(data, offsets)
                chance, seen = scorer.log10(hashes, rows[:-1])
                single = np.log10((seen + 1) / (model.tokens + scorer.size + 1))
                known = (seen > 0).astype(np.int64)
                sums = [np.add.reduceat(x, rows[:-1]) for x in (known, single, chance)]
                perplexity = 10 ** np.minimum(-sums[2] / np.diff(rows), 300)
                columns = [np.diff(rows), *sums, perplexity]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), *map(pa.array, columns)],
                    [key, "n_tokens", "n_known", "base_score", "score", "perplexity"],
                )

    return df.select(key, text).mapInArrow(
        run,
        f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double,"
        " perplexity double",
    )
