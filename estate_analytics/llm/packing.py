"""Packing tokenised documents into sequences of a fixed number of tokens.

Bins are completed one at a time around the largest piece left: a branch and
bound search enumerates fillings of the space beside it, larger pieces first,
skips fillings that another one dominates, and prunes every branch that cannot
leave less waste than the best filling so far, which starts as the best-fit one.
If that takes more bins than a lower bound, a complete best-fit packing is
compared, and earlier bins are filled differently as long as the waste of all bins
together allows fewer of them.
Pieces are packed in shards of a bounded number of sequences; what the shards
leave half empty is packed again in as many shards as it needs, until one shard
is left or packing again no longer helps.
"""

from __future__ import annotations

import string
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import kept, let_go, text_slices
from estate_analytics.llm.word_memory import WordMemory
from estate_analytics.workspace import materialize

# Sequences that one shard holds on average.
SHARD_SEQUENCES = 256
# Branches that the search for one bin's filling may open.
BRANCHES = 2_000
# Branches that the search for all fillings of one bin may open.
FILLINGS = 200
# Bins that the search for a packing with fewer bins may fill or empty again beyond one pass.
REFILLED = 1_000
# Bytes of text whose distinct words are looked up together.
ENCODED = 1 << 21
# Distinct words that are taken apart at once.
LOOKED_UP = 1 << 14
# Letters and marks that a worker remembers; few words need more than these.
REMEMBERED_PARTS = 400_000
# Marks that the tokenizer always parts from letters before them; an apostrophe may begin 's.
MARKS = string.punctuation.replace("'", "")


def completion(
    space: int, counts: list[int], below: list[int], supply: np.ndarray
) -> list[tuple[int, int]]:
    """Sizes, and how many of each, that together fill ``space`` with the least waste.

    ``counts[s]`` pieces of size s are left, ``below[s]`` is the largest size up
    to s that has any, and ``supply[s]`` the sum of all pieces of size up to s.
    Sizes fall along a branch and larger ones are tried first, so the first
    filling is the best-fit one and a filling that only swaps a piece for
    smaller ones comes after the one that dominates it.
    """
    best: list[tuple[int, int]] = []
    waste, opened = space, 0

    def search(left: int, size: int, chosen: list[tuple[int, int]]) -> None:
        nonlocal best, waste, opened
        size = below[min(left, size)]
        while size and left - supply[size] < waste:
            for number in range(min(counts[size], left // size), 0, -1):
                if not waste or opened >= BRANCHES:
                    return
                opened += 1
                rest, filling = left - number * size, [*chosen, (size, number)]
                if rest < waste:
                    best, waste = filling, rest
                if rest:
                    search(rest, size - 1, filling)
            size = below[size - 1]

    search(space, space, [])
    return best


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``counts[s]`` pieces of each size s can undercut.

    For each limit, pieces over half a bin have bins of their own, and those from
    the limit up to half a bin fill what is left beside the ones they fit with.
    """
    half = capacity // 2
    limit = np.arange(half + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    fitting = number[capacity - limit] - number[half]
    beside = fitting * capacity - (total[capacity - limit] - total[half])
    small = total[half] - total[np.maximum(limit - 1, 0)]
    more = np.maximum(0, -((beside - small) // capacity))
    return int((number[capacity] - number[half] + more).max())


def best_fit(counts: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of sizes, each piece put where it leaves the least space, larger ones first."""
    spaces: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    for size in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        at = bisect_left(spaces, (size, 0))
        if at < len(spaces):
            space, number = spaces.pop(at)
        else:
            space, number = capacity, len(bins)
            bins.append([])
        bins[number].append(size)
        insort(spaces, (space - size, number))
    return bins


def fillings(counts: np.ndarray, capacity: int, allowed: int) -> Iterator[tuple[int, list[int]]]:
    """Waste and sizes of bins with the largest piece that waste at most ``allowed``, best first."""
    sizes = np.arange(capacity + 1)
    largest = int(np.flatnonzero(counts)[-1])
    counts = counts.copy()
    counts[largest] -= 1
    below = np.maximum.accumulate(np.where(counts > 0, sizes, 0)).tolist()
    supply = np.cumsum(counts * sizes).tolist()
    left_of = counts.tolist()
    found: list[tuple[int, list[int]]] = []
    opened = 0

    def search(left: int, size: int, chosen: list[int]) -> None:
        nonlocal opened
        size = below[min(left, size)]
        if not size and left <= allowed:
            found.append((left, chosen))
        while size and left - supply[size] <= allowed:
            for number in range(min(left_of[size], left // size), 0, -1):
                if opened >= FILLINGS:
                    return
                opened += 1
                search(left - number * size, size - 1, chosen + [size] * number)
            size = below[size - 1]

    search(capacity - largest, capacity, [largest])
    return iter(sorted(found, key=lambda x: x[0]))


def fewer_bins(counts: np.ndarray, capacity: int, most: int) -> list[list[int]] | None:
    """At most ``most`` bins of sizes that hold all pieces, or None if none are found.

    Bins are filled one after the other; when together they waste more than
    ``most`` bins can, the search goes back and fills earlier ones differently.
    """
    counts = counts.copy()
    allowed = most * capacity - int((counts * np.arange(capacity + 1)).sum())
    if allowed < 0:
        return None
    waiting = [fillings(counts, capacity, allowed)]
    bins: list[tuple[int, list[int]]] = []
    for _ in range(REFILLED + 2 * most):
        filling = next(waiting[-1], None)
        if filling is None:
            waiting.pop()
            if not bins:
                return None
            waste, members = bins.pop()
            allowed += waste
            np.add.at(counts, members, 1)
            continue
        bins.append(filling)
        allowed -= filling[0]
        np.subtract.at(counts, filling[1], 1)
        if not counts.any():
            return [members for _, members in bins]
        waiting.append(fillings(counts, capacity, allowed))
    return None


def pack_sizes(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Bins of at most ``capacity``, each a list of positions in ``sizes``.

    Unless completing bin after bin gives the least possible number, a best-fit
    packing and other fillings of earlier bins are tried.
    """
    sizes = list(sizes)
    bins = complete_bins(sizes, capacity)
    counts = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
    least = least_bins(counts, capacity)
    if len(bins) == least:
        return bins
    better = None
    fitted = best_fit(counts, capacity)
    most = len(bins)
    if len(fitted) < most:
        better, most = fitted, len(fitted)
    while most > least and (found := fewer_bins(counts, capacity, most - 1)):
        better, most = found, len(found)
    if better is None:
        return bins
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for position, size in enumerate(sizes):
        waiting[size].append(position)
    return [[waiting[size].pop() for size in members] for members in better]


def complete_bins(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins completed one at a time with the least waste, as positions in ``sizes``."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for position, size in enumerate(sizes):
        waiting[size].append(position)
    counts = [len(x) for x in waiting]
    supply = np.cumsum(np.array(counts) * np.arange(capacity + 1))
    below = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        below[size] = size if counts[size] else below[size - 1]
    bins = []
    while largest := below[capacity]:
        members = [waiting[largest].pop()]
        counts[largest] -= 1
        supply[largest:] -= largest
        filling = completion(capacity - largest, counts, below, supply)
        for size, number in filling:
            members += [waiting[size].pop() for _ in range(number)]
            counts[size] -= number
            supply[size:] -= size * number
        bins.append(members)
        for size in {largest, *(size for size, _ in filling)}:
            at = size
            while not counts[size] and at <= capacity and below[at] == size:
                below[at] = below[size - 1]
                at += 1
    return bins


def pack(df: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``df`` with the sequence and offset of each row, rows of one sequence lying gapless.

    ``length`` is between 1 and ``capacity``.  The columns ``sequence_id`` and
    ``offset`` are added or replaced; every row is kept, equal ones too, and an
    empty table gives an empty one.  ``df`` is read once for each round.
    """
    df = df.drop("sequence_id", "offset")
    waiting, done = df, None
    # Each round numbers its shards on from those before, so no two sequences share an id.
    first = 0
    columns = [*df.columns, "sequence_id", "offset"]
    left = df.agg(F.sum(length)).first()[0] or 0
    while True:
        shards = max(1, left // (capacity * SHARD_SEQUENCES))
        packed = materialize(_packed_once(waiting, shards, capacity, length, first), "packed")
        waiting = packed.where("not _closed").select(df.columns)
        before, left = left, waiting.agg(F.sum(length)).first()[0] or 0
        # Rows that hardly any bin could close with would fare no better in other shards.
        last = shards == 1 or not 0 < left <= before * 3 // 4
        closed = (packed if last else packed.where("_closed")).select(columns)
        done = closed if done is None else done.unionByName(closed)
        if last:
            return done
        first += shards


def _packed_once(
    df: DataFrame, shards: int, capacity: int, length: str, first: int
) -> DataFrame:
    """Each shard's rows with their places; ``_closed`` is false for bins to be packed again."""
    names = df.columns

    def run(table: pa.Table) -> pa.Table:
        sizes = table.column(length).to_numpy()
        shard = table.column("_shard")[0].as_py()
        order, sequence, offset, closed = [], [], [], []
        for number, members in enumerate(pack_sizes(sizes.tolist(), capacity)):
            at = 0
            full = capacity - int(sizes[members].sum()) <= capacity // 256
            for member in members:
                order.append(member)
                sequence.append((first + shard) << 32 | number)
                offset.append(at)
                closed.append(full)
                at += int(sizes[member])
        out = table.select(names).take(pa.array(order, pa.int64()))
        out = out.append_column("sequence_id", pa.array(sequence, pa.int64()))
        out = out.append_column("offset", pa.array(offset, pa.int64()))
        return out.append_column("_closed", pa.array(closed, pa.bool_()))

    kinds = (
        df.withColumn("sequence_id", F.lit(0).cast("long"))
        .withColumn("offset", F.lit(0).cast("long"))
        .withColumn("_closed", F.lit(True))
        .schema
    )
    spread = F.xxhash64(F.lit(first), *[F.col(f"`{x}`") for x in names])
    keyed = df.withColumn("_shard", F.pmod(spread, F.lit(shards)))
    return keyed.groupBy("_shard").applyInArrow(run, kinds)


class WordIds:
    """Token ids of texts by a tokenizer that treats words between white space separately."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.memory = WordMemory(self._encode_words, REMEMBERED_PARTS)
        self.usual = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # For words that need no normalising or cutting.
        self.letters = None, pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(" ", "removed"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self.mark = self._ids("|")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[at for piece, at in vocabulary.items() if piece.endswith("</w>")]] = True

    def _ids(self, text: str, steps: tuple | None = None) -> np.ndarray:
        """Ids after the tokenizer's own steps, or others, have normalised and cut the text."""
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = steps or self.usual
        # This form of encoding leaves out the places of tokens in the text.
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each part of a word: Latin letters at once, others with a bar between any two."""
        latin = [x for x in words if _is_latin(x)]
        others = [x for x in words if not _is_latin(x)]
        found = {}
        if latin:
            ids = self._ids(" ".join(latin), self.letters)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            found.update(zip(latin, _cut(ids.tobytes(), ends, 0), strict=True))
        if len(self.mark) == 1 and not any("|" in x for x in others):
            ids = self._ids(" | ".join(others))
            ends = [*np.flatnonzero(ids == self.mark[0]).tolist(), len(ids)]
            found.update(zip(others, _cut(ids.tobytes(), ends, 1), strict=False))
        else:
            found.update((x, self._ids(x).tobytes()) for x in others)
        return (found[x] for x in words)

    def _word_values(self, words: list[str]) -> list[bytes]:
        """Ids of each word; its letters are remembered apart from the marks that follow them."""
        known = self.memory.current()
        found = list(map(known.get, words))
        parts = {at: _parts(words[at]) for at, data in enumerate(found) if data is None}
        self.memory.learn(chain.from_iterable(parts.values()))
        for at, (letters, marks) in parts.items():
            found[at] = known[letters] + known[marks]
        return found

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text, without special tokens around it.

        Each distinct word of the texts is looked up once.  A text that may spell a
        special token is encoded as it stands.
        """
        texts = pc.fill_null(texts, "")
        special = pc.match_substring(texts, "<|")
        usual = pc.replace_substring(pc.if_else(special, "", texts), "\n", " ")
        words = pc.split_pattern(usual, " ")
        coded = words.flatten().dictionary_encode()
        distinct, values = coded.dictionary, []
        for at in range(0, len(distinct), LOOKED_UP):
            values += self._word_values(distinct.slice(at, LOOKED_UP).to_pylist())
        word, bounds = coded.indices.to_numpy(), words.offsets.to_numpy().tolist()
        for row, odd in enumerate(special.to_pylist()):
            if odd:
                yield self._ids(texts[row].as_py()).tobytes()
            else:
                own = word[bounds[row] : bounds[row + 1]].tolist()
                yield b"".join(map(values.__getitem__, own))


def _is_latin(word: str) -> bool:
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


def _parts(word: str) -> tuple[str, str]:
    """Latin letters in lower case and the marks after them; any other word stays whole."""
    letters = word.rstrip(MARKS)
    return (letters.lower(), word[len(letters) :]) if _is_latin(letters) else (word, "")


def _cut(ids: bytes, ends: list[int], gap: int) -> Iterator[bytes]:
    """The 32-bit ids up to each end, leaving out ``gap`` ids after it."""
    start = 0
    for end in ends:
        yield ids[4 * start : 4 * end]
        start = end + gap


def token_pieces(
    df: DataFrame, tokenizer_path: str, capacity: int, end_id: int, key: str = "doc_id"
) -> DataFrame:
    """Each document's ids and an end mark, cut into pieces of ``capacity`` tokens.

    Returns ``key``, piece (from 0), start, length and the ids as little-endian
    32-bit integers.  A NULL or empty text is one piece holding the end mark.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go("word_ids")
        coder = kept("word_ids", tokenizer_path, lambda: WordIds(tokenizer_path))
        end = np.array([end_id], "<u4").tobytes()
        for batch in (part for whole in batches for part in text_slices(whole, 1, ENCODED)):
            rows, pieces, starts, ids = [], [], [], []
            for row, found in enumerate(coder.encode(batch.column(1))):
                data = found + end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(data[at : at + 4 * capacity])
            lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
            keys = batch.column(0).take(pa.array(rows, pa.int64()))
            starts = pa.array(starts, pa.int64())
            columns = [keys, pa.array(pieces, pa.int32()), starts, lengths]
            columns.append(pa.array(ids, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [key, "piece", "start", "length", "ids"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, "text").mapInArrow(
        run, f"`{key}` {kind}, piece int, start long, length long, ids binary"
    )
