"""Byte-level BPE encoding and decoding with a SentencePiece model built from a rank file.

A rank file lists byte strings with their merge ranks.  Each byte becomes one
letter, each listed string one piece scored by its negative rank, and the model
normalises nothing, so SentencePiece merges exactly as the ranks say.  Texts are
first cut by the split pattern; the ids of each distinct cut are computed once
per worker and looked up afterwards.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import kept, slices
from estate_analytics.llm.word_memory import WordMemory

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

LETTERS = {byte: 0x100 + byte for byte in range(256)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, integer or 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def byte_letters(data: bytes) -> str:
    """The bytes as letters, one for each: byte b is the character U+0100 + b."""
    return data.decode("latin-1").translate(LETTERS)


def serialized_model(ranks: dict[bytes, int]) -> bytes:
    """A SentencePiece BPE model with the listed strings as pieces, in order of rank."""
    ordered = sorted(ranks, key=ranks.get)
    pieces = [
        _field(1, _field(1, byte_letters(p).encode()) + _field(2, float(-ranks[p])) + _field(3, 1))
        for p in ordered
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(ordered))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, identity)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a file with one base64 string and rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


class ByteBpe:
    """Encodes texts to little-endian 32-bit ids and back."""

    def __init__(self, path: str) -> None:
        import regex
        import sentencepiece

        ranks = read_ranks(path)
        self.ordered = np.array(sorted(ranks.values()), "<u4")
        self.strings = {rank: piece for piece, rank in ranks.items()}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialized_model(ranks))
        # Strings that merging never forms; a cut equal to one is that token all the same.
        listed = sorted(ranks, key=ranks.get)
        merged = self.model.encode([byte_letters(x) for x in listed], num_threads=1)
        self.unformed = {
            byte_letters(x): [at]
            for at, (x, found) in enumerate(zip(listed, merged, strict=True))
            if found != [at]
        }
        self.cut = regex.compile(SPLIT_PATTERN).findall
        self.mixed = regex.compile(r" \s").search
        self.memory = WordMemory(self._encode_words)

    def _encode_cuts(self, cuts: list[str]) -> list[list[int]]:
        """Piece numbers of each cut, encoded separately."""
        letters = [byte_letters(x.encode()) for x in cuts]
        found = self.model.encode(letters, num_threads=1) if letters else []
        if self.unformed:
            found = [self.unformed.get(x, y) for x, y in zip(letters, found, strict=True)]
        return found

    def _ids(self, text: str) -> bytes:
        """Ids of a whole text, cut by the pattern from end to end."""
        return self.ordered[[x for cut in self._encode_cuts(self.cut(text)) for x in cut]].tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word with the space before it; only its first cut starts with one."""
        cuts = self.cut("".join(" " + x for x in words))
        found: list[list[int]] = []
        for cut, pieces in zip(cuts, self._encode_cuts(cuts), strict=True):
            if cut[0] == " ":
                found.append(pieces)
            else:
                found[-1] = found[-1] + pieces
        ordered = self.ordered
        return (ordered[x].tobytes() for x in found)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; NULL has none.

        A space before anything but white space always starts a new cut, so the
        text between two such spaces is looked up as a whole.  Texts with a space
        at either end or before other white space are cut by the pattern from end
        to end.
        """
        parts = [(x or "").split(" ") for x in texts]
        whole = ["" in x or self.mixed(y or "") for x, y in zip(parts, texts, strict=True)]
        usual = [[] if odd else x[1:] for x, odd in zip(parts, whole, strict=True)]
        found = self.memory.values(usual)
        for text, words, odd, data in zip(texts, parts, whole, found, strict=True):
            yield self._ids(text or "") if odd else self._ids(words[0]) + data

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def _mapped(df: DataFrame, source: str, target: str, ranks_path: str, decode: bool) -> DataFrame:
    """``df`` with one more binary column, made from ``source`` in Arrow batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept("byte_bpe", ranks_path, lambda: ByteBpe(ranks_path))
        for batch in (part for whole in batches for part in slices(whole)):
            values = batch.column(source_at).to_pylist()
            made = map(coder.decode, values) if decode else coder.encode(values)
            columns = [*batch.columns, pa.array(made, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, target])

    source_at = df.columns.index(source)
    kinds = df.withColumn(target, F.lit(None).cast("binary")).schema
    return df.mapInArrow(run, kinds)


def encode_texts(
    df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """``df`` with the column ``ids``: each text's token ids as little-endian 32-bit integers.

    NULL and empty texts have no ids (an empty binary).  Every other column is
    kept; a column already named ``ids`` is replaced.
    """
    return _mapped(df.drop(ids), text, ids, ranks_path, decode=False)


def decode_ids(
    df: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "decoded"
) -> DataFrame:
    """``df`` with the column ``data``: the bytes that the token ids stand for."""
    return _mapped(df.drop(data), ids, data, ranks_path, decode=True)
