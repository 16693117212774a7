"""Languages of texts and of the parts of mixed texts.

Each word gets a score per language from its letter triples, learned from texts
of known language.  The script of a word's letters narrows the languages it can
belong to.  The best sequence of languages over all words of a text, with a
penalty for every switch, labels its spans; the language of most letters is the
text's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import let_go, text_blocks
from estate_analytics.llm.rows import identified, matching
from estate_analytics.workspace import materialize

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
MAX_REJECTED_ROWS = 1_000_000
# First lead byte in UTF-8 of each script's letters: Latin, Greek, Cyrillic,
# Hebrew, Arabic, South and South-East Asian, other, kana, Han, Hangul, rare.
SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD6, 0xD8, 0xE0, 0xE2, 0xE3, 0xE4, 0xEA, 0xEE)


class Languages(NamedTuple):
    """Letter-triple scores (bucket by language) and which scripts each language uses."""

    names: list[str]
    scores: np.ndarray
    scripts: np.ndarray


class Letters(NamedTuple):
    """Words of letters in a run of texts."""

    triples: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    scripts: np.ndarray


def letters_only(data: np.ndarray) -> np.ndarray:
    """The bytes with everything in ASCII but letters as spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    for first in (65, 97):
        table[first : first + 26] = np.arange(97, 123)
    return table[data]


def letter_words(data: np.ndarray, offsets: np.ndarray) -> Letters:
    """Words with their hashed letter triples, a space before and after each word included."""
    # One more space after every text keeps words apart.
    n = len(offsets) - 1
    spaced = np.full(len(data) + n + 2, 32, np.uint8)
    at = np.arange(len(data)) + np.repeat(np.arange(n), np.diff(offsets)) + 1
    spaced[at] = letters_only(data)
    inside = spaced != 32
    edges = np.diff(inside.astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    wide = spaced.astype(np.uint32)
    triples = np.zeros(len(spaced), np.uint32)
    triples[2:] = wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]
    triples = (triples * np.uint32(0x9E3779B1)) >> np.uint32(16)
    rows = np.searchsorted(starts, offsets + np.arange(n + 1) + 1)
    scripts = np.searchsorted(np.array(SCRIPT_STARTS), spaced[starts], side="right") - 1
    return Letters(triples, starts, ends, rows, scripts)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letter triples and of word scripts (numbered after them) by language."""
    let_go()
    counts: dict[str, np.ndarray] = {}
    size = BUCKETS + len(SCRIPT_STARTS)
    for batch in batches:
        names = batch.column(1).to_pylist()
        for row, end, data, offsets in text_blocks(pc.utf8_lower(batch.column(0))):
            words = letter_words(data, offsets)
            for name in set(names[row:end]):
                mine = np.array([x == name for x in names[row:end]])
                chosen = np.repeat(mine, np.diff(words.rows))
                inside = np.zeros(len(words.triples) + 1, np.int8)
                inside[words.starts[chosen]] += 1
                inside[words.ends[chosen] + 1] -= 1
                triples = words.triples[np.cumsum(inside[:-1]) > 0]
                held = counts.setdefault(name, np.zeros(size, np.int64))
                held[:BUCKETS] += np.bincount(triples, minlength=BUCKETS)
                held[BUCKETS:] += np.bincount(words.scripts[chosen], minlength=size - BUCKETS)
    for name, held in counts.items():
        found = np.flatnonzero(held)
        columns = [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int32))]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(held[found])], ["lang", "feature", "n"]
        )


def learn_languages(df: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Scores learned from all rows of ``df`` whose text and language are known.

    The driver gets at most one number for each language and bucket.
    """
    known = df.select(text, lang).dropna()
    found = known.mapInArrow(_counted, "lang string, feature int, n long")
    table = found.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(table.column("lang").to_pylist()))
    counts = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(names)))
    column = np.searchsorted(np.array(names), table.column("lang").to_numpy().astype(str))
    counts[table.column("feature").to_numpy(), column] = table.column("n").to_numpy()
    triples = counts[:BUCKETS] + 0.5
    scores = np.log(triples / triples.sum(0)).astype(np.float32)
    # A language has the scripts of at least one in a hundred of its words.
    words = counts[BUCKETS:]
    return Languages(names, scores, words >= 0.01 * np.maximum(words.sum(0), 1))


def word_scores(words: Letters, model: Languages) -> np.ndarray:
    """Log likelihood of each word in each language; far lower where the script rules it out."""
    out = np.zeros((len(words.starts), len(model.names)), np.float32)
    if not len(out):
        return out
    bounds = np.stack([words.starts, words.ends + 1], 1).ravel()
    for at in range(len(model.names)):
        each = np.append(np.ascontiguousarray(model.scores[:, at])[words.triples], np.float32(0))
        out[:, at] = np.add.reduceat(each, bounds)[::2]
    candidates = model.scripts[words.scripts]
    candidates |= ~candidates.any(1, keepdims=True)
    return np.where(candidates, out, out - 1000)


def best_path(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of each word; rows[i] is the first word of text i.

    All texts advance together, longest first, one word a step.
    """
    lengths = np.diff(rows)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = rows[:-1][order], lengths[order]
    path = np.zeros(len(scores), np.int8)
    if not len(scores):
        return path
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    switched = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int8)
    total = scores[first[: active[0]]]
    ends = np.zeros(len(first), np.int8)
    for step, n in enumerate(active.tolist()):
        if step:
            if n < len(total):
                ends[n : len(total)] = total[n:].argmax(1)
                total = total[:n]
            at = first[:n] + step
            top = total.argmax(1)
            change = np.take_along_axis(total, top[:, None], 1) - penalty
            switched[at] = total < change
            best[at] = top
            total = np.maximum(total, change) + scores[at]
    ends[: len(total)] = total.argmax(1)
    state = ends.astype(np.int64)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(switched[at, state[:n]], best[at], state[:n])
    return path


def label_languages(
    df: DataFrame,
    model: Languages,
    key: str = "doc_id",
    text: str = "text",
    penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """``key``, lang_pred, score and the spans of one language in each text.

    score is the share of the text's letters in spans of lang_pred.  Spans give
    the first and last word, counted from 0.  A NULL text, one without letters,
    or any text when nothing was learned is ``und`` with score 0 and no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        names = np.array([*model.names, UNKNOWN], object)
        for batch in batches:
            texts = batch.column(1)
            for row, end, data, offsets in text_blocks(pc.utf8_lower(texts)):
                words = letter_words(data, offsets)
                n = end - row
                path = best_path(word_scores(words, model), words.rows, penalty).astype(np.int64)
                owner = np.repeat(np.arange(n), np.diff(words.rows))
                letters = np.zeros((n, len(names)))
                np.add.at(letters, (owner, path), words.ends - words.starts)
                top = letters.argmax(1)
                score = letters[np.arange(n), top] / np.maximum(letters.sum(1), 1)
                some = [any(map(str.isalpha, x.as_py() or "")) for x in texts.slice(row, n)]
                top[~(np.array(some) & (letters.sum(1) > 0))] = len(names) - 1
                score[top == len(names) - 1] = 0
                opens = np.ones(len(path), bool)
                opens[1:] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
                begin = np.flatnonzero(opens)
                until = np.append(begin[1:], len(path))
                ranks = [x - words.rows[owner[begin]] for x in (begin, until - 1)]
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[path[begin]], pa.string()), *map(pa.array, ranks)],
                    ["lang", "first", "last"],
                )
                lists = np.searchsorted(begin, words.rows).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, n),
                        pa.array(names[top], pa.string()),
                        pa.array(score),
                        pa.ListArray.from_arrays(pa.array(lists), spans),
                    ],
                    [key, "lang_pred", "score", "spans"],
                )

    names = model.names
    kind = df.schema[key].dataType.simpleString()
    kinds = (
        f"`{key}` {kind}, lang_pred string, score double,"
        " spans array<struct<lang: string, first: long, last: long>>"
    )
    if not names:
        nothing = df.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        spans = F.array().cast("array<struct<lang: string, first: long, last: long>>")
        return nothing.withColumn("spans", spans)
    return df.select(key, text).mapInArrow(run, kinds)


def in_known_language(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text is in some language, learned from its own column ``lang``.

    Rows go by their own text, also where others have the same key or it is NULL.
    When no row has a language, nothing can be learned and no row stays.
    """
    labels = label_languages(identified(df, key, text), learn_languages(df, text), "id")
    rejected = materialize(labels.where(F.col("lang_pred") == UNKNOWN).select("id"), "rejected")
    return matching(df, rejected, key, text, MAX_REJECTED_ROWS, "left_anti")
