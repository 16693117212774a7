"""Toxicity of texts by a small convolutional network.

A word's embedding is the sum of hashed embeddings of the word and of its first
letters, so forms of one stem share what is learned.  Filters over one, two and
three words are followed by the largest value over the whole text and one
logistic unit.  Every labelled text counts: each training step sums the slopes
of all texts' losses over the cluster.  One text in five is left out of that and
sets the threshold of its language instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import hash_sums, let_go, span_hashes, text_blocks
from estate_analytics.llm.language import (
    Languages,
    Letters,
    learn_languages,
    letter_words,
    word_scores,
)
from estate_analytics.workspace import broadcast_if_small, materialize

BUCKETS = 1 << 16
SIZE = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
# Bytes of a word's beginning that get an embedding of their own, besides the whole word.
STEMS = (3, 4, 5)
UNITS = FILTERS * len(WIDTHS)
STEPS = 8
RATE = 0.05
SEED = 5
MAX_BROADCAST_ROWS = 1_000_000
# Words looked at together.
BLOCK = 1 << 15


class Network(NamedTuple):
    """Weights: bucket embeddings, filters by width, output weights and bias."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    output: np.ndarray
    bias: np.ndarray


SHAPES = [*((w, SIZE, FILTERS) for w in WIDTHS), (UNITS,), (UNITS,), (1,)]
ENDS = np.cumsum([np.prod(x) for x in SHAPES])


def _network(weights: np.ndarray) -> Network:
    """The network whose weights stand in rows of ``SIZE``, embeddings first; shares their memory."""
    parts = np.split(weights[BUCKETS:].ravel(), ENDS)[:-1]
    *filters, offsets, output, bias = (x.reshape(y) for x, y in zip(parts, SHAPES, strict=True))
    return Network(weights[:BUCKETS], filters, offsets, output, bias)


def word_buckets(words: Letters, data: np.ndarray) -> np.ndarray:
    """Buckets of each word's stems and of the whole word."""
    sums = hash_sums(data)
    sizes = words.ends - words.starts
    parts = [span_hashes(sums, words.starts, words.starts + np.minimum(sizes, n)) for n in STEMS]
    parts.append(span_hashes(sums, words.starts, words.ends))
    # A short word's stems are the word itself, told apart by their number.
    return np.stack([(x + np.uint64(i)) >> np.uint64(48) for i, x in enumerate(parts)], 1).astype(
        np.int32
    )


def _texts(column: pa.Array) -> Iterator[tuple[int, int, Letters, np.ndarray]]:
    """Runs of texts as words and their buckets."""
    for row, end, data, offsets in text_blocks(pc.utf8_lower(column), 1 << 20):
        words = letter_words(data, offsets)
        # The words' places count one more space before each text.
        n = len(offsets) - 1
        spaced = np.full(len(data) + n + 2, 32, np.uint8)
        spaced[np.arange(len(data)) + np.repeat(np.arange(n), np.diff(offsets)) + 1] = data
        yield row, end, words, word_buckets(words, spaced)


def _embedded(net: Network, buckets: np.ndarray) -> np.ndarray:
    """The embedding of each word, the sum of those of its buckets."""
    out = net.embeddings.take(buckets[..., 0], 0)
    for part in range(1, buckets.shape[-1]):
        out += net.embeddings.take(buckets[..., part], 0)
    return out


def _filtered(net: Network, buckets: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Every filter's value at every word; windows never leave their text."""
    embedded = _embedded(net, buckets)
    out = np.empty((len(buckets), len(net.output)), np.float32)
    for at, weights in enumerate(net.filters):
        value = embedded @ weights[0]
        for step in range(1, len(weights)):
            ahead = embedded[step:] @ weights[step]
            ahead[owner[step:] != owner[:-step]] = 0
            value[:-step] += ahead
        out[:, at * FILTERS : (at + 1) * FILTERS] = value
    return out + net.offsets


def _pooled(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The largest positive value of each filter over each text; zero for texts without words."""
    out = np.zeros((len(rows) - 1, values.shape[1]), np.float32)
    full = rows[1:] > rows[:-1]
    if full.any():
        out[full] = np.maximum(np.maximum.reduceat(values, rows[:-1][full], axis=0), 0)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _started(seen: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Weights whose first filter reads how much more often a bucket occurs in toxic texts.

    ``seen`` has the number of texts by label and bucket, ``totals`` that of all texts by label.
    """
    rng = np.random.default_rng(SEED)
    weights = np.zeros((BUCKETS - (-ENDS[-1] // SIZE), SIZE))
    net = _network(weights)
    rates = (seen + 0.5) / (totals[:, None] + 1)
    # Buckets met in a few texts only say little.
    trust = seen.sum(0) / (seen.sum(0) + 3)
    net.embeddings[:] = rng.normal(0, 0.05, net.embeddings.shape)
    net.embeddings[:, 0] = np.log(rates[1] / rates[0]) * trust / 4
    for part in net.filters:
        part[:] = rng.normal(0, 0.1, part.shape)
    net.filters[0][0, 0, 0] = 1
    net.output[:] = 0.1
    net.output[0] = 1
    net.bias[:] = -2
    return weights


def _add_slope(
    slope: np.ndarray, net: Network, buckets: np.ndarray, rows: np.ndarray, labels: np.ndarray, toxic: float
) -> None:
    """Adds the slope of these texts' loss by every weight; toxic texts count ``toxic`` times.

    Only the words that filters point at get one.
    """
    total = _network(slope)
    values = _filtered(net, buckets, np.repeat(np.arange(len(labels)), np.diff(rows)))
    top = np.zeros((len(labels), UNITS), np.int64)
    for text, (begin, end) in enumerate(pairwise(rows.tolist())):
        if end > begin:
            top[text] = values[begin:end].argmax(0) + begin
    pooled = np.zeros(top.shape, np.float32)
    full = rows[1:] > rows[:-1]
    if full.any():
        pooled[full] = np.maximum(np.take_along_axis(values, top[full], 0), 0)
    error = (_sigmoid(pooled @ net.output + net.bias) - labels) * np.where(labels == 1, toxic, 1)
    back = error[:, None] * net.output * (pooled > 0)
    total.offsets[:] += back.sum(0)
    total.output[:] += error @ pooled
    total.bias[:] += error.sum()
    if not len(buckets):
        return
    ids, pushes = [], []
    for kind, width in enumerate(WIDTHS):
        units = slice(kind * FILTERS, (kind + 1) * FILTERS)
        for step in range(width):
            at = top[:, units] + step
            # Windows end with their text.
            push = back[:, units] * (at < rows[1:, None])
            found = buckets[np.minimum(at, len(buckets) - 1)]
            total.filters[kind][step] += np.einsum("tu,tus->su", push, _embedded(net, found))
            ids.append(found.reshape(-1, found.shape[-1]))
            pushes.append((push[..., None] * net.filters[kind][step].T).reshape(-1, SIZE))
    found, push = np.concatenate(ids), np.concatenate(pushes)
    order = np.argsort(found.ravel(), kind="stable")
    touched, first = np.unique(found.ravel()[order], return_index=True)
    total.embeddings[touched] += np.add.reduceat(push[order // found.shape[1]], first)


def _encoded_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Buckets, each text's first word and the rows of a few encoded texts at a time."""
    width = 2 * (len(STEMS) + 1)
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch.column(0), BLOCK * width):
            buckets = data.view(np.uint16).reshape(-1, width // 2)
            yield buckets, offsets // width, batch.slice(row, end - row)


def _summed(texts: DataFrame, add: Callable[..., None], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all encoded texts of what ``add`` adds to an array of this shape.

    Tasks send the rows that are not zero; Spark adds them up.
    """
    names = [f"v{i}" for i in range(shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        total = np.zeros(shape)
        for buckets, rows, batch in _encoded_blocks(batches):
            add(total, buckets, rows, batch.column(1).to_numpy())
        found = np.flatnonzero(total.any(1))
        columns = [pa.array(found), *(pa.array(x) for x in total[found].T)]
        yield pa.RecordBatch.from_arrays(columns, ["at", *names])

    parts = texts.select("words", "label").mapInArrow(
        run, ", ".join(["at long", *(f"{x} double" for x in names)])
    )
    table = parts.groupBy("at").agg(*(F.sum(x).alias(x) for x in names)).toArrow()
    out = np.zeros(shape)
    out[table["at"].to_numpy()] = np.stack([table[x].to_numpy() for x in names], 1)
    return out


def _add_seen(total: np.ndarray, buckets: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> None:
    """Adds the number of texts by bucket and label; the last row counts all texts."""
    for (begin, end), label in zip(pairwise(rows.tolist()), labels.tolist(), strict=True):
        total[np.unique(buckets[begin:end]), label] += 1
        total[BUCKETS, label] += 1


def _train(texts: DataFrame) -> Network:
    """Adam over the slope of all texts together."""
    seen = _summed(texts, _add_seen, (BUCKETS + 1, 2))
    clean, toxic = seen[BUCKETS]
    weights = _started(seen[:BUCKETS].T, seen[BUCKETS])
    weight = max(1.0, clean / max(1, toxic) / 2)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1 if clean + toxic else 1):
        net = _network(weights.astype(np.float32))

        def add(slope: np.ndarray, *block: np.ndarray, net: Network = net) -> None:
            _add_slope(slope, net, *block, weight)

        slope = _summed(texts, add, weights.shape) / (clean + toxic)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope * slope
        weights -= RATE * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return _network(weights.astype(np.float32))


class ToxicityModel(NamedTuple):
    """The network, what tells languages apart, and each language's threshold (a logit)."""

    network: Network
    languages: Languages
    thresholds: np.ndarray


def _guessed(words: Letters, languages: Languages) -> np.ndarray:
    """The language of each text as a whole; the number after the last one if it has no words."""
    n = len(words.rows) - 1
    if not languages.names:
        return np.zeros(n, np.int64)
    scores = np.zeros((n, len(languages.names)))
    np.add.at(scores, np.repeat(np.arange(n), np.diff(words.rows)), word_scores(words, languages))
    return np.where(np.diff(words.rows) > 0, scores.argmax(1), len(languages.names))


def _logits(net: Network, rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    return _pooled(_filtered(net, buckets, owner), rows) @ net.output + net.bias


def _threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle of its gap; 0 where a label is missing.

    ``clean`` and ``toxic`` are the numbers of texts with each of the ascending logits.
    """
    if not clean.sum() or not toxic.sum():
        return 0.0
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    padded = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    cuts = (padded[1:] + padded[:-1]) / 2
    fewest = np.flatnonzero(errors == errors.min())
    return float(cuts[fewest[np.argmin(np.abs(cuts[fewest]))]])


def _thresholds(texts: DataFrame, network: Network, languages: int) -> np.ndarray:
    """Each language's threshold, from the number of texts by logit to the hundredth."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, rows, batch in _encoded_blocks(batches):
            logits = np.clip(_logits(network, rows, buckets), -30, 30)
            columns = [pa.array(np.rint(logits * 100).astype(np.int64)), *batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(columns, ["logit", "label", "lang"])

    found = texts.select("words", "label", "lang").mapInArrow(run, "logit long, label int, lang long")
    toxic = F.sum("label").alias("toxic")
    table = found.groupBy("lang", "logit").agg(F.count("*").alias("n"), toxic).toArrow()
    lang, logits, n, toxic = (table[x].to_numpy() for x in ("lang", "logit", "n", "toxic"))
    out = np.zeros(languages + 1)
    for at in range(languages):
        mine = np.flatnonzero(lang == at)
        mine = mine[np.argsort(logits[mine])]
        # A few toxic texts move a threshold little, many fix it.
        trust = toxic[mine].sum() / (toxic[mine].sum() + 10)
        out[at] = trust * _threshold(logits[mine] / 100, n[mine] - toxic[mine], toxic[mine])
    return out


def labelled_texts(
    df: DataFrame, labels: DataFrame, key: str, text: str, label: str, lang: str
) -> DataFrame:
    """text, label and lang of every row of ``df`` whose key has a label."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    known = known.groupBy(key).agg(F.max(label).cast("int").alias("label"))
    texts = df.select(key, F.coalesce(text, F.lit("")).alias("text"), F.col(lang).alias("lang"))
    found = texts.join(broadcast_if_small(known, MAX_BROADCAST_ROWS), key)
    return materialize(found.select("text", "label", "lang"), "labelled")


def learn_toxicity(
    df: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    lang: str = "lang",
) -> ToxicityModel:
    """A model from all labelled texts of ``df``.

    ``labels`` has ``key`` and ``label``.  Rows with a NULL key or label are left
    out, a key with both labels counts as toxic, and every text with a labelled
    key counts; without any labelled row every text gets a low score.
    """
    known = labelled_texts(df, labels, key, text, label, lang)
    languages = learn_languages(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words, buckets in _texts(batch.column(0)):
                parts = [buckets[a:b].astype(np.uint16) for a, b in pairwise(words.rows)]
                # Equal texts stay on one side.
                aside = [hash_sums(x.view(np.uint8).ravel())[-1] % 5 == 0 for x in parts]
                columns = [pa.array([x.tobytes() for x in parts], pa.binary())]
                columns += [batch.column(1).slice(row, end - row), pa.array(_guessed(words, languages))]
                columns.append(pa.array(aside, pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, ["words", "label", "lang", "aside"])

    encoded = known.select("text", "label").mapInArrow(
        run, "words binary, label int, lang long, aside boolean"
    )
    encoded = materialize(encoded, "encoded")
    network = _train(encoded.where("not aside"))
    thresholds = _thresholds(encoded.where("aside"), network, len(languages.names))
    return ToxicityModel(network, languages, thresholds)


def score_toxicity(
    df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and the score (0 to 1) of each whole text; 0.5 is the threshold of its language.

    NULL and texts without letters have no words and get the network's lowest score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words, buckets in _texts(batch.column(1)):
                logits = _logits(model.network, words.rows, buckets)
                logits = logits - model.thresholds[_guessed(words, model.languages)]
                keys = batch.column(0).slice(row, end - row)
                score = pa.array(_sigmoid(logits).astype(np.float64))
                yield pa.RecordBatch.from_arrays([keys, score], [key, "score"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, score double")
