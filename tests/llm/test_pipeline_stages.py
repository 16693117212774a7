"""What each stage keeps of tables with NULL, repeated and shared keys; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from estate_analytics.llm import exact_copies, language, near_copies, queries, repeats, sketches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row int"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def _table(spark, rows):
    """Rows of key and text, with further columns whose names operators use too."""
    full = [(k, x, "aa", None, len(x or ""), "i", None) for k, x in rows]
    return spark.createDataFrame(full, SCHEMA)


def _kept(df) -> Counter:
    return Counter((row.doc_id, row.text) for row in df.collect())


@pytest.fixture(scope="module")
def texts():
    return [_prose(i, 200) for i in range(6)]


def test_exactly_one_of_equal_texts_stays(spark, texts):
    a, b, c, d, *_ = texts
    rows = [(1, a), (1, b), (9, a.upper()), (5, c), (5, c), (5, c), (None, d), (None, d), (None, a)]
    df = _table(spark, [*rows, (7, None), (8, "")])
    expected = {(1, b), (9, a.upper()), (5, c), (None, d), (8, "")}
    assert _kept(exact_copies.without_copies(df)) == Counter(expected)


def test_near_copies_leave_other_texts_of_their_key(spark, texts):
    a, b, c, *_ = texts
    df = _table(spark, [(1, a), (4, f"{a} end"), (4, b), (None, c)])
    assert _kept(near_copies.without_near_copies(df)) == Counter({(1, a), (4, b), (None, c)})


def test_rows_are_judged_by_their_own_language(spark, texts):
    a, b, *_ = texts
    df = _table(spark, [(1, a), (1, "12 34"), (None, b), (None, None), (3, "")])
    assert _kept(language.in_known_language(df)) == Counter({(1, a), (None, b)})
    unknown = df.withColumn("lang", df.source)
    assert language.in_known_language(unknown).isEmpty()


def test_repeats_are_cut_from_the_right_rows(spark, texts):
    a, b, c, d, *_ = texts
    df = _table(spark, [(1, f"{a}|{b}"), (1, c), (None, f"é{b}é"), (None, d), (2, None)])
    cut = repeats.cut_repeats(df)
    assert cut.columns == df.columns
    assert _kept(cut) == Counter({(1, f"{a}|"), (1, c), (None, "éé"), (None, d), (2, "")})


def test_only_passages_of_many_words_are_cut(spark, texts):
    a, b, c, *_ = texts
    many, few = " ".join(_prose(8, 51).split()), " ".join(x * 2 for x in _prose(9, 45).split())
    rows = [(1, f"{a}\n{many}\n{b}"), (2, f"{c}\n{many}"), (3, f"{b[:90]}|{few}|"), (4, f"#{few}#")]
    cut = corpus_pipeline.cut_repeats(spark, _table(spark, rows), "")
    kept = {row.doc_id: row.text for row in cut.collect()}
    assert many not in kept[1] + kept[2] and kept[1].startswith(a) and kept[2].startswith(c)
    assert (kept[3], kept[4]) == (rows[2][1], rows[3][1])


def test_every_row_has_one_next_text(spark, texts):
    rows = [(k, x) for k in (1, 1, 2, 2, 3) for x in texts[:2]]
    following = sketches.with_next(_table(spark, rows), "doc_id", ["text"]).collect()
    assert Counter((r.doc_id, r.text) for r in following) == Counter(rows)
    assert Counter(r.next_text for r in following) == Counter(x for _, x in rows)


def test_long_texts_are_looked_at_in_parts(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 700)
    a, b, c, *_ = texts
    df = _table(spark, [(1, f"{a}|{b}|{c}"), (2, f"#{b}#"), (3, f"{c} {c}")])
    assert _kept(repeats.cut_repeats(df)) == Counter({(1, f"{a}||"), (2, "##"), (3, " ")})


def test_packed_sequences_hold_every_token(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    long = " ".join(texts * 4)
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, long), (2, None)]
    packed = corpus_pipeline.pack_sequences(spark, _table(spark, rows), "").collect()
    sequences: dict[int, list[int]] = {}
    for row in sorted(packed, key=lambda x: (x.sequence_id, x.offset)):
        tokens = sequences.setdefault(row.sequence_id, [])
        assert len(tokens) == row.offset and len(row.ids) == 4 * row.length
        tokens += np.frombuffer(row.ids, "<u4").tolist()
    assert max(map(len, sequences.values())) <= queries.SEQUENCE_TOKENS
    expected = Counter()
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), queries.SEQUENCE_TOKENS)):
            expected[key, piece, tuple(ids[at : at + queries.SEQUENCE_TOKENS])] += 1
    found = ((x.doc_id, x.piece, tuple(np.frombuffer(x.ids, "<u4").tolist())) for x in packed)
    assert Counter(found) == expected


def test_stages_take_empty_tables(spark):
    docs = _table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").isEmpty()
