"""Corpus operators against brute force, round trips and held-out labels, on invented rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from estate_analytics.llm import (
    byte_bpe,
    exact_copies,
    kneser_ney,
    language,
    main_text,
    near_copies,
    packing,
    repeats,
    sketches,
    toxicity,
)

SCHEMA = "doc_id long, text string, id string, content int"


def _texts() -> list[str | None]:
    """Texts made up for these tests: copies, shared passages, empty and odd ones."""
    rng = random.Random(3)
    words = ["ab", "Ünder", "tree", "of", "stone,", "running", "x", "日本", "é"]
    long = [" ".join(rng.choice(words) for _ in range(n)) for n in (30, 200, 400, 900)]
    passage = " ".join(rng.choice(words) for _ in range(150))
    copies = [long[0], long[0].upper(), long[1], long[1]]
    near = [f"{long[3]} end", f"{long[3]} stop"]
    shared = [f"{long[2]} {passage} tail", f"{passage}\n\nother  text", "aaaa" * 300]
    return [None, "", " \t", "one", "<|endoftext|> a|b  c", *long, *copies, *near, *shared]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with extra columns whose names operators also use."""
    rows = [(i, x, None, i) for i, x in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_copy_groups(documents, nothing):
    low = [re.sub("[A-Z]", lambda m: m[0].lower(), x or "") for x in _texts()]
    found = _by_id(exact_copies.copy_groups(documents))
    for i, text in enumerate(low):
        same = [j for j, other in enumerate(low) if other == text]
        assert (found[i].keep_id, found[i].group_size) == (max(same), len(same))
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.without_copies(documents).count() == len(set(low))
    assert exact_copies.copy_groups(nothing).isEmpty()


def test_repeated_passages(documents, nothing):
    data = [(x or "").encode() for x in _texts()]
    seen = Counter(x[i : i + 400] for x in data for i in range(len(x) - 399))
    found = _by_id(repeats.without_repeats(documents))
    for key, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        assert bytes(found[key].kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert found[key].n_removed == gone.sum()
    assert repeats.without_repeats(nothing).isEmpty()


def test_crowded_anchors_are_split_without_loss(documents, monkeypatch):
    whole = _by_id(repeats.without_repeats(documents))
    monkeypatch.setattr(repeats, "MAX_VARIANTS", 1)
    assert _by_id(repeats.without_repeats(documents)) == whole


def test_near_groups(documents, nothing, monkeypatch):
    marks = _by_id(near_copies.fingerprints(documents))
    values = {k: row.simhash % (1 << 64) for k, row in marks.items()}
    groups = {k: k for k in values}
    for _ in values:
        for a in values:
            close = [b for b in values if (values[a] ^ values[b]).bit_count() <= 4]
            groups[a] = min(groups[b] for b in close)
    for limit in (10_000, 1):
        monkeypatch.setattr(near_copies, "MAX_GROUP", limit)
        found = _by_id(near_copies.near_groups(documents))
        assert {k: row.component_id for k, row in found.items()} == groups
    assert near_copies.near_groups(nothing).isEmpty()


def test_sketches(spark, documents):
    rows = documents.select("doc_id", sketches.sketch(documents.text).alias("s"))
    found = {row.doc_id: row.s for row in rows.collect() if row.s is not None}
    texts = _texts()
    assert all(bool(found[i]) == bool((texts[i] or "").split()) for i in found)
    same = [(i, j) for i in found for j in found if texts[i] == texts[j]]
    assert all(found[i] == found[j] for i, j in same)
    following = sketches.with_next(documents, "doc_id", ["text"]).collect()
    assert {r.doc_id: r.next_text for r in following} == {
        i: texts[(i + 1) % len(texts)] for i in range(len(texts))
    }


def test_byte_bpe_equals_tiktoken(documents, nothing):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    coder = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = byte_bpe.encode_texts(documents, path)
    for row in byte_bpe.decode_ids(encoded, path).collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == coder.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert byte_bpe.encode_texts(nothing, path).isEmpty()


def test_byte_bpe_with_all_kinds_of_white_space():
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = byte_bpe.ByteBpe(path)
    coder = tiktoken.Encoding(
        "own",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=byte_bpe.read_ranks(path),
        special_tokens={},
    )
    texts = ["".join(x) for n in range(7) for x in itertools.product("a \n'", repeat=n)]
    texts += ["".join(x) for x in itertools.product("b \t\r\u00a0\u3000\x1c\x85", repeat=4)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == coder.encode_ordinary(text), repr(text)


def test_packing(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(documents, path, 256, end_id=1)
    ids = {}
    for row in sorted(pieces.collect(), key=lambda x: (x.doc_id, x.piece)):
        ids.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    for i, text in enumerate(_texts()):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    packed = packing.pack(pieces.drop("ids"), 256).collect()
    ends: Counter = Counter()
    for row in sorted(packed, key=lambda x: (x.sequence_id, x.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 256 and sum(ends.values()) == sum(map(len, ids.values()))
    assert len(ends) <= sum(ends.values()) // 256 + 2
    assert packing.pack(packing.token_pieces(nothing, path, 256, 1), 256).isEmpty()


def test_letters_are_encoded_once_for_all_words_that_share_them():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, coder = Tokenizer.from_file(path), packing.WordIds(path)
    asked = []
    encode = coder.memory.encode
    coder.memory.encode = lambda words: asked.extend(words) or encode(words)
    # Made up for this test.
    texts = ["Élan élan, ÉLAN!! élan", None, "(élan élan's élan's, élan'", "élan,\nélan!! Élan"]
    for text, ids in zip(texts, coder.encode(pa.array(texts)), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
    assert sorted(asked) == sorted(["élan", ",", "!!", "(élan", "élan's", "élan's,", "élan'"])


def _assert_gapless(rows, capacity: int) -> int:
    """Number of sequences, none too long and each without gaps or overlaps."""
    ends: Counter = Counter()
    for row in sorted(rows, key=lambda x: (x.sequence_id, x.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= capacity
    return len(ends)


def test_sequences_of_all_rounds_have_their_own_ids(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_SEQUENCES", 4)
    rng = random.Random(5)
    rows = [(i, rng.randint(1, 1000)) for i in range(400)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length long"), 1024).collect()
    assert sorted((x.doc_id, x.length) for x in packed) == rows
    _assert_gapless(packed, 1024)


def test_rows_that_fill_no_sequence_stay_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_SEQUENCES", 4)
    rows = [(i, 600 + i % 300) for i in range(200)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length long"), 1024).collect()
    assert _assert_gapless(packed, 1024) == len(rows)
    assert len({x.sequence_id >> 32 for x in packed}) > 8


def test_bins_are_best_possible():
    assert len(packing.pack_sizes([6, 5, 5, 4, 3, 3, 2, 2], 10)) == 3
    assert len(packing.pack_sizes([1] * 1000, 10)) == 100
    assert packing.pack_sizes([], 10) == []
    sizes = [7, 9, 14, 12, 6, 12, 7, 8, 15]
    bins = packing.pack_sizes(sizes, 30)
    assert sorted(x for members in bins for x in members) == list(range(len(sizes)))
    assert [sum(sizes[x] for x in members) for members in bins] == [30, 30, 30]


def test_language_model_is_a_distribution(spark, documents, nothing):
    model = kneser_ney.learn_model(documents)
    words = {w.lower() for x in _texts() for w in re.findall(r"[^ \t-\r]+", x or "")}
    rows = [(i, w) for i, w in enumerate([*sorted(words), "neverseen"])]
    single = spark.createDataFrame(rows, "doc_id long, text string")
    scores = kneser_ney.score_texts(single, model).collect()
    assert all(row.score < 0 and row.n_tokens == 2 for row in scores)
    assert [row.n_known for row in scores if row.doc_id == len(words)] == [1]
    empty = kneser_ney.learn_model(nothing)
    assert all(row.n_known == 0 for row in kneser_ney.score_texts(documents, empty).collect())


def test_languages_and_toxicity(spark, nothing):
    """Words of two languages and abuse, all made up here."""
    rng = random.Random(1)
    stems = {"aa": ["bola", "kato", "mira", "solo"], "bb": ["strch", "pflück", "wurz", "krrm"]}
    rows = []
    for i in range(300):
        lang = ("aa", "bb")[i % 2]
        words = [rng.choice(stems[lang]) + rng.choice("xyz") for _ in range(20)]
        toxic = int(i % 5 == 0)
        if toxic:
            words[rng.randrange(20)] = "dumbhead" + rng.choice(["", "s", "ed"])
        rows.append((i, " ".join(words), lang, toxic))
    rows += [(300, None, "aa", 0), (301, "12 + 3", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    known, unseen = df.where("doc_id < 200"), df.where("doc_id >= 200")
    found = _by_id(language.label_languages(unseen, language.learn_languages(known)))
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] for i in range(200, 300))
    assert found[300].lang_pred == found[301].lang_pred == "und"
    mixed = spark.createDataFrame([(0, f"{rows[0][1]} {rows[1][1]}")], "doc_id long, text string")
    spans = language.label_languages(mixed, language.learn_languages(known)).first().spans
    assert [(x.lang, x.first, x.last) for x in spans][-1] == ("bb", 20, 39)
    scores = _by_id(toxicity.score_toxicity(unseen, toxicity.learn_toxicity(known, df.select("doc_id", "toxic"))))
    right = sum((scores[i].score >= 0.5) == (i % 5 == 0) for i in range(200, 300))
    assert right >= 95 and all(0 <= row.score <= 1 for row in scores.values())
    labels = language.label_languages(nothing, language.learn_languages(known))
    assert labels.isEmpty()


def test_toxicity_learns_from_every_labelled_text(spark):
    """Words made up here; each rare one is met in three texts only, always with the same label."""
    rng = random.Random(2)
    rare = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(5_000)]
    common = ["so", "they", "went", "home", "and", "slept"]

    def text(word: str) -> str:
        words = rng.choices(common, k=5)
        words[rng.randrange(5)] = word
        return " ".join(words)

    rows = [(3 * i + j, text(x), "aa", i % 2) for i, x in enumerate(rare) for j in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    unseen = spark.createDataFrame([(i, text(x)) for i, x in enumerate(rare)], "doc_id long, text string")
    model = toxicity.learn_toxicity(df.drop("toxic"), df.select("doc_id", "toxic"))
    scores = toxicity.score_toxicity(unseen, model).collect()
    right = sum((x.score >= 0.5) == (x.doc_id % 2 == 1) for x in scores)
    assert right >= 0.95 * len(rare), right / len(rare)


def test_main_text(spark):
    page = (
        "<html><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<main><h1>Title &amp; more</h1><p>First <a href=x>linked</a>  text<b>bold</b>.<p>Second."
        "<script>var a='</p>';</script></main><aside>Other story</aside><footer>(c)</footer>"
    )
    rows = [(1, page, "kept"), (2, None, None), (3, "<p", ""), (4, "", "")]
    df = spark.createDataFrame(rows, "page_id long, html string, url string")
    found = {row.page_id: row.text for row in main_text.extract_main_text(df).collect()}
    assert found[1] == "Title & more\nFirst linked textbold.\nSecond."
    assert found[2] == found[4] == ""


def _page_text(page: str) -> str:
    table = np.array(main_text.LABELLED_BLOCKS, float)
    return main_text.main_text(page, main_text.grow_tree(table[:, :-1], table[:, -1]))


def test_article_before_links_is_whole():
    links = "<a href=a>Home</a><p><a href=b>More news</a><p><a href=c>About</a>"
    for last in ("word " * 60, "word " * 9, "The end."):
        for after in (f"<div>{links}</div>", f"<footer>{links}</footer>", f"<ul><li>{links}</ul>"):
            page = f"<div>{links}</div><article><h1>Title</h1><p>By me<p>{last}</article>{after}"
            assert _page_text(page) == f"Title\nBy me\n{last.strip()}"


def test_quotes_and_short_paragraphs_lose_no_text():
    page = "<article><p title=John's>One two three.</p><p>It's here.</p><p>Last one.</p></article>"
    assert _page_text(page) == "One two three.\nIt's here.\nLast one."
    assert _page_text("<article><p title = 'a>b' id=\"c>'d\">One.</p><p a=\"b>Two.</p>") == "One.\nTwo."
    assert _page_text("<div><h1>T</h1><p>One.</p><p>Two words.</p></div>") == "T\nOne.\nTwo words."
    comment = "<div class='user-feedback'><p>Nice story, thanks.</p></div>"
    assert _page_text(f"<article><p>One two.</p>{comment}</article>") == "One two."


def test_silent_elements_end_where_they_should():
    for silent in (
        "<script>for(i=0;i<n;i++){a()}</script>",
        "<script>a='<b title=\"';</script >",
        "<svg/>",
        "<svg><svg><text>x</text></svg><text>y</text></svg>",
        "<math display='block'/>",
        "<template><p>x</p></template>",
        "<style>a>b{}</style>",
    ):
        page = f"<head><title>x</title>{silent}<article><p>One two.{silent}<p>Three.</article>"
        assert _page_text(page) == "One two.\nThree.", silent


def test_frames_around_the_article_do_not_hide_it():
    article = "<article><h1>Title</h1><p>Some text of the story.</article>"
    related = "<div class='related-posts'><article><p>Another story.</article></div>"
    beside = f"{related}<div id=site-footer>All rights are reserved here.</div>"
    for start, end in (
        ("<div class='page has-sidebar'>", "</div>"),
        ("<div id='with-nav'>", "</div>"),
        ("<div class='sidebar'>", "</div>"),
        ("<form action=x><div class=widget>", "</div></form>"),
        ("<form><main>", "</main></form>"),
    ):
        page = f"<body>{start}{article}{beside}{end}"
        assert _page_text(page) == "Title\nSome text of the story.", start
    plain = "<form><h1>Title</h1><p>Some text without an article element.</form>"
    assert _page_text(plain).endswith("Some text without an article element.")
    assert _page_text(f"{article}<form><p>Write to us about this story.</form>").count("\n") == 1
