"""Infilling examples, shared beginnings and growing shards against plain Python, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from estate_analytics.llm import infill, prefix_tree, shards


def _texts() -> list[str | None]:
    rng = random.Random(11)
    lines = ["é one\n", "\n", "two 日本\n", "last", "<", "<S\n", "P>\r\n", "x" * 5000 + "\n"]
    mixed = ["".join(rng.choices(lines, k=n)) for n in range(1, 40)]
    return [None, "", "\n", "a", "a <M> b\nc", *mixed, mixed[7], mixed[7]]


def _example(key: int | None, text: str) -> tuple:
    """Form, cuts and output as stated for one text, by slicing."""
    name = f"7:{'' if key is None else key}"
    digits = hashlib.sha256(name.encode()).hexdigest()
    h1, h2, _, h4 = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    if h4 % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_examples_and_back(spark):
    rows = [(i, x, i) for i, x in enumerate(_texts())] + [(None, "no key\nat all", 0), (3, "again\n", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n int")
    found = infill.restored_texts(infill.infill_examples(df)).collect()
    expected = [(i, *_example(i, x or ""), x or "") for i, x, _ in rows]
    assert Counter(map(tuple, found)) == Counter(expected)
    assert {x.form for x in found} == {"plain", "psm", "spm"}
    assert infill.restored_texts(infill.infill_examples(df.limit(0))).isEmpty()
    rare = infill.infill_examples(df, rate=0, sentinels=("<|a|>", "<|b|>", "<|c|>"))
    assert {x.form for x in rare.collect()} == {"plain"}


def _nodes(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    """Every distinct beginning, counted by trying all of them."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    parents = {x[:-1] for x in members if x}
    found = []
    for path, convs in members.items():
        below = [x for x in members if x[: len(path)] == path]
        found.append(
            (
                convs[0],
                len(path),
                members[path[:-1]][0] if path else None,
                len(convs),
                sum(len(x) == len(path) + 1 for x in below),
                sum(x not in parents for x in below),
                sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
                hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest(),
            )
        )
    return Counter(found)


def _chats(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats from few different turns, so that many begin alike or are the same."""
    rng = random.Random(seed)
    said = [("user", "hi"), ("user", ""), ("bot", "hi"), ("bot", "é日"), ("", "ok")]
    chats = {i: rng.choices(said, weights=[9, 1, 2, 1, 1], k=rng.randrange(6)) for i in range(90)}
    return chats | {1000 + i: [said[0]] * (60 + i % 2) for i in range(5)}


@pytest.mark.parametrize("together", [1, 12, 100_000])
def test_shared_beginnings_for_any_size_of_shards(spark, together, monkeypatch):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", together)
    monkeypatch.setattr(prefix_tree, "LISTED", 2)
    chats = _chats(together)
    rows = [(c, i or None, r or None, t or None, 0) for c, x in chats.items() for i, (r, t) in enumerate(x)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "nobody's", 0))
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    sequences = prefix_tree.turn_sequences(df)
    found = prefix_tree.prefix_nodes(sequences.repartition(7))
    assert Counter(map(tuple, found.collect())) == _nodes({c: x for c, x in chats.items() if x})


def test_conversations_without_turns(spark):
    kind = "conv_id long, turns array<struct<digest:binary,size:long>>"
    df = spark.createDataFrame([(4, []), (2, None)], kind)
    assert Counter(map(tuple, prefix_tree.prefix_nodes(df).collect())) == _nodes({4: [], 2: []})
    assert prefix_tree.prefix_nodes(df.limit(0)).isEmpty()


def test_medians_come_first():
    order = list(prefix_tree.medians_first(7))
    assert order[0] == 3 and sorted(order) == list(range(7))


def test_new_shards_take_rows_only_into_themselves(spark):
    rows = [(i, "x", -1) for i in range(6000)] + [(None, "x", 0), (5, "y", 2), (5, "y", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int").drop("slot")
    tree = shards.even_tree(5)
    before = {}
    for count in range(5, 9):
        placed = shards.place(df, tree).collect()
        now = {row.doc_id: row.shard for row in placed}
        assert len(placed) == len(rows) and set(now.values()) == set(range(count))
        share = Counter(now.values())
        assert all(abs(x - 6000 / count) < 200 for x in share.values())
        assert all(now[key] in (shard, count - 1) for key, shard in before.items())
        before, tree = now, shards.with_new_shard(tree)


def test_weights_move_rows_only_where_they_change(spark):
    df = spark.range(4000).withColumnRenamed("id", "doc_id")
    tree = shards.even_tree(8)
    heavier = {**tree, "region 0": {**tree["region 0"], "rack 0": {0: 3.0, 1: 1.0}}}
    before = {row.doc_id: row.shard for row in shards.place(df, tree).collect()}
    after = {row.doc_id: row.shard for row in shards.place(df, heavier).collect()}
    moved = {(before[x], after[x]) for x in before if before[x] != after[x]}
    # Shards 0 and 1 share the rack, 2 and 3 the region.
    assert moved and all(new < 4 for _, new in moved)
    assert not any(old < 2 and new > 1 for old, new in moved)
    share = Counter(after.values())
    assert 1000 < share[0] < 1400 and share[5] < 500
    without = {**tree, "region 1": {"rack 2": {4: 0.0, 5: 0.0}, "rack 3": {6: 0.0, 7: 1.0}}}
    assert {row.shard for row in shards.place(df, without).collect()} == {0, 1, 2, 3, 7}
    with pytest.raises(ValueError):
        shards.place(df, {"a": {"b": {0: 0.0}}})


def test_slots_have_no_gaps(spark):
    rows = [(i % 50, f"t{i % 70}", i % 3) for i in range(300)] + [(None, None, 1), (None, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = shards.with_slots(df).collect()
    assert Counter((x.doc_id, x.text, x.shard) for x in found) == Counter(rows)
    sizes = Counter(x[2] for x in rows)
    assert Counter((x.shard, x.slot) for x in found) == Counter(
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    )
    assert shards.with_slots(df.limit(0)).isEmpty()
