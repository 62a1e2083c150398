"""Periodic runs, prefix tries and host rules against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from landfall.llm import host_rules, periodic_runs, prefix_trie


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs by their definition: every period, every stretch, no shorter period inside."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            length = at - start + q
            part = words[start : start + length]
            if length >= max(24, 3 * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                found.append((start, length, q))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping(draw: random.Random, parts: int) -> list[int]:
    """Blocks of few or many different words, each repeated one to six times, with other words between."""
    words: list[int] = []
    for _ in range(parts):
        block = [draw.randrange(draw.choice([2, 3, 50])) for _ in range(draw.choice([1, 2, 3, 8, 9, 16, 17, 18, 34, 35, 50]))]
        words += (block * draw.randint(1, 6))[: draw.randint(1, 300)] + [draw.randrange(3) for _ in range(draw.randint(0, 5))]
    return words


def test_seeds_find_every_run():
    draw = random.Random(1)
    for _ in range(100):
        documents = [looping(draw, draw.randint(0, 5)) for _ in range(draw.randint(1, 5))]
        bounds = np.cumsum([0, *map(len, documents)])
        found = periodic_runs.find_runs(np.array(sum(documents, []), np.int32), bounds)
        assert [list(map(tuple, runs)) for runs in found] == [plain_runs(words) for words in documents]


def test_runs_are_described_and_collapsed(spark):
    # Made-up texts; only ASCII white space parts words.
    texts = ["a b c\t" * 12 + "end", "x " * 30 + "y " * 24, "no loop here", " \n", None]
    rows = sorted(periodic_runs.describe_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect())
    kept = ["a b c end", "x y", "no loop here", "", ""]
    assert [row.collapsed_sha256 for row in rows] == [hashlib.sha256(text.encode()).hexdigest() for text in kept]
    assert [tuple(row)[1:6] for row in rows] == [(1, 0, 24, 2, 12000), (2, 0, 30, 1, 30000), *[(0, None, None, None, None)] * 3]
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,30,1\n30,24,1\n").hexdigest()


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Nodes of a trie by their definition."""
    members, below = defaultdict(list), defaultdict(list)
    for talk, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(talk)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0) + sum(saved[p] for p in below[path])
        if path:
            below[path[:-1]].append(path)
    ended = lambda path: ",".join(str(talk) for talk in sorted(members[path]) if len(talks[talk]) == len(path))
    return [
        (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(below[path]), leaves[path], saved[path], hashlib.sha256(ended(path).encode()).hexdigest())
        for path, ids in members.items()
    ]


@pytest.mark.parametrize("turns_per_shard", [200_000, 40, 3])
def test_trie_does_not_depend_on_the_shards(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", turns_per_shard)
    draw = random.Random(2)
    # Made-up chats: few different turns, a third of all chats alike, one long chat.
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "é", "yes", "no", "why so"]))
    talks = {n: [turn() for _ in range(draw.randint(1, 5))] if n % 3 else [("user", "hi"), ("assistant", "hello")] for n in range(60)} | {100: [turn() for _ in range(70)]}
    rows = [(talk, n or None, role, text or None, "x") for talk, turns in talks.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    found = prefix_trie.prefix_nodes(prefix_trie.conversations(table)).collect()
    assert Counter(map(tuple, found)) == Counter(plain_trie(talks))


def test_trie_of_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string, shard int, digest string"
    table = spark.createDataFrame([(1, None, None, None, None, None), (1, 1, "user", "a", 1, "b"), (1, 1, "user", "a", 1, "b"), (None, 1, "user", "left out", 1, "b")], schema)
    nodes = sorted(prefix_trie.prefix_nodes(prefix_trie.conversations(table)).collect(), key=lambda node: node.depth)
    assert [(node.conv_id, node.depth, node.n_convs, node.n_leaves) for node in nodes] == [(1, depth, 1, 1) for depth in range(4)]
    assert prefix_trie.prefix_nodes(prefix_trie.conversations(table.limit(0))).count() == 0
    turnless = prefix_trie.conversations(table).selectExpr("conv_id", "slice(turns, 1, 0) AS turns")
    assert [node[:6] for node in map(tuple, prefix_trie.prefix_nodes(turnless).collect())] == [(1, 0, None, 1, 0, 1)]


def test_counts_of_a_text(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choice(["a", "b", "é#", "*", " ", "\t", "\n", "\n", "a b a\n", " "]) for _ in range(draw.randint(0, 60))) for _ in range(400)] + [None]
    rows = host_rules.judge(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, source string")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + n for i, window in enumerate(windows) if windows.count(window) > 1 for n in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        assert tuple(row)[1:7] == (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_mild_rules_count_only_on_hosts_that_break_them_often(spark):
    draw = random.Random(4)
    clean = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80))
    marked = lambda: clean() + " " + "# " * 10
    rows = [("good", clean()) for _ in range(300)] + [("good", marked())] + [("bad", clean()) for _ in range(50)] + [("bad", marked()) for _ in range(50)]
    rows += [("new", marked()), (None, clean())]
    docs = spark.createDataFrame([(i, host, text) for i, (host, text) in enumerate(rows)], "doc_id int, source string, text string")
    dropped = [rows[row.doc_id][0] for row in host_rules.judge(docs).filter("NOT kept").collect()]
    assert Counter(dropped) == {"bad": 50, "new": 1}


def test_small_hosts_are_judged_by_all_hosts(spark):
    hosts = spark.createDataFrame([("a", 1000, 10), ("b", 1000, 12), ("c", 1, 1)], "host string, n_docs long, failed long")
    rates = {row.host: row.failed for row in host_rules.shrunken_rates(hosts, ["failed"]).collect()}
    assert rates["c"] < 0.1 and 0.01 <= rates["a"] < rates["b"] <= 0.012
