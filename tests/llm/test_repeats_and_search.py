"""Repeated passages, lexical search and conversation tries against brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tillhouse.llm import passages
from tillhouse.llm.prefixes import prefix_trie, steps_to_end

LAST = 2**63


def test_the_least_of_neighbouring_values_is_the_first_of_equal_ones():
    values = np.random.default_rng(2).integers(0, 5, 200).astype(np.uint64)
    for width in (1, 2, 7, 11):
        expected = [start + int(np.argmin(values[start : start + width])) for start in range(200 - width + 1)]
        assert passages._least(values, width).tolist() == expected


def _terms(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


TURNS = "conv_id long, place int, role string, text string"


def test_trie_of_conversations_that_start_alike(spark):
    # Made-up chat turns.
    pick = random.Random(10)
    talks = {i: [(pick.choice(["user", None]), pick.choice(["hi", "é", "", None])) for _ in range(pick.randint(0, 5))] for i in range(200)}
    talks |= {i: [("user", "hi")] for i in range(300, 340)} | {350: [("user", "on")] * 300, -4: []}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id in sorted(talks):
        turns = tuple((role or "", text or "") for role, text in talks[conv_id])
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    expected = [
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    ]
    rows = [(i, place, *turn) for i, turns in talks.items() for place, turn in enumerate(turns)]
    frame = spark.createDataFrame(rows + [(i, None, None, None) for i in talks], TURNS)
    assert sorted(map(tuple, prefix_trie(frame).collect()), key=str) == sorted(expected, key=str)
    assert prefix_trie(frame.limit(0)).count() == 0


def test_steps_to_the_end_of_a_list(spark):
    order = random.Random(11).sample(range(1000), 1000)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "arc long, next long")
    assert {r.arc: r.steps for r in steps_to_end(links).collect()} == {a: 999 - i for i, a in enumerate(order)}
