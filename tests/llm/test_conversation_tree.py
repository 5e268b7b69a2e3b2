"""The conversation tree against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from ledgerstream.llm.conversation_tree import conversation_tree, ordered_turns, with_shared_openings

COLUMNS = "conv_id long, turn long, role string, text string, block int, node string"


def in_order(rows) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


def rebuilt(turns: dict) -> dict:
    def one(conv):
        taken = zlib.crc32(str(conv).encode()) % 6
        return turns.get(conv - conv % 100, [])[:taken] + turns[conv][taken:]
    return {conv: one(conv) for conv in turns}


def plain_tree(turns: dict) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(turns):
        for depth in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    found = set()
    for node, convs in members.items():
        tree = list(below(node))
        ends = ",".join(str(c) for c in convs if len(turns[c]) == len(node))
        found.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]),
                   sum(not children[n] for n in tree),
                   sum((len(members[n]) - 1) * len(n[-1][1]) for n in tree if n),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def chats(seed: int, n: int) -> list[tuple]:
    """Made-up chats that often begin alike, with nulls, repeated rows and copies."""
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(n * 3), n):
        for turn in range(rng.choice([1, 2, 3, 3, 9])):
            role, text = rng.choice(["user", "assistant", None]), rng.choice(["", "hi", "é", None, "long text"])
            if rng.random() < 0.7:
                role, text = "user", "hi"
            rows.append((conv, rng.choice([turn, turn, turn, None, 1]), role, text, 1, "x"))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("block_bits", [14, 3, 1, 0])
def test_equals_a_plain_tree(spark, block_bits):
    rows = chats(block_bits, 150)
    turns = with_shared_openings(ordered_turns(spark.createDataFrame(rows, COLUMNS)))
    found = [tuple(r) for r in conversation_tree(turns, block_bits).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(rebuilt(in_order(rows)))


def test_many_copies_of_one_conversation(spark):
    rows = [(conv, turn, "user", "same", 0, "") for conv in range(300) for turn in range(3)]
    found = [tuple(r) for r in conversation_tree(ordered_turns(spark.createDataFrame(rows, COLUMNS)), 4).collect()]
    assert set(found) == plain_tree(in_order(rows)) and len(found) == 4


def test_no_conversations(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert conversation_tree(with_shared_openings(ordered_turns(empty))).count() == 0
    assert conversation_tree(ordered_turns(spark.createDataFrame([(None, 1, "user", "x", 0, "")], COLUMNS))).count() == 0
