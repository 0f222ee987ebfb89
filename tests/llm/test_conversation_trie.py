"""Prefixes of made-up conversations, against a plain version that lists every prefix."""

import hashlib
import random

import pytest

from darna.llm import conversation_trie


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes with their numbers, from the turns (role, text) of every conversation."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        ends.setdefault(tuple(turns), []).append(conv)
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        leaves = sum(not any(k[:-1] == m for k in members if k) for m in below)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(m) == len(node) + 1 for m in below), leaves, saved, digest))
    return out


@pytest.fixture(scope="module")
def turns(spark):
    """Shared beginnings, a large group of copies, one long conversation, repeated rows, ties, nulls and other columns."""
    pick, rows = random.Random(1), []
    for conv in range(120):
        rows += [(conv, n, pick.choice(["user", "bot"]), pick.choice("ab") * n) for n in range(pick.randrange(1, 6))]
    rows += [(conv, n, "user", "same") for conv in range(200, 300) for n in range(3)] + [(500, n, "user", str(n)) for n in range(300)]
    rows += [(600, None, None, None), (600, 1, "user", None), (600, 1, "user", "b"), (600, 1, "bot", "c"), (600, 1, "user", "b"), (None, 1, "user", "x")]
    return spark.createDataFrame([(*r, "old") for r in rows], "conv_id long, turn long, role string, text string, key string")


@pytest.mark.parametrize("shard_turns", [1, 40, 200_000])
def test_nodes_match_a_plain_version_for_any_size_of_shard(turns, shard_turns):
    expected: dict[int, list] = {}
    for r in sorted(turns.where("conv_id is not null").collect(), key=lambda r: (r.conv_id, r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        expected.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    found = conversation_trie.prefix_nodes(conversation_trie.gather_turns(turns), shard_turns).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain_nodes(expected)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(7, []), (3, None), (5, [("a" * 32, 4)]), (None, [])]
    nodes = conversation_trie.prefix_nodes(spark.createDataFrame(rows, "conv_id long, turns array<struct<key:string, chars:int>>")).collect()
    ended = hashlib.sha256(b"3,7").hexdigest()
    assert sorted(map(tuple, nodes), key=lambda r: r[1]) == [(3, 0, None, 3, 1, 1, 0, ended), (5, 1, 3, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())]


def test_no_conversations_have_no_nodes(turns):
    assert conversation_trie.prefix_nodes(conversation_trie.gather_turns(turns.where("false"))).collect() == []
