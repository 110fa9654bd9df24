"""The trie of conversations against one built from whole texts in plain Python. All chats are made up for the test."""

import hashlib
import random

import pytest

from innkeep.llm import turn_trie
from innkeep.llm.turn_trie import prefix_nodes

TURN, FORK = "conv_id long, turn long, role string, text string, depth string", "conv_id long, base_id long, head int"


def _chats():
    rng = random.Random(2)
    said = [None, "", "hi", "how are you", "fine", "日本 😀", "x" * 5000]
    rows = []
    for c in range(60):
        for t in range(rng.choice([0, 1, 2, 5, 9])):
            rows.append((c, t, rng.choice(["user", "bot", None]), rng.choice(said), "x"))
    rows += [(7, 0, "user", "a second first turn", "x"), (7, None, "user", "unnumbered", "x"), (None, 0, "user", "nobody's", "x")]
    rows += [(100, t, "user", "on and on", "x") for t in range(9000)]
    forks = [(c, rng.choice([c, c - c % 10, 999]), rng.choice([0, 1, 3, 5])) for c in range(60)] + [(100, 100, 2), (101, 100, 5)]
    return rows + rows[:3], forks


def _by_loop(rows, forks):
    own = {}
    for c, t, role, text, _ in rows:
        own.setdefault(c, []).append(((t is not None, t or 0), role or "", text or ""))
    own = {c: [turn[1:] for turn in sorted(turns)] for c, turns in own.items()}
    whole = {c: own.get(base, [])[:head] + own.get(c, [])[head:] for c, base, head in forks}
    # A prefix is named by the one before it and its last turn, so that long conversations stay cheap.
    number, members, above, chars, ends = {}, {0: []}, {0: None}, {0: 0}, {}
    for c, turns in whole.items():
        node = 0
        members[0].append(c)
        for turn in turns:
            node_above, node = node, number.setdefault((node, turn), len(number) + 1)
            members.setdefault(node, []).append(c)
            above[node], chars[node] = node_above, len(turn[1])
        ends.setdefault(node, []).append(c)
    children, leaves, saved, depth = ({n: 0 for n in members} for _ in range(4))
    for n in sorted(members)[1:]:
        depth[n] = depth[above[n]] + 1
    for n in sorted(members, key=depth.get, reverse=True):
        leaves[n] = leaves[n] or 1
        saved[n] += (len(members[n]) - 1) * chars[n]
        if n:
            children[above[n]] += 1
            leaves[above[n]] += leaves[n]
            saved[above[n]] += saved[n]
    digest = lambda n: hashlib.sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest()
    return sorted(((min(members[n]), depth[n], min(members[above[n]]) if n else None, len(members[n]), children[n], leaves[n],
                    saved[n], digest(n)) for n in members), key=str)


def test_nodes_equal_a_trie_of_whole_texts(spark):
    rows, forks = _chats()
    turns, forked = spark.createDataFrame(rows, TURN).repartition(3), spark.createDataFrame(forks, FORK)
    assert sorted((tuple(r) for r in prefix_nodes(turns, forked).collect()), key=str) == _by_loop(rows, forks)
    assert prefix_nodes(turns.limit(0), forked.limit(0)).count() == 0


@pytest.mark.parametrize("weak", ["turns", "prefixes"])
def test_clashing_hashes_are_noticed(spark, monkeypatch, weak):
    """The first hashes tried are made to clash: all turns look alike, or all prefixes of one length."""
    rows, forks = [(c, t, "user", f"{c}{t}", "x") for c in range(4) for t in range(2)], [(c, c, 0) for c in range(4)]
    turns, forked = spark.createDataFrame(rows, TURN), spark.createDataFrame(forks, FORK)
    hashes, agree, tried = turn_trie._hashes, turn_trie._turns_agree, []

    def clash(salt):
        tried.append(salt)
        return {"a": turn_trie.F.lit(1), "b": turn_trie.F.lit(1)} if salt == 0 else hashes(salt)

    monkeypatch.setattr(turn_trie, "_hashes", clash)
    if weak == "prefixes":
        monkeypatch.setattr(turn_trie, "_turns_agree", lambda t, salt: True)
        assert prefix_nodes(turns, forked).count() == 3  # without the first check, turns that look alike do merge
    else:
        assert sorted((tuple(r) for r in prefix_nodes(turns, forked).collect()), key=str) == _by_loop(rows, forks)
        assert max(tried) == 1
