"""Conversation trees and repairs against brute-force versions on small, made-up conversations."""

import hashlib
import itertools
import random

import pytest

from anchorwise.llm import conversation_tree as tree
from anchorwise.llm.conversation_repair import Repair, comes_first, repair_digests

TURNS = "conv_id long, turn long, role string, text string, depth int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_tree(talks):
    """Every node of the tree, from conversations as {conv_id: [(role, text), ...]}."""
    starts = {}
    for conv, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            starts.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in starts.items():
        below = [n for n in starts if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in starts if m)]
        saved = sum((len(starts[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        rows.append((convs[0], len(node), starts[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved, sha(ends)))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("base", [3, 10_000])
def test_tree_equals_brute_force(spark, monkeypatch, base):
    monkeypatch.setattr(tree, "BLOCK", 2)  # long conversations and many children at this size
    monkeypatch.setattr(tree.rank_list, "__kwdefaults__", {"base": base})
    rng = random.Random(3)
    talks = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bb", "é😀"])) for _ in range(rng.randrange(7))] for c in range(-3, 40)}
    talks[41] = talks[40] = [("user", "x" * 5000)] * 6
    rows = [(c, 3 * i if i else None, *t, 7) for c, turns in talks.items() for i, t in enumerate(turns)]
    rows = [(c, t, r, x or None, d) for c, t, r, x, d in rows] + [(None, 1, "user", "lost", 1)]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in [*talks, 5, 5]] + [(None,)], "conv_id long")
    got = sorted(map(tuple, tree.conversation_tree(turns, ids).collect()), key=lambda r: r[:2])
    assert got == brute_tree(talks)


def test_tree_of_nothing(spark):
    assert tree.conversation_tree(spark.createDataFrame([], TURNS)).count() == 0


def is_sound(roles):
    body = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (body != "" and len(body) % 2 == 0 and body == "ua" * (len(body) // 2))


def brute_repair(rows):
    """Cost and letters of the best edits, from all of them with up to two inserts in a gap."""
    best = None
    for gaps in itertools.product(range(3), repeat=len(rows) + 1):
        options = []
        for (initial, fault), n in zip([*rows, (None, 0)], gaps, strict=True):
            options += [[("I", "u", 3), ("I", "a", 3)]] * n
            if initial is not None:
                kept = [] if fault in (1, 2) else [("K", initial, 3 * (fault == 3)), ("R", "u", 3 + 3 * (fault == 3)), ("R", "a", 3 + 3 * (fault == 3))]
                options.append([("D", "", 4), *kept])
        for edits in itertools.product(*options):
            if is_sound("".join(e[1] for e in edits)):
                found = (sum(e[2] for e in edits), "".join(e[0] for e in edits))
                best = min(best or found, found)
    return best


def test_repair_equals_brute_force():
    kinds = [(r, f) for r in "sua?" for f in (0, 1, 3)]
    for rows in [*itertools.product(kinds, repeat=1), *itertools.product(kinds, repeat=2), *random.Random(5).sample([*itertools.product(kinds, repeat=3)], 60)]:
        repair = Repair()
        for row in rows:
            repair.read(*row)
        assert repair.done() == brute_repair(rows), rows


def test_long_lists_compare_as_text():
    """Against a version that keeps whole strings, over conversations of hundreds of turns."""
    from anchorwise.llm.conversation_repair import LEADS
    rng = random.Random(11)
    for size in (40, 300):
        repair, best = Repair(), {0: (0, "")}
        for _ in range(size):
            initial, fault = rng.choice("ssuuaa?"), rng.choice([0, 0, 0, 1, 2, 3])
            repair.read(initial, fault)
            for _ in range(3):
                for start, end in (*LEADS["u"], *LEADS["a"]):
                    if start in best:
                        best[end] = min(best.get(end, (10**9, "")), (best[start][0] + 3, best[start][1] + "I"))
            after = {}
            for state, (cost, text) in best.items():
                steps = [(state, 4, "D")]
                if fault not in (1, 2):
                    steps += [(e, p + 3 * (fault == 3), x) for r, p, x in ((initial, 0, "K"), ("u", 3, "R"), ("a", 3, "R")) for s, e in LEADS.get(r, ()) if s == state]
                for end, price, letter in steps:
                    after[end] = min(after.get(end, (10**9, "")), (cost + price, text + letter))
            best = after
        assert {s: (c, str(e)) for s, (c, e) in repair.best.items()} == best


def test_equal_hashes_are_told_apart(monkeypatch):
    from anchorwise.llm import conversation_repair as module
    monkeypatch.setattr(module, "MODULUS", 2)
    monkeypatch.setattr(module, "BASE", 1)
    test_repair_equals_brute_force()
    a, b = Repair(), Repair()
    assert not comes_first(a.best[0][1], a.best[0][1]) and b.done() == (0, "")


def test_repaired_texts(spark):
    rows = [(1, None, "system", "Be kind."), (1, 1, "user", "Hello"), (1, 4, "user", "Hello"), (1, 5, "assistant", "Hi!\n"), (1, 6, "assistant", "  "),
            (2, 0, "assistant", "What?"), (3, 7, None, None), (3, 7, None, None), (4, 0, "user", "z" * 100_000 + "."), (4, 1, "robot", "Yes.\u0085"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], TURNS)
    ids = spark.createDataFrame([(c,) for c in (1, 1, 2, 3, 4, 5, None)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_digests(turns, ids).collect()}
    assert got == {
        1: (2, 1, 1, 1, 2, 11, "KKDKD", sha("system:Be kind.\nuser:Hello\nassistant:Hi!\n")),
        2: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:What?")),
        3: (0, 2, 0, 0, 1, 8, "DD", sha("")),
        4: (0, 0, 0, 1, 1, 6, "KR", sha("user:" + "z" * 100_000 + ".\nassistant:Yes.\u0085")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert repair_digests(turns.limit(0)).count() == 0
