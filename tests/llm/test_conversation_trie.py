"""The trie against a plain recursion over all prefixes. All conversations are made up."""

import collections
import hashlib
import random

import pytest

from haulwise.llm import conversation_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def expected(said):
    members = collections.defaultdict(list)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[tuple(said[c][:d])].append(c)
    children = collections.defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        below = [totals[c] for c in children[path]]
        totals[path] = (sum(x for x, _ in below) or 1, own + sum(y for _, y in below))
    for path, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(said[c]) == len(path))
        yield (convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children[path]), *totals[path],
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("short, block", [(100_000, 4096), (10, 3)])
def test_trie_equals_recursion(spark, short, block, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    monkeypatch.setattr(conversation_trie, "MEMBERS", 7)
    rng = random.Random(2)
    rows = [(c, t, rng.choice("ua"), rng.choice(["", "yes", "no  thanks"]), "x") for c in range(-5, 60) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "u", f"turn {t}", "x") for c in (80, 81) for t in range(40)]
    rows += [(90, None, None, None, "x"), (90, 0, "u", "yes", "x"), (None, 0, "u", "lost", "x")]
    said = {c: [] for c in (*range(-5, 60), 80, 81, 90, 100, 101)}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1])):
        if c is not None:
            said[c].append((role or "", text or ""))
    ids = spark.createDataFrame([(c,) for c in [*said, None]], "conv_id bigint")
    got = conversation_trie.build(spark.createDataFrame(rows, TURNS), ids, short).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(said), key=str)


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.build(none, none).count() == 0
    alone = conversation_trie.build(none, spark.createDataFrame([(5,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in alone] == [(5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())]
