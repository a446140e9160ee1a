"""Snapshot collapse on made-up chat turns, checked by comparing all pairs of conversations."""

import random

from tessera.llm.snapshots import maximal_conversations, render_conversations

SCHEMA = "conv_id long, turn int, role string, text string, n_turns int"


def test_keeps_exactly_the_maximal_conversations(spark):
    rng = random.Random(2)  # the turns are invented for this test
    chats = {0: [("user", "hi"), ("assistant", "hello")], 1: [("user", None)], 2: [("user", "")]}
    for i in range(3, 120):
        base = chats[rng.randrange(i)]
        chats[i] = base[:rng.randint(1, len(base))] + [("user", rng.choice("abc")) for _ in range(rng.randint(0, 2))]
    rows = [(c, t, *said, 0) for c, turns in chats.items() for t, said in enumerate(turns)]
    rows += rows[:9] + [(None, 0, "user", "lost", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    kept = maximal_conversations(turns)
    want = {c for c, mine in chats.items() if not any(
        o != c and other[:len(mine)] == mine and (len(other) > len(mine) or o < c) for o, other in chats.items())}
    assert {r.conv_id for r in kept.collect()} == want
    texts = {r.conv_id: r.text for r in render_conversations(turns, kept, "[{role}]{text};").collect()}
    assert texts == {c: "".join(f"[{role}]{text or ''};" for role, text in chats[c]) for c in want}


def test_empty_log(spark):
    assert maximal_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
