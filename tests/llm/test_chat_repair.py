"""Chat repair against a search through all repairs. The turns are made up."""

import itertools
import random
import re

from netweave.llm import chat_repair as chat


def cheapest(roles):
    """Least cost over all new roles, with at most one inserted turn before each."""
    best = 1 << 40
    for new in itertools.product(range(3), repeat=len(roles)):
        cost, state = 0, chat.START
        for old, role in zip(roles, new):
            cost += 2 * (old != chat.ROLES[role])
            if role in chat.NEXT[state]:
                pass
            elif role == state:
                cost += 1
            elif any(role in chat.NEXT[r] for r in chat.NEXT[state]):
                cost += 3
            else:
                cost = 1 << 41
            state = role
        best = min(best, cost)
    return best


def test_least_cost_and_legal_text(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 3)
    rng = random.Random(6)
    chats = {i: [rng.choice([*chat.ROLES, "user", "assistant", None, "tool"]) for _ in range(rng.randrange(1, 8))] for i in range(60)}
    rows = [(i, k, r, f"t{k}" if k % 4 else None, 0) for i, roles in chats.items() for k, r in enumerate(roles)]
    frame = spark.createDataFrame(rows + rows[:9], "conv_id long, turn long, role string, text string, part int")
    found = {}
    for r in chat.format_chats(frame).orderBy("conv_id", "part").collect():
        found.setdefault(r.conv_id, []).append(r)
    assert found.keys() == chats.keys()
    for i, parts in found.items():
        assert sum(p.cost for p in parts) == cheapest(chats[i])
        assert all(p.cost == p.merged + 2 * p.relabelled + 3 * p.inserted for p in parts)
        text = "".join(p.text for p in parts)
        roles = "".join(m[0] for m in re.findall(r"<\|(system|user|assistant)\|>\n", text))
        assert re.fullmatch("s?(ua)*u?", roles) and text.count("<|end|>\n") == len(roles) and text.endswith("<|end|>\n")
        assert re.findall(r"t\d+", text) == [f"t{k}" for k in range(len(chats[i])) if k % 4]


def test_rows_without_keys(spark):
    rows = [(None, None, "user", "b"), (None, 1, "user", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert "".join(r.text for r in chat.format_chats(frame).orderBy("part").collect()) == "<|user|>\na\nb<|end|>\n"
    assert chat.format_chats(frame.where("false")).collect() == []


def test_no_part_is_longer_than_allowed(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 10)
    # Made-up turns: many without conversation and with the same few numbers, and a conversation without numbers.
    rows = [(None, k % 3, "user", f"t{k:03}") for k in range(300)] + [(7, None, "user", f"t{k:03}") for k in range(95)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = chat.format_chats(frame).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.turns) for r in found] == [
        *((None, i, 10) for i in range(30)), *((7, i, 10) for i in range(9)), (7, 9, 5)]
    texts = {i: re.findall(r"t\d+", "".join(r.text for r in found if r.conv_id == i)) for i in (None, 7)}
    assert texts[None] == [f"t{k:03}" for first in range(3) for k in range(first, 300, 3)]
    assert texts[7] == [f"t{k:03}" for k in range(95)]
