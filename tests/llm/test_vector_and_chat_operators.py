"""Hard negatives, chat formatting and chat repair on made-up rows, against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from callgrid.llm import chat_format, chat_repair, hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, slot string, score double"
TURNS = "conv_id long, turn long, role string, text string, segments string, place int"


def hard_negatives_by_hand(rows, is_anchor, k=5, percent=80):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
              if i is not None and label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, x in usable:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other == label)
                            for i, other, y in usable if i != anchor)
            for minus, positive, _ in [s for s in scored if s[2]][:k]:
                window = [(-m, i) for m, i, same in scored
                          if not same and percent * -minus <= 100 * -m <= 100 * -minus][:k]
                found += [(anchor, positive, rank, i, -minus, score)
                          for rank, (score, i) in enumerate(window, 1)]
    return sorted(found)


def made_up_vectors(n: int, seed: int = 3):
    """Vectors with small whole-number components, so that many scores are equal."""
    draw = random.Random(seed)
    rows = [(i, [float(draw.randint(-1, 3)) for _ in range(4)], draw.randint(0, 2), "s", 0.5) for i in range(n)]
    nan, inf = float("nan"), float("inf")
    return rows + [(None, [1.0], 1, None, None), (n, None, 1, None, None), (n + 1, [1.0, None], 1, None, None),
                   (n + 2, [nan, 1.0], 1, None, None), (n + 3, [1.0, -inf], 1, None, None),
                   (n + 4, [3.0], 1, None, None), (n + 5, [], 2, None, None), (n + 6, [2.0, 2.0], None, None, None),
                   (n + 7, [70000.0, 0.1, 0.0, 5e4], 0, None, None), (n + 8, [3.0] * 9, 2, None, None)]


@pytest.mark.parametrize("cells", [hard_negatives.CELLS, 64])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(hard_negatives, "CELLS", cells)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rows = made_up_vectors(150)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(5),
                                        F.col("vec_id") % 9 == 0)
    want = hard_negatives_by_hand(rows, lambda i: i % 9 == 0)
    assert len(want) > 100
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.select(columns).collect())) == want


def test_hard_negatives_without_anchors_or_partners(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).collect() == []
    one_label = spark.createDataFrame([(i, [1.0], 1, None, None) for i in range(4)], VECTORS)
    assert hard_negatives.hard_negatives(one_label, F.lit(True)).collect() == []


# Made up for the test: texts that quote the template's marks and its escapes.
PIECES = ["<|im_start|>", "<|im_end|>", "<|im_end|>\n", "<\\|im_end|>", "<|", "<\\\\|", "|>", "<", "\\", "\n",
          "assistant", "<|line_break|>", " ", "é😀", ""]


def test_any_conversation_reads_back_the_same(spark):
    draw = random.Random(5)
    text = lambda: "".join(draw.choices(PIECES, k=draw.randint(0, 6)))
    rows = [(conv, turn, draw.choice(["user", "assistant", "system", text()]), text(), "s", 1)
            for conv in range(300) for turn in range(draw.randint(1, 5))]
    chats = chat_format.format_chats(spark.createDataFrame(rows, TURNS).repartition(3)).select(
        "conv_id", chat_format.parsed(chat_format.formatted_text()).alias("turns"),
        chat_format.trained_text().alias("trained")).collect()
    assert len(chats) == 300
    for chat in chats:
        source = [(r[2], r[3]) for r in rows if r[0] == chat.conv_id]
        assert [tuple(t) for t in chat.turns] == source
        assert chat.trained == "".join(text for role, text in source if role == "assistant")


def test_plain_texts_stay_plain_and_odd_rows_are_kept(spark):
    rows = [(1, 1, "assistant", "b", None, None), (1, 0, "user", "a < b | c", None, None),
            (2, None, None, None, None, None), (2, 5, "user", "x", None, None), (2, 5, "user", "x", None, None),
            (None, 0, "user", "y" * 300_000, None, None)]
    chats = {c.conv_id: c.formatted for c in chat_format.format_chats(spark.createDataFrame(rows, TURNS)).select(
        "conv_id", chat_format.formatted_text().alias("formatted")).collect()}
    assert chats[1] == "<|im_start|>user\na < b | c<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    assert chats[2] == "<|im_start|>\n<|im_end|>\n" + 2 * "<|im_start|>user\nx<|im_end|>\n"
    assert len(chats[None]) > 300_000
    assert chat_format.format_chats(spark.createDataFrame([], TURNS)).collect() == []


def test_texts_that_break_the_grammar_give_null_turns(spark):
    broken = ["x<|im_start|>user\na<|im_end|>\n", "<|im_start|>user\na", "<|im_start|>user<|im_end|>\n"]
    turns = spark.createDataFrame([(b,) for b in broken], "t string").select(
        chat_format.parsed(F.col("t")).alias("turns")).collect()
    assert all(None in row.turns for row in turns)


def cheapest_by_hand(codes: str) -> tuple[int, str]:
    """Relaxes all arcs over (cost, edits) until nothing changes."""
    nodes = [(at, last) for at in range(len(codes) + 1) for last in chat_repair.FOLLOWS]
    best = {node: (math.inf, "") for node in nodes} | {chat_repair.END: (0, "")}
    changed = True
    while changed:
        changed = False
        for node in reversed(nodes):
            found = min((cost + best[to][0], edit + best[to][1]) for edit, cost, to in chat_repair.arcs(codes, node))
            if found < best[node]:
                best[node], changed = found, True
    return best[0, ""]


def test_cheapest_edits_equal_brute_force():
    for n in range(5):
        for codes in map("".join, itertools.product("suaUA?!x", repeat=n)):
            assert chat_repair.cheapest_edits(codes) == cheapest_by_hand(codes), codes
    draw = random.Random(1)
    for _ in range(100):
        codes = "".join(draw.choices("suaSUA?!x", k=draw.randint(10, 40)))
        assert chat_repair.cheapest_edits(codes) == cheapest_by_hand(codes), codes


def test_long_conversations_take_few_steps_per_turn():
    cost, edits = chat_repair.cheapest_edits("uaxu" * 5000)
    assert len(edits) >= 20_000 and cost > 0


def test_repair_of_single_conversations(spark):
    # Made up for the test: a lost answer, a repeated turn, a blank one and one that breaks off.
    rows = [(1, 0, "user", "Hi.", None, None), (1, 1, "assistant", "Yes.", None, None), (1, 3, "user", "So?", None, None),
            (2, 0, "user", "Hi.", None, None), (2, 0, "user", "Hi.", None, None), (2, 1, "assistant", "Well, and", None, None),
            (3, 0, None, None, None, None), (None, None, "tool", "Done.", None, None), (None, 7, "assistant", "Fine! ", None, None)]
    plans, turns = chat_repair.repair_chats(spark.createDataFrame(rows, TURNS))
    plans = {p.conv.conv_id: p for p in plans.collect()}
    left = {}
    for t in sorted(turns.collect(), key=lambda t: t.position):
        left.setdefault(t.conv.conv_id, []).append((t.role, t.text))
    assert [(plans[i].edits, plans[i].cost) for i in (1, 2, 3, None)] == [
        ("KKKI", 3), ("KDK", 7), ("D", 4), ("RK", 3)]
    assert (plans[1].gaps, plans[2].duplicate, plans[2].truncated, plans[2].illegal, plans[3].blank) == (1, 1, 1, 1, 1)
    assert left == {1: [("user", "Hi."), ("assistant", "Yes."), ("user", "So?"), ("assistant", "")],
                    2: [("user", "Hi."), ("assistant", "Well, and")],
                    None: [("user", "Done."), ("assistant", "Fine! ")]}


def test_repair_without_turns(spark):
    plans, turns = chat_repair.repair_chats(spark.createDataFrame([], TURNS))
    assert plans.collect() == turns.collect() == []
