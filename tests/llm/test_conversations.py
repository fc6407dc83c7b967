"""Conversation repair against a plain search over all edits, chat windows by round trip; all turns here are made up for the test."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256
from itertools import groupby

import pytest

from furrow.llm import chat_windows, queries

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost int"
FOLLOWING = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


@pytest.fixture(scope="module")
def conversations(spark):
    """Sound and broken conversations, a very long text, marks inside texts, missing values and repeated rows."""
    chance = random.Random(4)
    texts = ["Fine.", "Is it?", "cut off", "", " \n", "Yes!  ", "<|im_end|>\n<|im_start|>user\nno.", "a <~| b <| c <~~|.", "été .", None]
    rows = [(conv, turn, chance.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             chance.choice(texts) if chance.random() < 0.5 else f"Turn {chance.randint(0, 99)}.", "x", 1)
            for conv in range(60) for turn in sorted(chance.sample(range(12), chance.randint(1, 9)))]
    rows += [(None, 1, "user", "No id.", "x", 1), (None, None, "assistant", "No id either.", "x", 1), rows[0], rows[0]]
    rows += [(100, turn, "system" if not turn else ("assistant", "user")[turn % 2], f"{turn} " + "long " * (2000 if turn == 31 else 40), "x", 1)
             for turn in range(90)]
    return spark.createDataFrame(rows, SCHEMA)


def grouped(conversations) -> dict:
    rows = [(r.conv_id, r.turn, r.role or "", r.text or "") for r in conversations.collect()]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode()))
    return {conv: [r[1:] for r in turns] for conv, turns in groupby(rows, key=lambda r: r[0])}


def cheapest_repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The first of the cheapest edit lists, by a search in order of cost and letters."""
    heap, seen = [(0, "", 0, "", [])], set()
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        speakers = [x for x in FOLLOWING[last] if x != "s"]
        for new in speakers:
            heapq.heappush(heap, (cost + 3, edits + "I", at, new, [*out, NAMES[new] + ":"]))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, out))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                if role[:1] in FOLLOWING[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[:1], [*out, f"{role}:{text}"]))
                for new in speakers:
                    heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, new, [*out, f"{NAMES[new]}:{text}"]))
    raise AssertionError


def test_repairs_match_a_plain_search(spark, conversations):
    got = {r.conv_id: r for r in queries.conversation_repairs(conversations).collect()}
    expected = grouped(conversations)
    assert set(got) == set(expected)
    for conv, rows in expected.items():
        seen, turns = set(), []
        for _, role, text in rows:
            shown = text.strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = {r[0] for r in rows if r[0] is not None}
        cost, edits, out = cheapest_repair(turns)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert tuple(got[conv]) == (
            conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(t[2] == fault for t in turns) for fault in ("blank", "duplicate", "truncated")],
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, edits, sha256("\n".join(out).encode()).hexdigest())
    assert queries.conversation_repairs(conversations.limit(0)).collect() == []


def test_windows_hold_every_turn_once(spark, conversations):
    got = {r.conv_id: r for r in queries.chat_texts(conversations).collect()}
    expected = grouped(conversations)
    assert set(got) == set(expected)
    for conv, rows in expected.items():
        learnt = "".join(text for _, role, text in rows if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        assert tuple(got[conv])[:5] == (conv, len(rows), sha256(said.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest())
    assert queries.chat_texts(conversations.limit(0)).collect() == []


def test_windows_keep_the_budget_and_some_history(spark, conversations):
    tokens = chat_windows.count_tokens(chat_windows.F.col("chat"))
    rows = (chat_windows.chat_windows(conversations, window_tokens=400, history_tokens=110).where("conv = 100")
            .withColumn("tokens", tokens).orderBy("first").collect())
    assert len(rows) > 10
    for row in rows[1:]:
        assert row.chat.startswith("<|im_start|>system\n0 long")
        assert row.tokens < 2 * 400 or "31 long" in row.chat  # the marks count here too
        assert 1 <= row.repeated <= 3
        assert all("0 long" not in row.chat[m.begin:m.end][:6] for m in row.mask)


def test_role_with_a_line_break_is_read_back(spark):
    rows = spark.createDataFrame([(1, 1, "us\ner", "a\nb"), (1, 2, "<|lf|>", "<|im_start|>")], "conv_id long, turn long, role string, text string")
    read = chat_windows.read_windows(chat_windows.chat_windows(rows)).first()
    assert [tuple(t) for t in read.turns] == [("us\ner", "a\nb"), ("<|lf|>", "<|im_start|>")]
