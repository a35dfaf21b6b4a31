"""Conversation repair against an exhaustive search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from epiframe.llm.conversation_repair import audited_conversations, repair_report, repaired_turns

BLANK = re.compile(r"[\x20\x09-\x0D]*")


def faults_of(turns):
    """The first fault of each turn, of turns in order."""
    out, seen = [], set()
    for role, text in turns:
        if BLANK.fullmatch(text):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("sound" if text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, audit and turns of the cheapest repair, by trying edits in order of cost and then of audits."""
    faults, queue, done = faults_of(turns), [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, result = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in result)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(result)
        if (at, initials[-1:], len(initials) > 0) in done:
            continue
        done.add((at, initials[-1:], len(initials) > 0))
        steps = [(3, "I", 0, (role, "")) for role in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            steps.append((4, "D", 1, None))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                steps += [(more, "K", 1, (role, text))] + [(3 + more, "R", 1, (r, text)) for r in ("user", "assistant")]
        for price, letter, used, turn in steps:
            longer = result if turn is None else (*result, turn)
            if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in longer)):
                heapq.heappush(queue, (cost + price, audit + letter, at + used, longer))
    raise AssertionError("no repair")


def expected(conv_id, rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).digest()))
    turns = [(role or "", text or "") for _, role, text in rows]
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = faults_of(turns)
    roles = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit, result = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()
    return (conv_id, gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest)


def made_up_conversations(count, longest):
    """Made-up chat turns with every kind of fault, repeated and missing turn numbers and odd roles."""
    rng = random.Random(8)
    rows = []
    for conv_id in range(count):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Well", "Why?  \n", " \t", "", None, f"Number {turn}.", f"Point {turn}", "É."])
            rows.append((conv_id, rng.choice([turn, turn, turn, turn + 2, None]), role, text))
    return rows


def test_repairs_equal_an_exhaustive_search(spark, tmp_path):
    rows = made_up_conversations(150, 9)
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: tuple(r) for r in repair_report(table, str(tmp_path)).collect()}
    for conv_id in range(150):
        assert got[conv_id] == expected(conv_id, [r[1:] for r in rows if r[0] == conv_id])


def test_long_conversations_are_repaired_in_parts(spark, tmp_path):
    rows = [(1, *r[1:]) for r in made_up_conversations(40, 9)] + [(2, 1, "user", "Well")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.conv_id: tuple(r) for r in repair_report(table, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {c: expected(c, [r[1:] for r in rows if r[0] == c]) for c in (1, 2)}


def test_repaired_turns_and_an_empty_table(spark, tmp_path):
    schema = "conv_id long, turn long, role string, text string"
    # Made-up chat: the reply to the first question is missing, the last one has the wrong role.
    table = spark.createDataFrame([(5, 0, "user", "Why?"), (5, 2, "user", "How?"), (5, 3, "user", "So."), (None, 1, "user", "Lost.")], schema)
    turns = repaired_turns(table, audited_conversations(table, str(tmp_path / "some")))
    assert [tuple(r) for r in turns.collect()] == [
        (5, 0, "user", "Why?"),
        (5, 1, "assistant", ""),
        (5, 2, "user", "How?"),
        (5, 3, "assistant", "So."),
    ]
    assert repair_report(spark.createDataFrame([], schema), str(tmp_path / "none")).count() == 0
