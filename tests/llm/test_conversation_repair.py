"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from pulsewatch.llm.conversation_repair import Repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def cheapest(turns):
    """Cost, edits and lines of the best repair of ``(role, text, fault)`` turns, trying all edits by cost."""
    open_paths = [(0, "", 0, "", ())]
    while open_paths:
        cost, edits, i, roles, lines = heapq.heappop(open_paths)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, lines
        fits = lambda r: re.fullmatch("s?(ua)*u?", roles + r)
        named = [(r, name) for r, name in (("u", "user"), ("a", "assistant")) if fits(r)]
        if edits.count("I") < 4:
            for r, name in named:
                heapq.heappush(open_paths, (cost + 2, edits + "I", i, roles + r, (*lines, f"{name}:")))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(open_paths, (cost + 3, edits + "D", i + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if role and fits(role[0]):
                    heapq.heappush(open_paths, (cost + cut, edits + "K", i + 1, roles + role[0], (*lines, f"{role}:{text}")))
                for r, name in named:
                    heapq.heappush(open_paths, (cost + 2 + cut, edits + "R", i + 1, roles + r, (*lines, f"{name}:{text}")))


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def expected(rows):
    """The report on one conversation's rows, by plain Python."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = [r[1:] for r in rows]
    marks, numbers = faults(turns), {r[0] for r in rows} - {None}
    roles = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, edits, lines = cheapest([(*t, f) for t, f in zip(turns, marks)])
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [marks.count(kind) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_search_equals_trying_all_edits():
    chance = random.Random(5)
    roles, kinds = ["user", "assistant", "user", "assistant", "system", " ", "", "tool"], [None, None, None, "blank", "truncated", "duplicate"]
    for _ in range(800):
        turns = [(chance.choice(roles), str(k), chance.choice(kinds)) for k in range(chance.randint(0, 6))]
        search, edits = Repair(), []
        for turn in turns:
            edits += search.add(*turn)
        cost, last = search.finish()
        edits += last
        lines = tuple(f"{e.role}:{e.text}" for e in edits if e.role is not None)
        assert (cost, "".join(e.kind for e in edits), lines) == cheapest(turns)


def test_settled_edits_leave_memory():
    search = Repair()
    settled = [len(search.add(["user", "assistant"][i % 2], "Fine.", "truncated" if i % 3 else None)) for i in range(3000)]
    assert sum(settled) > 2990


def test_report_and_turns_equal_plain_python(spark):
    chance = random.Random(8)
    texts = ["Hello.", "Yes!", "No", "", " \n", "What?", "Ends here. ", "été.", None]
    rows = []
    for conv in [None, *range(150)]:
        for turn in range(chance.randint(1, 6)):
            role = chance.choice(["user", "assistant", "user", "assistant", "system", None, ""])
            row = (conv, chance.choice([turn, turn, turn, 2 * turn, None]), role, chance.choice(texts), "clash")
            rows += [row] * chance.choice([1, 1, 1, 2])
    grouped = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        grouped[conv].append((turn, " " if role is None else role, " " if text is None else text))
    turns = spark.createDataFrame(rows, SCHEMA)
    report = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert report == {conv: expected(given) for conv, given in grouped.items()}

    edits = defaultdict(list)
    for r in repaired_turns(turns).orderBy("place").collect():
        edits[r.conv_id].append(r)
    for conv, (*_, audit, digest) in report.items():
        assert "".join(r.edit for r in edits[conv]) == audit
        lines = "\n".join(f"{r.role}:{r.text}" for r in edits[conv] if r.edit != "D")
        assert hashlib.sha256(lines.encode()).hexdigest() == digest


def test_conversations_without_turns_and_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    listed = spark.createDataFrame([(4,), (None,), (4,)], "conv_id long")
    rows = {tuple(r) for r in repair_report(none, listed).collect()}
    empty = hashlib.sha256().hexdigest()
    assert rows == {(4, 0, 0, 0, 0, 0, 0, "", empty), (None, 0, 0, 0, 0, 0, 0, "", empty)}
    assert repaired_turns(none).collect() == []
