"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns are kept (free), given another role (2)
or deleted (3), and empty turns are inserted (2).  Blank and repeated turns
must go; a cut-off turn that stays costs 1.

The cheapest edits are found by a Viterbi search over the role reached so far.
Its open decisions form a tree of edits.  Once all surviving branches share an
edit, that edit is settled and leaves memory.  A conversation is read as a
stream, so memory holds only the turns whose edits are still open.  That can
be many when turns of one role follow each other for long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: The role that has to follow each state; a state is the initial of the last role, "" at the start.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
BLANKS = " \t\n\x0b\f\r"


class Edit:
    """A node of the tree of open decisions; the root is the last settled edit."""

    __slots__ = ("parent", "kind", "role", "text", "children")

    def __init__(self, parent: Edit | None, kind: str = "", role: str | None = None, text: str | None = None):
        self.parent, self.kind, self.role, self.text, self.children = parent, kind, role, text, []
        if parent:
            parent.children.append(self)


class Repair:
    """The search for one conversation; ``add`` and ``finish`` return newly settled edits."""

    def __init__(self):
        self.root = Edit(None)
        # Per state: cost, rank of its edits among the survivors' in ASCII order, last edit.
        self.survivors = {"": (0, 0, self.root)}

    def add(self, role: str, text: str, fault: str | None) -> list[Edit]:
        best = {}

        def offer(state: str, cost: int, before: str, edits: str) -> None:
            # Survivors cover the same turns, so the rank compares all their open edits at once.
            option = (cost, self.survivors[before][1], edits, before)
            if state not in best or option < best[state]:
                best[state] = option

        for state, (cost, _, _) in self.survivors.items():
            offer(state, cost + DELETE, state, "D")
            if fault in ("blank", "duplicate"):
                continue
            paid = cost + (CUT_OFF if fault == "truncated" else 0)
            for reached, inserted, edits in ((state, 0, ""), (NEXT[state], INSERT, "I")):
                if role[:1] == NEXT[reached] or (role[:1] == "s" and reached == ""):
                    offer(role[:1], paid + inserted, state, edits + "K")
                offer(NEXT[reached], paid + inserted + REROLE, state, edits + "R")
        self._extend(_promising(best), role, text)
        return self._settled()

    def finish(self) -> tuple[int, list[Edit]]:
        """The least cost and the last edits."""
        missing = {"": "", "a": "", "u": "I", "s": "II"}
        ends = [(cost + INSERT * len(missing[s]), rank, missing[s], s) for s, (cost, rank, _) in self.survivors.items()]
        end = min(ends)
        self._extend({"": end}, "", "")
        return end[0], self._settled()

    def _extend(self, best: dict, role: str, text: str) -> None:
        """Grow the tree by the chosen edits and drop branches without survivors."""
        tips, grown = [tip for _, _, tip in self.survivors.values()], {}
        for rank, state in enumerate(sorted(best, key=lambda s: best[s][1:3])):
            cost, _, edits, before = best[state]
            tip, reached = self.survivors[before][2], before
            for kind in edits:
                if kind == "D":
                    tip = Edit(tip, kind)
                    continue
                reached = role[:1] if kind == "K" else NEXT[reached]
                tip = Edit(tip, kind, role if kind == "K" else ROLES[reached], "" if kind == "I" else text)
            grown[state] = (cost, rank, tip)
        kept = {id(tip) for _, _, tip in grown.values()}
        for tip in tips:
            while not tip.children and tip.parent and id(tip) not in kept:
                tip.parent.children.remove(tip)
                tip = tip.parent
        self.survivors = grown

    def _settled(self) -> list[Edit]:
        done = []
        while len(self.root.children) == 1:
            self.root = self.root.children.pop()
            self.root.parent = None
            done.append(self.root)
        return done


def _promising(best: dict) -> dict:
    """Without states that can only end dearer than another one."""
    cost = {state: option[0] for state, option in best.items()}
    never = 1 << 60
    user, assistant = cost.get("u", never), cost.get("a", never)
    paired = min(assistant, user + INSERT)
    most = {"": paired + DELETE, "s": paired, "u": assistant + INSERT, "a": user + INSERT}
    return {state: option for state, option in best.items() if cost[state] <= most[state]}


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each turn's first ``fault``: ``blank``, ``duplicate``, ``truncated`` or null.

    A turn is a duplicate if the conversation has the same role and text
    earlier, and truncated if it doesn't end in a full stop, ``!`` or ``?``.
    Null roles and texts count as one space.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("_mark", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    seen = F.row_number().over(Window.partitionBy("conv_id", "_mark").orderBy(F.asc_nulls_first("turn"))) > 1
    rows = rows.withColumn("_seen", seen).withColumn("_end", F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)))
    fault = F.when(F.col("_end") == "", "blank").when(F.col("_seen"), "duplicate").when(~F.col("_end").isin(".", "!", "?"), "truncated")
    return rows.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition, by turn (those without a number first), then role and text."""
    return with_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of sorted batches, each with a mark of whether it starts a conversation."""
    before = ()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            yield before != row[:1], row
            before = row[:1]


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation in order: ``conv_id, place, edit, role, text``.

    ``turns`` has ``conv_id, turn, role, text``; further columns are ignored.
    ``edit`` is ``K`` (kept), ``R`` (role changed), ``I`` (inserted) or ``D``
    (deleted, with null role and text).  Of equally cheap repairs the one whose
    edits come first in ASCII order is taken.  Turns with the same number are
    ordered by role and text; rows without a ``conv_id`` form one conversation.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, search, conv, place = [], None, None, 0

        def note(edits: list[Edit]) -> None:
            nonlocal place
            for edit in edits:
                place += 1
                out.append({"conv_id": conv, "place": place, "edit": edit.kind, "role": edit.role, "text": edit.text})

        schema = None
        for starts, (conv_id, _, role, text, fault) in _conversations(batches):
            if starts:
                if search:
                    note(search.finish()[1])
                search, conv, place = Repair(), conv_id, 0
            note(search.add(role, text, fault))
            if len(out) >= 4096:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if search:
            note(search.finish()[1])
            yield pa.RecordBatch.from_pylist(out, schema)

    return _in_order(turns).mapInArrow(repair, f"conv_id {kind}, place long, edit string, role string, text string")


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class Report:
    """What the report says about one conversation, gathered turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.search = conv_id, Repair()
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first = self.last = self.role = None
        self.numbers, self.audit, self.digest, self.filled = 0, [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.role = role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        self._note(self.search.add(role, text, fault))

    def _note(self, edits: list[Edit]) -> None:
        self.audit += [edit.kind for edit in edits]
        for edit in edits:
            if edit.role is not None:
                self.digest.update(f"{chr(10) if self.filled else ''}{edit.role}:{edit.text}".encode("utf-8", "surrogatepass"))
                self.filled = True

    def row(self) -> dict:
        self.counts["cost"], edits = self.search.finish()
        self._note(edits)
        if self.numbers:
            self.counts["gaps"] = self.last - self.first + 1 - self.numbers
        return {"conv_id": self.conv_id, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong and how :func:`repaired_turns` repairs it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbours whose
    roles can't follow each other.  ``cost`` and ``audit`` are the repair's cost
    and edits, ``repaired_sha256`` is the hash of its lines ``role:text``.
    Conversations listed in ``conversations`` (column ``conv_id``) without any
    turn get zeros and an empty repair.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, rows = None, []
        for starts, (conv_id, *turn) in _conversations(batches):
            if starts:
                rows += [report.row()] if report else []
                report = Report(conv_id)
            report.add(*turn)
            if len(rows) >= 4096:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if report:
            yield pa.RecordBatch.from_pylist([*rows, report.row()])

    counts = ", ".join(f"{name} long" for name in COUNTS)
    found = _in_order(turns).mapInArrow(judge, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    empty = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    listed = conversations.select(F.col("conv_id").alias("_listed")).distinct()
    joined = listed.join(found, F.col("_listed").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("_listed").alias("conv_id"), *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in empty.items()])
