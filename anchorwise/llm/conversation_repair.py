"""Find faults in conversations and the cheapest edits that repair them.

A sound conversation is empty, or an optional system turn and then user and assistant turns by
turns.  Edits are letters: K keeps a turn, R gives it another role, D deletes it, I inserts an
empty one.  Turns are read once, in order, with the cheapest edits kept for each state the
repaired conversation can be in.  Edit lists share their beginnings as linked nodes, so a step
costs a node and not a copy; equal costs are decided at the end of the common beginning, which
is found by doubling steps through the ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorwise.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
INSERT = RENAME = COMPLETE = 3  # COMPLETE: to keep a truncated turn
DELETE = 4
# States: nothing yet, after a system, a user, an assistant turn.  Roles lead from some to another.
START, SYSTEM, USER, ASSISTANT = range(4)
LEADS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
BASE, MODULUS = 1_000_003, (1 << 61) - 1


class Edits:
    """A list of edits: its last letter and its ancestors 1, 2, 4, ... letters back."""

    __slots__ = ("letter", "size", "hash", "back")

    def __init__(self, letter: str = "", before: Edits | None = None, code: int = 0):
        self.letter, self.size, self.hash, self.back = letter, 0, code, ()
        if before is not None:
            self.size, back = before.size + 1, [before]
            while len(back[-1].back) >= len(back):
                back.append(back[-1].back[len(back) - 1])
            self.back = tuple(back)

    def __str__(self) -> str:
        letters, node = [], self
        while node.back:
            letters.append(node.letter)
            node = node.back[0]
        return "".join(reversed(letters))


def _up(node: Edits, steps: int) -> Edits:
    while steps:
        k = steps.bit_length() - 1
        node, steps = node.back[k], steps - (1 << k)
    return node


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether a is less than b as text.  Both grow from one root, with equal lists as one node."""
    if a is b:
        return False
    x, y = _up(a, max(0, a.size - b.size)), _up(b, max(0, b.size - a.size))
    if x is y:
        return a.size < b.size
    for k in range(len(x.back) - 1, -1, -1):
        if k < len(x.back) and x.back[k] is not y.back[k]:
            x, y = x.back[k], y.back[k]
    return x.letter < y.letter


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        self.best: dict[int, tuple[int, Edits]] = {START: (0, Edits())}
        self.made: dict[int, Edits] = {}

    def _grown(self, before: Edits, letter: str) -> Edits:
        """``before`` and a letter; lists of one turn that are equal become one node.

        They are looked up by a rolling hash.  Another list with the same hash is told apart
        by its parent and letter, and the next free hash is taken.
        """
        code = (before.hash * BASE + ord(letter)) % MODULUS
        while (known := self.made.get(code)) and not (known.back[0] is before and known.letter == letter):
            code += 1
        if not known:
            known = self.made[code] = Edits(letter, before, code)
        return known

    def _offer(self, best: dict, state: int, cost: int, before: Edits, letter: str) -> bool:
        old = best.get(state)
        if old and old[0] < cost:
            return False
        new = self._grown(before, letter)
        if old and old[0] == cost and not comes_first(new, old[1]):
            return False
        best[state] = (cost, new)
        return True

    def _insert(self) -> None:
        moved = True
        while moved:
            moved = False
            for start, end in (*LEADS["u"], *LEADS["a"]):
                if start in self.best:
                    cost, edits = self.best[start]
                    moved |= self._offer(self.best, end, cost + INSERT, edits, "I")

    def read(self, initial: str, fault: int) -> None:
        """Take in the next turn."""
        self._insert()
        self.made, after = {}, {}
        more = COMPLETE if fault == TRUNCATED else 0
        for state, (cost, edits) in self.best.items():
            self._offer(after, state, cost + DELETE, edits, "D")
            if fault in (BLANK, DUPLICATE):
                continue
            for role, price, letter in ((initial, 0, "K"), ("u", RENAME, "R"), ("a", RENAME, "R")):
                for start, end in LEADS.get(role, ()):
                    if start == state:
                        self._offer(after, end, cost + price + more, edits, letter)
        self.best = after

    def done(self) -> tuple[int, str]:
        """Cost and letters of the cheapest edits, the least in ASCII of equally cheap ones."""
        self._insert()
        cost, edits = self.best[START]
        other = self.best.get(ASSISTANT)
        if other and (other[0] < cost or other[0] == cost and comes_first(other[1], edits)):
            cost, edits = other
        return cost, str(edits)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
AUDIT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


class Audit:
    """Faults and repair of one conversation."""

    def __init__(self, conv_id: int):
        self.conv_id, self.repair, self.faults, self.illegal = conv_id, Repair(), [0, 0, 0, 0], 0
        self.first = self.last = None
        self.distinct, self.before = 0, None

    def read(self, turn: int | None, initial: str, fault: int) -> None:
        self.repair.read(initial, fault)
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn

    def row(self) -> dict:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return dict(zip(AUDIT.names, (self.conv_id, gaps, *self.faults[1:], self.illegal, *self.repair.done()), strict=True))


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def _audit(batches):
    """Audits of conversations whose turns come in order, over any number of batches."""
    audit = None
    for batch in batches:
        done = []
        for conv, run in groupby(_rows(batch, "conv_id", "turn", "initial", "fault"), key=lambda r: r[0]):
            if audit is None or audit.conv_id != conv:
                if audit:
                    done.append(audit.row())
                audit = Audit(conv)
            for _, *row in run:
                audit.read(*row)
        yield pa.RecordBatch.from_pylist(done, AUDIT)
    yield pa.RecordBatch.from_pylist([audit.row()] if audit else [], AUDIT)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their initial and first fault, and what puts equal turn numbers in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"))
    again = F.row_number().over(Window.partitionBy("conv_id", "a", "b").orderBy("turn")) > 1
    return rows.withColumn("again", again).withColumn("fault", F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK).when(F.col("again"), DUPLICATE)
                           .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED).otherwise(0))


ORDER = ("turn", "a", "b", "again")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Per conv_id: gaps (turn numbers left out), turns that are blank, duplicate (role and text
    seen earlier) or truncated (no full stop at the end), each counted under its first fault,
    illegal (neighbours whose roles don't follow each other), cost and audit, the edits.

    Null turns come first, null roles and texts count as empty, and rows without a conv_id
    are left out.  ``conversations`` lists all conv_id, for those without turns; they have no
    fault and no edits.  Other columns are ignored.  Texts don't reach this step, so a
    conversation takes one task about 200 bytes of memory a turn.
    """
    rows = _in_order(turns).select("conv_id", *ORDER, "fault", F.substring("role", 1, 1).alias("initial"))
    found = (rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
             .mapInArrow(_audit, "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string"))
    if conversations is None:
        return found
    every = conversations.select("conv_id").where("conv_id is not null").distinct()
    return every.join(found, "conv_id", "left").select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS], F.coalesce("audit", F.lit("")).alias("audit"))


def _apply(batches):
    """Repaired turns, from each conversation's edits followed by its turns in order."""
    conv, edits, at, place, before = None, "", 0, 0, ""
    for batch in batches:
        out = []
        for own, audit, role, text in _rows(batch, "conv_id", "audit", "role", "text"):
            if audit is not None:
                conv, edits, at, place, before = own, audit, 0, 0, ""
            takes = audit is None
            while at < len(edits) and (takes or edits[at] == "I"):
                letter = edits[at]
                at += 1
                takes = takes and letter == "I"
                if letter == "D":
                    continue
                if letter != "K":
                    turn = ("assistant" if before == "u" else "user", "" if letter == "I" else text)
                else:
                    turn = (role, text)
                out.append((conv, place, *turn))
                place, before = place + 1, turn[0][0]
        yield pa.RecordBatch.from_pylist([dict(zip(TURNS.names, r, strict=True)) for r in out], TURNS)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``turns`` after the edits in ``audits``: conv_id, place, role, text.

    All turns of a conversation come one after another, in order, and stream through one task.
    """
    rows = _in_order(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *ORDER, "role", "text")
    heads = audits.select("conv_id", "audit", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in (*ORDER, "role", "text")])
    return (heads.unionByName(rows).withColumn("later", F.col("audit").isNull()).repartition("conv_id")
            .sortWithinPartitions("conv_id", "later", *ORDER)
            .mapInArrow(_apply, "conv_id long, place long, role string, text string"))


def _hash(batches):
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    at, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv, run in groupby(_rows(batch, "conv_id", "role", "text"), key=lambda r: r[0]):
            if conv != at:
                if at is not None:
                    done.append({"conv_id": at, "sha256": digest.hexdigest()})
                at, digest, line = conv, hashlib.sha256(), ""
            for _, role, text in run:
                digest.update(f"{line}{role}:{text}".encode())
                line = "\n"
        yield pa.RecordBatch.from_pylist(done, schema)
    yield pa.RecordBatch.from_pylist([] if at is None else [{"conv_id": at, "sha256": digest.hexdigest()}], schema)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Audits with repaired_sha256, the hash of each repaired conversation as lines of role:text."""
    audits = stored(audit_conversations(turns, conversations), "audits")
    hashes = repair_conversations(turns, audits).mapInArrow(_hash, "conv_id long, sha256 string")
    return audits.join(hashes, "conv_id", "left").select(*audits.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
