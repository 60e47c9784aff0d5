"""Repairing the structure of conversations by the cheapest edits.

A sound conversation has at most one system turn, then user and assistant turns by turns, or nothing at all.  Each turn is
kept, given the role that fits there, or deleted; empty turns can be inserted.  The audit of a repair is its edits in order.
Of the cheapest repairs, the one with the first audit in the alphabet is taken.

Dynamic programming from the last turn back gives the cost to finish from every point, and with it the edits that can be
part of a cheapest repair.  These edits are ranked by the audits that start with them: from their ranks by 2 ** n letters
follow those by twice as many, since a pointer leads from each edit to the one 2 ** n letters on.  The ranks select the
first edit, and the doubled pointers lead from there along the whole audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What has been written so far: nothing, or a turn of one of the three roles.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The role that an inserted or changed turn has after each state.
FITTING = np.array([USER, USER, ASSISTANT, USER])
#: Whether a turn whose role is in the column can be kept after the state in the row.
KEEPS = np.array([[0, 1, 1, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0, 0, 1, 0]], bool)
INSERT_COST, ROLE_COST, DELETE_COST, OPEN_COST = 2, 2, 3, 1
NEVER = 1 << 40
#: Conversations are repaired together while their number times their greatest length stays below this.
TOGETHER = 1 << 18

BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def costs_to_finish(roles: np.ndarray, lost: np.ndarray, open_: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Cost of the cheapest repair from each place on, for each state.

    Places are the turns of all conversations, each followed by an end place (marked in ``last``).  ``lost`` marks turns
    that must be deleted, ``open_`` those that cost extra if they stay.
    """
    costs, following = np.empty((len(roles), 4), np.int64), None
    fitting, keeps = FITTING.tolist(), KEEPS.tolist()
    for place, role, gone, extra, end in zip(range(len(roles) - 1, -1, -1), roles[::-1].tolist(), lost[::-1].tolist(), open_[::-1].tolist(), last[::-1].tolist()):
        if end:
            now = [0, NEVER, NEVER, 0]
        else:
            now = [c + DELETE_COST for c in following]
            if not gone:
                for state in range(4):
                    stays = following[role] if keeps[state][role] else following[fitting[state]] + ROLE_COST
                    now[state] = min(now[state], stays + extra * OPEN_COST, following[fitting[state]] + ROLE_COST + extra * OPEN_COST)
        now[USER], now[ASSISTANT] = min(now[USER], now[ASSISTANT] + INSERT_COST), min(now[ASSISTANT], now[USER] + INSERT_COST)
        for state in (START, SYSTEM):
            now[state] = min(now[state], now[USER] + INSERT_COST)
        costs[place] = following = now
    return costs


def cheapest_edits(costs: np.ndarray, roles: np.ndarray, lost: np.ndarray, open_: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """All edits that are part of a cheapest repair, as (point, letter, next point), sorted by letter.

    A point is a place and a state: 4 * place + state.
    """
    place, state = np.divmod(np.arange(costs.size), 4)
    flat, turn = costs.ravel(), ~last[place]
    stays, fitting, role = turn & ~lost[place], FITTING[state], roles[place]
    extra = open_[place] * OPEN_COST
    edits = []
    for letter, allowed, target, price in (
        ("D", turn, 4 * (place + 1) + state, DELETE_COST),
        ("I", np.ones(len(place), bool), 4 * place + fitting, INSERT_COST),
        ("K", stays & KEEPS[state, role], 4 * (place + 1) + role, extra),
        ("R", stays, 4 * (place + 1) + fitting, ROLE_COST + extra),
    ):
        target = np.where(allowed, target, 0)
        from_ = np.flatnonzero(allowed & (flat < NEVER) & (flat == flat[target] + price))
        edits.append((from_, np.full(len(from_), ord(letter), np.uint8), target[from_]))
    return tuple(np.concatenate(column) for column in zip(*edits))


def first_audits(starts: np.ndarray, points: np.ndarray, letters: np.ndarray, targets: np.ndarray) -> list[str]:
    """The alphabetically first audit from each starting point, by prefix doubling over the edits.

    Edits from one point have different letters, so the first letters of an audit decide which edits they are.
    """
    none = len(points)  # stands for the end of an audit; it follows itself and ranks before every edit
    first_edit = np.full(max(points.max(initial=0), targets.max(initial=0), starts.max(initial=0)) + 1, none)
    first_edit[points[::-1]] = np.arange(none)[::-1]
    pointers = [np.append(first_edit[targets], none)]
    letters = np.append(letters, 0).astype(np.uint8)
    ranks = letters.astype(np.int64)
    while (pointers[-1] != none).any():
        follow = pointers[-1]
        ranks = np.unique(ranks * (ranks.max() + 1) + ranks[follow], return_inverse=True)[1]
        pointers.append(follow[follow])
    by_rank = np.argsort(-ranks[:none], kind="stable")
    first_edit[points[by_rank]] = by_rank  # the lowest rank is written last
    path = first_edit[starts][:, None]
    for follow in reversed(pointers):
        path = np.stack([path, follow[path]], axis=2).reshape(len(starts), -1)
    return [row.tobytes().rstrip(b"\0").decode() for row in letters[path]]


def repaired(conversations: list[tuple[list[int], list[bool], list[bool]]]) -> list[tuple[int, str]]:
    """Cost and audit for each conversation, given as its turns' roles, lost and open marks."""
    ends = np.cumsum([len(c[0]) + 1 for c in conversations]) - 1
    roles, lost, open_ = (np.array([x for c in conversations for x in (*c[i], 0)], kind) for i, kind in enumerate((np.int64, bool, bool)))
    last = np.zeros(len(roles), bool)
    last[ends] = True
    costs = costs_to_finish(roles, lost, open_, last)
    starts = np.concatenate([[0], ends[:-1] + 1]) * 4
    return list(zip(costs.ravel()[starts].tolist(), first_audits(starts, *cheapest_edits(costs, roles, lost, open_, last))))


class Sheet:
    """What the repair needs to know about one conversation, gathered turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.seen, self.turns = conv_id, set(), [None, None, 0]
        self.roles, self.lost, self.open = [], [], []
        self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn, initial: str, content: bytes, blank: bool, finished: bool) -> None:
        first, latest, distinct = self.turns
        if turn is not None and turn != latest:
            self.turns = [turn if first is None else first, turn, distinct + 1]
        duplicate = not blank and content in self.seen
        self.seen.add(content)
        truncated = not (blank or duplicate or finished)
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        role = INITIALS.get(initial, START)
        if self.roles and (self.roles[-1], role) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)):
            self.illegal += 1
        self.roles.append(role)
        self.lost.append(blank or duplicate)
        self.open.append(truncated)

    def counts(self) -> dict:
        first, latest, distinct = self.turns
        return {"conv_id": self.conv_id, "gaps": latest - first + 1 - distinct if distinct else 0, "blank": self.blank,
                "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal}


def audited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Counts, cost and audit of each conversation from its turns in order."""
    sheets: list[Sheet] = []

    def finish(done: list[Sheet]) -> Iterator[pa.RecordBatch]:
        for together in (done[:-1], done[-1:]):  # the latest may be far longer than the others
            if together:
                found = repaired([(s.roles, s.lost, s.open) for s in together])
                yield pa.RecordBatch.from_pylist([s.counts() | {"cost": cost, "audit": audit} for s, (cost, audit) in zip(together, found)], schema)

    longest = 0
    for batch in batches:
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if not sheets or sheets[-1].conv_id != conv_id:
                longest = max(longest, len(sheets[-1].roles)) if sheets else 0
                if len(sheets) * longest > TOGETHER:
                    yield from finish(sheets)
                    sheets, longest = [], 0
                sheets.append(Sheet(conv_id))
            sheets[-1].add(*row)
    yield from finish(sheets)


class Writer:
    """Digest of a repaired conversation, written turn by turn as its audit says."""

    def __init__(self, audit: str):
        self.edits, self.digest, self.before = iter(audit), hashlib.sha256(), None

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.before is None else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
        self.before = role[:1]

    def fitting(self) -> str:
        return "assistant" if self.before == "u" else "user"

    def take(self, role: str | None, text: str | None) -> None:
        """Apply the insertions before a turn and the turn's own edit; without a turn, apply what is left."""
        for edit in self.edits:
            if edit == "I":
                self.write(self.fitting(), "")
                continue
            if edit != "D":
                self.write(role if edit == "K" else self.fitting(), text)
            return


def digested(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Adds the digest of the repaired text to each conversation's counts, which come before its turns."""
    counts, writer = None, None

    def done() -> dict:
        writer.take(None, None)
        return counts | {"repaired_sha256": writer.digest.hexdigest()}

    for batch in batches:
        rows = []
        for found, role, text in zip(*(batch.column(name).to_pylist() for name in ("found", "role", "text"))):
            if found is None:
                writer.take(role, text)
                continue
            if counts is not None:
                rows.append(done())
            counts, writer = found, Writer(found["audit"])
        yield pa.RecordBatch.from_pylist(rows, schema)
    if counts is not None:
        yield pa.RecordBatch.from_pylist([done()], schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``turns`` has conv_id, turn, role and text.  A role counts by its first letter; a null role or text counts as a blank.
    Turns are sorted by number, null first; a hash of role and text decides between equal numbers.  A turn is blank,
    else a duplicate of an earlier one, else truncated if it does not end in ``.``, ``!`` or ``?``.  Blank and duplicate
    turns are deleted, others may be.  Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles do not follow each other), cost, audit (K kept, R role changed, D deleted, I inserted) and
    repaired_sha256 of the lines ``role:text``.  Turns with a null conv_id form one conversation; repeated rows are
    duplicates.  With ``conversations``, each of its conv_ids is in the result, also without turns.  An empty table gives
    an empty result.  Other columns are ignored.

    Texts pass through a task one after another; only a few hundred bytes are kept for each turn of one conversation.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    said = said.withColumn("content", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))
    ordered = ["conv_id", "turn", "content"]
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    arrow = lambda ddl: turns.sparkSession.createDataFrame([], ddl).toArrow().schema
    sheet, result = arrow(f"{key}, {COUNTS}"), arrow(f"{key}, {COUNTS}, repaired_sha256 string")

    marks = said.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "content", F.col("text").rlike(BLANK).alias("blank"), F.col("text").rlike(FINISHED).alias("finished"))
    found = marks.repartition("conv_id").sortWithinPartitions(*ordered).mapInArrow(lambda batches: audited(batches, sheet), f"{key}, {COUNTS}")
    none = lambda name: F.lit(None).cast(said.schema[name].dataType).alias(name)
    heads = found.select("conv_id", none("turn"), none("role"), none("text"), none("content"), F.struct(*found.columns).alias("found"))
    both = said.withColumn("found", F.lit(None).cast(heads.schema["found"].dataType)).union(heads)
    repairs = (
        both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("found").isNull(), "turn", "content")
        .select("found", "role", "text").mapInArrow(lambda batches: digested(batches, result), f"{key}, {COUNTS}, repaired_sha256 string")
    )
    if conversations is None:
        return repairs
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    empty = {name: 0 for name in repairs.columns[1:7]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(repairs, ids["id"].eqNullSafe(repairs["conv_id"]), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(value)).alias(name) for name, value in empty.items()])
