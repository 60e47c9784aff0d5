"""Conversation repair against trying all edits in order of cost, on conversations made up for the test."""

import hashlib
import heapq
import itertools

from tripcraft.llm import repair

TEXTS = ["Fine.", "cut", " ", None, "So?\n", "Fine."]


def _best(turns):
    """Cost, audit and text of the cheapest repair; ``turns`` has (role, text) in order."""
    seen, kinds = set(), []
    for turn in turns:
        core = turn[1].strip(" \t\n\v\f\r")
        kinds.append("blank" if not core else "duplicate" if turn in seen else "whole" if core[-1] in ".!?" else "truncated")
        seen.add(turn)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, written = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return kinds, cost, audit, "\n".join(f"{r}:{t}" for r, t in written)
        if (i, state) in done:
            continue
        done.add((i, state))
        fitting = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, fitting[0], (*written, (fitting, ""))))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, written))
            if kinds[i] in ("whole", "truncated"):
                cost += kinds[i] == "truncated"
                heapq.heappush(heap, (cost + 2, audit + "R", i + 1, fitting[0], (*written, (fitting, text))))
                if state + role[:1] in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost, audit + "K", i + 1, role[0], (*written, (role, text))))


def test_repairs_are_the_cheapest_and_first(spark, monkeypatch):
    monkeypatch.setattr(repair, "TOGETHER", 40)
    roles = ["system", "user", "assistant", "tool", None]
    rows = [(i, turn, roles[(i // 5**turn) % 5], f"{turn}{text}" if (text := TEXTS[(i + turn * i // 7) % 6]) and text.strip() and i % 3 else text, "x")
            for i in range(625) for turn in range(i % 6)]
    rows += [(None, None, "user", "Hi.", "x"), (None, 3, "assistant", "Yes.", "x"), (-1, 5, "user", "Same.", "x"), (-1, 5, "user", "Same.", "x")]
    rows += [(-2, i, "user" if i % 7 else "assistant", f"{i}.", "x") for i in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in repair.repair_conversations(turns.repartition(7), turns.select("conv_id")).collect()}
    assert len(found) == len({r[0] for r in rows})
    for conv_id, group in itertools.groupby(sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1])), key=lambda r: r[0]):
        kinds, cost, audit, text = _best([(" " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in group])
        r = found[conv_id]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert [r.blank, r.duplicate, r.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]


def test_gaps_and_conversations_without_turns(spark):
    rows = [(1, 2, "user", "a."), (1, 6, "assistant", "b."), (1, None, "system", "c."), (1, 6, "user", "d."), (2, None, "user", "e.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_conversations(turns, ids).collect()}
    assert (found[1].gaps, found[2].gaps, found[2].illegal, found[1].audit[0]) == (3, 0, 0, "K")
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert tuple(found[3])[1:] == tuple(found[None])[1:] == nothing and len(found) == 4
    assert repair.repair_conversations(turns.where("false")).count() == 0
