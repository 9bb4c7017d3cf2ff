"""Repairing conversations, against a search through all edits. All turns are
made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from shelfrank.llm.conversations import audit, audited, repair


def cheapest(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """The cheapest edits, by trying them in order of cost and initials.
    ``turns``: (role, text, fault) with fault one of ``gone``, ``cut``, None."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, lines = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, list(lines)
        may = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in ("user", "assistant"):
            if role[0] in may:
                heapq.heappush(heap, (cost + 2, edits + "I", at, role[0], (*lines, f"{role}:")))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, lines))
        if fault == "gone":
            continue
        extra = fault == "cut"
        if role[:1] and role[0] in may:
            heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
        for new in ("user", "assistant"):
            if new[0] in may:
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, new[0], (*lines, f"{new}:{text}")))


def expected(rows: list[tuple]) -> dict:
    found = {}
    for conv in {r[0] for r in rows}:
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        numbers = {t for t, _, _ in own if t is not None}
        turns, seen = [], set()
        n = {"blank": 0, "duplicate": 0, "cut": 0}
        for _, role, text in own:
            visible = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                     else None if visible[-1] in ".!?" else "cut")
            seen.add((role, text))
            if fault:
                n[fault] += 1
            turns.append((role, text, fault if fault in (None, "cut") else "gone"))
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, edits, lines = cheapest(turns)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        found[conv] = (gaps, *n.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


KIND = "conv_id long, turn long, role string, text string, state string"


def test_repairs_equal_a_search_through_all_edits(spark):
    rng, rows = random.Random(11), []
    for conv in range(400):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why? ", "cut off", "Hm...", "", " \n", None, f"Made up {rng.random()}."])
            rows.append((conv, rng.choice([turn] * 9 + [turn + 2, None]), role, text, "x"))
    rows.append(rows[0])
    found = audited(spark.createDataFrame(rows, KIND))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected([r[:4] for r in rows])


def test_repaired_turns_are_whole_and_in_order(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "assistant", "Hello.", ""), (1, 2, "assistant", "Hello.", ""),
            (2, 0, "user", " ", ""), (3, 5, "user", "And then", "")]
    turns = spark.createDataFrame(rows, KIND)
    found = repair(turns, audit(turns)).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in found] == [
        (1, 0, "system", "Be kind.", "keep"), (1, 1, "user", "", "insert"), (1, 2, "assistant", "Hello.", "keep"),
    ]  # keeping the cut turn and adding an answer costs as much as deleting it, which comes first


def test_long_conversation_and_empty_table(spark):
    rows = [(7, i, "user" if i % 2 else "assistant", f"Made up {i}.", "") for i in range(5000)]
    (found,) = audited(spark.createDataFrame(rows, KIND)).collect()
    # The leading answer and the trailing question each lack a partner.
    assert (found["cost"], found["illegal"], len(found["audit"])) == (4, 0, 5002)
    assert audited(spark.createDataFrame([], KIND)).collect() == []
