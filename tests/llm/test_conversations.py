"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from orchard.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string"


def faults(rows: list[tuple]) -> list[str]:
    seen, out = set(), []
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
        out.append("b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and result of the best repair, found by trying every edit at every place."""
    marks = faults(rows)

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str, tuple] | None:
        due = {"": "user", "s": "user", "a": "user", "u": "assistant"}[last]
        found = []
        if i == len(rows) and last in ("", "a"):
            found.append((0, "", ()))
        if inserted < 2:
            found.append(follow(3, "I", (due, ""), rest(i, due[0], inserted + 1)))
        if i < len(rows):
            _, role, text = rows[i]
            found.append(follow(4, "D", None, rest(i + 1, last, 0)))
            if marks[i] not in "bd":
                more = 3 * (marks[i] == "t")
                first = (role or " ")[0]
                if first == due[0] or first == "s" and last == "":
                    found.append(follow(more, "K", (role, text), rest(i + 1, first, 0)))
                found.append(follow(3 + more, "R", (due, text), rest(i + 1, due[0], 0)))
        return min((f for f in found if f), key=lambda f: f[:2], default=None)

    def follow(cost: int, edit: str, row: tuple | None, behind: tuple | None) -> tuple | None:
        return behind and (cost + behind[0], edit + behind[1], ((row,) if row else ()) + behind[2])

    return rest(0, "", 0)


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    cost, edits, result = cheapest(rows)
    turns = [t for t, *_ in rows if t is not None]
    initials = [(r or " ")[0] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults(rows).count, "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest())


def made_up() -> dict[int | None, list[tuple]]:
    """Conversations made up for the test, of short texts so that many are repeated."""
    draw = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "Well", " \t", "", "Done. \n", "東", None]
    roles = ["user", "assistant"] * 4 + ["system", " ", None]
    out = {i: [(draw.choice([None, *range(6)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))]
           for i in range(300)}
    out[None] = [(1, "user", "Hi."), (2, "assistant", "Hello.")]
    out[400] = [(i // 2, ("user", "assistant", "user")[i % 3], f"{i % 50}." * 40) for i in range(300)]
    return out


@pytest.mark.parametrize("bits", [conversations.SEGMENT_BITS, 1])
def test_audits_match_a_search_through_all_edits(spark, bits):
    given = made_up()
    rows = [(i, *row, "clash") for i, conversation in given.items() for row in conversation]
    random.Random(1).shuffle(rows)
    repairs = conversations.repaired(spark.createDataFrame(rows, SCHEMA), bits)
    found = {r[0]: tuple(r[1:]) for r in conversations.audits(repairs).collect()}
    assert found.keys() == given.keys()
    for i, conversation in given.items():
        assert found[i] == expected(conversation), conversation


def test_repairs_show_what_was_and_what_is(spark):
    rows = [(7, 1, "system", "Be brief."), (7, 2, "user", "Hi."), (7, 4, "user", "Hi."), (7, 5, "user", "Where")]
    found = conversations.repaired(spark.createDataFrame([(*r, None) for r in rows], SCHEMA)).drop("conv_id").collect()
    assert [tuple(r) for r in found] == [
        (0, "K", 1, "system", "Be brief.", None, "system", "Be brief."), (1, "K", 2, "user", "Hi.", None, "user", "Hi."),
        (2, "D", 4, "user", "Hi.", "duplicate", None, None), (3, "R", 5, "user", "Where", "truncated", "assistant", "Where")]


def test_conversations_without_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    audits = conversations.audits(conversations.repaired(nothing))
    assert audits.count() == 0
    before = spark.createDataFrame([(1, 1, "user", "Hi.", None), (None, 1, "user", "Hi.", None)], SCHEMA)
    assert {tuple(r) for r in conversations.with_lost(audits, before).collect()} == {
        (i, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest()) for i in (1, None)}
