"""Conversation repair against an exhaustive search on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest

from footfall.llm import conversation_repair
from footfall.llm.conversation_repair import conversation_edits, least_edits, repaired_digests, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, cost string"
DONE = re.compile("(s?(ua)+)?")


@cache
def all_repairs(rows: int) -> list[tuple[str, str]]:
    """Every sequence of edits for so many rows that inserts at most two turns in each place."""
    found = []
    for letters in product("DKR", repeat=rows):
        for inserted in product(range(3), repeat=rows + 1):
            found.append("I" * inserted[0] + "".join(x + "I" * n for x, n in zip(letters, inserted[1:])))
    return found


def outcome(codes: str, audit: str):
    """Cost and roles after applying edits one by one, or None where they aren't allowed."""
    rows, cost, roles = iter(zip(codes[::2], codes[1::2])), 0, ""
    for letter in audit:
        turn = "a" if roles[-1:] == "u" else "u"
        if letter == "I":
            roles, cost = roles + turn, cost + 5
            continue
        role, fault = next(rows)
        if letter == "D":
            cost += 2
        elif fault in "bd":
            return None
        else:
            roles += role if letter == "K" else turn
            cost += 5 * (fault == "t") + (letter == "R")
    return (cost, audit) if DONE.fullmatch(roles) else None


def test_least_edits_equal_exhaustive_search():
    rnd = random.Random(8)
    cases = ["".join(rows) for n in range(3) for rows in product([r + f for r in "sua-" for f in "bdtk"], repeat=n)]
    cases += ["".join(rnd.choice("suuaa-") + rnd.choice("bdtkkkkk") for _ in range(rnd.choice((3, 4)))) for _ in range(150)]
    for codes in cases:
        best = min(filter(None, (outcome(codes, audit) for audit in all_repairs(len(codes) // 2))))
        assert least_edits(codes) == best, codes


def test_least_edits_of_long_conversations_equal_dynamic_programming():
    rnd = random.Random(9)
    step = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    for _ in range(60):
        codes = "".join(rnd.choice("suaua-") + rnd.choice("bdtkkkkkkkkkk") for _ in range(rnd.randint(20, 90)))
        best = {"": (0, "")}
        for row in [*zip(codes[::2], codes[1::2]), None]:
            for _ in range(3):
                for last, (cost, audit) in list(best.items()):
                    new = "a" if last == "u" else "u"
                    best[new] = min(best.get(new, (1e9, "")), (cost + 5, audit + "I"))
            if row:
                after: dict = {}
                for last, (cost, audit) in best.items():
                    extra, new = 5 * (row[1] == "t"), "a" if last == "u" else "u"
                    options = [(last, cost + 2, "D")]
                    if row[1] in "kt":
                        options += [(new, cost + extra + 1, "R")]
                        options += [(step[last, row[0]], cost + extra, "K")] if (last, row[0]) in step else []
                    for to, total, letter in options:
                        after[to] = min(after.get(to, (1e9, "")), (total, audit + letter))
                best = after
        assert least_edits(codes) == min(best[x] for x in ("", "a") if x in best)


def brute_force(rows):
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, digest) per conversation."""
    for conv_id in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (
            r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", hashlib.sha256((r[3] or "").encode()).digest()))
        seen, codes = set(), ""
        for _, _, role, text, _ in own:
            shown = (text or "").rstrip(" \t\n\x0b\x0c\r")
            fault = "b" if not shown else "d" if (role, text) in seen else "k" if shown[-1] in ".!?" else "t"
            seen.add((role, text))
            codes += ((role or "-")[:1] if (role or "-")[:1] in tuple("sua") else "-") + fault
        cost, audit = least_edits(codes)
        lines, left, last = [], iter(own), ""
        for letter in audit:
            row = next(left) if letter != "I" else None
            if letter != "D":
                role = row[2] if letter == "K" else "assistant" if last == "u" else "user"
                last = role[0]
                lines.append(f"{role}:{row[3] if row else ''}")
        turns = {r[1] for r in own if r[1] is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(codes[::2], codes[2::2]))
        yield (conv_id, gaps, *(codes.count(x) for x in "bdt"), illegal, cost, audit,
               hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def made_up_rows():
    rnd = random.Random(2)
    texts = ["Yes.", "No!", "Yes. ", "cut of", "", " \n", None, "Sí?", "Why? " * 9000]
    rows = [(rnd.choice([None, 1, 2, 2 ** 53 + 1, 5, 6, 7]), rnd.choice([None, *range(12)]),
             rnd.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]), rnd.choice(texts), "x")
            for _ in range(90)]
    return rows + [(9, 0, "user", "Hi.", "x"), (9, 1, "assistant", "Hello.", "x"), (10, 3, "user", " ", "x")]


@pytest.mark.parametrize("block_turns", [4096, 3])
def test_tables_equal_brute_force_however_conversations_are_cut(spark, tmp_path, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, TURNS).repartition(4)
    conversation_edits(table).write.parquet(str(tmp_path / "edits"))
    edits = spark.read.parquet(str(tmp_path / "edits"))
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repaired_digests(table, edits).collect()}
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    got = [(*r, digests.get(r["conv_id"])) for r in edits.select(*columns).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows), key=str)

    spread = repaired_turns(table, edits).collect()
    lines: dict = {}
    for r in sorted(spread, key=lambda r: (r["block"] is not None, r["block"] or 0, r["place"])):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert digests == {i: hashlib.sha256("\n".join(own).encode()).hexdigest() for i, own in lines.items()}


def test_empty_table(spark):
    table = spark.createDataFrame([], TURNS)
    edits = conversation_edits(table)
    assert edits.collect() == [] and repaired_turns(table, edits).collect() == []
