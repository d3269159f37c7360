"""Repair conversations with the fewest edits, so that user and assistant take turns.

A repaired conversation is empty or has an optional system turn, then pairs of a user and an
assistant turn.  Every row of a conversation is kept, given another role, or deleted, and
empty turns can be inserted; each edit has a cost.  The cheapest edits are a shortest path
over (rows done, last role), found by Dijkstra's search from both ends at once.

The search needs two letters per row.  Texts are only hashed for it, long conversations
are put together from blocks of turns that different tasks prepare, and the texts are
edited block by block as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Turn numbers that one task prepares of a conversation.
BLOCK_TURNS = 4096

WHITE_SPACE = " \t\n\x0b\x0c\r"

DELETE, INSERT, RENAME, TRUNCATED = 2, 5, 1, 5

#: What the conversation has so far: nothing, a system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: After each of them, the one that a new or renamed turn leads to.
WRITTEN = (USER, USER, ASSISTANT, USER)

Moves = tuple[tuple[str, int, int], ...]


@cache
def _moves(code: str) -> tuple[list[Moves], list[Moves]]:
    """Edits at a row of this code by the role before them, and those past it by the role after.

    An edit is (letter, cost, distance between its nodes); a node is 4 * rows done + last role.
    Letters ascend.  Without a code there is no row left, only insertions.
    """
    moves = []
    for last in range(4):
        if code:
            moves.append(("D", DELETE, last, last, 4))
        moves.append(("I", INSERT, last, WRITTEN[last], 0))
        if code[1:] in ("k", "t"):
            extra = TRUNCATED if code[1] == "t" else 0
            if (last, code[0]) in KEPT:
                moves.append(("K", extra, last, KEPT[last, code[0]], 4))
            moves.append(("R", extra + RENAME, last, WRITTEN[last], 4))
    starting = [tuple((letter, cost, row + new - old) for letter, cost, old, new, row in moves if old == role)
                for role in range(4)]
    ending = [tuple((letter, cost, row + new - old) for letter, cost, old, new, row in moves
                    if new == role and (row or not code)) for role in range(4)]
    return starting, ending


def _edits(codes: str, node: int) -> Iterator[tuple[str, int, int]]:
    """Edits possible at a node, each with the node that it leads to."""
    row, last = divmod(node, 4)
    for letter, cost, distance in _moves(codes[2 * row:2 * row + 2])[0][last]:
        yield letter, cost, node + distance


def _edits_before(codes: str, node: int) -> Iterator[tuple[str, int, int]]:
    """Edits that lead to a node, each with the node where it starts."""
    row, last = divmod(node, 4)
    insertions, row_edits = _moves("")[1][last], _moves(codes[2 * row - 2:2 * row])[1][last] if row else ()
    for letter, cost, distance in (*insertions, *row_edits):
        yield letter, cost, node - distance


def least_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the least in ASCII order.

    ``codes`` has two letters per row: the role's initial (s, u, a, or - for others) and the
    fault (b blank, d duplicate, t truncated, k none).  Edits are K keep, R rename the role,
    D delete, I insert.
    """
    end = 2 * len(codes)
    costs = ([inf] * (end + 4), [inf] * (end + 4))
    heaps, steps, settled = ([(0, START)], [(0, end + START), (0, end + ASSISTANT)]), (_edits, _edits_before), [0, 0]
    costs[0][START] = costs[1][end + START] = costs[1][end + ASSISTANT] = 0
    least = 0 if end == 0 else inf
    # Beyond this sum no further meeting point can be as cheap; up to it, all of them count.
    while (tops := [heap[0][0] if heap else inf for heap in heaps])[0] + tops[1] <= least:
        side = int((tops[1], settled[1]) < (tops[0], settled[0]))
        cost, node = heappop(heaps[side])
        if cost > costs[side][node]:
            continue
        settled[side] += 1
        for _, more, reached in steps[side](codes, node):
            if cost + more < costs[side][reached]:
                costs[side][reached] = cost + more
                heappush(heaps[side], (cost + more, reached))
                least = min(least, cost + more + costs[1 - side][reached])

    # Nodes from which cheapest edits of the forward search lead to a meeting point.
    ahead, behind = costs
    meeting = [node for node in range(end + 4) if ahead[node] + behind[node] == least]
    leading = set(meeting)
    while meeting:
        node = meeting.pop()
        for _, cost, earlier in _edits_before(codes, node):
            if earlier not in leading and ahead[earlier] + cost == ahead[node]:
                leading.add(earlier)
                meeting.append(earlier)

    # No cheapest sequence begins with another one, so the least letter at each step is right.
    node, spent, letters = START, 0, []
    while not (spent == least and node in (end + START, end + ASSISTANT)):
        for letter, cost, reached in _edits(codes, node):
            if spent + cost + behind[reached] == least or reached in leading and spent + cost == ahead[reached]:
                node, spent = reached, spent + cost
                letters.append(letter)
                break
    return int(least), "".join(letters)


def _pieces(blocks: list[str], audit: str) -> list[dict]:
    """The part of the audit for each block's rows, and the initial of the role before it."""
    pieces, at, last = [], 0, START
    codes = "".join(blocks)
    row = 0
    for block in blocks:
        piece = {"letters": "", "after_user": last == USER}
        begin, stop = at, row + len(block) // 2
        # Insertions after a row belong to its block, those before all rows to the first one.
        while at < len(audit) and (row < stop or audit[at] == "I"):
            letter = audit[at]
            if letter == "K":
                last = KEPT[last, codes[2 * row]]
            elif letter != "D":
                last = WRITTEN[last]
            row += letter != "I"
            at += 1
        pieces.append(piece | {"letters": audit[begin:at]})
    return pieces


FOUND = ("cost long, audit string, blank long, duplicate long, truncated long, illegal long, "
         "pieces array<struct<letters string, after_user boolean>>")


def _search(blocks: pd.Series) -> pd.DataFrame:
    known: dict[str, tuple[int, str]] = {}
    found = []
    for parts in blocks:
        codes = "".join(parts)
        if codes not in known:
            known[codes] = least_edits(codes)
        cost, audit = known[codes]
        roles = codes[::2]
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        found.append((cost, audit, codes.count("b"), codes.count("d"), codes.count("t"), illegal,
                      _pieces(list(parts), audit)))
    return pd.DataFrame(found, columns=["cost", "audit", "blank", "duplicate", "truncated", "illegal", "pieces"])


def _with_order(rows: DataFrame) -> DataFrame:
    """``rows`` with a digest of the text, which orders rows of one turn and role, and the block."""
    return rows.select("conv_id", "turn", "role", "text",
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
                       F.floor(F.col("turn") / BLOCK_TURNS).alias("block"))


def _fault(first: Column) -> Column:
    return (F.when(F.col("seen") == "", "b").when(~first, "d")
            .when(F.col("seen").isin(".", "!", "?"), "k").otherwise("t"))


def conversation_edits(rows: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``; ``gaps``, missing turn numbers between the least and the greatest;
    ``blank``, ``duplicate`` and ``truncated`` rows, by the first fault of each; ``illegal``,
    neighbouring roles that may not follow each other; ``cost`` and ``audit`` of the edits;
    ``pieces``, the audit by blocks of turns, for ``repaired_turns``.

    Rows count in the order of their turn, those without one first; rows of one turn are
    ordered by role, then by the SHA-256 of their text.  A null text is blank, a null role is
    like an unknown one, and rows without ``conv_id`` are one conversation.  A repeated row is
    a duplicate of the first.  A row is truncated if its text does not end in ``.``, ``!`` or
    ``?``.  Texts of any length are read whole.  Other columns are ignored; an empty table
    gives an empty result.  A conversation's letters must fit one row, as its audit does.
    """
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), F.lit(1))
    same = ["conv_id", "block", "turn", "role", "digest"]
    slim = _with_order(rows).select(*same, end.alias("seen")).groupBy(*same, "seen").agg(F.count("*").alias("copies"))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    marked = slim.withColumn("first", F.row_number().over(earlier) == 1).withColumn("codes", F.concat(
        initial, _fault(F.col("first")),
        F.repeat(F.concat(initial, _fault(F.lit(False))), (F.col("copies") - 1).cast("int"))))
    blocks = (marked.groupBy("conv_id", "block")
              .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "codes"))).alias("rows"),
                   F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))
              .withColumn("codes", F.array_join("rows.codes", "")))
    whole = (blocks.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("block", "codes"))).alias("blocks"),
                  F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps")))
    return (whole.withColumn("found", F.pandas_udf(_search, FOUND)("blocks.codes"))
            .select("conv_id", "gaps", "found.blank", "found.duplicate", "found.truncated", "found.illegal",
                    "found.cost", "found.audit",
                    F.arrays_zip(F.col("blocks.block").alias("block"), F.col("found.pieces").alias("piece")).alias("pieces")))


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to sorted rows; the edits of a block come as a row before its first one."""
    letters, at, place, after_user = "", 0, 0, False
    for batch in batches:
        out: tuple[list, ...] = ([], [], [], [], [])

        def put(role: str, text: str) -> None:
            for values, value in zip(out, (conv_id, block, place, role, text)):
                values.append(value)

        for conv_id, block, edits, was_user, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if edits is not None:
                letters, at, place, after_user = edits, 0, 0, was_user
            else:
                letter, at = letters[at], at + 1
                if letter != "D":
                    after_user = role.startswith("u") if letter == "K" else not after_user
                    put(role if letter == "K" else "user" if after_user else "assistant", text)
                    place += 1
            while letters[at:at + 1] == "I":
                after_user, at = not after_user, at + 1
                put("user" if after_user else "assistant", "")
                place += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in
             zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
            ["conv_id", "block", "place", "role", "text"])


def repaired_turns(rows: DataFrame, edits: DataFrame, together: bool = False) -> DataFrame:
    """The turns of ``rows`` after ``edits`` (of ``conversation_edits``), with role and text.

    ``block`` (nulls first) and ``place`` give their order in the conversation.  Blocks of a
    long conversation are edited by different tasks; with ``together``, each conversation comes
    whole and in order from one task, which reads it as a stream.  ``conv_id`` must be a number.
    """
    pieces = edits.select("conv_id", F.explode("pieces").alias("p")).select(
        "conv_id", "p.block", "p.piece.letters", "p.piece.after_user")
    both = pieces.unionByName(_with_order(rows), allowMissingColumns=True)
    keys = ["conv_id"] if together else ["conv_id", "block"]
    return (both.repartition(*keys)
            .sortWithinPartitions("conv_id", "block", F.col("letters").isNull(), "turn", "role", "digest")
            .select("conv_id", "block", "letters", "after_user", "role", "text")
            .mapInArrow(_rewrite, "conv_id long, block long, place long, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, one line at a time."""
    def row(conv_id: int | None, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])],
                                          ["conv_id", "repaired_sha256"])

    current, digest = None, None
    for batch in batches:
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if digest and conv_id == current:
                digest.update(b"\n")
            else:
                if digest:
                    yield row(current, digest)
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
    if digest:
        yield row(current, digest)


def repaired_digests(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation that has turns left after its ``edits``.

    The digest is that of all ``role:text`` lines in order, joined by newlines."""
    return (repaired_turns(rows, edits, together=True).select("conv_id", "role", "text")
            .mapInArrow(_digests, "conv_id long, repaired_sha256 string"))
