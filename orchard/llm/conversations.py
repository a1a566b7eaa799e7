"""Repair of conversations whose turns are missing, repeated, empty, cut off or mislabelled.

A repair is a path through a lattice: after each row of a conversation it is in a state,
the role that the repaired conversation has last, and every edit leads on at an integer
cost. The auction algorithm finds the cheapest one. It gives every node a price that no
step may undercut, and extends a path from a node along steps that just meet the
prices; where there is none, the node's price rises and the path contracts. Where it has
ended, prices are the distances to the end, and the steps that meet them lie on cheapest paths.

Long conversations are worked on in segments. As the end's distances are needed first, each
segment tells in advance how the distances behind it turn into those before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import run_dir
from orchard.sources.sinks import write_table

RELABEL, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3

#: Rows in a segment, as a power of two.
SEGMENT_BITS = 12

#: What the repaired conversation has so far: nothing, or a last row of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")

#: What can be wrong with a row, by the sign for it.
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}

#: Costs from each state behind the last row to the end: open pairs are completed.
TO_END = (0, 2 * INSERT, INSERT, 0)
#: More than any path costs.
FAR = 1 << 50

#: A step: its edit, the state that it leads to, whether it takes a row, and its cost.
Step = tuple[str, int, bool, int]


def _next(state: int) -> int:
    """The role that may follow: users and assistants take turns, users first."""
    return ASSISTANT if state == USER else USER


def steps(state: int, code: str) -> list[Step]:
    """All edits in one state before a row, in ASCII order.

    ``code`` is the row's fault (``b``lank, ``d``uplicate, ``t``runcated or ``-``) and its role's
    initial, or empty behind the last row.
    """
    out = [("D", state, True, DELETE), ("I", _next(state), False, INSERT)]
    if code[0] not in "bd":
        extra = TRUNCATED * (code[0] == "t")
        kept = {"s": SYSTEM if state == NOTHING else None, "u": USER, "a": ASSISTANT}.get(code[1])
        if kept == SYSTEM or kept == _next(state):
            out.append(("K", kept, True, extra))
        out.append(("R", _next(state), True, RELABEL + extra))
    return out


@lru_cache(maxsize=1 << 16)
def layer(code: str, behind: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Prices before a row, given those behind it, and the edits from each state past the row.

    Of several cheapest ways that with the ASCII-least edits is taken.
    """
    # No step leads back to a state that only an earlier one allows, so these prices are met.
    prices = [min(behind), min(behind[SYSTEM:]), *[min(behind[USER:])] * 2]
    price_of = lambda step: step[3] + (behind if step[2] else prices)[step[1]]
    settled: set[int] = set()
    for origin in range(4):
        path = [origin]
        while path[-1] not in settled:
            state = path[-1]
            best = min(steps(state, code), key=price_of)
            if prices[state] < price_of(best):
                prices[state] = price_of(best)
                path = path[:-1] or path
            elif best[2]:
                settled.update(path)
            else:
                path.append(best[1])
    ways = []
    for state in range(4):
        edits, past = "", False
        while not past:
            edit, state, past, _ = next(s for s in steps(state, code) if price_of(s) == prices[state])
            edits += edit
        ways.append((edits, state))
    return tuple(min(p, FAR) for p in prices), tuple(ways)


def prices_before(codes: list[str], behind: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple[tuple[str, int], ...]]]:
    """Prices before the first of some rows, given those behind the last, and the edits at each row."""
    ways = []
    total = 0
    for code in reversed(codes):
        low = min(behind)  # equal differences of prices give equal edits
        behind, way = layer(code, tuple(p - low if p < FAR else FAR for p in behind))
        total += low
        ways.append(way)
    return tuple(min(p + total, FAR) for p in behind), ways[::-1]


@lru_cache(maxsize=1 << 14)
def transfer(codes: str) -> tuple[int, ...]:
    """The least costs from each state before the rows to each state behind them, row by row."""
    columns = [prices_before(codes.split(), tuple(FAR * (i != end) for i in range(4)))[0] for end in range(4)]
    return tuple(columns[end][start] for start in range(4) for end in range(4))


@lru_cache(maxsize=1 << 14)
def edits(codes: str, behind: tuple[int, ...], last: bool) -> tuple[tuple[str, int], ...]:
    """For each state before the rows: the edits, and the state behind them."""
    _, ways = prices_before(codes.split(), behind)
    out = []
    for start in range(4):
        taken, state = [], start
        for way in ways:
            text, state = way[state]
            taken.append(text)
        if last:
            taken.append("I" * (TO_END[state] // INSERT))
        out.append(("".join(taken), state))
    return tuple(out)


def _in_order(rows: DataFrame, order: list[Column], step: Callable[[dict, object], tuple[list[dict], object]],
              schema: str) -> DataFrame:
    """Go through each conversation's rows in order; ``step`` hands a value on from row to row.

    A conversation's results come together and in the same order.
    """
    types = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, carried = (), None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    current, carried = row["conv_id"], None
                found, carried = step(row, carried)
                out += found
            yield pa.RecordBatch.from_pylist(out, types)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(follow, schema)


#: What orders the rows of a conversation. Rows that are equal in all of these are alike.
_ORDER = ["turn", "role", "head", "hash", "check"]


def _keyed(rows: DataFrame) -> DataFrame:
    """The given columns, and those that order them."""
    return rows.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
        F.col("text").cast("string"), F.substring("text", 1, 32).alias("head"),
        F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("check"))


def _segments(keyed: DataFrame, folder: str, bits: int) -> DataFrame:
    """Segments of conversations: their number, the faults and roles of their rows, and the first row's order."""
    ending = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = F.when(F.coalesce(ending, F.lit("")) == "", "b").when(F.substring(ending, -1, 1).isin(".", "!", "?"), "-").otherwise("t")
    initial = F.substring("role", 1, 1)
    order = ["conv_id", *_ORDER, "any"]  # so that even rows that are alike can go to several tasks
    rows = (keyed.select("conv_id", *_ORDER, fault.alias("fault"),
                         F.when(initial.isin("s", "u", "a"), initial).otherwise(".").alias("initial"))
            .withColumn("any", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
            .drop("any").withColumn("place", F.monotonically_increasing_id()))
    rows = write_table(rows, f"{folder}/rows").withColumn(
        "same", F.when(F.col("fault") != "b", F.xxhash64("conv_id", "role", "hash")))
    first = (rows.where("same IS NOT NULL").groupBy("same", "check").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    fault = F.when(F.col("place") > F.col("first"), "d").otherwise(F.col("fault"))
    return (rows.join(first, ["same", "check"], "left")
            .groupBy("conv_id", F.shiftright("place", bits).alias("segment"))
            .agg(F.sort_array(F.collect_list(F.struct("place", F.concat(fault, "initial").alias("code")))).alias("rows"),
                 F.min(F.struct(*_ORDER)).alias("first"))
            .select("conv_id", "segment", F.array_join("rows.code", " ").alias("codes"), "first"))


def _transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = pa.array([transfer(codes) for codes in batch.column("codes").to_pylist()], pa.list_(pa.int64()))
        yield batch.append_column("costs", costs)


def _prices(row: dict, behind: tuple[int, ...] | None) -> tuple[list[dict], tuple[int, ...]]:
    """From a conversation's end back: the prices behind each segment, up to a constant."""
    prices = behind or TO_END
    costs = row.pop("costs")
    before = [min(costs[4 * start + end] + prices[end] for end in range(4)) for start in range(4)]
    return [row | {"behind": prices, "last": not behind}], tuple(p - min(before) for p in before)


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("edits", pa.string()), ("state", pa.int32())]))
    for batch in batches:
        found = [[{"edits": text, "state": state} for text, state in edits(r["codes"], tuple(r["behind"]), r["last"])]
                 for r in batch.to_pylist()]
        yield batch.select(["conv_id", "segment", "codes", "first"]).append_column("ways", pa.array(found, kind))


def _choice(row: dict, state: int | None) -> tuple[list[dict], int]:
    """From a conversation's start: the edits of each segment, given how the one before it ends."""
    way = row.pop("ways")[state or NOTHING]
    return [row | {"edits": way["edits"]}], way["state"]


def _edited(row: dict, carried: tuple[str, str, int, int] | None
            ) -> tuple[list[dict], tuple[str, str, int, int]]:
    """The edits of one row: those that insert before it, its own, and after the last row the closing ones.

    Hands on the edits and codes of the rows to come, the state, and the number of edits.
    """
    pending, codes, state, number = carried or ("", "", NOTHING, 0)
    if row["edits"] is not None:
        return [], (pending + row["edits"], codes + row["codes"] + " ", state, number)
    own = len(pending) - len(pending.lstrip("I")) + 1
    if not pending[own:].strip("I"):
        own = len(pending)
    out = []
    for edit in pending[:own]:
        found = {"conv_id": row["conv_id"], "number": number, "edit": edit}
        if edit != "I":
            found |= {"turn": row["turn"], "old_role": row["role"], "old_text": row["text"], "fault": FAULTS.get(codes[0])}
        if edit == "K":
            state = "-sua".index(row["role"][0])
            found |= {"role": row["role"], "text": row["text"]}
        elif edit != "D":
            state = _next(state)
            found |= {"role": ROLES[state], "text": row["text"] if edit == "R" else ""}
        out.append(found)
        number += 1
    return out, (pending[own:], codes[3:], state, number)


def repaired(rows: DataFrame, segment_bits: int = SEGMENT_BITS) -> DataFrame:
    """The cheapest edits that give every conversation the roles of a dialogue.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Rows are taken by turn, those without one
    first, and then by role and text. A repaired conversation is empty, or has pairs of a user's and
    an assistant's row, perhaps after a system's row; roles are told by their initials. Every row
    is kept (K, no cost), given the role that is due (R, 3) or deleted (D, 4), and rows without
    text can be inserted (I, 3). A row without text, or with the role and text of an earlier one,
    must be deleted. Any other whose text doesn't end in ``.``, ``!`` or ``?`` costs 3 more
    unless it is deleted. Of equally cheap repairs that with the ASCII-least edits is taken.

    Returns a row per edit: ``conv_id``, ``number`` (from 0), ``edit``, what was there (``turn``,
    ``old_role``, ``old_text``, and ``fault`` if there was one; null for inserted rows) and what is there
    now (``role``, ``text``; null for deleted ones). The rows of a conversation come together and in order. Rows without a
    ``conv_id`` are one conversation; no rows give no rows. Only the last step, which puts texts
    in order, has a whole conversation in one task, a row at a time.
    """
    keyed = _keyed(rows)
    segments = _segments(keyed, run_dir(rows.sparkSession, "conversations"), segment_bits)
    first = f"first struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in keyed.select(*_ORDER).schema)}>"
    known = segments.mapInArrow(_transfers, f"conv_id long, segment long, codes string, {first}, costs array<long>")
    priced = _in_order(known, [F.desc("segment")], _prices,
                       f"conv_id long, segment long, codes string, {first}, behind array<long>, last boolean")
    ways = priced.repartition("conv_id", "segment").mapInArrow(
        _ways, f"conv_id long, segment long, codes string, {first}, ways array<struct<edits: string, state: int>>")
    chosen = _in_order(ways, [F.col("segment")], _choice, f"conv_id long, segment long, codes string, {first}, edits string")
    texts = keyed.select("conv_id", *_ORDER, "text", *(F.lit(None).cast(kind).alias(name) for name, kind in (("segment", "long"), ("codes", "string"), ("edits", "string"))))
    both = texts.unionByName(chosen.select("conv_id", "first.*", F.lit(None).cast("string").alias("text"), "segment", "codes", "edits"))
    return _in_order(both, [*map(F.col, _ORDER), F.asc_nulls_last("segment")], _edited,
                     "conv_id long, number long, edit string, turn long, old_role string, old_text string, fault string, "
                     "role string, text string")


def _audit(edits: Iterator[dict]) -> dict:
    """Counts and checksum of one conversation."""
    out = dict.fromkeys(["gaps", *FAULTS.values(), "illegal", "cost"], 0)
    taken, kept = [], sha256()
    turn = before = None
    joint = ""
    for row in edits:
        edit, fault = row["edit"], row["fault"]
        taken.append(edit)
        out["cost"] += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit]
        if fault:
            out[fault] += 1
            out["cost"] += TRUNCATED * (fault == "truncated" and edit != "D")
        if row["turn"] is not None:
            out["gaps"] += max(0, row["turn"] - turn - 1) if turn is not None else 0
            turn = row["turn"]
        if edit != "I":
            initial = (row["old_role"] or " ")[0]
            out["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        if edit != "D":
            kept.update(f"{joint}{row['role']}:{row['text']}".encode())
            joint = "\n"
    return out | {"audit": "".join(taken), "repaired_sha256": kept.hexdigest()}


def audits(repairs: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, from the rows of ``repaired``.

    Returns ``conv_id``, ``gaps`` (turns missing between others), ``blank``, ``duplicate`` and
    ``truncated`` (rows by their first fault), ``illegal`` (neighbours whose roles can't follow each
    other), ``cost``, ``audit`` (the edits in order) and ``repaired_sha256`` (of the repaired
    conversation, a line ``role:text`` for each row). ``repairs`` must be as ``repaired`` gives them, not
    shuffled.
    """
    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
    types = repairs.sparkSession.createDataFrame([], schema).toArrow().schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found = ({"conv_id": i} | _audit(own) for i, own in groupby(rows, lambda row: row["conv_id"]))
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(part, types)

    return repairs.mapInArrow(count, schema)


def with_lost(audits: DataFrame, before: DataFrame) -> DataFrame:
    """Audits of all conversations that ``before`` has; those without any rows left have nothing to repair."""
    nothing = {name: 0 for name in ("gaps", *FAULTS.values(), "illegal", "cost")}
    ids = before.select(F.col("conv_id").cast("long")).distinct()
    return (ids.join(audits.withColumnRenamed("conv_id", "audited"), F.col("conv_id").eqNullSafe(F.col("audited")), "left")
            .drop("audited").na.fill(nothing | {"audit": "", "repaired_sha256": sha256().hexdigest()},
                                     [*nothing, "audit", "repaired_sha256"]))
