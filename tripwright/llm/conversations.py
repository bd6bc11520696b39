"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in alternation,
the last one by the assistant; it may also be empty.  Each turn is kept (no cost), given the role
user or assistant (3) or deleted (4), and turns without text may be inserted (3).  Blank and
repeated turns must be deleted; a turn whose text breaks off costs 3 more unless it is deleted.

Hirschberg's method finds the edits: costs of the four states that a conversation can be in (empty,
after the system turn, after a user turn, after an assistant turn) are carried forward to its middle
and backward from its end.  Where they meet in the smallest sum, the way whose edits come first in
the alphabet is chosen, and both halves are solved alike.  Only four costs are kept at a time.

Turns pass through a task in order, so a conversation of any length takes one byte for each turn
besides its list of edits.  Order: by turn number (nulls first), then role and a digest of the text.
A null role or text counts as one blank, and rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# A turn's code is 4 * initial + fault.
_INITIALS = "sua-"
_SOUND, _BLANK, _REPEATED, _BROKEN = range(4)
_FAULTS = bytes(i % 4 for i in range(256))
_ROLES = bytes(ord(_INITIALS[i // 4 % 4]) for i in range(256))

# States, what each role's initial leads to, and the state that a written role leads to.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_EMPTY, "s"): _SYSTEM, (_EMPTY, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_WRITTEN = (_USER, _USER, _ASSISTANT, _USER)
# Turns to insert after the last one.
_MISSING = (0, 2, 1, 0)


def _ways(code: int) -> list[dict[int, tuple[int, str]]]:
    """From each state, the cheapest edits that take in a turn and end in each other state."""
    initial, fault = _INITIALS[code // 4], code % 4
    extra = TRUNCATED if fault == _BROKEN else 0
    table = []
    for origin in range(4):
        best: dict[int, tuple[int, str]] = {}
        state = origin
        for inserted in range(3):
            cost, edits = inserted * INSERT, "I" * inserted
            options = [(state, (cost + DELETE, edits + "D"))]
            if fault not in (_BLANK, _REPEATED):
                options.append((_WRITTEN[state], (cost + REROLE + extra, edits + "R")))
                if (state, initial) in _AFTER:
                    options.append((_AFTER[state, initial], (cost + extra, edits + "K")))
            for target, way in options:
                best[target] = min(best.get(target, way), way)
            state = _WRITTEN[state]
        table.append(best)
    return table


_WAYS = [_ways(code) for code in range(16)]


@lru_cache(maxsize=None)
def _forward(front: tuple, code: int) -> tuple:
    """Cost and alphabetical rank of the best way to each state, one turn later.

    Every way ends with the edit of a turn, so none is the beginning of another and their order
    stays the same whatever follows.
    """
    best = {}
    for state, (cost, rank) in front:
        for target, (more, edits) in _WAYS[code][state].items():
            way = (cost + more, rank, edits)
            best[target] = min(best.get(target, way), way)
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda state: best[state][1:])
    return tuple((state, (best[state][0] - least, rank)) for rank, state in enumerate(order))


@lru_cache(maxsize=None)
def _backward(costs: tuple, code: int) -> tuple:
    """Cost from each state to the end, one turn earlier."""
    ends = dict(costs)
    found = {s: min((cost + ends[t] for t, (cost, _) in _WAYS[code][s].items() if t in ends), default=None) for s in range(4)}
    least = min(cost for cost in found.values() if cost is not None)
    return tuple((state, cost - least) for state, cost in found.items() if cost is not None)


def _halves(codes: bytes, state: int, ends: tuple) -> tuple[str, int]:
    """Edits from a state to one of the possible ends, and the state reached."""
    if len(codes) == 1:
        ways = _WAYS[codes[0]][state]
        target = min((t for t, _ in ends if t in ways), key=lambda t: (ways[t][0] + dict(ends)[t], ways[t][1]))
        return ways[target][1], target
    middle = len(codes) // 2
    front, back = ((state, (0, 0)),), ends
    for code in codes[:middle]:
        front = _forward(front, code)
    for code in codes[: middle - 1 if middle else None : -1]:
        back = _backward(back, code)
    rest = dict(back)
    crossing = min((cost + rest[s], rank, s) for s, (cost, rank) in front if s in rest)[2]
    left, _ = _halves(codes[:middle], state, ((crossing, 0),))
    right, last = _halves(codes[middle:], crossing, ends)
    return left + right, last


def cheapest_edits(codes: bytes) -> str:
    """The edits of a whole conversation, one letter each: K, R, D or I."""
    if not codes:
        return ""
    edits, last = _halves(codes, _EMPTY, tuple((state, n * INSERT) for state, n in enumerate(_MISSING)))
    return edits + "I" * _MISSING[last]


def _judge(codes: bytes) -> tuple[int, int, int, int, int, str]:
    faults, roles, audit = codes.translate(_FAULTS), codes.translate(_ROLES), cheapest_edits(codes)
    illegal = max(0, len(codes) - 1) - sum(roles.count(pair) for pair in (b"su", b"ua", b"au"))
    blank, repeated, broken = (faults.count(bytes([fault])) for fault in (_BLANK, _REPEATED, _BROKEN))
    # Only deletions spare a broken turn its cost.
    taken = np.frombuffer(audit.replace("I", "").encode(), np.uint8) != ord("D")
    kept_broken = int((taken & (np.frombuffer(faults, np.uint8) == _BROKEN)).sum())
    cost = REROLE * audit.count("R") + DELETE * audit.count("D") + INSERT * audit.count("I") + TRUNCATED * kept_broken
    return blank, repeated, broken, illegal, cost, audit


@lru_cache(100_000)
def _judge_short(codes: bytes) -> tuple[int, int, int, int, int, str]:
    return _judge(codes)


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[bool, object, pa.RecordBatch, int, int]]:
    """Runs of equal values: whether a new group begins, its value, and where its rows lie."""
    last: object = batches  # equals no value
    for batch in batches:
        runs, start = pa.compute.run_end_encode(batch.column(column)), 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            yield value != last or last is batches, value, batch, start, end
            last, start = value, end


def _ordered_turns(df: DataFrame, id_column: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    turns = df.select(F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return turns.withColumn("digest", F.unhex(F.md5("text")))


def _coded(initial: Column, fault: Column) -> Column:
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (4 * place + fault).cast("int")


def judge_conversations(df: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Faults and cheapest edits of each conversation in ``df(conv_id, turn, role, text)``.

    Returns ``id``, ``gaps`` (turn numbers that are missing), ``blank``, ``duplicate``, ``truncated``
    (turns by their first fault), ``illegal`` (neighbours whose roles don't follow each other),
    ``cost`` and ``audit``, the edits in order.
    """
    body = F.rtrim(F.col("text"), F.lit(BLANKS))
    ending = F.when(body == "", _BLANK).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), _BROKEN).otherwise(_SOUND)
    turns = _ordered_turns(df, id_column).select("id", "turn", "role", "digest", ending.alias("ending")).repartition("id")
    copies = turns.withColumn("copy", F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn")))
    fault = F.when((F.col("copy") > 1) & (F.col("ending") != _BLANK), _REPEATED).otherwise(F.col("ending"))
    coded = copies.sortWithinPartitions("id", "turn", "role", "digest", "copy").select("id", "turn", _coded(F.left("role", F.lit(1)), fault).alias("code"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found = [], []
        codes, first, last, distinct = bytearray(), None, None, 0

        def finish() -> None:
            judge = _judge_short if len(codes) <= 32 else _judge
            found.append((last - first + 1 - distinct if distinct else 0, *judge(bytes(codes))))

        def batch_of() -> pa.RecordBatch:
            columns = [pa.array(ids, kind), *map(pa.array, zip(*found, strict=True))]
            ids.clear()
            found.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        seen = None
        for new, value, batch, start, end in _groups(batches, "id"):
            if batch is not seen:
                seen, kind = batch, batch.column("id").type
                numbers, turns = batch.column("code").to_numpy().astype(np.uint8), batch.column("turn")
            if new:
                if codes:
                    finish()
                    if sum(len(row[-1]) for row in found[-1:]) > 1 << 20 or len(found) >= 10_000:
                        yield batch_of()
                ids.append(value)
                codes, first, last, distinct = bytearray(), None, None, 0
            codes += numbers[start:end].tobytes()
            for turn in turns.slice(start, end - start).to_pylist():
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
        if codes:
            finish()
            yield batch_of()

    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    schema = T.StructType([T.StructField("id", df.schema[id_column].dataType), *(T.StructField(n, T.LongType()) for n in names[1:-1]), T.StructField("audit", T.StringType())])
    return coded.mapInArrow(run, schema)


def repair_conversations(df: DataFrame, judged: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The repaired turns ``(id, position, edit, role, text)``, each conversation's in order.

    ``judged`` is the result of ``judge_conversations`` for the same rows.
    """
    turns = _ordered_turns(df, id_column).withColumn("audit", F.lit(None).cast("string"))
    audits = judged.select("id", *(F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")), "audit")
    # A conversation's edits come before its turns, so turns stream past them.
    both = turns.unionByName(audits).repartition("id").sortWithinPartitions("id", F.col("audit").isNull(), "turn", "role", "digest").select("id", "audit", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, position = "", 0, "", 0
        for new, value, batch, start, end in _groups(batches, "id"):
            rows, out = batch.slice(start, end - start), []

            def write(edit: str, role: str, text: str) -> None:
                nonlocal last, position
                out.append((position, edit, role, text))
                last, position = role[:1], position + 1

            if new:
                audit, at, last, position = rows.column("audit")[0].as_py(), 0, "", 0
                rows = rows.slice(1)
            for role, text in zip(rows.column("role").to_pylist(), rows.column("text").to_pylist(), strict=True):
                while audit[at] == "I":
                    write("I", "assistant" if last == "u" else "user", "")
                    at += 1
                if audit[at] != "D":
                    write(audit[at], role if audit[at] == "K" else "assistant" if last == "u" else "user", text)
                at += 1
            if audit[at:].strip("I") == "":
                for _ in audit[at:]:
                    write("I", "assistant" if last == "u" else "user", "")
                at = len(audit)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([value] * len(out), batch.column("id").type), *map(pa.array, zip(*out, strict=True))], names)

    names = ["id", "position", "edit", "role", "text"]
    schema = T.StructType([T.StructField("id", df.schema[id_column].dataType), T.StructField("position", T.LongType()), *(T.StructField(n, T.StringType()) for n in names[2:])])
    return both.mapInArrow(run, schema)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``(id, sha256)`` of the lines ``role:text`` of each conversation that has turns left.

    ``repaired`` comes straight from ``repair_conversations``: its turns are in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sums, running = [], [], None
        for new, value, batch, start, end in _groups(batches, "id"):
            kind = batch.column("id").type
            lines = "\n".join(map(":".join, zip(*(batch.column(c).slice(start, end - start).to_pylist() for c in ("role", "text")), strict=True)))
            if new:
                if running:
                    sums.append(running.hexdigest())
                ids.append(value)
                running = hashlib.sha256(lines.encode())
            else:
                running.update(b"\n" + lines.encode())
            if len(sums) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], kind), pa.array(sums)], ["id", "sha256"])
                ids, sums = ids[-1:], []
        if running:
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array([*sums, running.hexdigest()])], ["id", "sha256"])

    return repaired.mapInArrow(run, T.StructType([repaired.schema["id"], T.StructField("sha256", T.StringType())]))
