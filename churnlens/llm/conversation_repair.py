"""Repairing the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Turns with a blank or repeated text have
to go; turns that stop in mid-sentence cost extra to keep.

The cheapest edits are found by dynamic programming over the turns, with one
cost per grammar state. Costs are computed from the last turn back, and only
those at every sqrt(n)-th turn are stored. Walking forward, the costs between
two stored ones are computed again, so n turns need memory for about 2 sqrt(n)
cost vectors. Of equally cheap repairs the one whose edit letters come first in
ASCII order wins.

Texts stay where they are: the search sees one byte per turn, and its edits are
joined back to the turns by their position in a global sort, which also spreads
a very long conversation over many tasks.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.store import bound_batches, written

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in ASCII order
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
WHOLE, TRUNCATED, BLANK, DUPLICATE = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EXPECTED = (USER, USER, ASSISTANT, USER)
AFTER = (2, 2, 3, 2)  # the state once the expected turn has come
NEVER = 1 << 60
LAST = (0, 2 * INSERT_COST, INSERT_COST, 0)  # cost of ending in each state
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
ROLES = ("system", "user", "assistant")
SPACES = r"\x20\x09-\x0D"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
BATCH_ROWS = 10_000


def _kept_state(state: int, role: int) -> int:
    """The state after keeping a turn of ``role``, or -1 if the grammar forbids it."""
    if role == SYSTEM:
        return 1 if state == 0 else -1
    return AFTER[state] if role == EXPECTED[state] else -1


def _moves(code: int) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """Per state, the edits that use up a turn: letter, next state, cost. Codes are fault * 4 + role."""
    fault, role = divmod(code, 4)
    more = TRUNCATED_COST if fault == TRUNCATED else 0
    out = []
    for state in range(4):
        moves = [(DELETE, state, DELETE_COST)]
        if fault < BLANK:
            kept = _kept_state(state, role)
            moves += [(KEEP, kept, more)] if kept >= 0 else []
            moves.append((REROLE, AFTER[state], REROLE_COST + more))
        out.append(tuple(moves))
    return tuple(out)


MOVES = tuple(_moves(code) for code in range(16))


def _earlier(costs: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Costs before a turn, from those after it."""
    c = [min(costs[to] + price for _, to, price in moves) for moves in MOVES[code]]
    user, assistant = min(c[2], INSERT_COST + c[3]), min(c[3], INSERT_COST + c[2])
    return min(c[0], INSERT_COST + user), min(c[1], INSERT_COST + user), user, assistant


def cheapest_edits(codes: bytes) -> tuple[int, list[str]]:
    """Total cost, and the edit letters of each turn; insertions stand before the turn, the last item follows all turns."""
    n = len(codes)
    step = max(1, math.isqrt(n))
    stored, costs = {n: LAST}, LAST
    for i in range(n - 1, -1, -1):
        costs = _earlier(costs, codes[i])
        if i % step == 0:
            stored[i] = costs
    total, state, edits = costs[0], 0, []
    for begin in range(0, n, step):
        end = min(begin + step, n)
        block = [stored[end]]
        for i in range(end - 1, begin - 1, -1):
            block.append(_earlier(block[-1], codes[i]))
        for i in range(begin, end):
            now, later, letters = block[end - i], block[end - i - 1], ""
            while True:
                tight = [(a, to) for a, to, price in MOVES[codes[i]][state] if later[to] + price == now[state]]
                if now[AFTER[state]] + INSERT_COST == now[state]:
                    tight.append((INSERT, AFTER[state]))
                letter, state = min(tight)
                letters += letter
                if letter != INSERT:
                    break
            edits.append(letters)
    edits.append(INSERT * (LAST[state] // INSERT_COST))
    return total, edits


def _coded(ordered: DataFrame) -> DataFrame:
    """One byte for each turn: its first fault and the initial of its role."""
    said, initial = F.coalesce("text", F.lit("")), F.substring("role", 1, 1)
    told = ordered.select(
        "conv_id", "turn", "role", "position",
        F.md5(said.cast("binary")).alias("said"),
        (~said.rlike(rf"[^{SPACES}]")).alias("blank"),
        said.rlike(rf"[.!?][{SPACES}]*\z").alias("ended"),
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER).alias("initial"),
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "said").orderBy("position")) > 1
    fault = F.when(F.col("blank"), BLANK).when(again, DUPLICATE).when(F.col("ended"), WHOLE).otherwise(TRUNCATED)
    return told.select("conv_id", "turn", "position", (fault * 4 + F.col("initial")).alias("code"))


def _report(conv_id, turns: Iterator[tuple]) -> Iterator[dict]:
    """One row for a conversation, then one for each of its turns."""
    codes, positions, numbers, different = bytearray(), array("q"), [], 0
    for _, turn, position, code in turns:
        codes.append(code)
        positions.append(position)
        if turn is not None and turn not in numbers[-1:]:
            numbers, different = [*numbers[:1], turn], different + 1
    cost, edits = cheapest_edits(bytes(codes))
    roles, faults = bytes(c & 3 for c in codes), bytes(c >> 2 for c in codes)
    yield {
        "conv_id": conv_id,
        "audit": "".join(edits),
        "gaps": numbers[-1] - numbers[0] + 1 - different if numbers else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(pair not in LEGAL for pair in zip(roles, roles[1:])),
        "cost": cost,
    }
    state = 0
    for i, position in enumerate(positions):
        said, closing = [], edits[-1] if i == len(codes) - 1 else ""
        for letter in edits[i].replace(DELETE, "") + closing:
            role = roles[i] if letter == KEEP else EXPECTED[state]
            state = _kept_state(state, role)
            said.append(None if letter == KEEP else ROLES[role])
        own = -1 if edits[i].endswith(DELETE) else len(edits[i]) - 1
        yield {"conv_id": conv_id, "position": position, "roles": said, "own": own}


def _map_sorted(rows: DataFrame, order: list[str], work: Callable[..., Iterator[dict]], kind: str) -> DataFrame:
    """Hand each conversation, as a stream of row tuples in ``order``, to ``work``."""
    kind = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {kind}"
    schema = rows.sparkSession.createDataFrame([], kind).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (
            row
            for conv_id, turns in groupby((t for b in batches for t in zip(*(c.to_pylist() for c in b.columns))), itemgetter(0))
            for row in work(conv_id, turns)
        )
        while part := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(part, schema)

    bound_batches(rows)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, kind)


def repairs(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report of each conversation, and the turns of the repaired conversations.

    The report has ``conv_id``; ``gaps`` in the turn numbers; the number of
    ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal`` changes of
    speaker; ``cost`` and ``audit``, the letters of the cheapest edits: D delete,
    I insert, K keep, R change the role. Repaired turns have ``conv_id``,
    ``position``, ``part``, ``role`` and ``text``, to be read in that order;
    inserted ones have an empty text.

    Turns are taken by number, missing numbers first, then by role and text, so
    repeated rows stand together. A missing role fits nowhere, and a missing text
    is blank. Further columns are left out.
    """
    named = {"conv_id": conversation, "turn": turn, "role": role, "text": text}
    rows = turns.select(*[F.col(c).alias(name) for name, c in named.items()])
    ordered = written(rows.orderBy(*named).withColumn("position", F.monotonically_increasing_id()), "conversation-turns")
    kind = ", ".join(["audit string", *[f"{c} long" for c in COUNTS], "position long, roles array<string>, own int"])
    found = written(_map_sorted(_coded(ordered), ["position"], _report, kind), "conversation-edits")
    said = found.where(F.size("roles") > 0).select("position", "own", F.posexplode("roles").alias("part", "new_role"))
    repaired = ordered.join(said, "position").select(
        "conv_id", "position", "part",
        F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("part") == F.col("own"), F.col("text")).otherwise("").alias("text"),
    )
    return found.where("position is null").select("conv_id", *COUNTS, "audit"), repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``digest``, the SHA-256 of a conversation's ``role:text`` lines, read as a stream."""

    def digest(conv_id, turns: Iterator[tuple]) -> Iterator[dict]:
        seen = hashlib.sha256()
        for i, (_, _, _, role, text) in enumerate(turns):
            seen.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield {"conv_id": conv_id, "digest": seen.hexdigest()}

    lines = repaired.select("conv_id", "position", "part", "role", "text")
    return _map_sorted(lines, ["position", "part"], digest, "digest string")
