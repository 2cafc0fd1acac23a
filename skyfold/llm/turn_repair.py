"""Repairing the turn structure of damaged conversations at the least cost.

A conversation is sound when it is empty or alternates between user and
assistant, beginning with the user and ending with the assistant, after at most
one system turn.  A repair keeps a turn (cost 0), gives it the role user or
assistant (2), deletes it (3) or inserts an empty turn of user or assistant (2).
Blank and repeated turns have to go, and a truncated turn that stays costs 1 more.

The cheapest repair is found by weighted interval parsing.  The grammar is in
Chomsky normal form: a symbol ``p q`` stands for turns that lead from state p to
state q of the roles seen so far, and derives ``p r`` and ``r q``.  The cell of a
span holds the least (cost, audit) of each symbol, the audit being the initials
of its edits, so that ties go to the alphabetically first.  Insertions need no
turn and are closed over in every cell.  Cells are combined bottom-up by span
length.  Any way to split a span gives the same cell here, so one is enough, and
the work grows with n log n rather than its cube.

Turns are sorted by conversation and read as a stream, first without and then
with their texts, so a task holds about a hundred bytes for each turn of one
conversation and never its texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"
BATCH_ROWS = 1000

#: Faults: nothing but white space, the same role and text as an earlier turn, no end of a sentence.
BLANK, REPEATED, CUT = "blank", "duplicate", "truncated"

# States by what was seen last: nothing, system, user, assistant.  A role's initial leads from one to the next.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, SOUND = range(4), (0, 3)
LEGAL = ("su", "ua", "au")

Cell = dict[tuple[int, int], tuple[int, str]]


def least(found: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    """The least (cost, audit) of each symbol."""
    cell: Cell = {}
    for symbol, repair in found:
        if symbol not in cell or repair < cell[symbol]:
            cell[symbol] = repair
    return cell


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of a span from those of its two parts."""
    return least(((p, q), (a + c, b + d)) for (p, r), (a, b) in left.items() for (s, q), (c, d) in right.items() if r == s)


def insertions() -> Cell:
    """The cell of no turns at all: insertions, closed under following each other."""
    steps = [((p, q), (INSERT, "I")) for (p, role), q in STEPS.items() if role in ROLES]
    cell = least([*(((p, p), (0, "")) for p in STATES), *steps])
    while (more := combine(cell, cell)) != cell:
        cell = more
    return cell


CLOSURE = insertions()


@lru_cache
def turn_cell(code: str) -> Cell:
    """The cell of one turn: its role's initial, in upper case if truncated, or ``x`` if it has to go."""
    extra, role = (TRUNCATED if code.isupper() else 0), code.lower()
    edits = [((p, p), (DELETE, "D")) for p in STATES]
    for (p, initial), q in STEPS.items() if role != "x" else ():
        if initial == role:
            edits.append(((p, q), (extra, "K")))
        elif initial in ROLES:
            edits.append(((p, q), (extra + REROLE, "R")))
    return combine(combine(CLOSURE, least(edits)), CLOSURE)


@lru_cache(1 << 16)
def cheapest_repair(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns given by their codes (see ``turn_cell``)."""
    cells = [turn_cell(code) for code in codes] or [CLOSURE]
    while len(cells) > 1:
        pairs = [combine(cells[i], cells[i + 1]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs):]
    return min(repair for (first, last), repair in cells[0].items() if first == 0 and last in SOUND)


class Diagnosis(NamedTuple):
    """What is wrong with a conversation, and its cheapest repair."""

    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def diagnose(turns: Iterator[tuple[int | None, str, str, bytes]]) -> Diagnosis:
    """The diagnosis of turns in their order, each with its number, its role's initial, its own fault if any, and a digest of role and text."""
    met, codes, faults = set(), [], Counter()
    lowest = highest = before = None
    numbers = illegal = 0
    for number, initial, fault, digest in turns:
        if number is not None:
            lowest = number if lowest is None else lowest
            numbers += number != highest
            highest = number
        illegal += before is not None and before + initial not in LEGAL
        before = initial
        if fault != BLANK and digest in met:
            fault = REPEATED
        met.add(digest)
        faults[fault] += 1
        known = initial if initial in ("s", "u", "a") else "o"
        codes.append("x" if fault in (BLANK, REPEATED) else known.upper() if fault == CUT else known)
    gaps = 0 if lowest is None else highest - lowest + 1 - numbers
    return Diagnosis(gaps, faults[BLANK], faults[REPEATED], faults[CUT], illegal, *cheapest_repair("".join(codes)))


def repaired(turns: Iterator[tuple[int | None, str, str]], audit: str) -> Iterator[tuple[int | None, str, str, str]]:
    """The repaired turns: number (null if inserted), role, text and edit."""
    edits, system = iter(audit), (len(audit) - audit.count("D")) % 2
    place = -system
    role = lambda: ROLES["ua"[place % 2]]
    for turn in turns:
        while (edit := next(edits)) == "I":
            yield None, role(), "", edit
            place += 1
        if edit != "D":
            yield turn[0], turn[1] if edit == "K" else role(), turn[2], edit
            place += 1
    for edit in edits:
        yield None, role(), "", edit
        place += 1


def _each_conversation(turns: DataFrame, made: Callable[[Diagnosis, Iterator[tuple]], Iterator[tuple]], fields: dict[str, pa.DataType], schema: str, columns: tuple[str, ...]) -> DataFrame:
    """What ``made`` gives of the diagnosis and the repaired turns of each conversation, one row for each tuple, after the conversation's id."""
    conv, turn, role, text = (F.col(f"`{name}`") for name in columns)
    rows = turns.select(conv.alias("conv"), turn.cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(*".!?"), "").otherwise(CUT)
    # Each turn comes twice: for the diagnosis, without its text, and for the repair.
    parts = F.array(
        F.struct(F.lit(0).alias("part"), F.left("role", F.lit(1)).alias("role"), fault.alias("text")),
        F.struct(F.lit(1).alias("part"), "role", "text"),
    )
    digest = F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    rows = rows.select("conv", "turn", digest.alias("digest"), F.explode(parts).alias("of")).select("conv", "of.part", "turn", "of.role", "of.text", "digest")

    def worked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types: dict[str, pa.DataType] = {}

        def stream() -> Iterator[tuple]:
            for batch in batches:
                types.update({"conv": batch.schema.field("conv").type, **fields})
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def results() -> Iterator[tuple]:
            for (conv, part), found in groupby(stream(), lambda row: row[:2]):
                if part == 0:
                    diagnosis = diagnose(row[2:] for row in found)
                else:
                    yield from ((conv, *row) for row in made(diagnosis, repaired((row[2:5] for row in found), diagnosis.audit)))

        for some in batched(results(), BATCH_ROWS):
            yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*some), types.values())], names=list(types))

    found = rows.repartition("conv").sortWithinPartitions("conv", "part", "turn", "digest").mapInArrow(worked, f"conv {rows.schema['conv'].dataType.simpleString()}, {schema}")
    return found.withColumnRenamed("conv", columns[0])


COLUMNS = ("conv_id", "turn", "role", "text")


def repair_turns(turns: DataFrame, columns: tuple[str, str, str, str] = COLUMNS) -> DataFrame:
    """The repaired conversations: conversation, place (from 0), turn (null if inserted), role, text and edit (K, R or I).

    ``columns`` names the conversation, the turn's number, its role and its text
    in ``turns``; other columns are left out.  Turns come in the order of their
    numbers, null first, and those with the same number in a fixed order.  A null
    role or text counts as empty.  A conversation that has to lose all its turns
    has no rows.
    """
    def made(_: Diagnosis, found: Iterator[tuple]) -> Iterator[tuple]:
        return ((place, *turn) for place, turn in enumerate(found))

    fields = {"place": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}
    return _each_conversation(turns, made, fields, "place long, turn long, role string, text string, edit string", columns)


def repair_report(turns: DataFrame, columns: tuple[str, str, str, str] = COLUMNS) -> DataFrame:
    """Per conversation the faults of its turns, cost and audit of its repair, and a digest of the repaired ``role:text`` lines (see ``repair_turns``)."""
    def made(diagnosis: Diagnosis, found: Iterator[tuple]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for place, (_, role, text, _) in enumerate(found):
            digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        yield *diagnosis, digest.hexdigest()

    fields = {name: pa.int64() for name in Diagnosis._fields[:-1]} | {"audit": pa.string(), "repaired_sha256": pa.string()}
    return _each_conversation(turns, made, fields, ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in fields.items()), columns)
