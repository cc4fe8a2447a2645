"""Cheapest repair of damaged conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Keeping a turn is free, giving it another role costs 1, deleting it 2 and
inserting an empty turn 5.  Blank turns and repeated ones have to be deleted; a turn that
breaks off in the middle of a sentence costs 5 more if it stays.

The repair is a lightest derivation.  An item says that a stretch of turns leads from one
grammar state to another, at a cost and with an audit of edits.  Two items that meet derive
one for the joined stretch.  An agenda pops items by cost, length of the stretch and audit.
No derived item comes before those it is derived from, so a popped item is final, and the
first that covers the whole conversation and ends in an accepting state is the repair.  Of
equally cheap repairs the one with the smallest audit wins (D < I < K < R).

The turns of a conversation are sorted and streamed through one task twice in one pass: first
without texts, to find the repair, then with them, to apply it.  So a task holds some dozens
of bytes for each turn of its current conversation, but never its texts.

Turns stand in the order of ``turn``, nulls first, then role and text digest.  A null role or
text counts as empty.  Turns with a null ``conv_id`` form one conversation.  Conversations
without turns do not occur, so an empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

RELABEL, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5

# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_ACCEPTING = (START, ASSISTANT)

# Turns whose repairs are derived together and remembered by their structure.
STRETCH_TURNS = 32

# (state before, state after) -> (cost, audit)
Items = dict[tuple[int, int], tuple[int, str]]


class Repair(NamedTuple):
    """What was wrong with a conversation, and the edits that mend it."""

    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


@lru_cache(maxsize=None)
def _turn_items(kind: str) -> Items:
    """Items of one turn, with the turns that may be inserted before it.

    ``kind`` is the initial of its role (``x`` for roles that the grammar does not know), in
    upper case if it breaks off, ``d`` if it has to go, or empty for the end of a conversation.
    """
    found: Items = {}

    def offer(before: int, after: int | None, cost: int, audit: str) -> None:
        if after is not None:
            found[before, after] = min(found.get((before, after), (cost, audit)), (cost, audit))

    for before in range(4):
        reached = [(before, 0, "")]
        for state, cost, audit in reached:
            if len(audit) < 2:
                reached += [(_NEXT[state, r], cost + INSERT, audit + "I") for r in "ua" if (state, r) in _NEXT]
            if not kind:
                offer(before, state, cost, audit)
                continue
            offer(before, state, cost + DELETE, audit + "D")
            if kind != "d":
                stays = cost + BROKEN_OFF * kind.isupper()
                offer(before, _NEXT.get((state, kind.lower())), stays, audit + "K")
                for role in "ua":
                    offer(before, _NEXT.get((state, role)), stays + RELABEL, audit + "R")
    return found


def lightest_items(stretches: list[Items], whole: bool = False) -> Items:
    """Lightest items that cover all ``stretches``; with ``whole`` only the repair of a conversation.

    The stretches are joined pairwise up a balanced tree, so that audits are copied once per level.
    """
    sizes, joins, level = [1] * len(stretches), {}, list(range(len(stretches)))
    while len(level) > 1:
        above = []
        for left, right in zip(level[::2], level[1::2]):
            joins[left], joins[right] = (len(sizes), right, True), (len(sizes), left, False)
            above.append(len(sizes))
            sizes.append(sizes[left] + sizes[right])
        level = above + level[len(above) * 2 :]
    final: list[Items] = [{} for _ in sizes]
    agenda = [
        (cost, 1, audit, node, *states)
        for node, items in enumerate(stretches)
        for states, (cost, audit) in items.items()
        if node or not whole or states[0] == START
    ]
    heapq.heapify(agenda)
    while agenda:
        cost, _, audit, node, before, after = heapq.heappop(agenda)
        if (before, after) in final[node]:
            continue
        final[node][before, after] = cost, audit
        if node == level[0]:
            if whole and after in _ACCEPTING:
                return {(before, after): (cost, audit)}
            continue
        joined, other, is_left = joins[node]
        for (first, last), (more, edits) in final[other].items():
            if is_left and first == after and (before, last) not in final[joined]:
                heapq.heappush(agenda, (cost + more, sizes[joined], audit + edits, joined, before, last))
            elif not is_left and last == before and (first, after) not in final[joined]:
                heapq.heappush(agenda, (cost + more, sizes[joined], edits + audit, joined, first, after))
    return final[level[0]]


@lru_cache(maxsize=1 << 14)
def _stretch_items(kinds: str) -> Items:
    return lightest_items([_turn_items(kind) for kind in kinds])


@lru_cache(maxsize=1 << 16)
def _short_repair(kinds: str) -> tuple[int, str]:
    return next(iter(lightest_items([*map(_turn_items, kinds), _turn_items("")], whole=True).values()))


def lightest_repair(kinds: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns of the given kinds (see :func:`_turn_items`)."""
    if len(kinds) <= STRETCH_TURNS:
        return _short_repair(kinds)
    stretches = [_stretch_items(kinds[i : i + STRETCH_TURNS]) for i in range(0, len(kinds), STRETCH_TURNS)]
    return next(iter(lightest_items([*stretches, _turn_items("")], whole=True).values()))


def _inspect(turns: Iterator[tuple]) -> Repair:
    """Count the faults of a conversation and find its repair, from (turn, role, digest, last character)."""
    kinds, seen, previous = [], set(), None
    blank = duplicate = truncated = illegal = distinct = 0
    first = last = None
    for turn, role, digest, end in turns:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        initial = role[:1]
        illegal += previous is not None and previous + initial not in ("su", "ua", "au")
        previous = initial
        kind = initial if initial in ("s", "u", "a") else "x"
        if not end:
            blank, kind = blank + 1, "d"
        elif (role, digest) in seen:
            duplicate, kind = duplicate + 1, "d"
        elif end not in SENTENCE_ENDS:
            truncated, kind = truncated + 1, kind.upper()
        seen.add((role, digest))
        kinds.append(kind)
    gaps = 0 if first is None else last - first + 1 - distinct
    return Repair(gaps, blank, duplicate, truncated, illegal, *lightest_repair("".join(kinds)))


def _apply(audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired conversation as (turn, role, text, edit), from (turn, role, text)."""
    wanted = "user"
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = role if edit == "K" else wanted
        wanted = "assistant" if role.startswith("u") else "user"
        yield turn, role, text, edit


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, repair, repaired turns) of every conversation; take the turns before the next one."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    for conv_id, both in groupby(rows, itemgetter(0)):
        passes = groupby(both, itemgetter(1))
        repair = _inspect((turn, role, digest, end) for _, _, turn, role, digest, end, _ in next(passes)[1])
        yield conv_id, repair, _apply(repair.audit, ((turn, role, text) for _, _, turn, role, _, _, text in next(passes)[1]))


def _two_passes(turns: DataFrame) -> DataFrame:
    """Every turn twice, without and with its text, sorted so that each conversation comes
    first without and then with texts."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id",
        F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.substring(F.rtrim(text, F.lit(WHITE_SPACE)), -1, 1).alias("last_character"),
        text.alias("text"),
    ).withColumn("text", F.when(F.col("with_text"), F.col("text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "with_text", "turn", "role", "digest")


def _written(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 12) -> Iterator[pa.RecordBatch]:
    """Rows in batches; rows with long texts in smaller ones."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= size or chars > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, ``place`` (from 0), ``turn``
    (null if inserted), role, text and ``edit``: K kept, R role changed, I inserted.  A
    conversation of which nothing stays has no rows.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, place, *row) for conv_id, _, kept in _repaired(batches) for place, row in enumerate(kept))
        yield from _written(rows, schema)

    return _two_passes(turns).mapInArrow(repair, "conv_id long, place long, turn long, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation.

    Returns conv_id; ``gaps`` (turn numbers missing between the first and the last); the turns
    that are ``blank``, else ``duplicate``, else ``truncated``; ``illegal`` (neighbours whose
    roles may not follow each other); ``cost`` and ``audit`` of the repair, one letter for each
    edit (K keep, R change role, D delete, I insert); and ``repaired_sha256`` of the lines
    ``role:text`` that :func:`repaired_turns` returns.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv_id, repair, kept in _repaired(batches):
                digest, mark = hashlib.sha256(), ""
                for _, role, text, _ in kept:
                    digest.update(f"{mark}{role}:{text}".encode())
                    mark = "\n"
                yield conv_id, *repair, digest.hexdigest()

        yield from _written(rows(), schema)

    columns = ", ".join(["conv_id long", *(f"{c} long" for c in counts), "audit string", "repaired_sha256 string"])
    return _two_passes(turns).mapInArrow(report, columns)
