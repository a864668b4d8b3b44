"""Repairing the turn structure of conversations.

A conversation is sound when its roles read ``(s?(ua)+)?`` by their initials: perhaps a
system turn, then user and assistant in turn, or nothing at all. Every turn is kept (cost
0), given the role user or assistant (2) or deleted (3), and empty turns may be inserted
anywhere (2 each). Blank turns and repetitions must go; a turn that stops in the middle of
a sentence costs 1 more where it stays. :func:`repair_plans` finds the cheapest edits,
written as their initials K, R, D and I in order (``audit``); of several cheapest ones the
first in ASCII order counts.

The search is a shortest path over (turn, role state) in which a path's weight is a single
integer: its high digits hold the cost, its low digits the letters, one digit each from the
left, with zeros behind the last. The smallest integer is then the answer, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

PLAN_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {
    (_START, "s"): _SYSTEM,
    (_START, "u"): _USER,
    (_SYSTEM, "u"): _USER,
    (_ASSISTANT, "u"): _USER,
    (_USER, "a"): _ASSISTANT,
}
_WANTED = {_START: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_CLOSING = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
_ROLE = {"u": "user", "a": "assistant"}
_LETTERS = " DIKR"
_DIGIT = 3
_BLOCK = 64


def _block_weights(turns: list[tuple[str, int]], costs: list[int]) -> list[int]:
    """Weight of the cheapest edits of ``turns`` from each state, where ``costs`` are those
    of all that follows. Three letters a turn suffice: two insertions and its own edit."""
    bits = _DIGIT * 3 * len(turns)
    low = (1 << bits) - 1

    def before(letter: str, cost: int, rest: int) -> int:
        digits = (_LETTERS.index(letter) << (bits - _DIGIT)) | ((rest & low) >> _DIGIT)
        return (((rest >> bits) + cost) << bits) | digits

    after = [c << bits for c in costs]
    for initial, fault in reversed(turns):
        here = []
        for state in range(4):
            choices = [before("D", 3, after[state])]
            if fault not in (BLANK, DUPLICATE):
                extra = int(fault == TRUNCATED)
                if (state, initial) in _NEXT:
                    choices.append(before("K", extra, after[_NEXT[state, initial]]))
                choices.append(before("R", 2 + extra, after[_NEXT[state, _WANTED[state]]]))
            here.append(min(choices))
        user, assistant = here[_USER], here[_ASSISTANT]
        here[_USER] = min(user, before("I", 2, assistant))
        here[_ASSISTANT] = min(assistant, before("I", 2, user))
        for state in (_START, _SYSTEM):
            here[state] = min(here[state], before("I", 2, here[_USER]))
        after = here
    return after


def _after(state: int, letter: str, initial: str) -> int:
    """The state that an edit leads to."""
    if letter == "D":
        return state
    return _NEXT[state, initial if letter == "K" else _WANTED[state]]


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of one conversation, given as (initial of the
    role, fault) of each turn.

    Works in blocks of turns from the end, so that the integers stay short. Nothing is lost
    by that: from one state, the same letter always leads to the same next state, so equal
    costs are told apart by letters inside the block.
    """
    blocks = [turns[i : i + _BLOCK] for i in range(0, len(turns), _BLOCK)]
    costs = [2 * _CLOSING[state] for state in range(4)]
    weights = []
    for block in reversed(blocks):
        weights.append(_block_weights(block, costs))
        costs = [w >> (_DIGIT * 3 * len(block)) for w in weights[-1]]
    state, letters = _START, []
    for block, weight in zip(blocks, reversed(weights)):
        digits, place = weight[state], _DIGIT * 3 * len(block)
        for initial, _ in block:
            letter = "I"
            while letter == "I":
                place -= _DIGIT
                letter = _LETTERS[(digits >> place) & 7]
                letters.append(letter)
                state = _after(state, letter, initial)
    return costs[_START], "".join(letters) + "I" * _CLOSING[state]


def _plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan for each run of rows with the same conv_id."""
    legal = {("s", "u"), ("u", "a"), ("a", "u")}
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in PLAN_SCHEMA.split(", ")])

    def plan(conv_id: int | None, turns: list[tuple[str, int]], numbers: list[int]) -> tuple:
        faults = [fault for _, fault in turns]
        illegal = sum((a[0], b[0]) not in legal for a, b in zip(turns, turns[1:]))
        gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
        counts = [faults.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)]
        return (conv_id, gaps, *counts, illegal, *cheapest_edits(turns))

    def packed(plans: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*plans), schema.types)], schema=schema)

    current, turns, numbers, done = None, [], [], []
    for batch in batches:
        for conv_id, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if turns and conv_id != current:
                done.append(plan(current, turns, numbers))
                turns, numbers = [], []
            current = conv_id
            turns.append((initial, fault))
            if turn is not None and (not numbers or numbers[-1] != turn):
                numbers.append(turn)
        if done:
            yield packed(done)
            done = []
    if turns:
        yield packed([plan(current, turns, numbers)])


def _keyed(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("text_key"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and
    cheapest repair: ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` turns (each counted by its first fault), ``illegal`` neighbours, and the
    ``cost`` and ``audit`` of the repair.

    Turns are taken by number, nulls first, those of equal number by role and text key.
    Null roles and texts count as empty, an empty text as blank, null ids as one
    conversation; other columns are not read. Texts are not shuffled, and of each
    conversation only two small values a turn are held.
    """
    seen = _keyed(turns)
    kept = F.rtrim("text", F.lit(WHITE_SPACE))
    flat = seen.select(
        "conv_id",
        "turn",
        "role",
        "text_key",
        F.when(kept == "", BLANK).when(~F.substring(kept, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("own"),
    ).repartition("conv_id")
    copy = F.expr("row_number() OVER (PARTITION BY conv_id, role, text_key ORDER BY turn)") > 1
    marked = flat.withColumn("copy", copy)
    fault = F.when(F.col("copy") & (F.col("own") != BLANK), DUPLICATE).otherwise(F.col("own"))
    ordered = marked.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text_key")
    short = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    return short.mapInArrow(_plan_batches, PLAN_SCHEMA)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out plans; each stands before the turns of its conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    conv_id, audit, at, state, place = None, "", 0, _START, 0
    out: list[tuple] = []

    def insert() -> None:
        nonlocal at, state, place
        while audit[at : at + 1] == "I":
            out.append((conv_id, place, _ROLE[_WANTED[state]], "", "I"))
            state, at, place = _after(state, "I", ""), at + 1, place + 1

    for batch in batches:
        for row_id, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if plan is not None:
                insert()
                conv_id, audit, at, state, place = row_id, plan, 0, _START, 0
                continue
            insert()
            letter = audit[at]
            if letter != "D":
                out.append((conv_id, place, role if letter == "K" else _ROLE[_WANTED[state]], text, letter))
                place += 1
            state, at = _after(state, letter, role[:1]), at + 1
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
            out.clear()
    insert()
    if out:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the ``plans`` of :func:`repair_plans` leave: (conv_id, place, role,
    text, edit), with places from 0 and the letter of the edit that made each.

    Rows of a conversation lie together and in order, so what follows can read them as a
    stream; no conversation is held whole.
    """
    both = _keyed(turns).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    dealt = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text_key")
    schema = "conv_id long, place long, role string, text string, edit string"
    return dealt.select("conv_id", "audit", "role", "text").mapInArrow(_repair_batches, schema)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["conv_id", "sha256"])
    if digest:
        yield pa.record_batch([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, read as a stream from
    the direct result of :func:`repaired_turns`. Conversations left empty have no row."""
    return repaired.mapInArrow(_digest_batches, "conv_id long, sha256 string")
