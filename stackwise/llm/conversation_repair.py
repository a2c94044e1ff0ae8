"""Finding and mending damaged chat conversations.

A legal conversation has an optional system message, then turns of user and assistant. Messages are
put in order once, cut into parts and turned into symbols, whose cheapest edits come from
grammar-compressed transfer matrices (see ``edit_grammar``). Parts of one conversation can be
worked on by different tasks: what travels between them is a small matrix for each part, and
only then does every part learn which edits the conversation as a whole asks of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from stackwise.llm.edit_grammar import (
    GONE,
    OTHER,
    ROLES,
    START,
    SYSTEM,
    Transfer,
    chain,
    ending,
    next_speaker,
    transfers,
    unroll,
)
from stackwise.session import work_dir

#: A part of a conversation holds at most so many messages.
PART_MESSAGES = 256

_SPACE = " \t\n\x0b\x0c\r"
_LEGAL = {"su", "ua", "au"}
_FAULTS = ("blank", "duplicate", "truncated")
_TEXTS, _LONGS = ArrayType(StringType()), ArrayType(LongType())

_PART = (
    StructType().add("part", LongType()).add("roles", _TEXTS).add("texts", _TEXTS)
    .add("blank", LongType()).add("duplicate", LongType()).add("truncated", LongType())
    .add("illegal", LongType()).add("first", StringType()).add("last", StringType())
    .add("turns", LongType()).add("low", LongType()).add("high", LongType())
    .add("costs", _LONGS).add("ranks", _LONGS).add("edits", _TEXTS)
)
_STEP = StructType().add("part", LongType()).add("before", IntegerType()).add("after", IntegerType()).add("closing", StringType())
_PLAN = (
    StructType().add("gaps", LongType()).add("illegal", LongType()).add("cost", LongType()).add("steps", ArrayType(_STEP))
)
_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _fault(text: str, seen: bool) -> str | None:
    """The first of a message's faults."""
    text = text.rstrip(_SPACE)
    if not text:
        return "blank"
    if seen:
        return "duplicate"
    return None if text[-1] in ".!?" else "truncated"


def _symbol(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return GONE
    initial = role[:1] if role[:1] in ("s", "u", "a") else OTHER
    return initial.upper() if fault else initial


def _described(messages: list[tuple], part: int) -> tuple[dict, str]:
    """What is known of a part without its edits, and its symbols."""
    roles, texts = [m[1] for m in messages], [m[2] for m in messages]
    faults = [_fault(m[2], m[3]) for m in messages]
    turns = [m[0] for m in messages if m[0] is not None]
    row = {f: faults.count(f) for f in _FAULTS} | {
        "part": part, "roles": roles, "texts": texts, "first": roles[0][:1], "last": roles[-1][:1],
        "illegal": sum(a[:1] + b[:1] not in _LEGAL for a, b in zip(roles, roles[1:])),
        "turns": len(set(turns)), "low": min(turns, default=None), "high": max(turns, default=None),
    }
    return row, "".join(map(_symbol, roles, faults))


def _parts(ordered: DataFrame) -> DataFrame:
    """Consecutive messages of a conversation as one row, with the costs and edits between all states."""
    schema = StructType([ordered.schema["conv_id"], *_PART.fields])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        done: list[tuple] = []
        before = conversation = None

        def close() -> None:
            nonlocal part
            if held:
                row, symbols = _described(held, part)
                done.append((row | {"conv_id": conversation}, symbols))
                part += 1
                held.clear()

        def finished() -> Iterator[pa.RecordBatch]:
            if done:
                known = transfers([symbols for _, symbols in done])
                edits = {s: [unroll(rope) for rope in t.ropes] for s, t in known.items()}
                rows = [row | {"costs": known[s].costs, "ranks": known[s].ranks, "edits": edits[s]} for row, s in done]
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                done.clear()

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "seen"))
            for conv, turn, role, text, seen in zip(*columns):
                if conv != conversation or len(held) == PART_MESSAGES:
                    close()
                message = (conv, turn, role, text)
                held.append((turn, role, text, seen or message == before))
                conversation, before = conv, message
            yield from finished()
        close()
        yield from finished()

    return ordered.mapInArrow(cut, schema)


def _plan() -> Column:
    """How a whole conversation is mended best, from its parts in order."""

    @F.udf(_PLAN)
    def plan(parts: list) -> dict:
        prefixes: list[Transfer] = []
        for p in parts:
            # The edits stay with the parts; here only the way through the states counts.
            own = Transfer(tuple(p.costs), tuple(p.ranks), ("",) * 16)
            prefixes.append(chain(prefixes[-1], own) if prefixes else own)
        cost, state, closing = ending(prefixes[-1])
        steps = []
        for k in range(len(parts) - 1, -1, -1):
            p, before = parts[k], START
            if k:
                left = prefixes[k - 1]
                before = min(range(4), key=lambda s: (left.costs[4 * START + s] + p.costs[4 * s + state], left.ranks[4 * START + s], p.ranks[4 * s + state]))
            steps.append({"part": p.part, "before": before, "after": state, "closing": "" if steps else closing})
            state = before
        pairs = list(zip(parts, parts[1:]))
        illegal = sum(p.illegal for p in parts) + sum(a.last + b.first not in _LEGAL for a, b in pairs)
        dated = [p for p in parts if p.turns]
        turns = sum(p.turns for p in dated) - sum(a.high == b.low for a, b in zip(dated, dated[1:]))
        gaps = dated[-1].high - dated[0].low + 1 - turns if dated else 0
        return {"gaps": gaps, "illegal": illegal, "cost": cost, "steps": steps}

    return plan("parts")


def _mended() -> Column:
    """The messages of a part after its edits, one `role:text` each, or null if none is left."""

    @F.udf(StringType())
    def mended(roles: list[str], texts: list[str], edits: str, before: int) -> str | None:
        lines, state, messages = [], before, zip(roles, texts)
        for letter in edits:
            role, text = ("", "") if letter == "I" else next(messages)
            if letter == "D":
                continue
            state = SYSTEM if letter == "K" and state == START and role[:1] == "s" else next_speaker(state)
            lines.append(f"{role if letter == 'K' else ROLES[state]}:{text}")
        return "\n".join(lines) if lines else None

    return mended("roles", "texts", "edits", "before")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation's faults and its cheapest repair, in parts of at most 256 messages.

    Columns: conv_id; part, which orders the parts of a conversation; gaps (turn numbers missing
    between the lowest and the highest), blank, duplicate, truncated (messages by their first
    fault), illegal (neighbours whose roles may not follow each other) and cost, all of the whole
    conversation and the same in each of its parts; edits (K keep, R other role, D delete, I insert) and
    repaired (the part's messages after that as `role:text` lines, null if none is left).

    Messages are taken by turn, nulls first, then role and text. A null role or text counts as one space. A
    message that repeats an earlier one's role and text is a duplicate, repeated rows
    included. Rows without a conv_id are left out, other columns are ignored.
    """
    work_dir(conversations.sparkSession)
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = conversations.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).withColumns(
        {"place": F.coalesce("turn", F.lit(-(2**63))), "same": F.md5("text")}
    )
    key = ["conv_id", "role", "same"]
    again = rows.groupBy(*key).agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last").drop("last")
    seen = F.coalesce(F.col("place") > F.col("first"), F.lit(False)).alias("seen")
    known = rows.join(again, key, "left").select("conv_id", "turn", "role", "text", seen)
    order = ["conv_id", "turn", "role", "text"]
    parts = _parts(known.repartitionByRange("conv_id", "turn").sortWithinPartitions(*order)).checkpoint()

    small = F.struct("part", "costs", "ranks", "illegal", "first", "last", "turns", "low", "high")
    counts = [F.sum(f).alias(f) for f in _FAULTS]
    plans = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(small)).alias("parts"), *counts).withColumn("plan", _plan())
    steps = plans.select("conv_id", *_FAULTS, "plan.*").select("conv_id", *_REPORT, F.inline("steps"))
    own = F.concat(F.element_at("edits", 4 * F.col("before") + F.col("after") + 1), "closing")
    texts = parts.select("conv_id", "part", "roles", "texts", "edits")
    return texts.join(steps, ["conv_id", "part"]).withColumn("edits", own).select(
        "conv_id", "part", *_REPORT, "edits", _mended().alias("repaired")
    )


def repair_digests(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: its report, all of its edits as
    ``audit``, and a checksum of its repaired messages. Transcripts are hashed part by
    part as they stream by, however long they are."""
    kept = StructType([repaired.schema[c] for c in ("conv_id", *_REPORT)])
    schema = StructType([*kept.fields]).add("audit", StringType()).add("repaired_sha256", StringType())
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, text, lines = None, [], hashlib.sha256(), False
        for batch in batches:
            done = []
            reports = batch.select(kept.names).to_pylist()
            for report, edits, repaired in zip(reports, batch.column("edits").to_pylist(), batch.column("repaired").to_pylist()):
                if current and report["conv_id"] != current["conv_id"]:
                    done.append(current | {"audit": "".join(audit), "repaired_sha256": text.hexdigest()})
                    audit, text, lines = [], hashlib.sha256(), False
                current = report
                audit.append(edits)
                if repaired is not None:
                    text.update(b"\n" * lines + repaired.encode())
                    lines = True
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if current:
            yield pa.RecordBatch.from_pylist([current | {"audit": "".join(audit), "repaired_sha256": text.hexdigest()}], schema=arrow)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(digest, schema)
