"""Repair conversations whose turns were lost, emptied, repeated, cut short or given the wrong role.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn.  Each
conversation gets the cheapest edits that make it sound (:mod:`epiframe.llm.repair_paths`).  A
conversation's turns lie in one or more blocks of bounded size, each worked on alone: a first pass over the
blocks of long conversations gives the cost of passing each block, from which the cost behind it follows;
a second pass gives every block's edits for each state it may be entered in.  Texts take no part until the edits are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm import repair_paths as paths
from epiframe.llm.columns import WORD
from epiframe.sources.workspace import stored

#: Repaired turns handed to Spark at a time.
ROWS_AT_ONCE = 1000
_CUT = r"[.!?][\x20\x09-\x0D]*\z"
_MESSAGE = ["role", "digest"]
_ORDER = ["conv_id", "turn", *_MESSAGE]
_BLOCKS = "conv_id long, block long, codes binary, blank long, duplicate long, truncated long, illegal long, first_role int, last_role int"
#: Pairs of neighbouring roles that a sound conversation may hold.
_LEGAL = np.zeros((4, 4), bool)
_LEGAL[[paths.SYSTEM, paths.USER, paths.ASSISTANT], [paths.USER, paths.ASSISTANT, paths.USER]] = True


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns of named conversations, with a digest of their text; null roles and texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role")]
    return turns.select(*columns, F.unhex(F.md5(text)).alias("digest"), text.alias("text")).where("conv_id IS NOT NULL")


def _faulty(turns: DataFrame, folder: str) -> DataFrame:
    """Distinct turns with the number of their ``copies``, their role as a number and the first copy's fault."""
    fault = F.when(~F.col("text").rlike(WORD), paths.BLANK).when(~F.col("text").rlike(_CUT), paths.TRUNCATED).otherwise(paths.SOUND)
    distinct = _keyed(turns).groupBy(*_ORDER).agg(F.first(fault).alias("fault"), F.count("*").alias("copies"))
    distinct = stored(distinct, folder, "turns")
    repeated = distinct.groupBy("conv_id", *_MESSAGE).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1")
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", paths.SYSTEM).when(initial == "u", paths.USER).when(initial == "a", paths.ASSISTANT).otherwise(paths.OTHER)
    again = (F.col("fault") != paths.BLANK) & (F.struct("turn") > F.col("first"))
    return distinct.join(repeated, ["conv_id", *_MESSAGE], "left").select(
        *_ORDER, "copies", role.alias("kind"), F.when(again, paths.DUPLICATE).otherwise(F.col("fault")).alias("fault")
    )


def _blocks(faulty: DataFrame) -> DataFrame:
    """The turns of each conversation in order, one byte a turn, in numbered blocks with counts of their faults."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, kind, fault, copies = (batch.column(c).to_numpy() for c in ("conv_id", "kind", "fault", "copies"))
            codes = np.repeat(kind + 4 * np.where(fault == paths.BLANK, paths.BLANK, paths.DUPLICATE), copies).astype(np.uint8)
            codes[np.cumsum(copies) - copies] = kind + 4 * fault
            conv = np.repeat(conv, copies)
            bounds = [0, *(np.flatnonzero(conv[1:] != conv[:-1]) + 1).tolist(), len(conv)]
            rows = []
            for start, end in zip(bounds, bounds[1:], strict=False):
                part = codes[start:end]
                roles, faults = part & 3, np.bincount(part >> 2, minlength=4)
                illegal = int((~_LEGAL[roles[:-1], roles[1:]]).sum())
                rows.append((int(conv[start]), number, part.tobytes(), *faults[1:].tolist(), illegal, int(roles[0]), int(roles[-1])))
                number += 1
            names = [column.split()[0] for column in _BLOCKS.split(", ")]
            types = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return faulty.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).mapInArrow(cut, _BLOCKS)


def _codes(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(codes.as_buffer(), np.uint8) for codes in batch.column("codes")]


def _costs_behind(parts: DataFrame) -> DataFrame:
    """For every block that is not its conversation's last: the cost to the end from each state behind it."""

    def passage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                costs = paths.passage_costs(_codes(batch)).reshape(batch.num_rows, 16).tolist()
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), pa.array(costs)], names=["conv_id", "block", "costs"])

    def backwards(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("block", ascending=False)
        behind = paths.passage_costs([np.array([paths.END], np.uint8)])[0].min(axis=1)
        rows = []
        for number, (block, costs) in enumerate(zip(part["block"], part["costs"], strict=True)):
            if number:
                rows.append((block, behind))
            behind = (np.asarray(costs).reshape(4, 4) + behind).min(axis=1)
        return pd.DataFrame(rows, columns=["block", "behind"])

    return parts.mapInArrow(passage, "conv_id long, block long, costs array<long>").groupBy("conv_id").applyInPandas(backwards, "block long, behind array<long>")


def _states(walked: DataFrame) -> DataFrame:
    """The state in which each block of a long conversation is entered."""

    def forwards(part: pd.DataFrame) -> pd.DataFrame:
        part, state, states = part.sort_values("block"), paths.NOTHING, []
        for exits in part["exits"]:
            states.append(state)
            state = int(exits[state])
        return pd.DataFrame({"block": part["block"], "state": states})

    return walked.select("conv_id", "block", "exits").groupBy("conv_id").applyInPandas(forwards, "block long, state int")


def _walked(blocks: DataFrame) -> DataFrame:
    """Per block and state it is entered in: cost to the conversation's end, least audit, and state behind the block."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([paths.END], np.uint8)
        for batch in batches:
            if not batch.num_rows:
                continue
            behind = batch.column("behind").to_pylist()
            sequences = [codes if b else np.concatenate([codes, end]) for codes, b in zip(_codes(batch), behind, strict=True)]
            cost, audits, exits = paths.least_paths(sequences, np.array([b or [0] * 4 for b in behind], np.int64))
            columns = [batch.column("conv_id"), batch.column("block"), pa.array(cost[:, 0]), pa.array(audits), pa.array(exits.tolist(), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "block", "cost", "audits", "exits"])

    return blocks.select("conv_id", "block", "codes", "behind").mapInArrow(
        walk, "conv_id long, block long, cost long, audits array<string>, exits array<int>"
    )


def audited_conversations(turns: DataFrame, folder: str) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns count in order of ``turn``, null first; turns that share a number, in order of role and a digest of
    their text.  A null role or text counts as empty, and an empty
    role fits nowhere; turns without ``conv_id`` are left out, other columns
    ignored.  Each turn's first fault counts: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no full stop, exclamation or question mark at the end).  ``gaps`` are turn numbers missing between the least and the
    greatest, ``illegal`` neighbours whose roles don't follow each other.  ``cost`` and ``audit``
    tell the cheapest edits, of equally cheap ones the first in alphabetical order.
    """
    faulty = _faulty(turns, folder)
    blocks = stored(_blocks(faulty), folder, "blocks")
    long_ones = stored(blocks.groupBy("conv_id").agg(F.count("*").alias("parts")).where("parts > 1").select("conv_id"), folder, "long")
    behind = stored(_costs_behind(blocks.join(long_ones, "conv_id", "left_semi")), folder, "behind")
    walked = stored(_walked(blocks.join(behind, "block", "left")), folder, "walked")
    states = stored(_states(walked.join(long_ones, "conv_id", "left_semi")), folder, "states")

    chosen = walked.join(states, "block", "left").select("block", "cost", F.get("audits", F.coalesce("state", F.lit(paths.NOTHING))).alias("audit"))
    counts = ["blank", "duplicate", "truncated", "illegal"]
    part = F.struct("block", "cost", "audit", "first_role", "last_role")
    whole = blocks.drop("codes").join(chosen, "block").groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in counts], F.sort_array(F.collect_list(part)).alias("parts"))
    legal = [4 * int(a) + int(b) for a, b in np.argwhere(_LEGAL)]
    meets = F.transform("parts", lambda p, i: p["last_role"] * 4 + F.get("parts", i + 1)["first_role"])
    gaps = F.max("turn").cast("decimal(38,0)") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = faulty.groupBy("conv_id").agg(F.coalesce(gaps.try_cast("long"), F.lit(0)).alias("gaps"))
    return numbers.join(whole, "conv_id").select(
        "conv_id",
        "gaps",
        *counts[:3],
        (F.col("illegal") + F.size(F.filter(meets, lambda pair: pair.isNotNull() & ~pair.isin(legal)))).alias("illegal"),
        F.col("parts")[0]["cost"].alias("cost"),
        F.array_join("parts.audit", "").alias("audit"),
    )


def _edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that a repair leaves or adds."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield role, text


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after their cheapest repair: ``conv_id``, ``place`` (from 0), ``role``, ``text``.

    ``audits`` is the result of :func:`audited_conversations` on the same turns.  A conversation's rows
    follow each other, in order.  Turns pass one by one, so long conversations take no more memory than their audit.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")], strict=True))
        out: list[tuple[int, int, str, str]] = []
        for conv_id, part in groupby(rows, key=lambda row: row[0]):
            audit = next(part)[2]
            for place, (role, text) in enumerate(_edited(audit, (row[1:] for row in part))):
                out.append((conv_id, place, role, text))
                if len(out) == ROWS_AT_ONCE:
                    yield _batch(out)
                    out = []
        if out:
            yield _batch(out)

    def _batch(rows: list[tuple[int, int, str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["conv_id", "place", "role", "text"])

    rows = _keyed(turns).withColumn("is_turn", F.lit(1))
    plans = audits.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("is_turn"))
    both = rows.unionByName(plans, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", *_MESSAGE)
    return ordered.select("conv_id", "role", "text").mapInArrow(repair, "conv_id long, place long, role string, text string")


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from rows that lie in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")], strict=True))
        for conv_id, part in groupby(rows, key=lambda row: row[0]):
            total = hashlib.sha256()
            for place, (_, role, text) in enumerate(part):
                total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id]), pa.array([total.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, folder: str) -> DataFrame:
    """:func:`audited_conversations` with a digest of each repaired conversation (of no text if nothing is left)."""
    audits = stored(audited_conversations(turns, folder), folder, "audits")
    digests = _digests(repaired_turns(turns, audits))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return audits.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
