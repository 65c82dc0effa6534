"""Chat transcripts made legal at the least cost, and rendered.

A legal transcript may begin with a system turn; user and assistant turns alternate
after it, the user first. Each turn can be merged with the one before it (if of the same
role), be given another role, or be preceded by an empty turn. Dynamic programming over
the automaton of legal turns finds the cheapest repair.

The turns of each conversation are sorted and numbered across tasks, and cut by these
numbers into parts of ``PART_TURNS`` turns, whatever their ``turn`` says. For each part the least
costs between any two states are computed by themselves; joined in order they give the
states at the cuts, and the parts are rendered independently. So no task holds a whole
conversation of any length. The texts of all parts in order make the transcript.

Defined results for odd rows: rows alike in all columns count once; turns without number
come last, ordered by role and text; an unknown or null role can become any role at the
cost of a change; a null text is empty; turns without ``conv_id`` form one conversation.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from netweave.llm.components import stored
from netweave.session import run_folder

ROLES = ("system", "user", "assistant")
MERGE, RELABEL, INSERT = 1, 2, 3
PART_TURNS = 1000

#: States are the role of the last turn, or START. Which role may follow which state.
START = 3
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
_FAR = 1 << 40


def _moves() -> dict[tuple[int, int], tuple[int, int | None, bool]]:
    """(state, role of the next turn): cost, role of an inserted turn, whether merged."""
    moves = {}
    for state, following in NEXT.items():
        for role in range(3):
            if role in following:
                moves[state, role] = 0, None, False
            elif role == state:
                moves[state, role] = MERGE, None, True
            elif between := [r for r in following if role in NEXT[r]]:
                moves[state, role] = INSERT, between[0], False
    return moves


MOVES = _moves()


def repair(roles: list[str | None], start: int) -> tuple[list[int], list[list[tuple[int, int]]]]:
    """Least cost of each end state, and for each turn and state the state before it and the cost so far."""
    costs = [0 if s == start else _FAR for s in range(4)]
    steps = []
    for name in roles:
        row = []
        for role in range(3):
            change = 0 if name == ROLES[role] else RELABEL
            row.append(min((costs[s] + MOVES[s, role][0] + change, s) for s in range(4) if (s, role) in MOVES))
        steps.append([(s, c) for c, s in row])
        costs = [c for c, _ in row] + [_FAR]
    return costs, steps


def _costs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [[c for start in range(4) for c in repair([t["role"] for t in turns], start)[0]]
                for turns in batch["turns"].to_pylist()]
        yield batch.append_column("costs", pa.array(rows, pa.list_(pa.int64())))


def _states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each part on the cheapest way through a conversation."""
    for batch in batches:
        found = []
        for parts in batch["parts"].to_pylist():
            costs, came = [_FAR] * 3 + [0], []
            for part in parts:
                best = [min((costs[s] + part["costs"][4 * s + e], s) for s in range(4)) for e in range(4)]
                came.append([s for _, s in best])
                costs = [c for c, _ in best]
            end, ways = costs.index(min(costs)), []
            for part, before in zip(reversed(parts), reversed(came)):
                ways.append({"part": part["part"], "start": before[end], "end": end, "last": part is parts[-1]})
                end = before[end]
            found.append(ways)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(found, pa.list_(pa.struct(
            [("part", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())])))], ["conv_id", "ways"])


def render(turns: list[dict], start: int, end: int, last: bool) -> dict:
    """The text of one part, with what was done to it."""
    costs, steps = repair([t["role"] for t in turns], start)
    roles = [end]
    for step in reversed(steps):
        roles.append(step[roles[-1]][0])
    roles.reverse()
    done = {"merged": 0, "relabelled": 0, "inserted": 0}
    text = []
    for turn, state, role in zip(turns, roles, roles[1:]):
        _, between, merged = MOVES[state, role]
        done["merged"] += merged
        done["inserted"] += between is not None
        done["relabelled"] += turn["role"] != ROLES[role]
        if merged:
            text.append("\n")
        else:
            text.append("" if state == START else "<|end|>\n")
            text.append("" if between is None else f"<|{ROLES[between]}|>\n<|end|>\n")
            text.append(f"<|{ROLES[role]}|>\n")
        text.append(turn["text"] or "")
    return {"turns": len(turns), "cost": costs[end], **done, "text": "".join(text) + "<|end|>\n" * last}


_OUT = [("turns", pa.int64()), ("cost", pa.int64()), ("merged", pa.int64()), ("relabelled", pa.int64()),
        ("inserted", pa.int64()), ("text", pa.string())]


def _rendered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [render(*r) for r in zip(*(batch[c].to_pylist() for c in ("turns", "start", "end", "last")))]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["part"], *(pa.array([r[c] for r in rows], t) for c, t in _OUT)],
            ["conv_id", "part", *(c for c, _ in _OUT)])


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with ``number``: how many of the conversation's rows come before in the same task."""
    last, number = None, -1
    for batch in batches:
        numbers = []
        for conversation in batch["conv_id"].to_pylist():
            number = number + 1 if conversation == last else 0
            last = conversation
            numbers.append(number)
        yield batch.append_column("number", pa.array(numbers, pa.int64()))


def numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, number, role, text): the distinct turns of each conversation, numbered from 0 in their order."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    order = [F.col("conv_id"), F.asc_nulls_last("turn"), F.col("role")]
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").distinct()
            # The beginning of a text is enough to deal rows out; whole ones would be sampled to the driver.
            .repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
            .select("conv_id", "role", "text", F.spark_partition_id().alias("task")))
    held = stored(rows.mapInArrow(_counted, f"conv_id {kind}, role string, text string, task int, number long"),
                  run_folder(turns.sparkSession, "chat-turns"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first conversation of a task can have begun in an earlier one.
    begun = (held.groupBy("conv_id", "task").count().withColumn("before", F.sum("count").over(earlier))
             .where("before > 0").select(F.col("conv_id").alias("begun_id"), F.col("task").alias("begun_task"), "before"))
    same = (held["task"] == begun["begun_task"]) & held["conv_id"].eqNullSafe(begun["begun_id"])
    return held.join(F.broadcast(begun), same, "left").select(
        "conv_id", (F.col("number") + F.coalesce("before", F.lit(0))).alias("number"), "role", "text")


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, part, turns, cost, merged, relabelled, inserted, text) for each part of each conversation."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    parts = (numbered(turns).groupBy("conv_id", F.floor(F.col("number") / PART_TURNS).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct(F.col("number").alias("turn"), "role", "text"))).alias("turns")))
    held = stored(parts.mapInArrow(_costs, f"conv_id {kind}, part long, "
                                   "turns array<struct<turn:long,role:string,text:string>>, costs array<long>"),
                  run_folder(turns.sparkSession, "chats"))
    ways = (held.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
            .mapInArrow(_states, f"conv_id {kind}, ways array<struct<part:long,start:int,end:int,last:boolean>>")
            .select(F.col("conv_id").alias("way_id"), F.explode("ways").alias("way")))
    joined = held.join(ways, held["conv_id"].eqNullSafe(ways["way_id"]) & (held["part"] == ways["way.part"]))
    return joined.select("conv_id", "part", "turns", "way.start", "way.end", "way.last").mapInArrow(
        _rendered, f"conv_id {kind}, part long, turns long, cost long, merged long, relabelled long, inserted long, text string")
