"""Conversations repaired at the least cost and rendered for training.

A legal conversation has at most one system turn, at its start, and then user and
assistant in turn, the assistant last.  Dynamic programming over the roles that a
turn can end with finds the cheapest way to make a conversation legal: merge a
turn into the one before it, give it another role, or put an empty turn before it.

Turns are sorted over the whole table and cut into even shards, so a conversation
of any length may cross shards.  What a shard does to the part of a conversation
at its edge is a small table of costs from each role before it to each role after
it.  These tables join up to the roles at the edges, and every shard then repairs
its own turns.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linkgraph.llm.common import row_schema, stage

START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ("", "system", "user", "assistant")
#: Other names of roles.
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "developer": "system"}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 2, 3, 4, 1
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def role_code(role: str | None) -> int:
    """Number of a role; 0 for NULL and unknown ones, which any role can replace cheaply."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return NAMES.index(name) if name in NAMES else 0


@functools.cache
def way(before: int, after: int) -> tuple[int, tuple[int, ...]] | None:
    """Cheapest empty turns that make ``after`` legal behind ``before``, with their cost."""
    for n in range(3):
        for between in itertools.product((USER, ASSISTANT), repeat=n):
            path = (before, *between, after)
            if all(x in LEGAL for x in itertools.pairwise(path)):
                return INSERT * n, between
    return None


@functools.cache
def steps(role: int) -> list[tuple[int, int, int, bool, tuple[int, ...]]]:
    """All ``(before, after, cost, merged, inserted)`` for a turn with ``role``."""
    found = []
    for before, after in itertools.product(range(4), (SYSTEM, USER, ASSISTANT)):
        change = 0 if role == after else RELABEL if role else NAME_UNKNOWN
        if before == after:
            found.append((before, after, change + MERGE, True, ()))
        if there := way(before, after):
            found.append((before, after, change + there[0], False, there[1]))
    return found


def repair(roles: tuple[int, ...], start: int = START, end: int | None = None) -> tuple[int, list[tuple[int, bool, tuple[int, ...]]], tuple[int, ...]]:
    """Cost, what becomes of each turn ``(role, merged, inserted before)``, and empty turns at the end.

    The conversation is at role ``start`` before and ends at ``end``, or legally if
    that is None.  Of equally cheap repairs the first in the order of ``steps`` is taken.
    """
    best, back = {start: 0}, []
    for role in roles:
        reached: dict[int, tuple] = {}
        for step in steps(role):
            if step[0] in best:
                cost = best[step[0]] + step[2]
                if step[1] not in reached or cost < reached[step[1]][0]:
                    reached[step[1]] = (cost, step)
        best = {after: cost for after, (cost, _) in reached.items()}
        back.append({after: step for after, (_, step) in reached.items()})
    tails = {at: (0, ()) if at == ASSISTANT else (way(at, ASSISTANT)[0] + INSERT, (*way(at, ASSISTANT)[1], ASSISTANT)) for at in best}
    if end is None:
        end = min(best, key=lambda at: best[at] + tails[at][0])
        cost, tail = best[end] + tails[end][0], tails[end][1]
    else:
        cost, tail = best.get(end, 1 << 60), ()
    done, at = [], end
    for step in reversed(back):
        before, _, _, merged, inserted = step[at]
        done.append((at, merged, inserted))
        at = before
    return cost, done[::-1], tail


@functools.lru_cache(maxsize=50_000)
def repair_short(roles: tuple[int, ...], start: int, end: int | None):
    """``repair``, remembered: most conversations have one of a few short patterns of roles."""
    return repair(roles, start, end)


def costs_across(roles: tuple[int, ...]) -> list[list[int]]:
    """Least cost from each role before a run of turns to each role after it."""
    table = [[0 if a == b else 1 << 60 for b in range(4)] for a in range(4)]
    for role in roles:
        new = [[1 << 60] * 4 for _ in range(4)]
        for before, after, cost, _, _ in steps(role):
            for a in range(4):
                new[a][after] = min(new[a][after], table[a][before] + cost)
        table = new
    return table


def edge_roles(parts: list[dict]) -> dict[tuple[int, int], tuple[int, int | None]]:
    """``(start, end)`` roles for each part ``(shard, part)`` of conversations that cross shards, in order."""
    found = {}
    for _, group in itertools.groupby(parts, key=lambda p: p["whole"]):
        group = list(group)
        best, back = [0, 1 << 60, 1 << 60, 1 << 60], []
        for p in group:
            ways = [[best[a] + p["costs"][4 * a + b] for a in range(4)] for b in range(4)]
            back.append([int(np.argmin(w)) for w in ways])
            best = [min(w) for w in ways]
        closing = [(INSERT + way(at, ASSISTANT)[0]) if at != ASSISTANT else 0 for at in range(4)]
        at = min(range(4), key=lambda x: best[x] + closing[x])
        for p, b in zip(reversed(group), reversed(back), strict=True):
            found[p["shard"], p["part"]] = (b[at], None if p is group[-1] else at)
            at = b[at]
    return found


def _parts(table: pa.Table) -> list[tuple[int, int]]:
    """Bounds of the conversations in a sorted shard."""
    conv = table.column("conv_id").to_pylist()
    edges = [0, *(i for i in range(1, len(conv)) if conv[i] != conv[i - 1]), len(conv)]
    return list(itertools.pairwise(edges)) if conv else []


def format_chats(turns: DataFrame, opening: str = "<|im_start|>{role}\n", closing: str = "<|im_end|>\n", joint: str = "\n\n") -> DataFrame:
    """``(conv_id, position, role, change, rendered)`` for each row of ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns follow ``turn``, then role and text, NULLs first; rows without a
    ``conv_id`` form one conversation, repeated rows are repeated turns, NULL texts are
    empty.  ``rendered`` is the row's part of the training text: joined by ``position``,
    the parts of a conversation give it whole.  ``change`` names what was done:
    ``keep``, ``relabel``, ``merge``, with ``+insert`` for empty turns added beside it.
    """
    keys = ["conv_id", "turn", "role", "text"]
    ordered = stage(
        turns.select(*keys)
        .repartitionByRange(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
        .sortWithinPartitions(*keys)
        .select(F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("position"), *keys),
        "turns",
    )

    def edges(table: pa.Table) -> pa.Table:
        """Costs of the first and the last conversation of a shard."""
        table, rows = table.sort_by("position"), []
        parts = _parts(table)
        role = table.column("role").to_pylist()
        for k in sorted({0, len(parts) - 1}):
            i, j = parts[k]
            costs = list(itertools.chain(*costs_across(tuple(map(role_code, role[i:j])))))
            rows.append({"shard": table.column("shard")[0].as_py(), "part": k, "conv_id": table.column("conv_id")[i].as_py(), "costs": costs})
        return pa.Table.from_pylist(rows, edge_arrow)

    edge_schema = row_schema("shard int, part int, costs array<long>", ordered.schema["conv_id"])
    edge_arrow = to_arrow_schema(edge_schema)
    # Two rows for each shard.
    light = ordered.select("shard", "position", "conv_id", "role")
    found = [r.asDict() for r in light.groupBy("shard").applyInArrow(edges, edge_schema).orderBy("shard", "part").collect()]
    whole = 0
    for last, now in zip([None, *found], found, strict=False):
        whole += last is None or last["conv_id"] != now["conv_id"] or last["shard"] == now["shard"]
        now["whole"] = whole
    bounds = edge_roles(found)

    def render(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        role, text, shard = table.column("role").to_pylist(), table.column("text").to_pylist(), table.column("shard")[0].as_py()
        roles, changes, rendered = [], [], []
        for k, (i, j) in enumerate(_parts(table)):
            start, end = bounds.get((shard, k), (START, None))
            codes = tuple(map(role_code, role[i:j]))
            _, done, tail = (repair_short if j - i <= 32 else repair)(codes, start, end)
            before = start
            for n, (code, (now, merged, inserted)) in enumerate(zip(codes, done, strict=True)):
                piece = joint if merged else (closing if before else "") + "".join(opening.format(role=NAMES[x]) + closing for x in inserted)
                piece += ("" if merged else opening.format(role=NAMES[now])) + (text[i + n] or "")
                last = n == j - i - 1 and end is None
                if last:
                    piece += closing + "".join(opening.format(role=NAMES[x]) + closing for x in tail)
                what = "merge" if merged else "keep" if code == now else "relabel"
                roles.append(NAMES[now])
                changes.append(what + "+insert" * bool(inserted or last and tail))
                rendered.append(piece)
                before = now
        return pa.Table.from_arrays(
            [table.column("conv_id"), table.column("position"), pa.array(roles, pa.string()), pa.array(changes, pa.string()), pa.array(rendered, pa.string())],
            schema=out_arrow,
        )

    out = row_schema("position long, role string, change string, rendered string", ordered.schema["conv_id"])
    out_arrow = to_arrow_schema(out)
    return ordered.drop("turn").groupBy("shard").applyInArrow(render, out)
