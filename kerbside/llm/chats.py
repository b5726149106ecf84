"""Chat formatting with role sequences repaired at the least cost."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.storage import written

ROLES = ("system", "user", "assistant")
START = 3  # the state before any turn; states 0 to 2 are the role of the open turn
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}  # roles that may follow a state
MERGE, INSERT, RELABEL, LABEL = 1, 2, 3, 1  # costs; LABEL is for a row without a known role
BLOCK = 1000   # rows of a conversation that one rendered part covers
FAR = 1 << 40  # the cost of what can't be


@lru_cache(maxsize=64)
def _moves(role: str | None) -> tuple[tuple[int, int, int, int], ...]:
    """(state before, state after, cost, action) for a row of `role`, at most one for each pair of
    states: action START merges the row into the open turn, another role number inserts an
    empty turn of that role first, and -1 just opens a turn."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for after, name in enumerate(ROLES):
        label = 0 if role == name else RELABEL if role in ROLES else LABEL
        for before, following in NEXT.items():
            ways = [(label, -1)] if after in following else []
            ways += [(MERGE + label, START)] if before == after else []
            ways += [(INSERT + label, between) for between in following if after in NEXT[between]]
            if ways:
                best[before, after] = min(ways)
    return tuple((b, a, cost, action) for (b, a), (cost, action) in sorted(best.items()))


def _advance(costs: list[int], role: str | None) -> tuple[list[int], list[tuple[int, int]]]:
    """Least costs of each state after a row, and how each was reached."""
    after, came = [FAR] * 4, [(START, -1)] * 4
    for b, a, cost, action in _moves(role):
        if costs[b] + cost < after[a]:
            after[a], came[a] = costs[b] + cost, (b, action)
    return after, came


def _block_costs(roles: list[str | None]) -> list[int]:
    """Least cost from each state before the rows to each state after them, row by row."""
    found = []
    for before in range(4):
        costs = [0 if s == before else FAR for s in range(4)]
        for role in roles:
            costs, _ = _advance(costs, role)
        found += costs
    return found


def _borders(blocks: list[list[int]]) -> list[int]:
    """The states at the borders of a conversation's blocks on its cheapest repair."""
    costs, came = [FAR, FAR, FAR, 0], []
    for block in blocks:
        steps = [min((costs[b] + block[4 * b + a], b) for b in range(4)) for a in range(4)]
        came.append([b for _, b in steps])
        costs = [cost for cost, _ in steps]
    states = [min(range(4), key=lambda s: (costs[s], s))]
    for back in reversed(came):
        states.append(back[states[-1]])
    return states[::-1]


def render(rows: list[tuple[str | None, str | None]], before: int = START, after: int | None = None) -> tuple[str, int, int]:
    """(text, turns opened, cost) of `rows` (role, text) between two states. Without `after` the
    conversation ends here. Markers inside texts are broken up, so that no text opens a turn."""
    costs, steps = [0 if s == before else FAR for s in range(4)], []
    for role, _ in rows:
        costs, came = _advance(costs, role)
        steps.append(came)
    state = min(range(4), key=lambda s: (costs[s], s)) if after is None else after
    cost, path = costs[state], []
    for came in reversed(steps):
        back, action = came[state]
        path.append((state, action))
        state = back
    parts, turns, is_open = [], 0, before != START
    for (state, action), (_, text) in zip(reversed(path), rows, strict=True):
        text = (text or "").replace("<|im_", "<| im_")
        if action == START:
            parts.append("\n" + text)
            continue
        for role in [action, state] if action >= 0 else [state]:
            parts.append("<|im_end|>\n" * is_open + f"<|im_start|>{ROLES[role]}\n")
            turns, is_open = turns + 1, True
        parts.append(text)
    return "".join(parts) + ("<|im_end|>\n" if after is None and is_open else ""), turns, cost


def format_chats(turns: DataFrame) -> DataFrame:
    """Conversations as training text with legal role sequences.

    `turns` has conv_id, turn, role and text. A legal conversation may begin with one system
    turn; then user and assistant alternate, the user first. Dynamic programming picks the
    cheapest repair of merging neighbours (1), inserting an empty turn (2) and relabelling (3;
    1 for an unknown role). Returned are conv_id, part, n_turns, cost and text.

    A conversation is one part unless it is cut: by BLOCK rows, or at a border between the
    range partitions that rows are sorted in, so a huge conversation is spread over tasks. The
    parts' texts in order of `part`, joined by nothing, are the whole conversation.

    Exact repeats of a numbered row are dropped; without a turn number, equal rows are turns of
    their own. Rows sort by turn, null first, then role and text. Null texts are empty, and
    rows without conv_id form one conversation. An empty table gives an empty result.
    """
    rows = turns.select("conv_id", "turn", F.lower(F.trim("role")).alias("role"), F.col("text").cast("string").alias("text"),
                        F.when(F.col("turn").isNull(), F.monotonically_increasing_id()).alias("unnumbered")).distinct().drop("unnumbered")
    order = ["conv_id", "turn", "role", "text"]
    # The row number holds the partition in its upper bits; range partitions are in order.
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    numbered = written(numbered, "chat-rows")
    firsts = numbered.groupBy("conv_id", F.shiftright("row", 33).alias("range")).agg(F.min("row").alias("first"))
    placed = numbered.withColumn("range", F.shiftright("row", 33)).alias("r").join(
        firsts.alias("f"), F.col("r.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("r.range") == F.col("f.range")))
    block = (F.col("first") + F.floor((F.col("row") - F.col("first")) / BLOCK) * BLOCK).alias("block")
    blocks = placed.groupBy("r.conv_id", block).agg(F.array_sort(F.collect_list(F.struct("row", "role", "text"))).alias("rows"))
    blocks = written(blocks, "chat-blocks")

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_block_costs(roles) for roles in batch.column("roles").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), pa.array(found, pa.list_(pa.int64()))], ["conv_id", "block", "costs"])

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = [_borders([b["costs"] for b in blocks]) for blocks in batch.column("blocks").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("blocks"), pa.array(states, pa.list_(pa.int32()))], ["blocks", "states"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [render([(r["role"], r["text"]) for r in rows], before, after) for rows, before, after in
                    zip(*(batch.column(c).to_pylist() for c in ("rows", "before", "after")), strict=True)]
            columns = [pa.array([m[k] for m in made], t) for k, t in ((1, pa.int64()), (2, pa.int64()), (0, pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), *columns], ["conv_id", "part", "n_turns", "cost", "text"])

    kind = dict(turns.dtypes)["conv_id"]
    measured = blocks.select("conv_id", "block", F.col("rows.role").alias("roles")).mapInArrow(costs, f"conv_id {kind}, block bigint, costs array<bigint>")
    chains = measured.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("blocks")).select("blocks")
    chains = chains.mapInArrow(borders, "blocks array<struct<block: bigint, costs: array<bigint>>>, states array<int>")
    steps = chains.select("states", F.posexplode("blocks.block").alias("part", "block")).select(
        "block", "part", F.col("states")[F.col("part")].alias("before"),
        # The last part ends the conversation.
        F.when(F.col("part") + 2 < F.size("states"), F.get("states", F.col("part") + 1)).alias("after"))
    return blocks.join(steps, "block").select("conv_id", "part", "rows", "before", "after").mapInArrow(
        texts, f"conv_id {kind}, part int, n_turns bigint, cost bigint, text string")


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All conversations as training text."""
    return format_chats(spark.read.parquet(f"{root}/conversations.parquet"))
