"""The trie of conversations: which of them begin alike, and what sharing their beginnings saves.

Conversations are sorted by their turns, so those below one node of the trie are neighbours.
In each range of the sorted order, neighbours are merged in descending order of the number of
turns they share: every merge makes the node at which two branches meet.  Nodes that may go
on in another range are left open.  Those are few, the beginnings of a range's first and last
conversation, and are summed up over all ranges.

Turns travel as hashes of 16 bytes, texts never.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, only, stored

RANGE_BYTES = 32 << 20
"""Bytes of hashes and lengths that one task sorts and merges."""
ENDS = 512
"""Conversations listed in one row of ``ends``."""
HASH = 16
ROOT = bytes(HASH)

NODES = (
    "node binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, "
    "n_leaves long, saved_chars long, open boolean, parent_open boolean, ends array<long>, "
    "range int, first_path binary, first_chars array<long>, last_path binary"
)
"""What a range yields: its nodes, then the conversations that end at them, then its own borders."""


class Trie(NamedTuple):
    """``nodes``: one row per node.  ``ends``: (node, ends), the conversations that end there.

    A node's conversations are spread over as many rows of ``ends`` as they need, each sorted;
    the rows of a node do not overlap.
    """

    nodes: DataFrame
    ends: DataFrame


def _path(turns: str) -> Column:
    """Hashes of all beginnings of a conversation, the shortest first, and each turn's length."""
    made = pa.struct([("path", pa.binary()), ("chars", pa.list_(pa.int64()))])

    @F.arrow_udf("path binary, chars array<long>")
    def hashes(conversations: pa.Array) -> pa.Array:
        rows = []
        for conversation in conversations:
            seen, path, chars = xxhash.xxh3_128(), [], []
            for turn in conversation.as_py():
                seen.update(turn["hash"])
                path.append(seen.digest())
                chars.append(turn["chars"])
            rows.append((b"".join(path), chars))
        return pa.array(rows, made)

    return hashes(turns)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length tells where it ends.
    hashed = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct("turn", hashed.alias("hash"), F.length(text).cast("long").alias("chars"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    # Structs sort by their first field, nulls first.
    sorted_turns = F.sort_array(F.collect_list("turn"))
    return rows.groupBy("conv_id").agg(sorted_turns.alias("turns")).select("conv_id", _path("turns").alias("at")).select("conv_id", "at.*")


def _shared(flat: np.ndarray, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Turns that each conversation shares with the one before it; the first shares none."""
    shared = np.zeros(len(depths), np.int64)
    limit = np.minimum(depths[1:], depths[:-1])
    alike, depth = np.arange(1, len(depths)), 0
    while len(alike):
        alike = alike[limit[alike - 1] > depth]
        alike = alike[(flat[starts[alike] + depth] == flat[starts[alike - 1] + depth]).all(axis=1)]
        depth += 1
        shared[alike] = depth
    return shared


class _Forest:
    """Nodes at which conversations end or part, as intervals of the sorted order."""

    def __init__(self, ids: np.ndarray, depths: np.ndarray, shared: np.ndarray):
        n = len(ids)
        # Each conversation is a component of its own at first, with a node at its end.
        self.depth, self.least = depths.tolist(), ids.tolist()
        self.first, self.last = list(range(n)), list(range(n))
        self.parent, self.children = [-1] * n, [0] * n
        self.dropped: list[int] = []
        # A component is an interval, so its ends find it.
        starting, ending = list(range(n)), list(range(n))
        meet = shared.tolist()
        for i in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
            host, other = ending[i - 1], starting[i]
            if self.depth[host] > meet[i]:
                host = self._above(host, meet[i])
            if self.depth[other] > meet[i]:
                self.parent[other] = host
                self.children[host] += 1
            else:
                self.dropped.append(other)
            self.last[host] = self.last[other]
            self.least[host] = min(self.least[host], self.least[other])
            starting[self.first[host]] = ending[self.last[host]] = host
        top = starting[0]
        if self.depth[top]:
            self._above(top, 0)

    def _above(self, node: int, depth: int) -> int:
        new = len(self.depth)
        self.depth.append(depth)
        self.least.append(self.least[node])
        self.first.append(self.first[node])
        self.last.append(self.last[node])
        self.parent.append(-1)
        self.children.append(1)
        self.parent[node] = new
        return new


def _merge_range(ends_in_row: int):
    """The nodes of one sorted range of conversations (columns conv_id, path, chars, range)."""

    def run(batches):
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        schema = pa.schema(
            [(name, pa.binary()) for name in ("node", "parent")]
            + [(name, pa.int64()) for name in ("conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_chars")]
            + [(name, pa.bool_()) for name in ("open", "parent_open")]
            + [("ends", pa.list_(pa.int64())), ("range", pa.int32())]
            + [("first_path", pa.binary()), ("first_chars", pa.list_(pa.int64())), ("last_path", pa.binary())]
        )

        def rows(**columns) -> pa.RecordBatch:
            size = len(columns["node" if "node" in columns else "range"])
            arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema]
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        n = len(table)
        ids, paths = table["conv_id"].to_numpy(), table["path"].to_pylist()
        joined = b"".join(paths)
        flat = np.frombuffer(joined, np.uint64).reshape(-1, 2)
        depths = np.fromiter(map(len, paths), np.int64, n) // HASH
        starts = np.cumsum(depths) - depths
        shared = _shared(flat, starts, depths)
        forest = _Forest(ids, depths, shared)

        # Characters before each turn, over all conversations in a row.
        chars = np.concatenate(([0], np.cumsum(table["chars"].combine_chunks().flatten().to_numpy(zero_copy_only=False))))
        saved = np.cumsum(chars[starts + shared] - chars[starts])
        leaves = np.concatenate(([0], np.cumsum(np.append(shared[1:] < depths[:-1], True))))

        depth, parent, first, last, least, children = (
            np.array(x, np.int64) for x in (forest.depth, forest.parent, forest.first, forest.last, forest.least, forest.children)
        )
        kept = np.ones(len(depth), bool)
        kept[forest.dropped] = False
        is_open = (first == 0) | (last == n - 1)
        nodes = np.flatnonzero(kept)
        above = np.where(parent[nodes] < 0, -1, depth[parent[nodes]])
        # A node stands for the turns since its parent, too: one row each.
        lengths = depth[nodes] - above
        ends = np.cumsum(lengths)
        hashes = pa.array([ROOT] + [joined[i : i + HASH] for i in range(0, len(joined), HASH)], pa.binary())
        for low in range(0, len(nodes), 50_000):
            part = slice(low, low + 50_000)
            k = np.repeat(nodes[part], lengths[part])
            d = depth[k] - (np.repeat(ends[part], lengths[part]) - 1 - np.arange(ends[part][0] - lengths[part][0], ends[part][-1]))
            at = starts[first[k]] + d
            top = d == np.repeat(above[part], lengths[part]) + 1
            up = np.where(top, parent[k], k)
            before = chars[np.maximum(at - 1, starts[first[k]])] - chars[starts[first[k]]]
            root = d == 0
            yield rows(
                node=hashes.take(pa.array(np.where(root, 0, at))),
                parent=hashes.take(pa.array(np.where(d < 2, 0, at - 1), mask=root)),
                conv_id=least[k],
                parent_conv_id=pa.array(least[up], mask=root | is_open[up]),
                depth=d,
                n_convs=last[k] - first[k] + 1,
                n_children=np.where(d == depth[k], children[k], 1),
                n_leaves=leaves[last[k] + 1] - leaves[first[k]],
                saved_chars=saved[last[k]] - saved[first[k]] - (last[k] - first[k]) * before,
                open=is_open[k],
                parent_open=~root & is_open[up],
            )

        equal = np.append(False, (shared[1:] == depths[1:]) & (depths[1:] == depths[:-1]))
        begins = np.flatnonzero(~equal)
        group = np.repeat(begins, np.diff(np.append(begins, n)))
        begins = np.flatnonzero(~equal | ((np.arange(n) - group) % ends_in_row == 0))
        at = np.where(depths[begins] == 0, 0, starts[begins] + depths[begins])
        yield rows(
            node=hashes.take(pa.array(at)), ends=pa.ListArray.from_arrays(pa.array(np.append(begins, n), pa.int32()), pa.array(ids))
        )
        yield rows(
            range=table["range"][:1].to_pylist(),
            first_path=paths[:1],
            first_chars=table["chars"][:1].to_pylist(),
            last_path=paths[-1:],
        )

    return run


def _borders(batches):
    """What two neighbouring ranges counted twice, or could not count, per node that they share."""
    schema = pa.schema([("node", pa.binary()), ("depth", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_chars", pa.int64())])
    for batch in batches:
        for row in batch.to_pylist():
            path, before = row["first_path"], row["before"]
            shared = 0
            while shared < min(len(path), len(before)) and path[shared : shared + HASH] == before[shared : shared + HASH]:
                shared += HASH
            shared //= HASH
            chars = np.concatenate(([0], np.cumsum(np.array(row["first_chars"], np.int64))))
            depth = np.arange(shared + 1)
            columns = [
                pa.array([ROOT] + [path[i * HASH : i * HASH + HASH] for i in range(shared)], pa.binary()),
                pa.array(depth),
                # The child that goes on in the next range is one, not two.
                pa.array(-(depth < shared).astype(np.int64)),
                # A conversation that others continue is no leaf.
                pa.array(np.full(shared + 1, -int(shared * HASH == len(before)))),
                pa.array(chars[shared] - chars[np.maximum(depth - 1, 0)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> Trie:
    """The trie of all conversations, each the sequence of its turns' roles and texts.

    ``turns`` has one row per turn; turns are ordered by ``turn_col``, null first, and equal
    ones by a hash, so repeated rows are turns of their own.  A null role or text is empty.
    ``conversations`` may list ids (whole numbers, not null) that have no turn.

    A node is a distinct beginning of conversations, from the root of no turns.  It has:

    * ``node`` and ``parent``, hashes that name it and the node one turn shorter
    * ``conv_id``, the smallest of its conversations, and ``parent_conv_id``, its parent's
    * ``depth``, its turns
    * ``n_convs``, the conversations that begin so, ``n_children``, the nodes one turn longer,
      and ``n_leaves``, the nodes without children at or below it
    * ``saved_chars``, the characters that need not be processed again at or below it if each
      node's last turn is processed once for all its conversations

    No conversations give no nodes.
    """
    executors_ready(turns)
    rows = only(turns, conv_id=id_col, turn=turn_col, role=role_col, text=text_col)
    listed = None if conversations is None else only(conversations, conv_id=id_col)
    paths = stored(_paths(rows, listed), "conversation-paths")
    size = paths.agg(F.sum(F.octet_length("path") * 1.5 + 24)).first()[0] or 0
    ranged = paths.repartitionByRange(1 + int(size // RANGE_BYTES), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    made = stored(ranged.withColumn("range", F.spark_partition_id()).mapInArrow(_merge_range(ENDS), NODES), "trie-ranges")

    # One row per range.
    borders = made.where("range is not null").select(
        "first_path", "first_chars", F.lag("last_path").over(Window.orderBy("range")).alias("before")
    )
    mended = borders.where("before is not null").mapInArrow(
        _borders, "node binary, depth long, n_children long, n_leaves long, saved_chars long"
    )
    sums = ["n_convs", "n_children", "n_leaves", "saved_chars"]
    merged = (
        made.where("open")
        .select("node", "parent", "conv_id", "depth", *sums)
        .unionByName(mended, allowMissingColumns=True)
        .groupBy("node", "depth")
        .agg(F.first("parent", ignorenulls=True).alias("parent"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])
    )
    merged = stored(merged, "open-nodes")
    columns = ["node", "parent", "conv_id", "depth", *sums]
    over = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = made.where("not open")
    nodes = (
        inner.where("not parent_open")
        .select(*columns, "parent_conv_id")
        .unionByName(inner.where("parent_open").select(*columns).join(over, "parent"))
        .unionByName(merged.select(*columns).join(over, "parent", "left"))
    )
    return Trie(nodes, made.where("ends is not null").select("node", "ends"))
