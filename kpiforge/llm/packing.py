"""Pack items into as few bins as possible, by best fit in rounds.

Each task packs its own items and puts the bins that are full, or nearly so, aside.  The
others become the items of the next round, in fewer tasks, until one task has held all
that are left.  No task takes more than a fixed number of items, whatever the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, stored

ITEMS = 200_000
"""Items that are packed together at most."""
NEARLY_FULL = 1 / 1024
"""Share of a bin that may stay empty before it is worth another round."""
WORTH_A_ROUND = 1 / 1000
"""Share of the open bins that a round must save for another one to follow."""


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Put items into bins, largest first, each into the fullest bin with room for it.

    Returns the items of each bin by their place in ``sizes``.
    """
    bins: list[list[int]] = []
    # Open bins by the room they have, and the rooms that occur as set bits.
    with_room: dict[int, list[int]] = {}
    rooms = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            at = with_room[room].pop()
            bins[at].append(item)
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        room -= size
        if room:
            with_room.setdefault(room, []).append(at)
            rooms |= 1 << room
    return bins


def _batches_of(batches, rows: int):
    """Join small batches and cut large ones, so that each has up to ``rows`` rows."""
    held, count = [], 0
    for batch in batches:
        while len(batch):
            part, batch = batch.slice(0, rows - count), batch.slice(rows - count)
            held.append(part)
            count += len(part)
            if count == rows:
                yield pa.Table.from_batches(held)
                held, count = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _pack(capacity: int, rows: int):
    """Merge bins (``used``, ``items`` and their ``offsets``) into fuller ones."""

    def run(batches):
        for table in _batches_of(batches, rows):
            used = table["used"].to_numpy()
            items, offsets = (table[name].combine_chunks() for name in ("items", "offsets"))
            counts = items.value_lengths().to_numpy().astype(np.int64)
            begins = np.cumsum(counts) - counts
            packed = best_fit(used, capacity)
            order = np.concatenate([np.array(b) for b in packed])
            firsts = np.cumsum([0] + [len(b) for b in packed])
            # Where each old bin begins in its new one.
            before = np.cumsum(used[order]) - used[order]
            shift = before - np.repeat(before[firsts[:-1]], np.diff(firsts))
            moved = counts[order]
            ends = np.cumsum(moved)
            take = np.arange(ends[-1]) + np.repeat(begins[order] - ends + moved, moved)
            bounds = pa.array(np.concatenate(([0], ends))[firsts], pa.int32())
            placed = offsets.flatten().to_numpy()[take] + np.repeat(shift, moved)
            full = np.add.reduceat(used[order], firsts[:-1])
            columns = [
                pa.array(full),
                pa.ListArray.from_arrays(bounds, items.flatten().take(pa.array(take))),
                pa.ListArray.from_arrays(bounds, pa.array(placed)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["used", "items", "offsets"])

    return run


def pack(items: DataFrame, size_col: str, capacity: int) -> DataFrame:
    """Give every row a place in a sequence of at most ``capacity``, using few sequences.

    Sizes are whole numbers from 1 to ``capacity``.  Returns all rows and columns, with
    ``sequence_id`` (any distinct numbers) and ``offset``, where the row begins in its
    sequence; the rows of a sequence follow each other without gaps.  Equal rows have places
    of their own; an empty table gives an empty result.  A size outside the range is an error.
    """
    executors_ready(items)
    # Written first, so that no task packs and makes its rows in Python at once.
    items = stored(items, "items-to-pack")
    size = F.col(f"`{size_col}`").cast("long")
    checked = F.when(size.between(1, capacity), size).otherwise(F.raise_error(F.lit(f"sizes must be from 1 to {capacity}")))
    row = F.struct(*[F.col(f"`{c}`") for c in items.columns])
    todo = items.select(checked.alias("used"), F.array(row).alias("items"), F.array(F.lit(0).cast("long")).alias("offsets"))
    is_open = F.col("used") < capacity - int(capacity * NEARLY_FULL)
    rounds, tasks, count = [], None, None
    while True:
        bins = stored(todo.mapInArrow(_pack(capacity, ITEMS), todo.schema), "packed")
        left = bins.where(is_open).count()
        single = tasks == 1
        stuck = count is not None and count - left < WORTH_A_ROUND * count
        if left < 2 or single or stuck:
            rounds.append(bins)
            break
        rounds.append(bins.where(~is_open))
        tasks, count = -(-left // ITEMS), left
        todo = bins.where(is_open).repartition(tasks)
    done = rounds[0]
    for bins in rounds[1:]:
        done = done.union(bins)
    numbered = done.withColumn("sequence_id", F.monotonically_increasing_id())
    placed = numbered.select("sequence_id", F.explode(F.arrays_zip("items", "offsets")).alias("at"))
    return placed.select("at.items.*", "sequence_id", F.col("at.offsets").alias("offset"))
