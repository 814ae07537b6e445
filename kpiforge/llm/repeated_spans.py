"""Remove long byte strings that occur more than once in a corpus.

Repeats are found on a Burrows-Wheeler transform.  Its suffix intervals are split by
backward extension, breadth first: strings of one byte more are told apart in each step,
which yields common-prefix lengths in increasing order, and the search stops at the
minimum length.  Intervals that still hold several suffixes are repeats.

One transform cannot hold a corpus, so text is first reduced to what can match at all.
Every window of the minimum length has an anchor, the smallest hash of its ``GRAM``-byte
strings, and equal windows have equal anchors.  Runs of windows with the same anchor form a
context.  Contexts whose anchor occurs once cannot repeat.  Equal contexts repeat whole and
need one copy only.  The rest is dealt by anchor into transforms of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, only, stored, utf8

MIN_BYTES = 400
GRAM = 128
TRANSFORM_BYTES = 1 << 20
"""A transform is built once its contexts have this many bytes."""
ANCHOR_BYTES = 900_000
"""Contexts of one anchor beyond this size are compared window by window instead."""
WINDOW_ROWS = 5_000
"""Occurrences of one window that a task compares; those of a more frequent one are dealt over ``WINDOW_PARTS``."""
WINDOW_PARTS = 64
BLOCK = 1 << 20
"""Windows of a long document that are anchored at once."""

_BASE = 0x9E3779B97F4A7C15
_BYTE_KEYS = np.random.default_rng(20240607).integers(0, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Anchors:
    """Splits a text into runs of windows that share their anchor."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram = length, gram
        self.up = self.down = np.empty(0, np.uint64)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """A hash of every ``gram``-byte string, from differences of polynomial prefix sums."""
        n = len(data)
        if n > len(self.up):
            self.up, self.down = _powers(_BASE, 2 * n), _powers(pow(_BASE, -1, 1 << 64), 2 * n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[data] * self.up[:n], out=sums[1:])
        hashes = (sums[self.gram :] - sums[: -self.gram]) * self.down[: n - self.gram + 1]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ hashes >> np.uint64(32)

    def runs(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(anchor, first window, last window, whether windows may repeat inside the run), block by block."""
        data = np.frombuffer(text, np.uint8)
        reach = self.length - self.gram + 1
        for at in range(0, len(text) - self.length + 1, BLOCK):
            hashes = self._hashes(data[at : at + BLOCK + self.length - 1])
            windows = len(hashes) - reach + 1
            # Sliding minimum: the end of one block of `reach` hashes joined with the start of the next.
            padded = np.append(hashes, np.full(-len(hashes) % reach, np.iinfo(np.uint64).max)).reshape(-1, reach)
            head = np.minimum.accumulate(padded, axis=1).ravel()
            tail = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
            least = np.minimum(tail[:windows], head[reach - 1 : reach - 1 + windows])
            first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
            last = np.append(first[1:], windows) - 1
            anchor = least[first]
            again = np.fromiter(
                (np.count_nonzero(hashes[a : b + reach] == m) > 1 for a, b, m in zip(first.tolist(), last.tolist(), anchor, strict=True)),
                bool,
                len(first),
            )
            yield anchor, first + at, last + at, again


RUNS = "anchor long, context long, row long, first long, windows int, again boolean"


def _anchor_runs(length: int, gram: int):
    def run(batches):
        anchors = Anchors(length, gram)
        for batch in batches:
            parts = []
            for row, text in zip(batch.column(0), batch.column(1), strict=True):
                data = text.as_py()
                view = memoryview(data)
                for anchor, first, last, again in anchors.runs(data):
                    context = np.fromiter(
                        (xxhash.xxh3_64_intdigest(view[a : b + length]) for a, b in zip(first.tolist(), last.tolist(), strict=True)),
                        np.uint64,
                        len(first),
                    )
                    row_key = np.full(len(first), row.as_py(), np.int64)
                    parts.append((anchor.view(np.int64), context.view(np.int64), row_key, first, (last - first + 1).astype(np.int32), again))
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RUNS.split(", ")])

    return run


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols (values 0 to 256), by doubling.

    Two ranks and the suffix's number fit one 63-bit key for fewer than 2**21 symbols, so
    plain sorting of the keys orders the suffixes.
    """
    n = len(symbols)
    width = 21
    if n >= 1 << width:
        raise ValueError("too many symbols for one transform")
    number = np.arange(n)
    padded = np.append(symbols.astype(np.int64), np.zeros(4, np.int64))
    key = padded[:n] << 27 | padded[1 : n + 1] << 18 | padded[2 : n + 2] << 9 | padded[3 : n + 3]
    known = 4
    while True:
        ranked = np.sort(key << width | number)
        order = ranked & (1 << width) - 1
        ranked >>= width
        fresh = ranked[1:] != ranked[:-1]
        if known >= depth or fresh.all():
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(True, fresh))
        key = (rank - 1) << width
        key[: n - known] += rank[known:]
        known *= 2


def _changes(values: np.ndarray) -> np.ndarray:
    """The values that differ from the one before."""
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def interval_bounds(bwt: np.ndarray, depth: int) -> np.ndarray:
    """Where suffixes stop sharing ``depth`` symbols with the one before, from the transform alone.

    Step d splits the intervals of strings of d symbols.  When an interval is split, only its
    parts but the largest are extended backward: an extension is split exactly if one symbol
    stands before suffixes of two parts, and one of those two is always looked at.
    """
    n = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    same = bwt[by_symbol[1:]] == bwt[by_symbol[:-1]]
    step_back = np.empty(n, np.int64)
    step_back[by_symbol] = np.arange(n)
    before, after = np.full(n, -1, np.int64), np.full(n, n, np.int64)
    before[by_symbol[1:][same]] = by_symbol[:-1][same]
    after[by_symbol[:-1][same]] = by_symbol[1:][same]

    bound = np.zeros(n + 1, bool)
    bound[[0, n]] = True
    part = np.zeros(n, np.int64)
    start, end = np.zeros(n + 1, np.int64), np.full(n + 1, n, np.int64)
    parts = 1
    new = np.flatnonzero(~same) + 1
    for _ in range(depth):
        if not len(new):
            break
        bound[new] = True
        whole = _changes(part[new])
        begins = np.sort(np.append(new, start[whole]))
        owner = part[begins]
        ends = np.where(np.append(owner[1:] == owner[:-1], False), np.append(begins[1:], n), end[owner])
        sizes = ends - begins
        # The largest part of each interval keeps its number; the others get new ones.
        groups = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        largest = np.maximum.reduceat(sizes * len(sizes) + np.arange(len(sizes)), groups) % len(sizes)
        start[owner[largest]], end[owner[largest]] = begins[largest], ends[largest]
        moved = np.ones(len(sizes), bool)
        moved[largest] = False
        begins, ends, sizes = begins[moved], ends[moved], sizes[moved]
        numbers = parts + np.arange(len(begins))
        parts += len(begins)
        start[numbers], end[numbers] = begins, ends
        inside = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        part[inside] = np.repeat(numbers, sizes)
        back = step_back[inside]
        found = np.append(back[before[inside] < np.repeat(begins, sizes)], back[after[inside] >= np.repeat(ends, sizes)] + 1)
        new = _changes(np.sort(found[~bound[found]]))
    return bound


def repeated_windows(contexts: list[bytes], length: int) -> list[np.ndarray]:
    """For each context, which of its windows of ``length`` bytes occur more than once in all of them."""
    sizes = np.array([len(c) for c in contexts]) + 1
    symbols = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.uint16) + 1
    starts = np.cumsum(sizes) - sizes
    symbols[starts + sizes - 1] = 0
    order = suffix_order(symbols, length)
    bound = interval_bounds(symbols[order - 1], length)
    repeated = np.zeros(len(symbols), bool)
    repeated[order] = ~(bound[:-1] & bound[1:])
    return [repeated[s : s + max(0, size - length)] for s, size in zip(starts.tolist(), sizes.tolist(), strict=True)]


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[::2], edges[1::2] - 1


FOUND = "anchor long, context long, low int, high int"


def _search_transforms(length: int):
    """Build a transform over each bounded set of whole anchor groups; rows come sorted by anchor."""

    def search(keys: list[tuple[int, int]], texts: list[bytes]) -> pa.RecordBatch:
        out = []
        for (anchor, context), flags in zip(keys, repeated_windows(texts, length), strict=True):
            out += [(anchor, context, low, high) for low, high in zip(*map(np.ndarray.tolist, _ranges(flags)), strict=True)]
        columns = list(zip(*out, strict=True)) or [[], [], [], []]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in FOUND.split(", ")]
        )

    def run(batches):
        keys, texts, held = [], [], 0
        for batch in batches:
            for anchor, context, data in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if held >= TRANSFORM_BYTES and anchor != keys[-1][0]:
                    yield search(keys, texts)
                    keys, texts, held = [], [], 0
                keys.append((anchor, context))
                texts.append(data)
                held += len(data)
        if keys:
            yield search(keys, texts)

    return run


def _window_keys(length: int):
    """A hash for every window of each context, for anchors with too many contexts for one transform."""

    def run(batches):
        for batch in batches:
            for anchor, context, data, copies in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                view, n = memoryview(data), len(data) - length + 1
                window = np.fromiter((xxhash.xxh3_64_intdigest(view[i : i + length]) for i in range(n)), np.uint64, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * n, pa.int64()), pa.array([context] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(window.view(np.int64)), pa.array([copies] * n, pa.int64())],
                    ["anchor", "context", "low", "window", "copies"],
                )

    return run


def find_repeats(texts: DataFrame, length: int = MIN_BYTES, gram: int = GRAM) -> DataFrame:
    """(row, text) to (row, first, last): runs of windows of ``length`` bytes that occur elsewhere too.

    ``row`` is a long; rows that share it must be copies.
    """
    runs = stored(texts.mapInArrow(_anchor_runs(length, gram), RUNS), "anchor-runs")
    # Copies of a context collapse before anything is grouped by anchor.
    contexts = stored(
        runs.groupBy("anchor", "context").agg(
            F.count("*").alias("copies"),
            F.max("again").alias("again"),
            F.min(F.struct("row", "first", "windows")).alias("at"),
        ),
        "contexts",
    )
    anchors = contexts.groupBy("anchor").agg(
        F.count("*").alias("contexts"),
        F.sum("copies").alias("occurrences"),
        F.max("again").alias("any_again"),
        F.sum(F.col("at.windows") + length - 1).alias("bytes"),
    )
    anchors = anchors.where("occurrences > 1 or any_again")
    shared = stored(contexts.join(anchors, "anchor"), "shared-contexts")
    whole = shared.where("copies > 1").select("anchor", "context", F.lit(0).alias("low"), (F.col("at.windows") - 1).alias("high"))

    # The bytes of one copy of each context that has to be compared with others, or within itself.
    wanted = shared.where("contexts > 1 or (copies = 1 and again)").select(
        F.col("at.row").alias("row"),
        F.struct("anchor", "context", (F.col("at.first") + 1).alias("from"), (F.col("at.windows") + length - 1).alias("size"), "copies", "bytes").alias("slice"),
    )
    per_row = wanted.groupBy("row").agg(F.collect_list("slice").alias("slices"))
    sliced = texts.join(per_row, "row").select("text", F.explode("slices").alias("s"))
    data = F.substring("text", F.col("s.from").cast("int"), F.col("s.size").cast("int"))
    sliced = stored(sliced.select("s.anchor", "s.context", data.alias("data"), "s.copies", "s.bytes").distinct(), "context-bytes")

    few = sliced.where(F.col("bytes") <= ANCHOR_BYTES).select("anchor", "context", "data")
    found = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search_transforms(length), FOUND)
    many = sliced.where(F.col("bytes") > ANCHOR_BYTES).select("anchor", "context", "data", "copies")
    windows = many.mapInArrow(_window_keys(length), "anchor long, context long, low int, window long, copies long")
    twice = windows.groupBy("window").agg(F.sum("copies").alias("n"), F.count("*").alias("rows")).where("n > 1")
    twice = stored(twice.select("window", "rows"), "repeated-windows")
    # The few windows that fill a task by themselves are dealt over many, by the context they are in.
    often = twice.where(F.col("rows") > WINDOW_ROWS).select("window", F.lit(WINDOW_PARTS).alias("parts"))
    part = F.pmod(F.xxhash64("context", "low"), F.coalesce("parts", F.lit(1))).cast("int")
    windows = windows.join(often, "window", "left").withColumn("part", part).drop("parts")
    parts = F.when(F.col("rows") > WINDOW_ROWS, WINDOW_PARTS).otherwise(1)
    twice = twice.select("window", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    # Neighbouring windows become one range: they differ from their position in order by the same number.
    in_order = Window.partitionBy("anchor", "context").orderBy("low")
    ranges = windows.join(twice, ["window", "part"]).withColumn("range", F.col("low") - F.row_number().over(in_order))
    ranges = ranges.groupBy("anchor", "context", "range").agg(F.min("low").alias("low"), F.max("low").alias("high"))
    found = found.union(ranges.drop("range"))

    repeats = whole.union(found)
    return runs.join(repeats, ["anchor", "context"]).select(
        "row", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last")
    )


CLEANED = "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>"


def _without(length: int):
    @F.arrow_udf(CLEANED)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans, strict=True):
            data, kept, at, removed, n = text.as_py(), [], 0, 0, 0
            end = 0
            for span in sorted((s["first"], s["last"]) for s in found.as_py() or ()):
                if span[0] > end or not n:
                    n += 1
                    kept.append(data[at : span[0]])
                    end = span[0]
                removed += max(0, span[1] + length - end)
                end = at = max(end, span[1] + length)
            kept.append(data[at:])
            out.append({"n_bytes": len(data), "n_removed": removed, "n_spans": n, "kept": b"".join(kept)})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return cut


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take every byte out of the texts that lies in a ``length``-byte string found elsewhere too.

    All occurrences go, in other documents or the same one; matches do not cross documents.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes.  Null texts count as empty, equal rows
    are copies of each other, and an empty table gives an empty result.
    """
    executors_ready(docs)
    texts = only(docs, doc_id=id_col, text=text_col).select("doc_id", utf8("text").alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    long_enough = texts.where(F.octet_length("text") >= length).select("row", "text")
    spans = find_repeats(long_enough, length).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    cleaned = texts.join(spans, "row", "left").select("doc_id", _without(length)("text", "spans").alias("c"))
    return cleaned.select("doc_id", "c.*")
