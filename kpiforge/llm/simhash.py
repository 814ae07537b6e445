"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

Candidates come from a generalised pigeonhole search.  The 64 bits are split into
m groups of correlated bits; if two fingerprints differ in at most d bits, then for
any thresholds t_i that sum to d - m + 1 they differ in at most t_i bits of some
group i.  Thresholds are unequal: dynamic programming picks the ones with the
fewest expected candidates, estimated from a bounded sample of fingerprints.
A group with threshold t is probed through keys that leave t of its bits out.
Every candidate pair is verified on all 64 bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, only, stored, utf8
from kpiforge.llm.components import connected_components
from kpiforge.llm.shingles import shingle_hashes

BITS = 64
SAMPLE = 2_000
"""Fingerprints from which bit groups and candidate counts are estimated."""
BUCKET_LIMIT = 50_000
"""Distinct fingerprints that one probe key may bring together in a task; larger sets take the ball search."""
ALL_PAIRS = 24
HASH_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    hashes = shingle_hashes(text, shingle)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASH_BLOCK):
        octets = hashes[at : at + HASH_BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(counts * 2 > len(hashes))
    return int.from_bytes(set_bits.tobytes(), "big", signed=True)


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """Column form of :func:`fingerprint`, as a signed long; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(utf8(text))


def _bit_groups(sample: np.ndarray, m: int) -> list[list[int]]:
    """Split the bits into m groups of near-equal size, keeping correlated bits together."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0))
    alike = np.abs(centred.T @ centred) / np.maximum(np.outer(spread, spread), 1e-9)
    left, groups = set(range(BITS)), []
    for size in [BITS // m + (i < BITS % m) for i in range(m)]:
        group = [max(left, key=lambda b: (alike[b, sorted(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (alike[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def _mask(bits) -> int:
    return sum(1 << b for b in bits)


def _thresholds(groups: list[list[int]], sample: np.ndarray, total: int, distance: int) -> tuple[float, list[int]]:
    """Thresholds (-1 leaves a group out) with the least expected work, by dynamic programming."""
    m, budget = len(groups), distance - len(groups) + 1
    scale = (total / max(len(sample), 1)) ** 2 / 2

    @lru_cache(None)
    def work(i: int, t: int) -> float:
        """Keys written plus candidate pairs met under threshold t in group i."""
        if t < 0:
            return 0.0
        part = sample & np.uint64(_mask(groups[i]))
        width = len(groups[i])
        seen = sum(int((np.bitwise_count(part ^ x) <= t).sum()) - 1 for x in part) * scale
        expected = total**2 / 2 * sum(comb(width, k) for k in range(t + 1)) / 2.0**width
        return 20.0 * comb(width, t) * total + max(seen, expected)

    @lru_cache(None)
    def best(i: int, left: int) -> tuple[float, tuple[int, ...]]:
        if i == m:
            return (0.0, ()) if left == 0 else (float("inf"), ())
        # Groups after this one can take back at most one each.
        options = range(-1, min(len(groups[i]), left + (m - i - 1)) + 1)
        return min(
            ((work(i, t) + best(i + 1, left - t)[0], (t, *best(i + 1, left - t)[1])) for t in options),
            default=(float("inf"), ()),
        )

    cost, chosen = best(0, budget)
    return cost, list(chosen)


def probe_masks(sample: np.ndarray, total: int, distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under at least one."""
    plans = []
    for m in range(1, distance + 2):
        groups = _bit_groups(sample, m)
        if m == 1 and distance > 2:
            continue
        cost, chosen = _thresholds(groups, sample, total, distance)
        plans.append((cost, m, groups, chosen))
    _, _, groups, chosen = min(plans, key=lambda p: p[:2])
    return [
        _mask(set(bits) - set(out))
        for bits, t in zip(groups, chosen, strict=True)
        if t >= 0
        for out in combinations(bits, t)
    ]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _bucket_links(members: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect a bucket exactly as all its pairs within ``distance`` would.

    A search over the members not yet reached gives at most one link per member, so
    a bucket of near copies does not produce all its pairs.
    """
    a, b = [], []
    rest = members
    while len(rest) > 1:
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            for x in queue.pop():
                near = np.bitwise_count(rest ^ x) <= distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    a.append(np.full(len(found), x))
                    b.append(found)
                    queue.append(found)
                    if not len(rest):
                        break
    return a, b


def _links_in_buckets(distance: int):
    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            bucket = np.repeat(np.arange(len(sizes)), sizes)
            small = np.repeat(sizes <= ALL_PAIRS, sizes)
            a, b = [], []
            for step in range(1, ALL_PAIRS):
                near = (bucket[step:] == bucket[:-step]) & small[step:]
                near &= np.bitwise_count(flat[step:] ^ flat[:-step]) <= distance
                a.append(flat[:-step][near])
                b.append(flat[step:][near])
            for k in np.flatnonzero(sizes > ALL_PAIRS):
                more = _bucket_links(flat[starts[k] : starts[k] + sizes[k]], distance)
                a += more[0]
                b += more[1]
            pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def _ball_links(prints: DataFrame, distance: int) -> DataFrame:
    """The same connections for sets too large for one task, in work linear in the set.

    Each fingerprint is listed under every value within distance // 2 flips of it (for
    an odd distance, with one more bit left out).  Two fingerprints share such a value
    exactly if they are within ``distance``, so each links to the smallest one there.
    """
    flips = [_mask(c) for r in range(distance // 2 + 1) for c in combinations(range(BITS), r)]
    flipped = prints.select("fp", F.explode(F.array([F.lit(_signed(x)) for x in flips])).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"), F.lit(0).alias("out")
    )
    if distance % 2:
        flipped = flipped.select("fp", "point", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("out")).select(
            "fp", F.expr("point & ~shiftleft(1L, out)").alias("point"), "out"
        )
    least = flipped.groupBy("point", "out").agg(F.min("fp").alias("b"))
    return flipped.join(least, ["point", "out"]).select(F.col("fp").alias("a"), "b").where("a != b")


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b) links connecting the distinct ``fp`` values that differ in at most ``distance`` bits.

    The links connect the same groups as all such pairs do; they are not all the pairs.
    """
    executors_ready(prints)
    total = prints.count()
    rows = prints.orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()
    sample = np.array([r.fp for r in rows], dtype=np.int64).view(np.uint64)
    if total < 2:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    masks = F.array([F.lit(_signed(x)) for x in probe_masks(sample, total, distance)])
    probes = prints.select("fp", F.posexplode(masks).alias("mask", "bits")).select(
        "fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("value")
    )
    far = None
    if total > BUCKET_LIMIT:
        full = probes.groupBy("mask", "value").count().where(F.col("count") > BUCKET_LIMIT)
        full = stored(full.select("mask", "value"), "full-buckets")
        if not full.isEmpty():
            far = _ball_links(probes.join(full, ["mask", "value"]).select("fp").distinct(), distance)
            probes = probes.join(full, ["mask", "value"], "left_anti")
    buckets = probes.groupBy("mask", "value").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    near = buckets.select("fps").mapInArrow(_links_in_buckets(distance), "a long, b long")
    return near if far is None else near.union(far)


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of at most ``distance``
    differing bits.  Null and wordless texts share fingerprint zero and are linked
    like any other.  Rows with a null id are grouped too but never name a group unless
    it has no other id.  Equal rows stay as they are; an empty table gives an empty one.
    """
    executors_ready(docs)
    marked = only(docs, doc_id=id_col, text=text_col).select("doc_id", simhash("text", shingle).alias("fp"))
    marked = stored(marked, "fingerprints")
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints.select("fp"), distance))
    rooted = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
