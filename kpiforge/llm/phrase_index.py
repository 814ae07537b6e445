"""Find benchmark passages in a corpus with a positional inverted index.

The corpus is indexed once, in segments that hold whole documents: for every word, the
positions where it stands.  A phrase is looked up from its rarest word in the segment:
that word's positions, shifted by its place in the phrase, are intersected with those of
the next rarest, and so on.  Matches are exact, or near ones in which each word may
stand a few places off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, only, stored, utf8

WINDOW = 13
"""Consecutive words that make a match; a shorter item must occur whole."""
SLOP = 2
"""Places by which each word of a near match may be off."""
SEGMENT_WORDS = 500_000
"""A segment is closed once it has this many words; it may end with a longer document."""
BLOCK_BYTES = 4 << 20
"""Benchmark text looked up at once."""
CANDIDATES = 1_000_000
"""Positions intersected at once; a single phrase may have more."""

# A-Z become a-z; every other ASCII character that is neither letter nor digit separates words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


SEGMENT = (
    "segment long, doc_ids binary, known_ids binary, lengths binary, terms binary, postings binary, positions binary"
)


def _segment(number: int, ids: list, lengths: list[int], stream: list[bytes]) -> pa.RecordBatch:
    """One index segment.  One unused position after each document keeps phrases from crossing."""
    lexicon: dict[bytes, int] = {}
    term = np.fromiter((lexicon.setdefault(w, len(lexicon)) for w in stream), np.int64, len(stream))
    sizes = np.array(lengths, np.int64)
    position = np.arange(len(stream)) + np.repeat(np.arange(len(sizes)), sizes)
    # Sorted by word, then position.
    ordered = np.sort(term << 32 | position)
    places = (ordered & 0xFFFFFFFF).astype(np.int32)
    columns = (
        np.array([i or 0 for i in ids], np.int64),
        np.array([i is not None for i in ids], np.uint8),
        sizes.astype(np.int32),
        b" ".join(lexicon),
        np.bincount(term, minlength=len(lexicon)).astype(np.int32),
        np.diff(places, prepend=np.int32(0)),
    )
    data = [pa.array([c if isinstance(c, bytes) else c.tobytes()], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *data], [c.split()[0] for c in SEGMENT.split(", ")])


def _index_segments(batches):
    number = TaskContext.get().partitionId() << 32
    ids, lengths, stream = [], [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            found = words(text.as_py())
            ids.append(doc_id.as_py())
            lengths.append(len(found))
            stream += found
            if len(stream) >= SEGMENT_WORDS:
                yield _segment(number, ids, lengths, stream)
                number += 1
                ids, lengths, stream = [], [], []
    if ids:
        yield _segment(number, ids, lengths, stream)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the positional index of all documents to the shared folder and return it.

    Null texts have no words but stay in the index, as do equal rows and null ids.
    """
    executors_ready(docs)
    texts = only(docs, doc_id=id_col, text=text_col).select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    return stored(texts.mapInArrow(_index_segments, SEGMENT), "phrase-index")


class _Segment:
    """A segment read back for lookups."""

    def __init__(self, row: dict):
        self.number = row["segment"]
        known = np.frombuffer(row["known_ids"], np.uint8)
        self.doc_ids = [int(i) if k else None for i, k in zip(np.frombuffer(row["doc_ids"], np.int64), known, strict=True)]
        self.lengths = np.frombuffer(row["lengths"], np.int32).astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths + 1)))
        self.term = {w: i for i, w in enumerate(row["terms"].split(b" "))} if row["terms"] else {}
        self.postings = np.frombuffer(row["postings"], np.int32).astype(np.int64)
        self.first = np.concatenate(([0], np.cumsum(self.postings)))
        self.places = np.cumsum(np.frombuffer(row["positions"], np.int32), dtype=np.int64)
        self.keys = np.repeat(np.arange(len(self.postings)), self.postings) << 32 | self.places

    def _has(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether any posting lies between the two keys."""
        at = np.searchsorted(self.keys, low)
        return (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] <= high)

    def find(self, terms: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(phrase, start, exact) of all matches, in parts of bounded size.

        Each row of ``terms`` is a phrase, in word numbers of this segment; -1 is a word it lacks.
        """
        known = np.flatnonzero((terms >= 0).all(axis=1))
        terms = terms[known].astype(np.int64)
        rarity = np.argsort(self.postings[terms], axis=1, kind="stable")
        rarest = np.take_along_axis(terms, rarity[:, :1], 1)[:, 0]
        part = np.cumsum(self.postings[rarest]) // CANDIDATES
        for chosen in np.split(np.arange(len(known)), np.flatnonzero(np.diff(part)) + 1):
            phrase, start, exact = self._intersect(terms[chosen], rarity[chosen], rarest[chosen], slop)
            yield known[chosen[phrase]], start, exact

    def _intersect(self, terms, rarity, rarest, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shift the positions of each phrase's rarest word, then keep those where the others stand too."""
        counts = self.postings[rarest]
        phrase = np.repeat(np.arange(len(terms)), counts)
        nth = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = self.places[self.first[rarest][phrase] + nth] - rarity[phrase, 0]
        exact = np.ones(len(phrase), bool)
        doc = np.searchsorted(self.starts, start + rarity[phrase, 0], side="right") - 1
        for step in range(1, terms.shape[1]):
            offset = rarity[phrase, step]
            term = terms[phrase, offset] << 32
            place = start + offset
            low = np.maximum(place - slop, self.starts[doc])
            high = np.minimum(place + slop, self.starts[doc + 1] - 1)
            near = self._has(term | low, term + high)
            if slop:
                exact &= (place >= self.starts[doc]) & self._has(term + place, term + place)
            phrase, start, exact, doc = phrase[near], start[near], exact[near], doc[near]
        return phrase, start, exact


class _Phrases:
    """The distinct windows of a block of items, each with the items that have it."""

    def __init__(self, items: list[dict], window: int):
        lexicon: dict[bytes, int] = {}
        self.items = np.array([item["item_id"] for item in items], object)
        parts: dict[int, list[tuple[int, np.ndarray]]] = {}
        for n, item in enumerate(items):
            text = [lexicon.setdefault(w, len(lexicon)) for w in words(item["text"])]
            if text:
                size = min(window, len(text))
                parts.setdefault(size, []).append((n, sliding_window_view(np.array(text, np.int32), size)))
        self.words = list(lexicon)
        self.windows = [self._distinct(p) for p in parts.values()]

    @staticmethod
    def _distinct(parts: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(windows, owners, first): window w belongs to the items ``owners[first[w]:first[w + 1]]``."""
        windows = np.concatenate([w for _, w in parts])
        item = np.repeat([n for n, _ in parts], [len(w) for _, w in parts])
        numbers: dict[bytes, int] = {}
        number = np.fromiter((numbers.setdefault(w.tobytes(), len(numbers)) for w in windows), np.int64, len(windows))
        pairs = np.unique(number << 32 | item)
        first = np.searchsorted(pairs >> 32, np.arange(len(numbers) + 1))
        return windows[np.unique(number, return_index=True)[1]], pairs & 0xFFFFFFFF, first

    def terms(self, segment: _Segment) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The windows in the segment's word numbers, with their owners."""
        term = np.array([segment.term.get(w, -1) for w in self.words], np.int32)
        for windows, owners, first in self.windows:
            yield term[windows], owners, first


MATCHES = "segment long, row int, doc_id long, n_words long, hits array<int>, items array<string>, near_items array<string>"


def _look_up(window: int, slop: int):
    def run(batches):
        block = phrases = None
        for batch in batches:
            # One segment at a time: a batch may hold many, and each is large once it is read back.
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                if phrases is None or row["block"][0].as_py() != block:
                    block, phrases = row["block"][0].as_py(), _Phrases(row["items"][0].as_py(), window)
                yield _match(_Segment(row.drop_columns(["block", "items"]).to_pylist()[0]), phrases, slop)

    return run


def _names(doc: np.ndarray, phrase: np.ndarray, owners: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct (document, item) pairs of matches, each as one number, document first."""
    match = np.unique(doc << 32 | phrase)
    doc, phrase = match >> 32, match & 0xFFFFFFFF
    counts = first[phrase + 1] - first[phrase]
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.unique(np.repeat(doc, counts) << 32 | owners[np.repeat(first[phrase], counts) + nth])


def _match(segment: _Segment, phrases: _Phrases, slop: int) -> pa.RecordBatch:
    n = len(segment.doc_ids)
    hit = np.zeros(int(segment.starts[-1]) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(n)]
    near_items: list[set[str]] = [set() for _ in range(n)]
    for terms, owners, first in phrases.terms(segment):
        size = terms.shape[1]
        for phrase, start, exact in segment.find(terms, slop):
            np.add.at(hit, start[exact], 1)
            np.add.at(hit, start[exact] + size, -1)
            # The middle of a near match is in its document even if its first word is not.
            doc = np.searchsorted(segment.starts, np.maximum(start + size // 2, 0), side="right") - 1
            doc = np.minimum(doc, n - 1)
            for found, chosen in ((items, exact), (near_items, slice(None))):
                for pair in _names(doc[chosen], phrase[chosen], owners, first).tolist():
                    found[pair >> 32].add(phrases.items[pair & 0xFFFFFFFF])
    covered = np.flatnonzero(np.cumsum(hit))
    bounds = np.searchsorted(covered, segment.starts)
    hits = [covered[a:b] - s for a, b, s in zip(bounds[:-1], bounds[1:], segment.starts, strict=False)]
    strings = pa.list_(pa.string())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([segment.number] * n, pa.int64()),
            pa.array(range(n), pa.int32()),
            pa.array(segment.doc_ids, pa.int64()),
            pa.array(segment.lengths),
            pa.array(hits, pa.list_(pa.int32())),
            pa.array([list(x) for x in items], strings),
            pa.array([list(x) for x in near_items], strings),
        ],
        [c.split()[0] for c in MATCHES.split(", ")],
    )


def match_benchmark(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = SLOP,
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Which words of each indexed document lie in a benchmark window, and which items those are from.

    Returns one row per indexed document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted)
    and ``near_items``, the items of which a window occurs with words up to ``slop`` places off
    (exact matches included).  The benchmark is looked up in blocks of about ``BLOCK_BYTES``, so
    it may be of any size.  Items without words, null ones too, match nothing; a null item id
    reads as the text ``null``.
    """
    executors_ready(index)
    passages = only(benchmark, item_id=item_col, text=text_col).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), utf8("text").alias("text")
    )
    size = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = passages.groupBy(block.alias("block")).agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    # With an empty benchmark one empty block still gives every document its row.
    none = index.sparkSession.range(1).select(F.col("id").alias("block"), F.array().cast(blocks.schema["items"].dataType).alias("items"))
    # At most one task per block: a small benchmark is one file, a large one is built and written in parallel.
    blocks = stored(blocks.union(none).coalesce(n_blocks), "benchmark-blocks")
    if size:
        blocks = blocks.where(F.size("items") > 0)
    if n_blocks > 1:
        # Each task then takes block after block over its segments, and prepares a block's phrases once.
        blocks = blocks.hint("shuffle_replicate_nl")
    found = blocks.crossJoin(index).mapInArrow(_look_up(window, slop), MATCHES)
    merged = found.groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "near_items")],
    )
    return merged.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items", "near_items")


def contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
