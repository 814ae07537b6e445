"""Find runs: stretches of words that repeat with a fixed period.

Every run has a Lyndon root, a period of it that is smaller than its own rotations, under
the order of the words or under the reverse order, and that root is the longest Lyndon word
at its position.  Suffixes are therefore grouped by their longest Lyndon word, as the first
phase of a suffix sorter does (Baier, 2016), once per order.  Each root is then extended to
both sides for as long as the words agree with those one period away.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, only, utf8

EXPONENT = 4
"""Times that a run holds its period at least."""
LENGTH = 6
"""Words in a run at least."""
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(word: list[int], reverse: bool = False) -> list[int]:
    """Length of the longest Lyndon word at each position of ``word``, a list of letters.

    A group holds the suffixes for which the same Lyndon word is known so far; groups are
    kept in order.  The highest group is final.  Each of its members lengthens the word of
    the nearest suffix before it that is not final yet, and that suffix moves to a new group
    just above its old one, higher the more members it was lengthened by.
    """
    n = len(word)
    places: dict[int, list[int]] = {}
    for i, letter in enumerate(word):
        places.setdefault(letter, []).append(i)
    letters = sorted(places, reverse=reverse)
    members = [places[letter] for letter in letters]
    rank = {letter: k for k, letter in enumerate(letters)}
    group = [rank[letter] for letter in word]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    # The last places stand for the ends of the list of suffixes that are not final.
    left, right = list(range(-1, n)), [*range(1, n + 1), 0]
    length = [1] * n

    now = len(members) - 1
    while now >= 0:
        size, lengthened = 0, []
        for i in members[now]:
            if group[i] != now:
                continue
            size = length[i]
            before, after = left[i], right[i]
            right[before], left[after] = after, before
            if before < 0:
                continue
            if lengthened and lengthened[-1][0] == before:
                lengthened[-1][1] += 1
            else:
                lengthened.append([before, 1])
        moved: dict[tuple[int, int], list[int]] = {}
        for before, copies in lengthened:
            length[before] += copies * size
            moved.setdefault((copies, group[before]), []).append(before)
        for copies, old in sorted(moved, reverse=True):
            new, higher = len(members), above[old]
            members.append(moved[copies, old])
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher < new:
                below[higher] = new
            for i in members[new]:
                group[i] = new
        now = below[now]
    return length


def runs_of(word: list[int], exponent: int = EXPONENT, least: int = LENGTH) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run in a list of letters."""
    n, found = len(word), set()
    for reverse in (False, True):
        # Per period, the end of the last stretch that was extended; roots inside it belong to it.
        reach: dict[int, int] = {}
        for i, period in enumerate(lyndon_lengths(word, reverse)):
            end = i + period
            if end <= reach.get(period, 0):
                continue
            while end < n and word[end] == word[end - period]:
                end += 1
            start = i
            while start and word[start - 1] == word[start - 1 + period]:
                start -= 1
            reach[period] = end
            if end - start >= max(least, exponent * period):
                found.add((start, end - start, period))
    return found


def _stretches(ids: np.ndarray, copies: int, least: int) -> list[tuple[int, int]]:
    """Cut a text at the words that occur too rarely to be in a run; (start, end) of what is left.

    A run holds each of its words once per period.
    """
    parts = [(0, len(ids))]
    # What is cut off makes further words rare.
    for _ in range(3):
        cut = []
        for start, end in parts:
            _, inverse, counts = np.unique(ids[start:end], return_inverse=True, return_counts=True)
            rare = np.flatnonzero(counts[inverse] < copies)
            bounds = np.concatenate(([-1], rare, [end - start]))
            long = np.flatnonzero(np.diff(bounds) > least)
            cut += [(start + int(bounds[k]) + 1, start + int(bounds[k + 1])) for k in long]
        if cut == parts:
            break
        parts = cut
    return parts


def text_runs(words: list[bytes], exponent: int = EXPONENT, least: int = LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text's words, by start and period."""
    if len(words) < least:
        return []
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    found = []
    for start, end in _stretches(ids, exponent, least):
        found += [(start + at, length, period) for at, length, period in runs_of(ids[start:end].tolist(), exponent, least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_and_rest(text: Column | str, exponent: int = EXPONENT, least: int = LENGTH) -> Column:
    """Struct of a text's ``runs`` and of its ``rest``: each run cut to its first period."""
    made = pa.struct([("runs", pa.list_(RUN)), ("rest", pa.string())])

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, rest string")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = text.as_py().split()
            runs = text_runs(words, exponent, least)
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            rows.append({"runs": [dict(zip(("start", "length", "period"), run)) for run in runs], "rest": b" ".join(words).decode()})
        return pa.array(rows, made)

    return find(utf8(text))


def periodic_runs(
    docs: DataFrame, exponent: int = EXPONENT, least: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's runs of repeated words, and its text with every run cut to its first period.

    Words are separated by ASCII white space and numbered from 0.  A run is a stretch of at
    least ``least`` words and ``exponent`` (2 or more) times its smallest period that no
    neighbouring word continues.  Returns one row per input row, repeated rows included:
    ``doc_id``, ``runs`` (start, length and period, in this order) and ``rest``, the words
    left, joined by one space.  A null, empty or blank text has no run and an empty rest; an
    empty table gives an empty result.
    """
    executors_ready(docs)
    found = only(docs, doc_id=id_col, text=text_col).select("doc_id", runs_and_rest("text", exponent, least).alias("found"))
    return found.select("doc_id", "found.runs", "found.rest")
