"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character, and
one pass keeps, per position, the best score and how many pieces it took.  Ties go to the
piece that starts first, as in the tokenizer itself.  Pieces never cross a space, so words
are counted one by one and remembered.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from math import log

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, only

SPACE = "▁"
"""Stands for the space before a word in vocabulary pieces."""
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their log-probabilities.  A character in no piece counts one token per UTF-8 byte."""

    pieces: tuple[tuple[str, float], ...]

    @property
    def unknown(self) -> float:
        return min(score for _, score in self.pieces) - UNKNOWN_PENALTY


def load_vocabulary(path: str) -> UnigramVocabulary:
    """Read the pieces of a SentencePiece model file.

    A model of merge ranks has no probabilities; its piece of rank r gets that of Zipf's
    law, -ln(r + 1).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = all(float(model.get_score(i)).is_integer() for i in plain)
    return UnigramVocabulary(
        tuple((model.id_to_piece(i), -log(1 - model.get_score(i)) if ranked else model.get_score(i)) for i in plain)
    )


def default_vocabulary() -> UnigramVocabulary:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


class TokenCounter:
    def __init__(self, vocabulary: UnigramVocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = vocabulary.unknown
        self.line_ends = not any("\n" in piece for piece, _ in vocabulary.pieces)
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces of the best segmentation of one word."""
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for last, piece in self.automaton.iter(word):
            ending[last].append(piece)
        scores, counts = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            best, count, size = float("-inf"), 0, 0
            # Longest piece first, so an equal score does not replace it.
            for size, score in ending[end - 1]:
                total = scores[end - size] + score
                if total > best:
                    best, count = total, counts[end - size] + 1
            if size != 1:
                total = scores[end - 1] + self.unknown
                if total > best:
                    best, count = total, counts[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
            scores[end], counts[end] = best, count
        return counts[n]

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        total = 0
        known = self.known
        for word in words:
            # No piece holds a line end, so what stands around one is segmented apart.
            first, *rest = word.split("\n") if self.line_ends else (word,)
            total += len(rest)
            for part in (SPACE + first, *filter(None, rest)):
                count = known.get(part)
                if count is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    count = known[part] = self.word(part)
                total += count
        return total


@lru_cache(maxsize=1)
def _counter(vocabulary: UnigramVocabulary) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_count(text: Column | str, vocabulary: UnigramVocabulary) -> Column:
    """Number of tokens in a text column; a null text has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens) for every row, repeated rows included; an empty table gives an empty result."""
    executors_ready(docs)
    return only(docs, doc_id=id_col, text=text_col).select("doc_id", token_count("text", vocabulary).alias("n_tokens"))
