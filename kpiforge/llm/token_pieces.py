"""Turn documents into pieces of token ids that fit into one training sequence.

The tokenizer treats each word between white space by itself, so ids are remembered per
word.  Words of plain letters go straight to its merge model, without the normalisation
and splitting that would leave them as they are; all others take the whole tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, only, utf8

SEQUENCE = 4096
"""Tokens in a training sequence."""
END = 1
"""The id that ends each document."""
ID_BYTES = 4
REMEMBERED_WORDS = 300_000
REMEMBERED_BYTES = 64
"""Longer words are not remembered."""
SMALL_LETTERS = "a-zß-öø-ÿ"
PLAIN_WORD = re.compile(f"([{SMALL_LETTERS}A-ZÀ-ÖØ-Þ]+)([.,]?)")
"""Letters that normalisation leaves alone, but for their case, and one mark after them."""


def default_tokenizer() -> str:
    """The 49,000-piece word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Token ids by word, as unsigned 32-bit numbers in the machine's (little-endian) order.

    Made for tokenizers of lower-case words that drop white space.  When too many words are
    remembered, those not met since the last such moment are forgotten.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        letters = [chr(c) for c in range(0xDF, 0x100) if re.match(f"[{SMALL_LETTERS}]", chr(c))]
        # The merge model works on stand-ins for bytes.
        self.stand_ins = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self.marks = {mark: self._whole(mark) for mark in ("", ".", ",")}
        self.older: dict[bytes, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text)
        if plain is None:
            return self._whole(text)
        core = plain[1].lower()
        if core != text:
            # Its letters alone may be known already.
            return self[core.encode()] + self.marks[plain[2]]
        return array("I", [token.id for token in self.merges.tokenize(core.translate(self.stand_ins))]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        found = self.older.get(word) or self._ids(word)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    length: int = SEQUENCE,
    end: int = END,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document as token ids and ``end``, cut into pieces of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.  Returns one
    row per piece: ``doc_id``, ``piece`` from 0, ``start`` (the document's tokens before it)
    and ``tokens``, the ids as little-endian unsigned 32-bit numbers.  All pieces but a
    document's last have the full length.  A null, empty or blank text is the end id alone;
    repeated rows are cut each on their own; an empty table gives an empty result.
    """
    executors_ready(docs)
    made = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("tokens", pa.binary())])

    @F.arrow_udf("array<struct<piece:int,start:long,tokens:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer)
        last = end.to_bytes(ID_BYTES, "little")
        step = length * ID_BYTES
        rows = []
        for text in texts:
            ids = encoder.encode(text.as_py()) + last
            rows.append([(k, k * length, ids[at : at + step]) for k, at in enumerate(range(0, len(ids), step))])
        return pa.array(rows, pa.list_(made))

    return only(docs, doc_id=id_col, text=text_col).select("doc_id", F.inline(cut(utf8("text"))))
