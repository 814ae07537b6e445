"""Language identification by compression.

For each language a dictionary holds a little of its text.  A document is compressed
with every dictionary, and the language whose dictionary makes it smallest wins.  When
the best two sizes are nearly equal the answer is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, only

SAMPLE_DOCS = 200
"""Training documents taken per language."""
SAMPLE_CHARS = 2_000
"""Characters taken of each training document."""
DICTIONARY_BYTES = 32_768
LEVEL = 9
BLOCK_BYTES = 4_096
"""Bytes compressed at once.  In a longer block the text would serve as its own dictionary."""
MIN_MARGIN = 0.005
"""Least relative gap between the two smallest sizes for an accepted answer."""
MIN_BYTES = 40
"""A shorter text cannot show a gap; it is accepted on its best guess."""
UNDETERMINED = "und"

_WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """One dictionary per language, most frequent language first."""

    dictionaries: tuple[tuple[str, bytes], ...]


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Build the dictionaries from labelled documents.

    The sample is bounded: ``SAMPLE_DOCS`` documents per language, picked by a hash of
    their id, ``SAMPLE_CHARS`` characters of each.  Rows without text or label are not used.
    """
    rows = only(labelled, doc_id=id_col, text=text_col, lang=lang_col).where("text is not null and lang is not null")
    shuffled = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (
        rows.select("lang", "doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
        .withColumn("turn", F.row_number().over(shuffled))
        .where(F.col("turn") <= SAMPLE_DOCS)
        .collect()
    )
    frequency = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    texts: dict[str, list[str]] = {lang: [] for lang in sorted(frequency, key=lambda k: (-frequency[k], k))}
    for row in sorted(sample, key=lambda r: r.turn):
        texts[row.lang].append(" ".join(_WORDS.findall(row.text.lower())))
    cut = {lang: " ".join(parts).encode()[:DICTIONARY_BYTES] for lang, parts in texts.items()}
    return LanguageModel(tuple((lang, data) for lang, data in cut.items() if len(data) >= 8))


def _compressors(model: LanguageModel) -> list[tuple[str, zstandard.ZstdCompressor]]:
    return [
        (
            lang,
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_checksum=False,
                write_dict_id=False,
            ),
        )
        for lang, data in model.dictionaries
    ]


def classify(text: str, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float, bool]:
    """(language, margin, rejected) of one text.

    All words are compressed, in blocks whose sizes are added up, so that the dictionaries
    count as much in a long text as in a short one.  Ties go to the language that is more
    frequent in training.
    """
    words = _WORDS.findall(text.lower())
    # Superscripts and fractions match as words too, but are no letters.
    if not compressors or not any(c.isalpha() for word in words for c in word):
        return UNDETERMINED, 0.0, True
    data = " ".join(words).encode("utf-8", "replace")
    blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    sizes = [sum(len(c.compress(block)) for block in blocks) for _, c in compressors]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
    margin = (second - sizes[best]) / second
    return compressors[best][0], margin, margin < MIN_MARGIN and len(data) >= MIN_BYTES


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct column (lang, score, rejected) for a text column.

    ``score`` is the margin between the two smallest sizes, 0 to 1.  A null text, or one
    without letters, is ``und`` and rejected.
    """

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        compressors = _compressors(model)
        found = [classify(t.as_py() or "", compressors) for t in texts]
        lang, score, rejected = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"],
        )

    return predict(F.col(text) if isinstance(text, str) else text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row; an empty table gives an empty result."""
    executors_ready(docs)
    found = only(docs, doc_id=id_col, text=text_col).select("doc_id", language("text", model).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
