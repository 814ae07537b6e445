"""Document fingerprints for containment between texts of very unequal length.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so its
size follows the text.  Fingerprints of parts merge into that of the whole, and the
share of one fingerprint's hashes found in another estimates how much of the text is
contained there.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, only, stored
from kpiforge.llm.shingles import shingle_hashes

SHINGLE = 5
FRACTION = 2
"""One hash in so many is kept.  Few are left out, so that short texts are found in long ones too."""
HASH_BYTES = 6


def sketch(text: bytes) -> np.ndarray:
    """The distinct shingle hashes under the threshold, ascending.

    Hashes have 48 bits.  If none is under the threshold the smallest one is kept, so
    only a text without words has an empty sketch.
    """
    return _under_threshold(np.unique(shingle_hashes(text, SHINGLE) >> np.uint64(64 - 8 * HASH_BYTES)))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return _under_threshold(np.union1d(a, b))


def _under_threshold(hashes: np.ndarray) -> np.ndarray:
    return hashes[: max(1, int(np.searchsorted(hashes, (1 << 8 * HASH_BYTES) // FRACTION)))]


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller sketch's text that the other one holds, 0 to 1.

    Two empty sketches are alike; an empty and a filled one are not.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def encode(hashes: np.ndarray) -> str:
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES :]
    return base64.b64encode(octets.tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    octets = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(octets, ((0, 0), (8 - HASH_BYTES, 0))).reshape(-1).view(">u8").astype(np.uint64)


def with_following(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents into ``parts`` id ranges, each followed by the first document of the next.

    Returns (part, extra, doc_id, text), one range per partition in id order; the row with
    ``extra`` comes last and is there only to be looked at.  The first document follows
    the last.  Every text moves once, and one text per range twice.
    """
    low_high = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.unique(np.array(low_high or [], dtype=np.float64))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        values = ids.cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, values, side="left").astype(np.int32))

    dealt = docs.withColumn("part", range_of("doc_id"))
    # One row per range: its first id, and the range before it, which needs to see that document.
    heads = docs.select("doc_id").withColumn("part", range_of("doc_id")).groupBy("part").agg(F.min("doc_id").alias("head"))
    around = Window.orderBy("part")
    heads = heads.select(
        F.col("part").alias("head_part"),
        "head",
        F.coalesce(F.lag("part").over(around), F.max("part").over(Window.partitionBy())).alias("before"),
    )
    # Written first, so that Spark knows how small this is and leaves the texts where they are for the join.
    heads = stored(heads, "range-heads")
    same = (F.col("part") == F.col("head_part")) & F.col("doc_id").eqNullSafe(F.col("head"))
    seen = F.array(F.struct(F.col("part"), F.lit(False).alias("extra")), F.struct(F.col("before").alias("part"), F.lit(True).alias("extra")))
    placed = dealt.join(heads, same, "left").select("doc_id", "text", F.explode(seen).alias("at")).where("at.part is not null")
    return (
        placed.select("at.part", "at.extra", "doc_id", "text")
        .repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("part", "extra", "doc_id", "text")
    )


def _compare(batches):
    """Fingerprint each document and its edited text; the next row is the next document."""
    current = None
    rows: list[tuple] = []
    for batch in batches:
        for extra, doc_id, text in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
            text = text.as_py() or ""
            following = (doc_id.as_py(), text, sketch(text.encode()))
            if current is not None:
                rows.append(_row(current, following))
            current = None if extra.as_py() else following
        if rows:
            yield _batch(rows)
            rows = []


def _row(current: tuple, following: tuple) -> tuple:
    doc_id, text, own = current
    half = len(text) // 2
    edited = (text[: len(text) - half] + following[1][:half]).encode()
    changed = sketch(edited)
    return (
        doc_id,
        len(text),
        hashlib.sha256(edited).hexdigest(),
        encode(own),
        encode(changed),
        containment(own, changed),
        containment(own, following[2]),
    )


OUTPUT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_TYPES = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
_NAMES = [column.split()[0] for column in OUTPUT.split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and measure it against an edited copy and the next document.

    The edited copy replaces the last half of the characters by as many from the start of
    the next document in id order; the first document follows the last.  Returns one row
    per input row.  Null texts count as empty, equal texts have equal fingerprints, rows
    that share an id are ordered by text, rows without an id come first (the last document
    is still followed by the smallest id), and an empty table gives an empty result.
    """
    executors_ready(docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = only(docs, doc_id=id_col, text=text_col)
    return with_following(texts, parts).mapInArrow(_compare, OUTPUT)
