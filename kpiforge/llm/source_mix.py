"""Mix sources to target weights by hash thresholds, without sorting documents.

Each source must contribute a target number of words.  Whole passes over the source
are taken first; the rest is the set of documents whose hash lies below a threshold.
The threshold comes from nested histograms: words per source and hash bucket, then
only the bucket in which the budget ends is split again.  All steps are built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.common import only, stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BUCKET_BITS = 12
LEVELS = 4
"""Nested histograms; together they resolve 48 bits of the hash."""


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, size) totals to (source, source_size, target).

    Sources in code-point order, null last, take the weights in turn and share the sum
    of all sizes.  A target stops at ``repeats`` times its source's size and the excess
    is shared again by weight until none is above.  That fixed point is found directly:
    in order of size per weight, the capped sources come first, and the rest share what
    the capped ones leave.  The windows run over one row per source.
    """
    in_turn = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(in_turn) - 1) % len(weights)
    weighed = sizes.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight")
    )
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = weighed.select(
        "*",
        (F.sum("source_size").over(everything) - repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))).alias("words"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))).alias("weights"),
    )
    most = repeats * F.col("source_size")
    capped = F.col("words") * F.col("weight") > most * F.col("weights")
    # The first source that is not capped has the largest words per weight of those that are not.
    share = F.max(F.when(~capped, F.col("words") / F.col("weights"))).over(everything)
    return left.select("source", "source_size", F.least(share * F.col("weight"), most.cast("double")).alias("target"))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * (level + 1))


def hash_thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, hash, size) and (source, budget) to (source, below).

    A source's documents whose last-level bucket is under ``below`` hold a total size as
    near its budget as that histogram can tell.  Budgets are under the source's size;
    sources of size 0 do not appear.
    """
    state = budgets.select("source", "budget", F.lit(0).cast("long").alias("below"))
    for level in range(LEVELS):
        inside = docs.alias("d").join(state.select("source", "budget", "below").alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        if level:
            # Only documents in the bucket where the source's budget ends are counted again.
            inside = inside.where(_bucket(level - 1) == F.col("below"))
        counts = inside.groupBy("s.source", "budget", _bucket(level).alias("bucket")).agg(F.sum("size").alias("size"))
        ends = counts.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
        crossing = F.min(F.struct("bucket", (F.col("upto") - F.col("size")).alias("before"), "size"))
        found = ends.where(F.col("upto") > F.col("budget")).groupBy("source", "budget").agg(crossing.alias("at"))
        state = stored(
            found.select("source", (F.col("budget") - F.col("at.before")).alias("budget"), F.col("at.bucket").alias("below"), "at.size"),
            "thresholds",
        )
    nearer_with = F.when(F.col("budget") * 2 > F.col("size"), 1).otherwise(0)
    return state.select("source", (F.col("below") + nearer_with).alias("below"))


def _hash(id_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.lit("mix"))


def mix_plan(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    repeats: int = MAX_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What each source gives to the mix, one row per source.

    Returns ``source``, ``source_size``, ``target``, ``passes`` (how often all of its documents
    are taken) and ``below`` (documents under this hash are taken once more).
    """
    sized = only(docs, doc_id=id_col, text=text_col, source=source_col).select(
        "source", word_count("text").alias("size"), _hash("doc_id").alias("hash")
    )
    sized = stored(sized, "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(source_targets(totals, weights, repeats).withColumn("passes", passes), "source-targets")
    rest = plan.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"))
    below = hash_thresholds(sized, rest)
    planned = (
        plan.alias("p")
        .join(below.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")), "left")
        .select("p.source", "source_size", "target", "passes", F.coalesce("below", F.lit(0)).alias("below"))
    )
    return stored(planned, "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """(doc, plan, copies): each row, its source's plan, and how often the mix takes it."""
    of_source = F.struct(*plan.columns)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = rows.join(
        plan.select(F.col("source").alias("of"), of_source.alias("plan")), F.col("doc")[source_col].eqNullSafe(F.col("of"))
    )
    once_more = F.shiftrightunsigned(F.xxhash64(F.col("doc")[id_col], F.lit("mix")), 64 - BUCKET_BITS * LEVELS) < F.col("plan.below")
    return joined.select("doc", "plan", (F.col("plan.passes") + once_more.cast("int")).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document the mix takes, under a plan made by :func:`mix_plan`.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (a whole multiple of ``size``) and ``source``.  The choice depends only on ids,
    sizes and sources, so a rerun gives the same mix.  Rows with the same id are chosen alike.
    A null source is a source of its own; a null or blank text has size 0 and adds nothing.
    An empty table gives an empty result.
    """
    sized = only(docs, doc_id=id_col, text=text_col, source=source_col).select("doc_id", "source", word_count("text").alias("size"))
    return with_copies(sized, plan).select(
        "doc.doc_id",
        "doc.size",
        "plan.source_size",
        "plan.target",
        (F.col("doc.size") * F.col("copies")).alias("taken"),
        "doc.source",
    )
