"""Find secrets in text: known credential forms, and random-looking strings by entropy.

Known forms are patterns.  Other candidates are long unbroken strings; a window slides
over each, and the Shannon entropy of its characters is kept up to date by changing the
counts of the one character that leaves and the one that enters.  Every character class
has its own threshold.  UUIDs are not reported, and windows that touch a harmless word do
not count.  All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import only

# Credential forms, in reporting order: pattern, then the least length of the group that must reach it.
BASE_FORMS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}


@dataclass(frozen=True)
class CharClass:
    """Candidate strings of one character class, and the entropy that marks one as random."""

    name: str
    pattern: str
    alphabet: str
    window: int
    min_bits: float


HEX_DIGITS = "0123456789ABCDEFabcdef"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
CLASSES = (
    CharClass("random_hex", r"(?<![A-Za-z0-9+/_=-])[0-9A-Fa-f]{20,}(?![A-Za-z0-9+/_=-])", HEX_DIGITS, 20, 3.0),
    CharClass(
        "random_base64",
        # At least one digit and one letter beyond hex, so that long words and hex strings are no candidates.
        r"(?<![A-Za-z0-9+/_=-])(?![0-9A-Fa-f]+(?![A-Za-z0-9+/_=-]))(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])",
        BASE64,
        20,
        3.7,
    ),
)
# Values that look random and are none.
UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
# Parts that are no secret, though what is joined to them may be one: example keys of public
# documentation, running alphabets or digits, and words of placeholders.
HARMLESS = (
    r"(?i)wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|je7MtGbClwBF/2Zp9Utk/h3yCo8nvbEXAMPLEKEY"
    r"|abcdefghij|0123456789|example|placeholder|changeme|your[_-]?(api|secret|token|key)"
)


def matches(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Array of (kind, start, end, value) for the pattern's leftmost non-overlapping matches.

    Offsets count code points.  A match whose ``group`` is shorter than ``least`` is dropped
    after matching, so the characters it used stay used.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # The text between matches gives the offsets: a match starts after all earlier gaps and matches.
    gaps = F.split(text, pattern, -1)
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    placed = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), whole.alias("hit"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), nothing.alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))).alias("at"),
            F.when(
                F.length(x["value"]) >= least,
                F.concat(
                    acc["found"],
                    F.array(
                        F.struct(
                            F.lit(kind).alias("kind"),
                            (acc["at"] + F.length(x["gap"])).alias("start"),
                            (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"),
                            x["value"].alias("value"),
                        )
                    ),
                ),
            )
            .otherwise(acc["found"])
            .alias("found"),
        ),
    )
    return F.when(F.size(whole) > 0, placed["found"]).otherwise(nothing)


def peak_entropy(value: Column, chars: CharClass) -> Column:
    """The highest Shannon entropy (bits per character) of any window over ``value``.

    With counts c in a window of w characters, entropy is log2(w) - sum(c log2 c) / w.  One
    step takes a character out and one in, which changes two counts and two terms.
    """
    w = chars.window
    term = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(w + 2)])
    # Each character's place in the alphabet, looked up once; the array is shifted by a window
    # to give the characters that leave, with 0 as long as none does.
    come = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(chars.alphabet), c))
    gone = F.concat(F.array_repeat(F.lit(0), w), come)
    moves = F.slice(F.arrays_zip(come.alias("come"), gone.alias("gone"), F.sequence(F.lit(1), F.length(value)).alias("at")), 1, F.length(value))

    def step(acc: Column, move: Column) -> Column:
        more, less = F.get(acc["counts"], move["come"]), F.get(acc["counts"], move["gone"])
        leaves = move["gone"] > 0
        change = F.when(move["come"] == move["gone"], F.lit(0.0)).otherwise(
            F.get(term, more + 1) - F.get(term, more) + F.when(leaves, F.get(term, less - 1) - F.get(term, less)).otherwise(0.0)
        )
        total = acc["total"] + change
        return F.struct(
            F.transform(
                acc["counts"], lambda c, k: c + (k == move["come"]).cast("int") - ((k == move["gone"]) & leaves).cast("int")
            ).alias("counts"),
            total.alias("total"),
            F.when(move["at"] >= w, F.least(acc["least"], total)).otherwise(acc["least"]).alias("least"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(chars.alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(w * log2(w)).alias("least")
    )
    return F.lit(log2(w)) - F.aggregate(moves, start, step)["least"] / w


def _random(chars: CharClass):
    # The windows that touch no harmless part are those that lie between two of them.
    return lambda m: ~m["value"].rlike(UUID) & F.exists(
        F.split(m["value"], HARMLESS, -1), lambda part: peak_entropy(part, chars) >= chars.min_bits
    )


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every document, by kind.

    Returns one row per input row: ``doc_id``, ``base`` (known forms) and ``random``
    (high-entropy strings), each an array of (kind, start, end, value) with code-point
    offsets and exclusive ends.  A null text counts as empty; texts without secrets have
    empty arrays; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return only(docs, doc_id=id_col, text=text_col).select(
        "doc_id",
        F.concat(*[matches(text, p, kind, group, least) for kind, (p, group, least) in BASE_FORMS.items()]).alias("base"),
        F.concat(*[F.filter(matches(text, c.pattern, c.name), _random(c)) for c in CLASSES]).alias("random"),
    )


def joined_spans(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, ordered by start and then by kind as listed, comma-joined."""
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, kinds)), s["kind"]), s["end"], s["kind"].alias("kind"))
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
