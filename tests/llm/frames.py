"""Small document tables with odd rows; all texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, shard int, fp long, size long, hash long"
"""Documents with columns whose names the operators use themselves."""


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(words))


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "xx", sources[i % len(sources)], 0, 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 1) -> list[str | None]:
    """Null, empty, blank, tiny, repeated, near-equal, one-letter and very long texts."""
    rng = random.Random(seed)
    base = sentence(rng, 120)
    return [
        None,
        "",
        " \t\n",
        "a",
        "é ß 😀 Ä",
        base,
        base,
        base + " tail",
        "zz " + base[:300],
        "x" * 2_000,
        "ab" * 900,
        sentence(rng, 20_000),
        *[sentence(rng, rng.randint(1, 80)) for _ in range(30)],
    ]
