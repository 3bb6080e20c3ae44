"""Small corpora made up for the tests: pseudo-words from a fixed seed, with the odd rows that operators must take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "er", "ing", "wh", "ou"], "de": ["sch", "ung", "ei", "ß", "ver"],
             "fr": ["eau", "é", "ment", "oi", "ç"], "es": ["ción", "ado", "ñ", "que", "os"]}


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)]


def edited(rng: random.Random, text: str, edits: int) -> str:
    """The text with some words replaced."""
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), edits):
        parts[i] = f"new{rng.randrange(10_000)}"
    return " ".join(parts)


def texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Plain texts in four languages, exact and near copies, a shared passage, and odd ones."""
    rng = random.Random(seed)
    plain = [" ".join(words(rng, rng.randint(30, 120), lang)) for _ in range(count // 4) for lang in SYLLABLES]
    passage = " ".join(words(rng, 90))
    near = [edited(rng, plain[0], e) for e in (1, 2, 3, 5, 8, 8)]
    shared = [plain[i] + " " + passage + " " + plain[i + 1] for i in range(2, 6)]
    odd = [None, "", "   \n\t ", "one", "One", "two words", "aaaa" * 300, "ß" * 500, "A  b\tc\x0bd\ne", "long " * 5000]
    return plain + plain[:3] + [plain[1].upper()] + near + shared + odd


def documents(spark: SparkSession, values: list[str | None] | None = None) -> DataFrame:
    values = texts() if values is None else values
    langs = list(SYLLABLES)
    rows = [(i, t, None if i % 17 == 0 else langs[i % 4], None if i % 13 == 0 else f"src{i % 3}", len(t or ""))
            for i, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)
