"""Small made-up documents for the corpus operator tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "alpha beta gamma delta the of and to in is über café naïve 12 x-ray end. Line, go run sea".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", str(rng.randrange(30))]) for _ in range(n))


def documents() -> list[tuple]:
    """Unique texts, exact and near copies, shared passages, and null, blank, short and very long texts."""
    rng = random.Random(7)
    texts: list[str | None] = [sentence(rng, rng.randrange(60, 200)) for _ in range(40)]
    shared = sentence(rng, 40)
    for i in range(40):
        words = texts[i % 8].split()
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [f"{sentence(rng, 30)}\n{shared}\n{sentence(rng, 30)}" for _ in range(12)]
    texts += [texts[0], texts[0], texts[3].upper(), None, None, "", "  \n\t ", "one", "two words", "two words"]
    texts += ["ab " * 300, "z" * 5000, "na na na na na na " * 40, sentence(rng, 20_000), "tab\tand\x0bfeed\x0c \r\n end"]
    return [(i, t, "en", f"site{i % 7}" if i % 11 else None, len(t or "")) for i, t in enumerate(texts)]


def table(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
