"""Small tables made up for the tests, and plain versions of what the operators compute."""

from __future__ import annotations

import random
import re

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACES = " \t\n\x0b\x0c\r"


def spaced_words(text: str | None) -> list[str]:
    return [w for w in re.split(f"[{SPACES}]+", text or "") if w]


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def documents(spark, n: int = 120, seed: int = 5):
    """Random texts with copies, near copies, shared lines and odd ones; returns the table and its rows."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "Mi", "té", "zu", "ra", "ño", "7", "漢"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    line = lambda: " ".join(word() for _ in range(rng.randint(1, 14)))
    shared = [line() for _ in range(6)]
    texts = [None, "", " \t\n ", "a", "one two", "\n\n\n", "ab" * 600, "x" * 1500, "long " * 30_000]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.15:
            texts.append(rng.choice(texts))
        elif kind < 0.3 and (old := rng.choice(texts)):
            at = rng.randrange(len(old))
            texts.append(old[:at] + word() + old[at:])
        else:
            texts.append("\n".join(rng.choice([line(), line(), rng.choice(shared), "  " + rng.choice(shared).upper() + " "]) for _ in range(rng.randint(1, 12))))
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["web", None]), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3), rows
