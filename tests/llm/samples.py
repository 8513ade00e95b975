"""Small document tables for tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string"


def documents(seed: int = 3, count: int = 60) -> list[tuple]:
    """Texts with copies, shared passages, odd white space, nulls and a repeated row."""
    rng = random.Random(seed)
    words = ["ab", "cé", "Dog", "e,", "f", "gamma", "hh", "ß", "日本", "z" * 30]
    passage = " ".join(rng.choice(words) for _ in range(60))
    rows = [(0, None, "s"), (1, "", "s"), (2, " \n\t", "s"), (3, "one", None), (4, passage, "s")]
    for i in range(5, count):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(120)))
        if i % 3 == 0:
            cut = rng.randrange(len(text) + 1)
            text = text[:cut] + passage[rng.randrange(40) :] + "\n" + text[cut:]
        elif i % 7 == 0:
            text = rows[rng.randrange(4, i)][1]
        rows.append((i, text, f"s{i % 2}"))
    rows.append((count, "yes no " * 200, "s"))
    return [*rows, rows[9]]
