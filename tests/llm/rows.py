"""Small tables of documents for the tests, with odd rows. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, recipe string, text_hash int"


def documents() -> list[tuple]:
    """Copies, near copies, shared passages, NULLs, empty and long texts; two columns with clashing names."""
    rng = random.Random(5)
    words = [rng.choice("bdfgklmnprst") + rng.choice("aeiouéü") + rng.choice("lmnrst") + str(i % 7) for i in range(900)]

    def text(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    base, passage = text(120), text(60)
    near = base.split()
    near[5] = "changed"
    texts = [base, base, base.replace(" ", "\n"), " ".join(near), f"{text(70)} {passage} {text(30)}"]
    texts += [f"{passage} {text(20)}", f"{text(10)} {passage}", passage, "", None, " \t\n", None, "one", "two words", "one"]
    texts += ["same " * 130, "same " * 90, text(30_000), "x" * 200_000, "ü  a\u2581b \x00 🙂 "]
    rows = [(i + 1, t, "r", 7) for i, t in enumerate(texts)]
    return rows + [rows[0], (3, "another text", None, None), (None, base, None, 1), (None, "no id", "r", None)]
