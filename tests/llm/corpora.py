"""Small corpora made up for the tests."""

from __future__ import annotations

import os
import random

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string"

ODD_TEXTS = [
    None, "", " ", "\n\n\n", "one", "a  b", " lead", "trail ", "tab\tand\x0bmore\r\n", "x y   z",
    "<|endoftext|> is text here", "café \U0001f600\U0001f600 naïve", "a" * 5000, "word " * 3000, "\n".join(["same line here"] * 7),
]


def sentences(seed: int, n: int, vocabulary: int = 300) -> list[str]:
    rng = random.Random(seed)
    syllables = ["ba", "ne", "ti", "or", "sul", "em", "kra", "vo"]
    known = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(vocabulary)]
    return [" ".join(rng.choices(known, k=rng.randint(6, 14))).capitalize() + "." for _ in range(n)]


def documents(seed: int = 1, n: int = 40) -> list[tuple]:
    """Documents of a few lines, then the odd texts, a repeated row, a repeated id and null ids."""
    rng = random.Random(seed)
    lines = sentences(seed, n * 6)
    rows = [(k, "\n".join(rng.sample(lines, rng.randint(1, 9))), f"s{k % 3}") for k in range(n)]
    rows += [(n + k, text, None) for k, text in enumerate(ODD_TEXTS)]
    return [*rows, rows[0], rows[0], (1, "another text with this id", "s"), (None, "no id", "s"), (None, None, None)]
