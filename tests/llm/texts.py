"""Synthetic text generators and test data for the corpus tests."""

import random

DOCS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "tu", "ra", "so", "pe"),
    "bb": ("sch", "ung", "keit", "ber", "zü", "ach", "pf", "ein"),
    "cc": ("да", "но", "ми", "жу", "ре", "сто", "вы", "ль"),
}


def generate_text(seed: int, n_words: int = 80, language: str = "aa") -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given zero-based positions with `word`."""
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split())
    )


def shouted(text: str) -> str:
    """Simulate low-quality text by uppercasing each word and appending exclamation marks."""
    return " ".join(f"{word.upper()}!!" for word in text.split())


# Exceeds the chunk size of the Python-based operators.
LONG_TEXT = generate_text(-1, 200_000)

# Covers nulls, empty and very long texts, duplicate rows, and an ID shared by two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "12 + 34 = ?"),
    (5, "\N{GRINNING FACE} naïve 研究\0 İ"),
    (6, LONG_TEXT),
    (7, generate_text(1007)),
    (7, generate_text(1007)),
    (8, generate_text(1008)),
    (8, generate_text(1009)),
    (None, generate_text(1010)),
    (None, None),
]
