"""Synthetic test texts and pure-Python reference implementations of the two word-splitting rules."""

import random
import re
import string

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tthree",
    "École ÉCOLE école \u00a0 \u2003x 東京 😀 \x00 a\x00",
    "x" * 5000 + "a " + "x" * 5000 + "b",
    "... --- !!!",
]


def make_random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Return words sampled uniformly from a synthetic vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of the words with random replacements, insertions and deletions."""
    rng, edited = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = [
            f"e{rng.randrange(50)}"
        ] * rng.randrange(2)
    return edited


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, returning an empty string for None."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def blank_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    """Return runs of letters, digits and non-ASCII characters, with ASCII letters lowercased."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
