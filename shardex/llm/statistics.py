"""Counts over whole texts that quality rules and classifiers work on."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardex.llm.texts import TextWork, map_texts

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_bars", "n_exclaims", "n_stops",
    "n_distinct_words",
)
_SPACES = [0x20, *range(0x09, 0x0E)]
_SYMBOLS = list(b"#*$%&|<>")


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words that stand in a run of three found at least twice in the text, and the number of distinct words."""
    n, ids = len(words), {}
    number = np.fromiter(map(ids.setdefault, words, itertools.count()), np.int64, n)
    if n < 4:
        return 0, len(ids)
    pair = number[:-1] * n + number[1:]
    if n > 2_000_000:  # keeps three numbers within 63 bits
        pair = np.unique(pair, return_inverse=True)[1]
    run = pair[:-1] * n + number[2:]
    ordered = np.sort(run)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0, len(ids)
    again = np.isin(run, twice)
    marked = np.zeros(n, bool)
    for shift in range(3):
        marked[shift : n - 2 + shift] |= again
    return int(marked.sum()), len(ids)


def count_text(text: bytes) -> list[int]:
    """The numbers named in ``COUNTS``, in that order."""
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = text.split(b"\n")
    written = [line for line in lines if line.strip()]
    repeated, distinct = repeated_words(words)
    chars = len(text) - int(by_byte[0x80:0xC0].sum())
    return [
        len(words), chars - int(by_byte[_SPACES].sum()), int(by_byte[_SYMBOLS].sum()), len(written) - len(set(written)), repeated, len(lines),
        int(by_byte[0x41:0x5B].sum()), int(by_byte[0x30:0x3A].sum()), int(by_byte[0x7C]), int(by_byte[0x21]), int(by_byte[[0x2E, 0x3F]].sum()), distinct,
    ]


def text_statistics(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The keys and all ``COUNTS`` of each whole text; a null text counts as empty."""

    def start() -> TextWork:
        return lambda texts: list(zip(*map(count_text, texts), strict=True)) if texts else [[]] * len(COUNTS)

    return map_texts(docs, keys, text, start, dict.fromkeys(COUNTS, "long"))


def ratios() -> dict[str, Column]:
    """Comparable measures of a text as expressions over its counts."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words, "symbol_share": F.col("n_symbols") / chars,
        "repeated_share": F.col("n_repeat_words") / words, "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "upper_share": F.col("n_upper") / chars, "digit_share": F.col("n_digits") / chars, "bars_per_word": F.col("n_bars") / words,
        "exclaims_per_word": F.col("n_exclaims") / words, "stops_per_word": F.col("n_stops") / words,
        "distinct_share": F.col("n_distinct_words") / words,
    }
