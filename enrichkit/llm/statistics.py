"""Counts that describe a text's form: words, symbols, repeats, letter case."""

from __future__ import annotations

import numpy as np

from .hashing import BLANKS, Runs, word_hashes, word_spans

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_top_word", "n_upper", "n_digits", "n_marks", "n_long_words")


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur twice or more, first occurrences included."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans (ends exclusive)."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def text_counts(text: bytes) -> list[int]:
    """The values of ``COUNTS`` for a text.

    ``word_chars`` counts code points in words; ``n_dup_lines`` lines with a
    word that equal an earlier line; ``n_repeat_words`` words in 5-word
    windows that occur at least twice; ``n_top_word`` occurrences of the most
    frequent word; ``n_marks`` ASCII punctuation; ``n_long_words`` words over
    20 bytes.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return [0] * len(COUNTS)
    each = np.bincount(data, minlength=256)
    words = word_hashes(text)
    _, often = np.unique(words, return_counts=True)
    windows = np.flatnonzero(repeated(Runs(words).windows(REPEAT_WINDOW)))
    lines = [line for line in text.split(b"\n") if line.strip()]
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    return [len(words), int(each.sum() - each[128:192].sum() - each[list(BLANKS)].sum()),
            int(each[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
            int(covered(windows, windows + REPEAT_WINDOW, len(words)).sum()),
            len(lines), len(often), int(often.max()), int(each[65:91].sum()), int(each[48:58].sum()),
            int(each[marks].sum()), int((ends - starts > 20).sum())]
