"""Quality rules on repetition: how much of a text lies inside n-grams and lines that it repeats."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.frames import map_blocks
from civiclake.llm.textarrays import NEWLINE, SPACE, Block, mix, rows_of, segments

#: Largest share of a text's word characters inside repeated n-grams, by words per n-gram.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of lines, and of word characters, in repeated lines.
LINE_LIMIT, LINE_CHARS_LIMIT = 0.30, 0.20

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_ROW = np.uint64(0xBF58476D1CE4E5B9)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of them are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    found = later.copy()
    found[order[:-1][same]] = True
    return found, later


def _cover(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    covered = np.zeros(size, bool)
    for k in range(n):
        covered[starts + k] = True
    return covered


def _measure(block: Block, ngram_limits: dict[int, float]) -> list[np.ndarray]:
    n = block.last - block.first
    words = segments(block.data, block.offsets)
    row = rows_of(words.bounds)
    count = np.diff(words.bounds)
    total = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    chars_before = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    chars = chars_before[words.ends] - chars_before[words.starts]
    word_chars = total(chars, words.bounds)

    def repeated(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the n-grams found again in the same text, and of those that are not the first."""
        starts = starts[starts + size <= len(row)]
        starts = starts[row[starts] == row[starts + size - 1]]
        if not len(starts):
            return starts, starts
        keys = words.hashes[starts]
        for k in range(1, size):
            keys = mix(keys) + words.hashes[starts + k]
        found, later = _repeats(mix(keys) + row[starts].astype(np.uint64) * _ROW)
        return starts[found], starts[later]

    starts, _ = repeated(np.arange(len(row)), 3)
    repeat_words = total(_cover(starts, 3, len(row)), words.bounds)
    shares = np.zeros((len(ngram_limits), n))
    at = 0
    for size in range(4, max(ngram_limits) + 1):
        starts, later = repeated(starts, size)  # a repeated n-gram begins with a repeated shorter one
        if size in ngram_limits:
            shares[at] = total(chars * _cover(later, size, len(row)), words.bounds) / np.maximum(word_chars, 1)
            at += 1

    lines = segments(block.data, block.offsets, NEWLINE)
    visible = np.concatenate([[0], np.cumsum(~SPACE[block.data])])
    with_word = np.flatnonzero(visible[lines.ends] > visible[lines.starts])
    line_row = rows_of(lines.bounds)[with_word]
    _, later = _repeats(lines.hashes[with_word] + line_row.astype(np.uint64) * _ROW)
    n_lines, dup_lines = np.bincount(line_row, minlength=n), np.bincount(line_row[later], minlength=n)
    inside = np.concatenate([[0], np.cumsum(chars)])
    first, last = np.searchsorted(words.starts, lines.starts[with_word]), np.searchsorted(words.starts, lines.ends[with_word])
    dup_chars = np.bincount(line_row[later], (inside[last] - inside[first])[later], n) / np.maximum(word_chars, 1)

    failed = (count < 50) | (100 * repeat_words > 50 * count)
    limits = np.array([ngram_limits[k] for k in sorted(ngram_limits)])[:, None]
    kept = ~failed & (shares <= limits).all(0) & (dup_lines <= LINE_LIMIT * n_lines) & (dup_chars <= LINE_CHARS_LIMIT)
    symbols = total(_SYMBOLS[block.data], block.offsets)
    return [*(x.astype(np.int64) for x in (count, word_chars, symbols, dup_lines, repeat_words)), failed, kept, dup_chars, shares.max(0)]


def repetition_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", ngram_limits: dict[int, float] | None = None) -> DataFrame:
    """One row per document: its repetition counts and whether it is kept.

    Words are runs of characters other than blank, tab and line breaks. A text with under 50
    words, or with over half of its words in repeated 3-word windows, fails at once; otherwise
    the characters inside repeated longer n-grams and repeated lines decide. Null and empty
    texts have no words and are not kept; a repeated document row gives a repeated result row.
    """
    limits = dict(sorted((ngram_limits or NGRAM_LIMITS).items()))
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    measured = map_blocks(docs, key, text, f"{counts}, base_failed boolean, kept boolean, dup_line_share double, repeat_share double", partial(_measure, ngram_limits=limits))
    return measured.withColumns({c: F.round(c, 6) for c in ("dup_line_share", "repeat_share")})
