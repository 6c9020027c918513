"""Text normalization used to build join keys."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode blocks holding Latin letters with diacritics: Latin-1 Supplement, Latin
# Extended-A and -B, and Latin Extended Additional.
_LATIN_BLOCKS = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


def _latin_fold_table() -> tuple[str, str]:
    """Pairs (accented letter, ASCII base) for every Latin letter whose canonical
    decomposition is an ASCII letter followed only by combining marks."""
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            base, marks = decomposed[0], decomposed[1:]
            if (
                len(decomposed) > 1
                and base.isascii()
                and base.isalpha()
                and all(unicodedata.combining(m) for m in marks)
            ):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


# Letters with a stroke have no decomposition in Unicode.
_STROKES = ("ØøŁłĐđĦħŦŧ", "OoLlDdHhTt")

LATIN_FOLD_FROM, LATIN_FOLD_TO = (a + b for a, b in zip(_latin_fold_table(), _STROKES))

# White space among the ASCII characters.
_ASCII_SPACE = "\t\n\x0b\f\r "

# Outer white space: any run of Unicode white space at either end.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_outer_space(col: Column) -> Column:
    """Remove Unicode white space from both ends; inner spaces stay."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def fold_accents(col: Column) -> Column:
    """Fold precomposed Latin letters to their base letter and drop combining marks
    (so both 'ç' and 'c' + U+0327 become 'c'). Other scripts pass through."""
    return F.regexp_replace(F.translate(col, LATIN_FOLD_FROM, LATIN_FOLD_TO), r"\p{M}", "")


def normalize_name(col: Column) -> Column:
    """City join key: accents folded, lower case, outer white space removed.

    Idempotent; case, accents and outer spaces never change the key, while inner spaces
    and punctuation are kept. Plain ASCII text has no accents to fold and takes a short way.
    """
    plain = F.octet_length(col) == F.length(col)
    return F.when(plain, F.lower(F.btrim(col, F.lit(_ASCII_SPACE)))).otherwise(strip_outer_space(F.lower(fold_accents(col))))


def normalize_name_py(value: str) -> str:
    """Plain-Python twin of :func:`normalize_name`, used by tests and small helpers."""
    table = str.maketrans(LATIN_FOLD_FROM, LATIN_FOLD_TO)
    folded = "".join(ch for ch in value.translate(table) if not unicodedata.combining(ch))
    return folded.lower().strip()
