"""Text conventions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, newline, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
#: One word as a regular expression, and the gap between two.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z in lower case, as UTF-8.

    ``bytes.split`` parts at exactly the characters of ``SPACES``, and ``bytes.lower``
    changes A-Z alone.
    """
    return text.encode("utf-8", "replace").lower().split() if text else []


def text_crc_fold(column: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of the column's value as text, modulo ``folds``; null is fold 0."""
    return F.coalesce(F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def portions(texts: Iterable[str | None], characters: int) -> Iterator[list[str | None]]:
    """``texts`` in lists of about ``characters`` characters."""
    portion, volume = [], 0
    for text in texts:
        portion.append(text)
        volume += len(text or "")
        if volume >= characters:
            yield portion
            portion, volume = [], 0
    if portion:
        yield portion
