"""Tokenising expressions for pre-segmented text (tokens separated by single spaces).

The model keeps text exactly as written: no case folding, no Unicode normalisation and no
word segmentation. Only ASCII whitespace is stripped from the ends, then the text is split on
every single space, so two spaces in a row give an empty token and a blank line is one empty
token. A null text has no tokens at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace removed from both ends of a line: space, tab, LF, CR, vertical tab, form feed.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii(text: str | Column) -> Column:
    """The text with ASCII whitespace removed from both ends."""
    return F.btrim(_col(text), F.lit(ASCII_WHITESPACE))


def tokens(text: str | Column) -> Column:
    """array<string> of the tokens of ``text``; null for a null text."""
    return F.split(strip_ascii(text), " ", -1)


def n_tokens(text: str | Column) -> Column:
    """Number of tokens: 0 for a null text, 1 for an empty or blank one."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(0)).otherwise(F.size(tokens(t))).cast("int")
