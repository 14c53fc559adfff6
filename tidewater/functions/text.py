"""Tokenizers for text lines and raw messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate words.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
# A word token is a maximal run of ASCII letters, digits and underscores.
WORD_RUN = r"[A-Za-z0-9_]+"


def whitespace_pieces(line: Column) -> Column:
    """Split at every single white-space character, dropping trailing empty pieces.

    ``' a  b '`` gives ``['', 'a', '', 'b']``; ``''`` gives ``['']``; a line of
    only white space gives ``[]``.  Case, punctuation and Unicode are kept.
    """
    stripped = F.regexp_replace(line, WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when((line != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE_CLASS, -1))
    )


def word_tokens(text: Column) -> Column:
    """Lower-case by Unicode rules, then cut at runs of non-word characters.

    Returns the non-empty pieces in order: ``'Café 北京 a_b'`` gives
    ``['caf', 'a_b']``.  Extracting the maximal word runs gives exactly those
    pieces in one pass over the text, with no empty pieces to filter out.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)
