"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column | str) -> Column:
    """Split at every single space U+0020 and nowhere else.

    Case, punctuation, tabs, newlines, other spaces and empty strings are
    kept: ``'A  b '`` gives ``['A', '', 'b', '']``, ``''`` gives ``['']`` and
    null gives null (so exploding it yields no words).
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, " ", -1)


def split_at_white_space(text: Column | str) -> Column:
    """Split at runs of ASCII white space; text that begins or ends with it also gives an empty string there."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, r"[ \t\n\x0B\f\r]+", -1)


def hashtags(text: Column | str) -> Column:
    """The hashtags of a text in lower case, with their ``#``, as often as they occur.

    A hashtag is ``#`` and the longest run of letters, combining marks, digits and
    underscores after it; a ``#`` right after such a character starts none.
    """
    text = F.col(text) if isinstance(text, str) else text
    sign = r"[\p{L}\p{M}\p{Nd}_]"
    return F.regexp_extract_all(F.lower(text), F.lit(f"(?<!{sign})#{sign}+"), F.lit(0))


def fill_text(text: Column | str) -> Column:
    """Null text as the empty string, for tokenisers that reject null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text, F.lit(""))
