"""Text rules used by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, digits or underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"
# A term for bag-of-words: two or more such characters.
TERM_RUN = r"[\p{L}\p{N}_]{2,}"
# Every ASCII punctuation character.
ASCII_PUNCTUATION = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""


def trim_space(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def prefix_before(c, sep: str) -> Column:
    """Text before the first ``sep``; NULL when ``sep`` does not occur."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.instr(col, sep) > 0, F.substring_index(col, sep, 1))


def char_length(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.char_length(col)
