"""Title text expressions: white space, effective title and word cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of white space: Unicode White_Space plus the four
# information separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
_NON_WS = r"(?U)[^\s\x{1c}-\x{1f}]"
_NOT_LETTER_OR_WS = r"(?U)[^a-z\s\x{1c}-\x{1f}]"
_EDGE_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
_WS_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def has_visible_char(text: Column) -> Column:
    """True when the text holds a character that is not white space."""
    return F.coalesce(text.rlike(_NON_WS), F.lit(False))


def effective_title(english: Column, default: Column) -> Column:
    """The English title unless it is NULL or blank, else the default title."""
    return F.when(has_visible_char(english), english).otherwise(default)


def clean_words(text: Column) -> Column:
    """Lower-case, delete everything but a-z and white space, split on white space.

    Punctuation joins words (``Re:Start`` gives ``restart``). The result holds no
    empty strings, so positions match a plain white-space split.
    """
    kept = F.regexp_replace(F.lower(text), _NOT_LETTER_OR_WS, "")
    trimmed = F.regexp_replace(kept, _EDGE_WS, "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _WS_RUN))
