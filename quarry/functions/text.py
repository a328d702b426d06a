"""Text rules as column expressions: cleaning, tokenising and token filters.

Everything here compiles to Spark SQL string and higher-order array
functions, so text work stays inside whole-stage code generation instead of
crossing into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters a white-space tokenizer splits on: space, tab, line
# feed, vertical tab, form feed and carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

URL_PATTERN = r"https?://\S*"
TOKEN_CHARS = r"^[\p{L}\p{Nd}]+$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case and split at every single white-space character.

    Consecutive separators give empty tokens and a leading separator a
    leading empty token; trailing empty tokens are dropped.  An empty text
    gives ``['']`` while a text made only of separators gives ``[]`` -- the
    behaviour of a regular-expression split that discards trailing empties.
    """
    t = F.lower(_as_col(text))
    stripped = F.regexp_replace(t, WHITESPACE_CLASS + "+$", "")
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE_CLASS, -1))
    )


def drop_empty(tokens: Column | str) -> Column:
    """Remove empty strings from a token array."""
    return F.filter(_as_col(tokens), lambda t: t != "")


def letter_digit_tokens(tokens: Column | str, min_length: int = 2) -> Column:
    """Keep tokens of ``min_length`` or more characters, all Unicode letters or digits."""
    return F.filter(
        _as_col(tokens),
        lambda t: (F.length(t) >= min_length) & t.rlike(TOKEN_CHARS),
    )


def clean_words(text: Column | str) -> Column:
    """Normalise free text into words joined by single spaces.

    In order: lower-case; remove URLs (a run of non-space characters starting
    with http:// or https://); turn every character other than ASCII letters
    and digits into a space; drop words made only of digits and words of one
    or two characters.  Null stays null; text with no word left gives ''.
    """
    t = F.lower(_as_col(text))
    t = F.regexp_replace(t, URL_PATTERN, "")
    t = F.regexp_replace(t, "[^a-z0-9]", " ")
    words = F.filter(
        F.split(t, " +"),
        lambda w: (F.length(w) > 2) & ~w.rlike("^[0-9]+$"),
    )
    return F.array_join(words, " ")


def split_words(text: Column | str) -> Column:
    """Split cleaned text at spaces; '' and null give an empty array."""
    t = _as_col(text)
    return F.when((t.isNull()) | (t == ""), F.array().cast("array<string>")).otherwise(
        F.split(t, " ")
    )
