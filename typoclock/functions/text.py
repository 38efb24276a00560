"""Text normalisation and tokenisation as native Spark column expressions.

Everything here is a ``Column -> Column`` function built from ``regexp_replace``,
``lower`` and ``split``, so it runs inside whole-stage codegen on the JVM with no
Python worker. The patterns are Java regular expressions.

Cleaning has two modes:

* ``span`` (the study's rule): a tag span starts at ``#`` or ``@`` and runs
  greedily to the last white-space character of its line, which is removed too.
  ``RT @bob: this is realy good`` keeps only ``good``.
* ``token``: links and the hashtag or mention tokens themselves are removed, and
  the rest of the line stays.

Both modes first drop the upper-case retweet marker ``RT`` as a whole word,
lower-case the text, and finally delete the 32 ASCII punctuation characters.
Digits, emoji, accents and curly quotes are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() understands it: the Unicode White_Space
# characters plus the information separators U+001C..U+001F.
WHITE_SPACE = (
    r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
WS = "[" + WHITE_SPACE + "]"
NON_WS = "[^" + WHITE_SPACE + "]"

# Word characters: Unicode letters, numbers and the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

# The retweet marker: upper-case RT bounded by non-word characters or the ends.
RETWEET = r"(?<![\p{L}\p{N}_])RT(?![\p{L}\p{N}_])"

# Greedy tag span: '#' or '@', one or more characters other than line feed,
# then one white-space character (which may be the line feed itself).
TAG_SPAN = r"[#@][^\n]+" + WS

# Token mode: a link with the non-white-space run after it, or a '#'/'@' that
# does not follow a word character, with the non-white-space run after it.
TAG_TOKEN = r"https?://" + NON_WS + r"*|(?<![\p{L}\p{N}_])[#@]" + NON_WS + "+"

# The 32 ASCII punctuation characters (POSIX punct; no Unicode flag on purpose).
PUNCT = r"\p{Punct}"

# A run of white space, used to split cleaned text into tokens.
SPACE_RUN = WS + "+"

MODES = ("span", "token")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_retweet_marker(c: Column | str) -> Column:
    return F.regexp_replace(_as_col(c), RETWEET, "")


def remove_tags(c: Column | str, mode: str = "span") -> Column:
    if mode == "span":
        return F.regexp_replace(_as_col(c), TAG_SPAN, "")
    if mode == "token":
        return F.regexp_replace(_as_col(c), TAG_TOKEN, "")
    raise ValueError(f"unknown cleaning mode {mode!r}; expected one of {MODES}")


def remove_punctuation(c: Column | str) -> Column:
    return F.regexp_replace(_as_col(c), PUNCT, "")


def clean_text(c: Column | str, mode: str = "span") -> Column:
    """Study text cleaning: retweet marker, lower case, tags, punctuation.

    Null input gives null. Used for post text and dictionary entries alike so
    both sides of the fuzzy match are normalised by the same rules.
    """
    out = remove_retweet_marker(c)
    out = F.lower(out)
    out = remove_tags(out, mode)
    return remove_punctuation(out)


def split_tokens(c: Column | str) -> Column:
    """Array of the non-empty white-space separated pieces of a cleaned text."""
    return F.array_remove(F.split(_as_col(c), SPACE_RUN), "")


def first_char(c: Column | str) -> Column:
    """First code point, the blocking key of the fuzzy match."""
    return F.substring(_as_col(c), 1, 1)
