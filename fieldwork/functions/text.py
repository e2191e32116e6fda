"""Tokenisers and search helpers for lines of text.

Three ways of cutting a line are used across the jobs, and they differ on purpose:

* words   - maximal runs of ASCII letters; digits, apostrophes and non-ASCII letters separate them.
* tokens  - maximal runs of characters other than space, tab, LF, CR and form feed; punctuation,
            vertical tab, no-break space and U+3000 stay inside a token.
* symbols - Unicode code points; a blank line yields one empty symbol.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters.
WORD_PATTERN = "[A-Za-z]+"
# A token is a maximal run of characters other than space, tab, LF, CR and form feed.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"
# A line of a whole-file body ends at LF, CR or CRLF; a final ending starts no extra line.
BODY_LINE_PATTERN = "(?!\\z)([^\\r\\n]*)(?:\\r\\n|\\r|\\n)?"
# Characters stripped from both ends of a search term: U+0000 to U+0020.
TERM_STRIP_CHARS = "".join(chr(c) for c in range(0x21))
_STRIP_REGEX = "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z"
# A single ASCII letter.
LETTER_PATTERN = "^[A-Za-z]$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line: str | Column) -> Column:
    """Array of the words of ``line``, in order, duplicates kept."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def tokens(line: str | Column) -> Column:
    """Array of the white-space-separated tokens of ``line``, in order."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def symbols(line: str | Column) -> Column:
    """Array of the code points of ``line``; ``['']`` for a blank line."""
    return F.split(_col(line), "")


def symbol_count(line: str | Column) -> Column:
    """Number of symbols of a line: its code-point length, at least one."""
    return F.greatest(F.length(_col(line)), F.lit(1)).cast("long")


def is_letter(symbol: str | Column) -> Column:
    """True for a single ASCII letter."""
    return _col(symbol).rlike(LETTER_PATTERN)


def body_lines(body: str | Column) -> Column:
    """Array of the lines of a whole-file body, ending lines at LF, CR or CRLF."""
    return F.regexp_extract_all(_col(body), F.lit(BODY_LINE_PATTERN), 1)


def strip_term(term: str) -> str:
    """Strip characters U+0000 to U+0020 from both ends of a search term given as an argument."""
    return term.strip(TERM_STRIP_CHARS)


def strip_term_column(term: str | Column) -> Column:
    """Column form of :func:`strip_term` for terms stored in a table."""
    return F.regexp_replace(_col(term), _STRIP_REGEX, "")


def contains_literal(text: str | Column, term: str | Column) -> Column:
    """Case-sensitive literal substring test; an empty term matches everything."""
    term_col = F.lit(term) if isinstance(term, str) else term
    return _col(text).contains(term_col)


# Capital sigma: the one character whose lower case Spark's ``lower`` picks from context (final ς).
CAPITAL_SIGMA = "\u03a3"


def lower_per_character(text: str | Column) -> Column:
    """Unicode default lower-casing applied to each character on its own.

    Spark's ``lower`` follows Java, which turns a word-final capital sigma into ``ς``; lowering
    character by character always gives ``σ``. Only values holding a capital sigma take the slower
    per-character path; for every other value the two agree.
    """
    c = _col(text)
    per_character = F.array_join(F.transform(F.split(c, ""), F.lower), "")
    return F.when(c.contains(CAPITAL_SIGMA), per_character).otherwise(F.lower(c))


def contains_ignoring_case(text: str | Column, needle: str | Column) -> Column:
    """Substring test on the lower-cased forms of both sides."""
    needle_col = F.lit(needle) if isinstance(needle, str) else needle
    return lower_per_character(text).contains(lower_per_character(needle_col))
