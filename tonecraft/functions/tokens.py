"""Token rules shared by scoring, tagging, vectorizing and rewriting.

A *word* is a maximal run of letters, digits or underscores in any script,
where a single ASCII apostrophe or hyphen between two such characters stays
inside the word (``don't``, ``well-made``).  Every other character that is not
whitespace is a token of its own.  Whitespace is tab, LF, VT, FF, CR and the
Unicode space separators.  Rewriting uses the same word boundaries, so a
feature found by tokenizing is always found again when swapping.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words from which on a lookup of each run takes less time than a pattern that
# tries every stop word at the start of each.
LONG_LIST = 8

WORD_CHAR = r"[\p{L}\p{N}_]"
# Possessive quantifiers: nothing here needs backtracking, and a repeated group
# that could backtrack recurses once per repeat, which a long text overflows.
WORD_PATTERN = WORD_CHAR + r"++(?:['\-]" + WORD_CHAR + r"++)*+"
# A word, or any single code point that is not whitespace.
TOKEN_PATTERN = WORD_PATTERN + r"|[^\t\n\x0B\f\r\p{Zs}]"
# A word, or a run of characters that cannot start a word: together the
# pieces spell out the whole text, spacing included.
SEGMENT_PATTERN = WORD_PATTERN + r"|[^\p{L}\p{N}_]+"
# Vectorizer terms: runs of two or more word characters.
TERM_PATTERN = WORD_CHAR + r"{2,}"

WORD_REGEX = "^" + WORD_CHAR


def tokens(text: Column) -> Column:
    """Tokens of ``text`` in order, as array<string>; null text gives null."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def is_word(token: Column) -> Column:
    """True for word tokens, false for punctuation and symbol tokens."""
    return token.rlike(WORD_REGEX)


def word_tokens(token_array: Column) -> Column:
    """Only the word tokens of a token array, order kept."""
    return F.filter(token_array, lambda t: t.rlike(WORD_REGEX))


def segments(text: Column) -> Column:
    """Word and non-word pieces that concatenate back to ``text``."""
    return F.regexp_extract_all(text, F.lit(SEGMENT_PATTERN), 0)


def split_words(text: Column) -> Column:
    """Split at every single space, keeping empty pieces."""
    return F.split(text, " ", -1)


def _is_run(term: str) -> bool:
    return len(term) >= 2 and all(c.isalnum() or c == "_" for c in term)


def term_run_pattern(stop_words: list[str]) -> str:
    """Regex for runs of 2+ word characters that are not a stop word.

    A run is taken whole (the lookbehind anchors it at its first character)
    unless it equals a stop word.  Stop words that cannot be a whole run
    (with spaces or apostrophes) can never match and are left out.
    """
    runs = sorted({t for t in stop_words if _is_run(t)}, key=lambda t: (-len(t), t))
    if not runs:
        return TERM_PATTERN
    stops = "|".join(re.escape(t) for t in runs)
    return "(?<!" + WORD_CHAR + ")(?!(?:" + stops + ")(?!" + WORD_CHAR + "))" + TERM_PATTERN


def vectorizer_runs(text: Column, stop_words: list[str]) -> Column:
    """Lower-cased runs of two or more word characters, stop words dropped.

    The text is lower-cased with full Unicode rules.  A few stop words are
    skipped inside the pattern; longer lists are looked up by hash.
    """
    if len(stop_words) > LONG_LIST:
        runs = F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
        return F.filter(runs, lambda r: ~r.isin(stop_words))
    return F.regexp_extract_all(F.lower(text), F.lit(term_run_pattern(stop_words)), 0)


def with_bigrams(runs: Column) -> Column:
    """Each run, then each pair of neighbouring runs joined by one space.

    ``runs`` must be a plain column reference: the lambda reads it once per
    element, so an expression in its place would be recomputed each time.
    """
    bigrams = F.zip_with(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))),
                         F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(runs, bigrams)
