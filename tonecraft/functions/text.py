"""Text rules as Column -> Column functions.

Each rule is one built-in expression (``regexp_replace``, ``translate``,
``decode`` ...), so a chain of them stays inside whole-stage code generation
and runs on the executors without Python.  Null input gives null output.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, in ASCII order.
ASCII_PUNCTUATION = string.punctuation

# Markup: a one-line tag (fewest characters, no line feed), or a lower-case
# named, decimal or hexadecimal character entity.
HTML_PATTERN = r"<[^\n]*?>|&(?:[a-z0-9]+|#[0-9]{1,6}|#x[0-9a-f]{1,6});"

# A number: a digit, optionally a dot and more digits, repeated.  Possessive, so
# that digits by the thousand do not recurse in the matcher.
NUMBER_PATTERN = r"(?:[0-9](?:\.[0-9]*+)?+)++"

# Everything but ASCII letters, digits, space, tab, LF, VT, FF and CR.
NON_ALPHANUMERIC_PATTERN = r"[^0-9a-zA-Z \t\n\x0B\f\r]"

# Anything outside printable ASCII (space through tilde).
NON_PRINTABLE_ASCII_PATTERN = r"[^ -~]"

# Stop lists longer than this are looked up word by word, not tried one by one
# in a pattern.  Both ways give the same text.
LONG_LIST = 2_000

# Longest text the interactive tool accepts.
MAX_SUBMISSION_CHARS = 400


def _cp1252_high_range() -> tuple[str, str]:
    """Latin-1 view of bytes 0x80-0x9F and their Windows-1252 characters.

    The mapping comes from Python's standard codec.  Bytes with no character
    in Windows-1252 are listed last in the first string and have no partner
    in the second, so ``translate`` deletes them.
    """
    defined, undefined, targets = [], [], []
    for b in range(0x80, 0xA0):
        try:
            targets.append(bytes([b]).decode("cp1252"))
            defined.append(chr(b))
        except UnicodeDecodeError:
            undefined.append(chr(b))
    return "".join(defined + undefined), "".join(targets)


_CP1252_FROM, _CP1252_TO = _cp1252_high_range()


def latin1_to_cp1252(text: Column) -> Column:
    """Reinterpret text read as ISO-8859-1 as Windows-1252.

    Spark's decoders and CSV reader have no cp1252, but ISO-8859-1 maps
    every byte to the code point of the same number, so translating the
    0x80-0x9F range afterwards gives the cp1252 text; the five undefined
    bytes are dropped.
    """
    return F.translate(text, _CP1252_FROM, _CP1252_TO)


def repair_encoding(raw: Column) -> Column:
    """Decode Windows-1252 bytes, dropping the five undefined byte values."""
    return latin1_to_cp1252(F.decode(raw, "ISO-8859-1"))


def keep_alphanumeric(text: Column) -> Column:
    """Delete every character except ASCII letters, digits and whitespace."""
    return F.regexp_replace(text, NON_ALPHANUMERIC_PATTERN, "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; accented capitals and all else stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_html(text: Column) -> Column:
    """Delete one-line tags and lower-case entities, inserting nothing."""
    return F.regexp_replace(text, HTML_PATTERN, "")


def blank_punctuation(text: Column) -> Column:
    """Turn each ASCII punctuation mark into one space."""
    return F.translate(text, ASCII_PUNCTUATION, " " * len(ASCII_PUNCTUATION))


def strip_numbers(text: Column) -> Column:
    """Delete numbers with their decimal parts and trailing dots."""
    return F.regexp_replace(text, NUMBER_PATTERN, "")


def stop_phrase_pattern(terms: list[str]) -> str:
    """Regex matching any stop term between two spaces, longest first.

    The delimiting spaces are lookarounds, so they are not consumed and
    neighbouring stop words all match.
    """
    ordered = sorted(set(terms), key=lambda t: (-len(t), t))
    if not ordered:
        return r"(?!)"
    return r"(?<= )(?:" + "|".join(re.escape(t) for t in ordered) + r")(?= )"


def remove_stop_phrases(text: Column, terms: list[str]) -> Column:
    """Delete space-delimited stop words and phrases, then collapse spaces.

    Matching is case-sensitive.  Runs of spaces become one space and spaces
    at both ends are trimmed; other whitespace is left alone.
    """
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    if len(terms) > LONG_LIST:
        # Phrases first, as they may hold stop words; then the words by hash lookup.
        words = [t for t in terms if " " not in t]
        phrases = F.regexp_replace(padded, stop_phrase_pattern([t for t in terms if " " in t]), "")
        removed = F.array_join(F.filter(F.split(phrases, " "), lambda w: ~w.isin(words)), " ")
    else:
        removed = F.regexp_replace(padded, stop_phrase_pattern(terms), "")
    collapsed = F.regexp_replace(removed, " +", " ")
    return F.btrim(collapsed, F.lit(" "))


def printable_ascii(text: Column, max_chars: int = MAX_SUBMISSION_CHARS) -> Column:
    """The interactive input rule: printable ASCII only, cut to max_chars."""
    return F.substring(F.regexp_replace(text, NON_PRINTABLE_ASCII_PATTERN, ""), 1, max_chars)


def polarity_label(line: Column) -> Column:
    """The text after the last comma of a raw polarity line, minus one CR.

    Null when the line has no comma.
    """
    body = F.regexp_replace(line, "\r\\z", "")
    return F.when(F.instr(body, ",") > 0, F.regexp_extract(body, r",([^,]*)$", 1))


def encode_polarity(label: Column) -> Column:
    """``neg`` -> -1, ``pos`` -> 1, anything else (null included) -> 0."""
    return (F.when(label == "neg", F.lit(-1))
            .when(label == "pos", F.lit(1))
            .otherwise(F.lit(0)))


def match_case(word: Column, original: Column) -> Column:
    """Capitalize ``word``'s first letter unless ``original`` starts lower-case."""
    first_lower = F.substring(original, 1, 1).rlike(r"^\p{javaLowerCase}")
    capitalized = F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 1 << 30))
    return F.when(first_lower, word).otherwise(capitalized)


def label_sentiment(score: Column) -> Column:
    """``POSITIVE`` above zero, else ``NEGATIVE`` (zero is negative)."""
    return F.when(score > 0, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE"))


def confidence(score: Column) -> Column:
    """Rescale a -1..1 score to 0..1."""
    return score / 2.0 + 0.5
