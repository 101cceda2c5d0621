"""Chat formatting that can always be read back.

The turns of a conversation become one training text.  Control strings mark
where a turn starts and ends::

    [SYSTEM_PROMPT] be brief [/SYSTEM_PROMPT][INST] hello [/INST] hi there</s>

A turn of any other role names it: ``[TURN] role`` and a line end, the text, and
`` [/TURN]``.  The formatted text is read again by a fixed grammar, in which the
next control string ends a turn, and the turns found are compared with the
source.  Where they differ, the turns that do not come back by themselves get
their control strings escaped: a backslash goes after the first character, or one
more if some are there already, so that escaping can be undone exactly.  A
conversation that still came back changed would fail the job, not pass silently.

The result is a list of segments, each with a flag that says whether the model is
trained on it (the assistant's texts).  Joined, they are the formatted text, so
text and mask cannot get out of step.

Turns are ordered by ``turn`` (null first), then role and text; rows that repeat
are turns of their own.  A null text or role counts as an empty one, and rows with
a null conv_id make up one conversation.  A conversation is one training example,
so its turns meet in one row; it has to fit the 2 GB that a value may hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecraft.llm.arrays import let

# What stands before and after the text of a turn, by role.
MARKS = {
    "system": ("[SYSTEM_PROMPT] ", " [/SYSTEM_PROMPT]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
OTHER_ROLE = ("[TURN] ", " [/TURN]")
TRAINED_ROLE = "assistant"

_NAMES = r"(?:s>|(?:SYSTEM_PROMPT|INST|TURN)\])"
CONTROL = rf"[<\[]/?{_NAMES}"
# From the start of a turn to the next control string.
TURN = rf"(?s)(?:\[(?:SYSTEM_PROMPT|INST|TURN)\])? .*?{CONTROL}"


def escape(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*+)(/?{_NAMES})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+)(/?{_NAMES})", "$1$2$3")


def _turn_segments(role: Column, text: Column) -> Column:
    """A turn as it is written: what opens it, its text, what closes it."""
    before, after = F.concat(F.lit(OTHER_ROLE[0]), F.url_encode(role), F.lit("\n")), F.lit(OTHER_ROLE[1])
    for name, (opening, closing) in MARKS.items():
        before = F.when(role == name, F.lit(opening)).otherwise(before)
        after = F.when(role == name, F.lit(closing)).otherwise(after)
    part = lambda piece, trained: F.struct(piece.alias("text"), trained.alias("trained"))
    return F.array(part(before, F.lit(False)), part(text, role == TRAINED_ROLE), part(after, F.lit(False)))


def join_segments(segments: Column) -> Column:
    """The formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def _read_turn(turn: Column) -> Column:
    """Role and text of one turn; both are null if it is closed by the wrong control string."""
    def inner(opening: str, closing: str) -> Column:
        return F.when(turn.startswith(opening) & turn.endswith(closing) & (F.length(turn) >= len(opening) + len(closing)),
                      F.substring(turn, F.lit(len(opening) + 1), F.length(turn) - len(opening) - len(closing)))

    named = inner(*OTHER_ROLE)
    role, text = F.url_decode(F.substring_index(named, "\n", 1)), F.substring(
        named, F.length(F.substring_index(named, "\n", 1)) + 2, F.length(named))
    for name, marks in MARKS.items():
        role = F.when(inner(*marks).isNotNull(), F.lit(name)).otherwise(role)
        text = F.coalesce(inner(*marks), text)
    return F.struct(role.alias("role"), unescape(text).alias("text"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: array of (role, text)."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), _read_turn)


def format_turns(turns: Column) -> Column:
    """The segments of a conversation, given as an array of (role, text) without nulls."""
    def comes_back(source: Column, segments: Column) -> Column:
        return F.coalesce(read_turns(join_segments(segments)) == source, F.lit(False))

    def write(turn: Column) -> Column:
        plain = _turn_segments(turn["role"], turn["text"])
        return F.when(comes_back(F.array(turn), plain), plain).otherwise(
            _turn_segments(turn["role"], escape(turn["text"])))

    plain = F.flatten(F.transform(turns, lambda t: _turn_segments(t["role"], t["text"])))
    checked = lambda segments: F.when(comes_back(turns, segments), segments).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back as its source")))
    return let(plain, lambda p: F.when(comes_back(turns, p), p).otherwise(
        let(F.flatten(F.transform(turns, write)), checked)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, segments (text, trained) and formatted, the text they make up.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    """
    own = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(own)).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (grouped.select("conv_id", let(source, format_turns).alias("segments"))
            .withColumn("formatted", join_segments(F.col("segments"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from the formatted text and its mask."""
    formatted = format_conversations(turns)
    found = read_turns(F.col("formatted"))
    lines = F.array_join(F.transform(found, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
    return formatted.select(
        "conv_id", F.size(found).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
