"""Personal data: direct identifiers, and the terms that give them away.

Patterns find the protected entities: e-mail addresses, IP addresses, payment
card numbers and phone numbers.  The corpus then says which words reveal them.
For a word t near an entity e, P(e | t) is the share of all texts with t in which
t stands near e.  Where that share passes a threshold, and t tells more than how
common e is anyway (their pointwise mutual information), reading t is as good as
reading e.  This holds for words of any length and for entities seen only once.
Such a t is marked wherever it occurs, also far from e and in texts without it.
Marked spans are replaced by the name of their kind.

All steps are built-in expressions, joins and grouped aggregates.  Entities and
words are counted map-side first, so one address in a third of all documents
is one row per task.

Offsets count code points from 0; the end is exclusive.  A null text counts as
empty.  Each row of the input is judged by itself, also if ids repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.llm.arrays import entries, let, part, pieces, running
from tonecraft.llm.tables import materialize
from tonecraft.operators.lookup import broadcast_if_small
from tonecraft.tables import load

# Kinds in the order in which spans with one start are listed.  Where a run of
# characters could hold many starts, a match begins at the run's first one or
# where the last match ended, so no text takes quadratic time.  Possessive
# quantifiers keep Java's matcher from recursing; they match the same spans.  Runs
# of digits that are too short or too long for a card are not listed at all, which
# matters in tables of numbers.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORD = r"\p{L}++"

# Characters on either side of an entity in which words are near it.
NEAR = 80
# Identifiers that can start or end in those characters, at most: one kind's do not
# overlap, and the shortest ones take 5 (e-mail), 7, 14 and 11 characters.
MOST_NEAR = sum(2 * (NEAR // size + 2) for size in (5, 7, 14, 11))
# Share of a word's texts with it near one entity from which the word is marked.
DISCLOSURE = 0.5
# Least factor by which the word has to raise the chance of the entity.  Without
# it, an address on most pages would mark every "the".
LIFT = 1.5
# Least bits of information over all texts that show the pair, so that chance does
# so in 1 of 32 cases at most.  In a corpus of some size one text is enough
# for a rare entity; one on many pages has to meet the word more often.
EVIDENCE_BITS = 5
# Texts without the entity that are assumed beside the given ones, since a small
# corpus says little on how common an entity is.
UNSEEN_TEXTS = 10
# Largest table of terms, or of the texts that hold some, that is sent to all tasks.
SHARED_BYTES = 32 << 20

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _places(text: Column, pattern: str | Column) -> Column:
    """All matches of a pattern in order: array of (start, end, value)."""
    def place(gaps: Column, values: Column) -> Column:
        sizes = F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0)))
        found = F.zip_with(F.arrays_zip(gaps.alias("gap"), values.alias("value")), running(sizes, lambda a, b: a + b),
                           lambda m, before: F.struct(
                               (before + F.length(m["gap"])).alias("start"),
                               (before + F.length(m["gap"]) + F.length(m["value"])).alias("end"), m["value"].alias("value")))
        return F.slice(found, F.lit(1), F.size(values))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))
    return F.when(F.rlike(text, F.lit(pattern)), let(parts, lambda p: place(p["gaps"], p["values"]))).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    backwards = F.reverse(digits)

    def value(i: Column) -> Column:
        digit = F.substring(backwards, i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}\z")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def direct_identifiers(text: Column) -> Column:
    """The spans of all PATTERNS in a text, by start and then by kind."""
    def spans(rank: int, kind: str) -> Column:
        valid = F.filter(_places(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
            m["value"].alias("value")))

    return F.array_sort(F.concat(*[spans(rank, kind) for rank, kind in enumerate(PATTERNS)])).cast(SPAN)


def _near_words(cut: Column, size: Column, spans: Column, span: Column, place: Column) -> Column:
    """The words around a span that are no part of any span, in a text of ``size`` characters given as its pieces."""
    begin, end = F.greatest(span["start"] - NEAR, F.lit(0)), F.least(span["end"] + NEAR, size)
    close = F.filter(entries(spans, place - MOST_NEAR, place + MOST_NEAR), lambda s: (s["start"] < end) & (s["end"] > begin))

    def words(x: Column) -> Column:
        inner = F.filter(_places(x["around"], WORD), lambda w: (
            ((w["start"] > 0) | (begin == 0)) & ((begin + w["end"] < end) | (end == size))
            & ~F.exists(x["close"], lambda s: (s["start"] < begin + w["end"]) & (s["end"] > begin + w["start"]))))
        return F.transform(inner, lambda w: F.struct(
            F.lower(span["value"]).alias("entity"), F.lower(w["value"]).alias("term")))

    return let(F.struct(part(cut, begin, end).alias("around"), close.alias("close")), words)


def _words(text: Column) -> Column:
    """The distinct words of a text, as they are written."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def revealing_terms(near: DataFrame, texts: DataFrame) -> DataFrame:
    """The distinct terms that give some entity away.

    ``near`` has a row (_row, entity, term) for each word near an entity, and one
    with an empty term for the entity itself.
    """
    pairs = materialize(near.distinct().groupBy("entity", "term").agg(F.count("*").alias("n")), "entity-terms")
    entities = pairs.filter("term = ''").select("entity", F.col("n").alias("entity_texts"))
    words = texts.select(F.explode(F.array_distinct(F.transform(_words(F.col("_text")), F.lower))).alias("term"))
    totals = words.groupBy("term").agg(F.count("*").alias("total"))
    share = F.col("n") / F.col("total")
    lift = share * (texts.count() + UNSEEN_TEXTS) / F.col("entity_texts")
    return (pairs.filter("term <> ''").join(entities, "entity").join(totals, "term")
            .filter((share >= DISCLOSURE) & (lift >= LIFT) & (F.col("n") * F.log2(lift) >= EVIDENCE_BITS))
            .select("term").distinct())


def _term_spans(text: Column, direct: Column, words: Column) -> Column:
    """All places of the given words in a text that touch no direct identifier."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    term = len(PATTERNS)
    terms = F.transform(_places(text, pattern), lambda w: F.struct(
        w["start"].alias("start"), F.lit(term).alias("rank"), w["end"].alias("end"), F.lit("term").alias("kind"),
        F.lower(w["value"]).alias("value"))).cast(SPAN)

    def free(spans: Column) -> Column:
        # In order of their starts, an identifier touches a term if it reaches over
        # the term's start from before or if it comes next and starts inside.
        reach = running(F.transform(spans, lambda s: F.when(s["rank"] < term, s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))
        following = F.concat(F.transform(F.slice(spans, F.lit(2), F.size(spans)), lambda s: F.when(
            s["rank"] < term, s["start"])), F.array(F.lit(None).cast("int")))
        placed = F.arrays_zip(spans.alias("span"), reach.alias("reach"), following.alias("next"))
        kept = F.filter(placed, lambda p: (p["span"]["rank"] == term) & (p["reach"] <= p["span"]["start"])
                        & (F.coalesce(p["next"], p["span"]["end"]) >= p["span"]["end"]))
        return F.transform(kept, lambda p: p["span"])

    return let(F.array_sort(F.concat(direct, terms)), free)


def find_personal_data(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The direct identifiers and revealing terms of every text.

    Returns one row per row of ``docs``: doc_id, the columns named in ``carry``,
    direct (spans of the patterns) and spans (those and the revealing terms).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", *carry, text.alias("_text"), F.xxhash64(text).alias("_key"))
    found = texts.withColumn("_row", F.monotonically_increasing_id()).withColumn("direct", direct_identifiers(F.col("_text")))
    cut = F.struct(pieces(F.col("_text")).alias("pieces"), F.length("_text").alias("size"))
    near = F.when(F.size("direct") > 0, let(cut, lambda c: F.flatten(F.transform("direct", lambda s, i: F.concat(
        F.array(F.struct(F.lower(s["value"]).alias("entity"), F.lit("").alias("term"))),
        _near_words(c["pieces"], c["size"], F.col("direct"), s, i))))))
    terms = materialize(revealing_terms(found.select("_row", F.inline(near)), texts), "revealing-terms")

    # Each text's distinct words are looked up once, and only texts that hold a
    # term are searched for its places.  Texts that share a key share the terms
    # to search for, which are right for all of them.
    words = texts.select("_key", F.explode(_words(F.col("_text"))).alias("_word"))
    holding = materialize(words.withColumn("term", F.lower("_word")).join(broadcast_if_small(terms, SHARED_BYTES), "term")
                          .groupBy("_key").agg(F.collect_set("_word").alias("_words")), "texts-with-terms")
    marked = F.when(F.col("_words").isNotNull(), _term_spans(F.col("_text"), F.col("direct"), F.col("_words")))
    every = F.array_sort(F.concat("direct", F.coalesce(marked, F.array().cast(SPAN))))
    return (texts.join(broadcast_if_small(holding, SHARED_BYTES), "_key", "left")
            .withColumn("direct", direct_identifiers(F.col("_text"))).select("doc_id", *carry, "direct", every.alias("spans")))


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span (or run of overlapping spans) replaced by its kind, as in ``[EMAIL]``.

    ``spans`` are in order of their starts.
    """
    def rewrite(cut: Column, own: Column) -> Column:
        reach = running(F.transform(own, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        replaced = F.zip_with(own, reach, lambda s, at: F.when(s["start"] < at, "").otherwise(
            F.concat(part(cut, at, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        rest = part(cut, F.array_max(F.transform(own, lambda s: s["end"])), F.length(text))
        return F.concat(F.array_join(replaced, ""), rest)

    return F.when(F.size(spans) == 0, text).otherwise(let(F.struct(pieces(text).alias("cut"), spans.alias("spans")),
                                                          lambda x: rewrite(x["cut"], x["spans"])))


def sanitise(docs: DataFrame) -> DataFrame:
    """doc_id and text of every row, with all personal data generalised to its kind."""
    found = find_personal_data(docs, carry=("text",))
    return found.select("doc_id", replace_spans(F.col("text"), F.col("spans")).alias("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: how many identifiers of each kind it holds, and where all marked spans are."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("direct", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(load(spark, folder, "documents")).select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed("direct"), 256).alias("base_sha256"), listed("spans").alias("spans"))
