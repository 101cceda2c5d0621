"""The configurable cleaning chain.

The steps run in a fixed order, each only when its flag is on:
keep_alphanumeric, lower_ascii, strip_html, blank_punctuation,
strip_numbers, remove_stop_phrases, then spelling correction.  Because
lower-casing comes before markup removal, upper-case entities are removed
too, and because punctuation is blanked before stop words are matched,
contractions are split first.  All steps but spelling are one composed
column expression; spelling tokenizes, joins each distinct token to its
correction and rebuilds the text per review.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonecraft.functions import text as T
from tonecraft.functions.tokens import is_word, tokens
from tonecraft.operators.lookup import broadcast_if_small, value_bytes
from tonecraft.operators.spelling import correct_words
from tonecraft.session import new_work_path

# Largest table of corrections, in bytes of its values, that is sent to every task.
SENT_BYTES = 64 << 20


@dataclass(frozen=True)
class CleanerFlags:
    stop: bool = True
    punct: bool = True
    num: bool = True
    html: bool = True
    spell: bool = True
    alpha_numeric: bool = False
    lower: bool = True


def clean_column(text: Column, flags: CleanerFlags, stop_terms: list[str]) -> Column:
    """Every step except spelling as one expression."""
    out = text
    if flags.alpha_numeric:
        out = T.keep_alphanumeric(out)
    if flags.lower:
        out = T.lower_ascii(out)
    if flags.html:
        out = T.strip_html(out)
    if flags.punct:
        out = T.blank_punctuation(out)
    if flags.num:
        out = T.strip_numbers(out)
    if flags.stop:
        out = T.remove_stop_phrases(out, stop_terms)
    return out


def _correct_in_place(split: DataFrame, fixes: DataFrame, schema: StructType) -> DataFrame:
    """Rows of ``schema`` with the text made of ``_tokens``, each replaced by its correction in ``fixes``."""
    table = fixes.select("token", "correction").toArrow().combine_chunks()
    sent = split.sparkSession.sparkContext.broadcast(table)

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, corrections = (pa.concat_arrays([pa.array([], c.type), *c.chunks]) for c in sent.value.columns)
        for batch in batches:
            lists = batch.column("_tokens")
            flat = pc.list_flatten(lists)
            fixed = pc.coalesce(corrections.take(pc.index_in(flat, known)), flat)
            ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int32)
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), fixed), " ")
            text = pc.if_else(lists.is_null(), pa.scalar(None, joined.type), joined)
            yield pa.record_batch([text if n == "text" else batch.column(n) for n in schema.names], schema.names)

    return split.mapInArrow(correct, schema)


def correct_text(docs: DataFrame, dictionary: DataFrame, id_col: str = "review_id") -> DataFrame:
    """Replace each word token by its correction and join with single spaces.

    Punctuation and symbol tokens are kept as they are.

    Null text stays null; a text without tokens becomes empty.

    The tokens are written once and read for both the corrections and the result,
    so the text before them is computed once.
    The corrections (one row per distinct word) are written once to the
    shared folder.  Those that change a word are sent to every task when their
    size allows, and each text is corrected where it stands, without a shuffle.
    A larger vocabulary is joined by word, with adaptive skew splitting, and the
    tokens are regrouped per review.
    """
    others = [c for c in docs.columns if c not in (id_col, "text")]
    path = new_work_path(docs.sparkSession, "tokens")
    split = docs.select(id_col, *others, tokens(F.col("text")).alias("_tokens"))
    split.write.parquet(path)
    toks = docs.sparkSession.read.schema(split.schema).parquet(path).select(
        id_col, *others, F.col("_tokens").isNull().alias("_null"), F.posexplode_outer("_tokens").alias("pos", "token"))
    words = toks.filter(F.col("token").isNotNull() & is_word(F.col("token")))
    fixes = correct_words(words, dictionary).checkpoint(eager=True)
    changed = fixes.filter(F.col("correction") != F.col("token"))
    if value_bytes(changed) <= SENT_BYTES:
        return _correct_in_place(docs.sparkSession.read.schema(split.schema).parquet(path), changed, docs.schema)
    fixed = F.coalesce("correction", "token")
    piece = F.when(F.col("pos").isNotNull(), F.struct("pos", fixed.alias("w")))
    pieces = F.array_sort(F.collect_list(piece))
    rebuilt = (toks.join(broadcast_if_small(fixes), "token", "left")
               .groupBy(id_col)
               .agg(*[F.first(c).alias(c) for c in others], F.max("_null").alias("_null"),
                    pieces.alias("_p")))
    text = F.when(F.col("_null"), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform("_p", lambda p: p["w"]), " "))
    return rebuilt.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def clean_text(docs: DataFrame, stop_terms: list[str], dictionary: DataFrame | None = None,
               flags: CleanerFlags = CleanerFlags(), id_col: str = "review_id") -> DataFrame:
    """Apply the chain to the ``text`` column of ``docs``."""
    out = docs.withColumn("text", clean_column(F.col("text"), flags, stop_terms))
    if flags.spell:
        if dictionary is None:
            raise ValueError("spelling correction needs a dictionary")
        out = correct_text(out, dictionary, id_col)
    return out
