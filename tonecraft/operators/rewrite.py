"""Opinion features, substitutes, slider buckets and rewritten texts.

A review's features are its opinion words; each gets a negative and a
positive substitute from the word-vector analogies.  Moving a slider picks
a bucket, and a bucket is a pure function of the target: the first few
features take their positive word above the review's home bucket, the last
few their negative word below it.  So rewriting needs no per-session state;
it is one projection per (review, target) on the original text.

All per-review steps are array expressions over one row per review (the
greedy substitute assignment is a fold with ``aggregate``), so they run
inside whole-stage code generation with no shuffle beyond the joins that
bring features and candidates together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecraft.functions.text import match_case
from tonecraft.functions.tokens import segments
from tonecraft.functions.values import let
from tonecraft.operators.lookup import broadcast_if_small
from tonecraft.operators.tagging import is_allowed, with_tags

BUFFER = 0.07
RANK_DIGITS = 9

TRIPLE_TYPE = "array<struct<neg:string,base:string,pos:string>>"


def rank_terms(weights: DataFrame, id_col: str) -> DataFrame:
    """(id, rank, term, weight): non-zero weights, best first, ties by term."""
    order = Window.partitionBy(id_col).orderBy(F.round("weight", RANK_DIGITS).desc(), "term")
    return (weights.filter(F.col("weight") > 0)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .select(id_col, "rank", "term", "weight"))


def select_features(tokens: DataFrame, ranked_terms: DataFrame, word_tags: DataFrame,
                    id_col: str) -> DataFrame:
    """(id, feature_idx, feature, tag): opinion features in text order.

    A token qualifies when its lower-case form is one of the document's
    ranked terms and its tag is an adjective, adverb or gerund tag; if no
    token of the document qualifies so, every term token does.  Features are
    distinct surface forms ordered by their first qualifying position.
    """
    terms = ranked_terms.select(id_col, F.col("term").alias("_low"))
    tagged = with_tags(tokens.withColumn("_low", F.lower("token")), word_tags)
    hits = tagged.join(terms, [id_col, "_low"], "left_semi")
    hits = hits.withColumn("_allowed", is_allowed(F.col("tag")))
    any_allowed = F.max("_allowed").over(Window.partitionBy(id_col))
    qualifying = hits.withColumn("_any", any_allowed).filter(F.col("_allowed") | ~F.col("_any"))
    firsts = qualifying.groupBy(id_col, "token").agg(
        F.min("pos").alias("_first"), F.min_by("tag", "pos").alias("tag"))
    order = Window.partitionBy(id_col).orderBy("_first")
    return firsts.select(
        id_col, (F.row_number().over(order) - 1).cast("int").alias("feature_idx"),
        F.col("token").alias("feature"), "tag")


def substitute_candidates(neighbors: DataFrame, word_tags: DataFrame,
                          corrections: DataFrame) -> DataFrame:
    """(feature, direction, rank, raw, corrected): allowed-tag neighbours.

    ``neighbors`` is analogy output (word, direction, rank, neighbor, score);
    ``corrections`` maps each neighbour token to its spelling correction.
    """
    tagged = with_tags(neighbors, word_tags, "neighbor", "_tag").filter(is_allowed(F.col("_tag")))
    fixes = broadcast_if_small(corrections.select(
        F.col("token").alias("neighbor"), F.col("correction").alias("corrected")))
    return (tagged.join(fixes, "neighbor", "left")
            .select(F.col("word").alias("feature"), "direction", "rank",
                    F.col("neighbor").alias("raw"),
                    F.coalesce("corrected", "neighbor").alias("corrected")))


def _first_free(cands: Column, used: Column) -> Column:
    free = F.filter(cands, lambda c: ~F.array_contains(used, c["raw"])
                    & ~F.array_contains(used, c["corrected"]))
    return F.try_element_at(free, F.lit(1))


def assign_substitutes(features: DataFrame, candidates: DataFrame, id_col: str) -> DataFrame:
    """(id, triples): one (neg, base, pos) per feature in feature order.

    Greedy per document: ``used`` starts as the lower-cased features; for
    each feature, negative side first, the best-ranked candidate whose raw
    and corrected forms are unused is taken, case-matched to the feature,
    and its corrected form becomes used.  A side with no free candidate
    keeps the feature.  Each document folds over its own short array.
    """
    sides = (candidates.groupBy("feature").pivot("direction", ["neg", "pos"])
             .agg(F.array_sort(F.collect_list(F.struct("rank", "raw", "corrected")))))
    sides = sides.select(F.col("feature").alias("_low"),
                         F.col("neg").alias("_neg"), F.col("pos").alias("_pos"))
    empty = F.array().cast("array<struct<rank:int,raw:string,corrected:string>>")
    feats = (features.withColumn("_low", F.lower("feature"))
             .join(broadcast_if_small(sides), "_low", "left")
             .select(id_col, "feature_idx", "feature",
                     F.coalesce("_neg", empty).alias("_neg"), F.coalesce("_pos", empty).alias("_pos")))
    per_doc = feats.groupBy(id_col).agg(F.array_sort(F.collect_list(
        F.struct("feature_idx", "feature", "_neg", "_pos"))).alias("_feats"))

    init = F.struct(
        F.transform("_feats", lambda x: F.lower(x["feature"])).alias("used"),
        F.array().cast(TRIPLE_TYPE).alias("out"))

    # Each value is bound once: written out in full, the words in use would be built
    # again for every candidate that is compared with them.
    def with_neg(acc: Column, x: Column, neg: Column) -> Column:
        used = F.when(neg.isNull(), acc["used"]).otherwise(F.array_append(acc["used"], neg["corrected"]))
        return let(used, lambda u: let(_first_free(x["_pos"], u), lambda pos: with_both(acc, x, neg, pos, u)))

    def with_both(acc: Column, x: Column, neg: Column, pos: Column, used: Column) -> Column:
        triple = F.struct(
            F.coalesce(match_case(neg["corrected"], x["feature"]), x["feature"]).alias("neg"),
            x["feature"].alias("base"),
            F.coalesce(match_case(pos["corrected"], x["feature"]), x["feature"]).alias("pos"))
        return F.struct(
            F.when(pos.isNull(), used).otherwise(F.array_append(used, pos["corrected"])).alias("used"),
            F.array_append(acc["out"], triple).alias("out"))

    def step(acc: Column, x: Column) -> Column:
        return let(_first_free(x["_neg"], acc["used"]), lambda neg: with_neg(acc, x, neg))

    return per_doc.select(id_col, F.aggregate("_feats", init, step)["out"].alias("triples"))


def bucket_edges(score: Column, n: Column, buffer: float = BUFFER) -> Column:
    """Slider cut points for a 0..1 score and n >= 1 features."""
    low = score - F.lit(buffer)
    mid = score + F.lit(buffer)
    rest = F.lit(1.0) - mid
    below = F.when((low > 0) & (n >= 1), F.transform(F.sequence(F.lit(1), n),
                                                       lambda k: k * low / n))
    above = F.when((rest > 0) & (n >= 2), F.transform(F.sequence(F.lit(1), n - 1),
                                                        lambda k: mid + k * rest / n))
    none = F.array().cast("array<double>")
    return F.concat(F.coalesce(below, none), F.array(mid), F.coalesce(above, none),
                    F.array(F.lit(1.0)))


def home_bucket(score: Column, n: Column, buffer: float = BUFFER) -> Column:
    return F.when(score - F.lit(buffer) > 0, n).otherwise(F.lit(0)).cast("int")


def locate_bucket(edges: Column, target: Column) -> Column:
    """Number of edges strictly below the target clamped to 0..1."""
    t = F.least(F.greatest(target, F.lit(0.0)), F.lit(1.0))
    return F.size(F.filter(edges, lambda e: e < t)).cast("int")


def bucket_swaps(triples: Column, home: Column, bucket: Column) -> Column:
    """array<struct<feature_idx, from_word, to_word>> of the changed features."""
    n = F.size(triples)
    steps = bucket - home

    def choose(t: Column, i: Column) -> Column:
        to = (F.when((steps > 0) & (i < steps), t["pos"])
              .when((steps < 0) & (i >= n + steps), t["neg"])
              .otherwise(t["base"]))
        return F.struct(i.cast("int").alias("feature_idx"), t["base"].alias("from_word"),
                        to.alias("to_word"))

    return F.filter(F.transform(triples, choose), lambda s: s["to_word"] != s["from_word"])


def rewrite_text(text: Column, swaps: Column) -> Column:
    """Replace whole word tokens equal to a swapped feature, all at once.

    The table of swaps is built once per text, not once for each of its words.
    """
    def swapped(given: Column) -> Column:
        mapping = F.map_from_arrays(F.transform(given, lambda s: s["from_word"]), F.transform(given, lambda s: s["to_word"]))
        pieces = lambda m: F.transform(segments(text), lambda p: F.coalesce(F.try_element_at(m, p), p))
        return F.when(F.size(given) == 0, text).otherwise(let(mapping, lambda m: F.array_join(pieces(m), "")))

    return let(swaps, swapped)


def plan_swaps(analyses: DataFrame, id_col: str) -> DataFrame:
    """(id, bucket, feature_idx, from_word, to_word) for every bucket.

    Rows are generated per feature for exactly the buckets where it changes:
    feature i takes its positive word from bucket home + i + 1 up, and its
    negative word up to bucket home - (n - i); so the output is produced
    directly, without pairing every bucket with every feature.
    """
    rows = analyses.filter(F.col("edges").isNotNull()).select(
        id_col, "home", F.size("edges").alias("_nb"), F.size("triples").alias("_n"),
        F.posexplode("triples").alias("feature_idx", "_t"))
    pos_from = F.col("home") + F.col("feature_idx") + 1
    neg_to = F.col("home") - (F.col("_n") - F.col("feature_idx"))
    pos_rows = rows.filter((pos_from <= F.col("_nb") - 1) & (F.col("_t.pos") != F.col("_t.base"))) \
        .select(id_col, F.explode(F.sequence(pos_from, F.col("_nb") - 1)).alias("bucket"),
                "feature_idx", F.col("_t.base").alias("from_word"), F.col("_t.pos").alias("to_word"))
    neg_rows = rows.filter((neg_to >= 0) & (F.col("_t.neg") != F.col("_t.base"))) \
        .select(id_col, F.explode(F.sequence(F.lit(0), neg_to)).alias("bucket"),
                "feature_idx", F.col("_t.base").alias("from_word"), F.col("_t.neg").alias("to_word"))
    return pos_rows.unionByName(neg_rows).select(
        id_col, F.col("bucket").cast("int").alias("bucket"),
        F.col("feature_idx").cast("int").alias("feature_idx"), "from_word", "to_word")
