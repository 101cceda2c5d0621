"""Sentiment scores of review texts as DataFrame jobs.

Two lexicon scorers share one token pass: every review's word tokens are
exploded with their word position, looked up (lower-cased) in the sentiment
word table with a size-checked broadcast join, and the few rules that look
back one to three words use ``lag`` over a window partitioned by review.  The
per-review sums are one aggregation on the same partitioning, so after the
documents are deduplicated no further shuffle happens.

* valence: a rule-adjusted sum of word valences squashed to -1..1
  (capitals, boosters and dampeners, negation, ``but`` and ``!`` rules,
  after Hutto and Gilbert 2014);
* polarity: the mean polarity of opinion words, scaled by an intensifier
  just before them and by negation (after De Smedt and Daelemans 2012).

A linear model over TF-IDF weights gives the third score, and the ensemble
is their weighted sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecraft.functions.text import confidence, label_sentiment
from tonecraft.functions.tokens import tokens, word_tokens
from tonecraft.operators.lookup import broadcast_if_small

# Rule constants of the valence scorer.
CAPS_INCREMENT = 0.733
BOOSTER_INCREMENT = 0.293
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZATION_ALPHA = 15.0

# The valence sum is rounded to this many places: the same word values added
# in another order differ in the last bits, and a sum that cancels must be
# exactly zero, whatever the order, to count as neither positive nor negative.
VALENCE_SUM_DIGITS = 10
# Polarity scorer: negation flips and halves.
POLARITY_NEGATION = -0.5

# Ensemble weights: model, polarity, valence, divided by their sum.
ENSEMBLE_WEIGHTS = (0.6, 0.6, 0.9)


def _sign_away_from_zero(v: Column) -> Column:
    """+1 for positive values, -1 for zero and negative ones."""
    return F.when(v > 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def _word_rows(docs: DataFrame, term_scores: DataFrame, id_col: str) -> DataFrame:
    """The word tokens that can change a score, and the first of each review (empty if it has no words).

    All other words only keep those apart, which their positions (``wpos``) tell.
    """
    scores = broadcast_if_small(term_scores.select(
        F.col("term").alias("_low"), "role", "valence", "polarity", "intensity"))
    mixed = F.col("text").rlike(r"\p{Lu}") & F.col("text").rlike(r"\p{Ll}")
    per_doc = docs.select(id_col, mixed.alias("_mixed"), tokens(F.col("text")).alias("_tokens")).select(
        id_col, "_mixed", F.coalesce(F.size(F.filter("_tokens", lambda t: t == "!")), F.lit(0)).alias("_n_excl"),
        word_tokens(F.col("_tokens")).alias("_words"))
    words = per_doc.select(id_col, "_n_excl", "_mixed",
                           F.posexplode_outer("_words").alias("wpos", "token"))
    found = words.withColumn("_low", F.lower("token")).join(scores, "_low", "left")
    return found.filter(F.col("role").isNotNull() | (F.col("_low") == "but") | (F.coalesce("wpos", F.lit(0)) == 0))


def lexicon_scores(docs: DataFrame, term_scores: DataFrame, id_col: str = "review_id") -> DataFrame:
    """(id, valence, polarity) for every row of ``docs``.

    ``docs`` has one row per id with a ``text`` column; ``term_scores`` has
    (term, role, valence, polarity, intensity) with lower-case terms.  Null
    text and texts without opinion words score 0 on both.
    """
    rows = _word_rows(docs, term_scores, id_col)
    w = Window.partitionBy(id_col).orderBy("wpos")

    def back(column: str, distance: int) -> Column:
        # The word so many places back is at most so many rows back.
        return F.coalesce(*[F.when(F.lag("wpos", k).over(w) == F.col("wpos") - distance, F.lag(column, k).over(w))
                            for k in range(1, distance + 1)])

    roles = [back("role", k) for k in (1, 2, 3)]
    intens1 = back("intensity", 1)
    first_but = F.min(F.when(F.col("_low") == "but", F.col("wpos"))).over(Window.partitionBy(id_col))
    rows = rows.select(
        "*", roles[0].alias("_r1"), roles[1].alias("_r2"), roles[2].alias("_r3"),
        intens1.alias("_i1"), first_but.alias("_but"))

    # Valence of one opinion word.
    v = F.col("valence")
    is_caps = (F.col("token") == F.upper("token")) & (F.col("token") != F.lower("token"))
    v = F.when(is_caps & F.col("_mixed"), v + _sign_away_from_zero(v) * CAPS_INCREMENT).otherwise(v)
    direction = F.when(v < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    for k, decay in zip(("_r1", "_r2", "_r3"), BOOSTER_DECAY):
        step = (F.when(F.col(k) == "booster", F.lit(BOOSTER_INCREMENT))
                .when(F.col(k) == "dampener", F.lit(-BOOSTER_INCREMENT))
                .otherwise(F.lit(0.0)))
        v = v + direction * step * decay
    negated = (F.col("_r1") == "negator") | (F.col("_r2") == "negator") | (F.col("_r3") == "negator")
    v = F.when(F.coalesce(negated, F.lit(False)), v * NEGATION_FACTOR).otherwise(v)
    v = (F.when(F.col("_but").isNull(), v)
         .when(F.col("wpos") < F.col("_but"), v * BUT_BEFORE)
         .when(F.col("wpos") > F.col("_but"), v * BUT_AFTER)
         .otherwise(v))
    is_opinion = (F.col("role") == "opinion")
    valence_item = F.when(is_opinion & F.col("valence").isNotNull(), v)

    # Polarity of one opinion word.
    p = F.col("polarity")
    modified = F.coalesce(F.col("_r1").isin("booster", "dampener") & F.col("_i1").isNotNull(),
                          F.lit(False))
    p = F.when(modified, p * F.col("_i1")).otherwise(p)
    neg_before = (F.coalesce(F.col("_r1") == "negator", F.lit(False))
                  | (modified & F.coalesce(F.col("_r2") == "negator", F.lit(False))))
    p = F.when(neg_before, p * POLARITY_NEGATION).otherwise(p)
    p = F.least(F.greatest(p, F.lit(-1.0)), F.lit(1.0))
    polarity_item = F.when(is_opinion & F.col("polarity").isNotNull(), p)

    summed = rows.groupBy(id_col).agg(
        F.round(F.coalesce(F.sum(valence_item), F.lit(0.0)), VALENCE_SUM_DIGITS).alias("_x"),
        F.max("_n_excl").alias("_n_excl"),
        F.coalesce(F.avg(polarity_item), F.lit(0.0)).alias("polarity"))
    x = F.col("_x")
    boost = F.least(F.coalesce(F.col("_n_excl"), F.lit(0)), F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_INCREMENT
    x = F.when(x > 0, x + boost).when(x < 0, x - boost).otherwise(x)
    valence = x / F.sqrt(x * x + F.lit(NORMALIZATION_ALPHA))
    return summed.select(id_col, valence.alias("valence"), "polarity")


def valence_scores(docs: DataFrame, term_scores: DataFrame, id_col: str = "review_id") -> DataFrame:
    """(id, score): the valence score alone."""
    return lexicon_scores(docs, term_scores, id_col).select(id_col, F.col("valence").alias("score"))


def polarity_scores(docs: DataFrame, term_scores: DataFrame, id_col: str = "review_id") -> DataFrame:
    """(id, score): the polarity score alone."""
    return lexicon_scores(docs, term_scores, id_col).select(id_col, F.col("polarity").alias("score"))


def lexicon_prior_model(term_scores: DataFrame) -> DataFrame:
    """A linear model read off the sentiment word table: coef = valence / 2.

    It needs no training data, so it can score reviews before a classifier
    has been trained; ``apply_linear_model`` takes any (term, coef) table.
    """
    return (term_scores.filter((F.col("role") == "opinion") & F.col("valence").isNotNull())
            .select("term", (F.col("valence") / 2.0).alias("coef")))


def model_confidence(p: Column) -> Column:
    """The classifier's confidence, negated for the negative class."""
    return F.when(p > 0.5, p).otherwise(-(F.lit(1.0) - p))


def apply_linear_model(weights: DataFrame, coefficients: DataFrame, docs: DataFrame,
                       intercept: float = 0.0, id_col: str = "review_id") -> DataFrame:
    """(id, p, score) for every document, from (id, term, weight) features.

    ``p`` is the logistic of intercept plus the weighted coefficient sum;
    documents without a term that has a coefficient get ``p`` of the
    intercept alone.
    """
    coefs = broadcast_if_small(coefficients.select("term", "coef"))
    z = (weights.join(coefs, "term")
         .groupBy(id_col).agg(F.sum(F.col("weight") * F.col("coef")).alias("_z")))
    out = docs.select(id_col).join(z, id_col, "left")
    zc = F.coalesce(F.col("_z"), F.lit(0.0)) + F.lit(intercept)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-zc))
    return out.select(id_col, p.alias("p")).withColumn("score", model_confidence(F.col("p")))


def ensemble(model: Column, polarity: Column, valence: Column,
             weights: tuple[float, float, float] = ENSEMBLE_WEIGHTS) -> Column:
    """Weighted sum of the three scores over the sum of the default weights.

    Custom weights are used as given; the divisor stays the sum of the
    default weights, so they are not renormalized.
    """
    wm, wp, wv = weights
    return (model * wm + polarity * wp + valence * wv) / F.lit(sum(ENSEMBLE_WEIGHTS))


def score_ensemble(model_scores: DataFrame, lex_scores: DataFrame, id_col: str = "review_id",
                   weights: tuple[float, float, float] = ENSEMBLE_WEIGHTS) -> DataFrame:
    """(id, model, polarity, valence, score, label, confidence).

    Both inputs are keyed and partitioned by ``id_col``, so the join reuses
    their partitioning.
    """
    joined = model_scores.select(id_col, F.col("score").alias("model")).join(
        lex_scores.select(id_col, "polarity", "valence"), id_col)
    score = ensemble(F.col("model"), F.col("polarity"), F.col("valence"), weights)
    return joined.select(id_col, "model", "polarity", "valence", score.alias("score")).select(
        "*", label_sentiment(F.col("score")).alias("label"),
        confidence(F.col("score")).alias("confidence"))
