"""What reviewers say about each product of a raw review dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.operators import terms
from tonecraft.plans import common, ingest, scoring
from tonecraft.session import checkpoint_root, new_work_path
from tonecraft.sources.blocks import decoded_block

LISTED_TERMS = 5
_PRODUCT_LINE = r"(?md)^product/productId: ([^\n]*)"


def _first_copies(raw: DataFrame) -> DataFrame:
    """(block_id, product) of one block of each content; only digests and products are shuffled."""
    text = decoded_block(F.col("block"))
    product = F.when(text.rlike(_PRODUCT_LINE), F.regexp_extract(text, _PRODUCT_LINE, 1))
    return raw.select("block_id", F.sha2("block", 256).alias("digest"), product.alias("product")).groupBy("digest").agg(
        F.min(F.struct("block_id", "product")).alias("first")).select("first.*")


def _top_terms(column: str) -> Column:
    """The terms in most reviews, ties in order of the terms."""
    listed = F.filter(F.collect_list(F.when(F.col(column), F.struct((-F.col("n")).alias("less"), "term"))), lambda t: t.isNotNull())
    return F.transform(F.slice(F.array_sort(listed), 1, LISTED_TERMS), lambda t: t["term"])


def summarize_products(spark: SparkSession, folder: str) -> DataFrame:
    """(product, n_reviews, mean_stars, mean_score, praised, criticized) for each product.

    praised and criticized are the positive and negative opinion terms that most
    of the product's reviews hold.  A product's terms are counted in each task
    before they meet, so a product with very many reviews is no hot key; the
    lexicon bounds how many terms it can have.
    """
    checkpoint_root(spark)
    raw = tables.load(spark, folder, "review_blocks")
    accepted = ingest.ingest_blocks(raw, new_work_path(spark, "parsed-blocks"))
    reviews = accepted.join(_first_copies(raw), "block_id").select("block_id", "product", "score", "text").checkpoint(eager=True)
    lexicon, stop = common.lexicon(spark, folder), common.vectorizer_stop_words(spark, folder)
    scored = scoring.ensemble_scores(reviews.select("block_id", "text"), lexicon, stop,
                                     tables.load(spark, folder, "term_scores"), "block_id")
    means = reviews.select("block_id", "product", F.col("score").alias("stars")).join(
        scored.select("block_id", "score"), "block_id").groupBy("product").agg(
        F.count("*").alias("n_reviews"), F.avg("stars").alias("mean_stars"), F.avg("score").alias("mean_score"))

    sided = lexicon.filter(F.col("is_pos") != F.col("is_neg"))
    held = terms.vocabulary_term_counts(reviews, sided, stop, "block_id", keep=("product",))
    counts = held.groupBy("product", "term").agg(F.count("*").alias("n")).join(sided, "term")
    listed = counts.groupBy(F.col("product").alias("of_product")).agg(
        _top_terms("is_pos").alias("praised"), _top_terms("is_neg").alias("criticized"))
    none = F.array().cast("array<string>")
    return means.join(listed, F.col("product").eqNullSafe(F.col("of_product")), "left").select(
        "product", "n_reviews", "mean_stars", "mean_score",
        F.coalesce("praised", none).alias("praised"), F.coalesce("criticized", none).alias("criticized"))
