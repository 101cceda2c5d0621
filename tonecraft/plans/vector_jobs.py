"""Word-vector jobs: embeddings, training, refresh and analogy neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.operators import vectors as V
from tonecraft.operators.lookup import broadcast_if_small
from tonecraft.plans import common
from tonecraft.plans.text_jobs import admitted_submissions
from tonecraft.session import checkpoint_root, new_work_path
from tonecraft.sources.models_io import load_vectors_table, save_vectors_table


def embed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Mean known word vector and known/unknown counts of every review."""
    return V.embed_reviews(common.reviews(spark, folder).select("review_id", "text"),
                           tables.load(spark, folder, "word_vectors"))


def fit_word_vectors(spark: SparkSession, folder: str,
                     min_count: int = V.DEFAULT_MIN_COUNT) -> DataFrame:
    """Train vectors on the review corpus, save them as a table and load it."""
    docs = common.review_texts(spark, folder).select("review_id", "text")
    path = new_work_path(spark, "word-vectors")
    save_vectors_table(V.fit_word_vectors(docs, min_count), path)
    return load_vectors_table(spark, path)


def refresh_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(word, n): words of the submitted texts that have no vector.

    They get vectors from their neighbours in the review corpus and the submitted
    texts together.  Those are saved with the old ones, which stay as they are, as
    a new table; the input table is left unchanged.
    """
    checkpoint_root(spark)
    admitted, _ = admitted_submissions(tables.load(spark, folder, "submissions"))
    new_text = admitted.select(F.col("submit_id").alias("doc_id"), F.lit("new").alias("part"), "text")
    vectors = tables.load(spark, folder, "word_vectors")
    missing = V.unknown_words(new_text, vectors, "doc_id").checkpoint(eager=True)
    corpus = (common.review_texts(spark, folder)
              .select(F.col("review_id").alias("doc_id"), F.lit("old").alias("part"), "text").unionByName(new_text))
    corpus = corpus.select(F.struct("part", "doc_id").alias("doc_id"), "text")
    save_vectors_table(V.fold_in_words(missing, corpus, vectors, id_col="doc_id"),
                       new_work_path(spark, "word-vectors-refreshed"))
    return missing


def lexicon_vector_words(spark: SparkSession, folder: str) -> DataFrame:
    """Vector words whose lower-case form is a lexicon term, anchors excluded."""
    vectors = tables.load(spark, folder, "word_vectors")
    lexicon = common.lexicon(spark, folder).select(F.col("term").alias("_low"))
    words = vectors.select("word").withColumn("_low", F.lower("word"))
    return (words.join(broadcast_if_small(lexicon), "_low", "left_semi")
            .filter(~F.col("word").isin(V.NEG_ANCHOR, V.POS_ANCHOR)).select("word"))


def analogy_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten 3CosMul neighbours of each lexicon word toward each anchor."""
    return V.analogy_top_k(lexicon_vector_words(spark, folder),
                           tables.load(spark, folder, "word_vectors"))
