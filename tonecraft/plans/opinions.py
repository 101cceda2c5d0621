"""Which opinion adjectives characterize each star rating, or each polarity.

The whole job: deduplicate the review chunks and count each review's
lexicon terms once (a compact table written to the shared folder), fit the
TF-IDF model over the lexicon and persist it, weight every review from the
same counts, average the weights per star and report the top adjectives per
star and scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.operators import terms
from tonecraft.plans import common
from tonecraft.plans.vectorizing import TOP_ADJECTIVES_SQL
from tonecraft.session import checkpoint_root, new_work_path
from tonecraft.sources.models_io import load_term_model, save_term_model
from tonecraft.sources.polarity import parse_polarity_lines


def _top_opinion_words(spark: SparkSession, folder: str, docs: DataFrame, counts: DataFrame, id_col: str,
                       label: str, top_n: int, report: bool) -> DataFrame:
    """Fit, save and apply the term model on ``counts``; rank the adjectives of each label."""
    vocabulary = common.lexicon(spark, folder)
    path = new_work_path(spark, "term-model")
    save_term_model(terms.fit_tfidf_from_counts(counts, vocabulary, docs.count()), path)
    model = load_term_model(spark, path)
    if report:
        vocab = terms.list_vocabulary(model)
        size = vocab.select("vocab_size").first()
        bigrams = [r.term for r in vocab.filter(F.col("n_words") == 2).orderBy("term_idx").collect()]
        print(f"vocabulary size: {size[0] if size else 0}")
        print(f"bigrams: {bigrams}")
    weights = terms.transform_tfidf_from_counts(counts, model, id_col, keep=(label,))
    means = terms.class_term_means(weights, docs, label)
    labels = docs.filter(F.col(label).isNotNull()).select(label)
    return terms.top_adjectives(means, vocabulary, tables.load(spark, folder, "word_tags"), labels, top_n, label)


def opinion_words_by_star(spark: SparkSession, folder: str, top_n: int = 5,
                          report: bool = True) -> DataFrame:
    """The top opinion adjectives of each star rating."""
    return _top_opinion_words(spark, folder, common.scored_documents(spark, folder), common.lexicon_counts(spark, folder),
                              "review_id", "score", top_n, report)


def opinion_words_by_polarity(spark: SparkSession, folder: str, top_n: int = 5, report: bool = True) -> DataFrame:
    """The top opinion adjectives of negative and of positive polarity lines."""
    lines, _ = parse_polarity_lines(tables.load(spark, folder, "polarity_lines"))
    label = F.when(F.col("score") == 1, F.lit("pos")).otherwise(F.lit("neg")).alias("label")
    checkpoint_root(spark)
    counts = terms.vocabulary_term_counts(
        lines.select("line_id", label, "text"), common.lexicon(spark, folder), common.vectorizer_stop_words(spark, folder),
        "line_id", keep=("label",)).checkpoint(eager=True)
    return _top_opinion_words(spark, folder, lines.select("line_id", label), counts, "line_id", "label", top_n, report)


# Reference SQL (DuckDB): the job returns the top adjectives per star and scope.
OPINION_WORDS_BY_STAR_SQL = TOP_ADJECTIVES_SQL
