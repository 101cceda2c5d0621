"""TF-IDF and count vectorizers as long (document, term, value) tables.

A document-term matrix is never materialized densely: every step is a
DataFrame of non-zero cells.  Documents are expected one row per id and
hash-partitioned by it (see ``tables.distinct_reviews``); per-document
aggregates and windows then reuse that partitioning without a new shuffle.
Model tables (one row per vocabulary term) are small and are broadcast after
a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecraft.functions.tokens import vectorizer_runs, with_bigrams
from tonecraft.functions.values import item_counts
from tonecraft.operators.lookup import broadcast_if_small
from tonecraft.operators.tagging import with_tags
from tonecraft.session import checkpoint_root

# Settings of the term analyzer, stored next to a saved model.
ANALYZER = {
    "lowercase": "unicode",
    "token_pattern": r"[\p{L}\p{N}_]{2,}",
    "ngram_min": 1,
    "ngram_max": 2,
    "stop_list": "vectorizer",
    "sublinear_tf": True,
    "smooth_idf": True,
    "norm": "l2",
}

# Largest vocabulary that is looked up within each text; a larger one is joined.
INLINE_TERMS = 20_000

# Ranks order doubles rounded to this many places, so sums taken in a
# different order do not reorder equal values.
RANK_DIGITS = 9


def _doc_terms(docs: DataFrame, stop_words: list[str], id_col: str,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, keep..., terms): the term array of each document."""
    runs = docs.select(id_col, *keep, vectorizer_runs(F.col("text"), stop_words).alias("_runs"))
    return runs.select(id_col, *keep, with_bigrams(F.col("_runs")).alias("terms"))


def _exploded(docs: DataFrame, *columns: str) -> DataFrame:
    """(columns..., term): one row for each of a document's ``terms``.

    A plain explode would first drop documents without terms, by a filter that finds
    the terms of every document several times over; here such a document gives a
    null, which is dropped after.
    """
    return docs.select(*columns, F.explode_outer("terms").alias("term")).filter(F.col("term").isNotNull())


def _terms_among(known: list[str]) -> Column:
    """The terms of ``_runs`` that are among ``known``; of word pairs only those that begin like a known one are built."""
    pairs = [t for t in known if " " in t]
    found = F.filter("_runs", lambda r: r.isin(known))
    if not pairs:
        return found
    starts = sorted({t.split(" ")[0] for t in pairs})
    pair = lambda r, i: F.when(r.isin(starts), F.concat(r, F.lit(" "), F.get("_runs", i + 1)))
    return F.concat(found, F.filter(F.transform("_runs", pair), lambda t: t.isin(pairs)))


def _vocabulary_terms(docs: DataFrame, vocabulary: DataFrame, stop_words: list[str], *columns: str, once: bool = False) -> DataFrame:
    """(columns..., term): each vocabulary term of each document, as often as it occurs or ``once``.

    The terms are looked up within their text, so that the many others never become rows.
    """
    vocab = vocabulary.select("term").filter(F.col("term").isNotNull()).distinct()
    known = [r.term for r in vocab.limit(INLINE_TERMS + 1).collect()]
    runs = docs.select(*columns, vectorizer_runs(F.col("text"), stop_words).alias("_runs"))
    inline = len(known) <= INLINE_TERMS
    found = _terms_among(sorted(known)) if inline else with_bigrams(F.col("_runs"))
    rows = _exploded(runs.select(*columns, (F.array_distinct(found) if once else found).alias("terms")), *columns)
    return rows if inline else rows.join(broadcast_if_small(vocab), "term", "left_semi")


def extract_terms(docs: DataFrame, stop_words: list[str], id_col: str = "review_id",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, term, tf): unigram and bigram counts per document.

    ``docs`` has one row per id.  ``keep`` names document columns carried along
    (such as the label).
    """
    return item_counts(_doc_terms(docs, stop_words, id_col, keep), "terms", "term", "tf", id_col, *keep)


def _index_terms(model: DataFrame) -> DataFrame:
    """Number the terms in code-point order and materialize the model.

    The vocabulary is bounded by the word list or by the df bounds, so a
    single ordered window over it stays small.  Fitting is an action, as in
    MLlib: the small model table is written to the checkpoint folder once,
    so size checks and every later join read it instead of refitting.
    """
    checkpoint_root(model.sparkSession)
    return model.withColumn(
        "term_idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
    ).checkpoint(eager=True)


def fit_tfidf(docs: DataFrame, vocabulary: DataFrame, stop_words: list[str],
              id_col: str = "review_id", n_docs: int | None = None) -> DataFrame:
    """Document frequency and smoothed IDF of every vocabulary term over ``docs``.

    ``docs`` holds one row per document with non-null ``text``; N counts all
    of them, including documents without a vocabulary term.  A caller that can
    count them without moving their texts gives ``n_docs``.
    """
    n_docs = docs.count() if n_docs is None else n_docs
    vocab = vocabulary.select("term").distinct()
    # Each document's distinct terms, filtered to the vocabulary; the count
    # per term is combined map-side, so only one row per term and task moves.
    seen = _vocabulary_terms(docs, vocab, stop_words, once=True).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return _model_from_df(vocab, seen, n_docs)


def transform_tfidf(docs: DataFrame, model: DataFrame, stop_words: list[str],
                    id_col: str = "review_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, term, weight) of ``docs`` under a fitted model; see ``transform_tfidf_from_counts``."""
    counts = vocabulary_term_counts(docs, model, stop_words, id_col, keep)
    return transform_tfidf_from_counts(counts, model, id_col, keep)


def vocabulary_term_counts(docs: DataFrame, vocabulary: DataFrame, stop_words: list[str],
                           id_col: str = "review_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, keep..., term, tf): counts of the vocabulary terms of each document.

    Terms are filtered to the vocabulary before they are counted, so the count
    aggregates only vocabulary terms, and where the documents are partitioned by
    id it needs no new shuffle.
    """
    return (_vocabulary_terms(docs, vocabulary, stop_words, id_col, *keep)
            .groupBy(id_col, *keep, "term").agg(F.count(F.lit(1)).alias("tf")))


def fit_tfidf_from_counts(counts: DataFrame, vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """Document frequency and smoothed IDF of every vocabulary term.

    ``counts`` is a ``vocabulary_term_counts`` table and ``n_docs`` the number
    of documents, including those without a vocabulary term.  Every
    vocabulary term gets a row (df 0 when it never occurs):
    ``idf = ln((1 + N) / (1 + df)) + 1``.
    """
    vocab = vocabulary.select("term").distinct()
    seen = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return _model_from_df(vocab, seen, n_docs)


def _model_from_df(vocab: DataFrame, seen: DataFrame, n_docs: int) -> DataFrame:
    """Every vocabulary term with its df (0 when unseen), smoothed idf and index."""
    model = (vocab.join(seen, "term", "left")
             .select("term", F.coalesce("df", F.lit(0)).cast("long").alias("df")))
    model = model.withColumn(
        "idf", F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
    return _index_terms(model).select("term", "term_idx", "df", "idf")


def transform_tfidf_from_counts(counts: DataFrame, model: DataFrame, id_col: str = "review_id",
                                keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, keep..., term, weight): sublinear, L2-normalized TF-IDF weights.

    ``raw = (1 + ln tf) * idf`` and each document's weights are divided by
    the root of its sum of squares.  Documents without a vocabulary term give
    no rows.
    """
    idf = broadcast_if_small(model.select("term", "idf"))
    raw = (counts.join(idf, "term")
           .withColumn("raw", (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, *keep, "term", (F.col("raw") / norm).alias("weight"))


def fit_counts(docs: DataFrame, stop_words: list[str], min_share: float = 0.1,
               max_share: float = 0.4, id_col: str = "review_id") -> DataFrame:
    """Count vocabulary: terms found in between min_share and max_share of docs.

    Both bounds are inclusive.  A bigram is in no more documents than either of
    its words, so words are counted first, and only bigrams of words that reach
    the lower bound are counted after that.  Those words are few: a document of w
    distinct words adds to w counts, so at most mean(w) / min_share words reach it.
    """
    n_docs = docs.select(id_col).count()
    least, most = F.lit(min_share) * F.lit(n_docs), F.lit(max_share) * F.lit(n_docs)
    runs = docs.select(vectorizer_runs(F.col("text"), stop_words).alias("_runs"))
    count = lambda terms: (terms.groupBy("term").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") >= least))
    checkpoint_root(docs.sparkSession)
    words = count(_exploded(runs.select(F.array_distinct("_runs").alias("terms")))).checkpoint(eager=True)
    common = broadcast_if_small(words.select("term"))
    pairs = _exploded(runs.select(F.array_distinct(F.filter(with_bigrams(F.col("_runs")), lambda t: t.contains(F.lit(" ")))).alias("terms")))
    for side in (1, -1):
        pairs = pairs.join(common.withColumnRenamed("term", "_word"), F.substring_index("term", " ", side) == F.col("_word"), "left_semi")
    return _index_terms(words.unionByName(count(pairs)).filter(F.col("df") <= most)).select("term", "term_idx", "df")


def transform_counts(docs: DataFrame, model: DataFrame, stop_words: list[str],
                     id_col: str = "review_id") -> DataFrame:
    """(id, term, count): raw counts of the fitted count-vocabulary terms."""
    tf = vocabulary_term_counts(docs, model, stop_words, id_col)
    return tf.select(id_col, "term", F.col("tf").alias("count"))


def list_vocabulary(model: DataFrame) -> DataFrame:
    """A fitted model's terms with their word count and the vocabulary size."""
    size = model.count()
    return model.select(
        "term", "term_idx",
        F.size(F.split("term", " ", -1)).cast("int").alias("n_words"),
        F.lit(size).cast("long").alias("vocab_size"))


def class_term_means(weights: DataFrame, docs: DataFrame, label_col: str = "score") -> DataFrame:
    """Each term's mean weight per label, documents without it counting zero.

    ``weights`` carries the label column; ``docs`` gives the class sizes
    (all documents of the label, with or without vocabulary terms).  Rows
    with a null label are left out.
    """
    sizes = (docs.filter(F.col(label_col).isNotNull())
             .groupBy(label_col).agg(F.count(F.lit(1)).alias("_n")))
    sums = (weights.filter(F.col(label_col).isNotNull())
            .groupBy(label_col, "term").agg(F.sum("weight").alias("_sum")))
    return (sums.join(sizes, label_col)
            .select(label_col, "term", (F.col("_sum") / F.col("_n")).alias("mean_weight")))


SCOPES = ("uni", "bi", "all")


def top_adjectives(means: DataFrame, vocabulary: DataFrame, word_tags: DataFrame,
                   labels: DataFrame, top_n: int = 5, label_col: str = "score") -> DataFrame:
    """Top ``top_n`` adjective terms per label and scope by mean weight.

    A term is an adjective when the tag rule, applied to the whole term
    string, gives JJ.  Scopes are ``uni`` (one word), ``bi`` (two words) and
    ``all``.  Every adjective vocabulary term competes, with weight 0 where
    the label never has it; ties go to the smaller term.

    Only terms with a positive weight or among the first 2 * top_n
    adjectives of a scope (the zero-weight fillers) can reach the top, so
    each label's candidates stay bounded by the word list.
    """
    n_words = F.size(F.split("term", " ", -1))
    adjectives = (with_tags(vocabulary.select("term").distinct(), word_tags, "term", "tag")
                  .filter(F.col("tag") == "JJ")
                  .select("term", F.explode(F.array(
                      F.lit("all"),
                      F.when(n_words == 1, F.lit("uni")).when(n_words == 2, F.lit("bi")))).alias("scope"))
                  .filter(F.col("scope").isNotNull()))
    fillers = (adjectives
               .withColumn("_r", F.row_number().over(Window.partitionBy("scope").orderBy("term")))
               .filter(F.col("_r") <= 2 * top_n).drop("_r"))
    label_scopes = labels.select(label_col).distinct().select(
        label_col, F.explode(F.array(*[F.lit(s) for s in SCOPES])).alias("scope"))
    zero_rows = label_scopes.join(fillers, "scope").select(
        label_col, "scope", "term", F.lit(0.0).alias("mean_weight"))
    present = means.join(adjectives, "term").select(label_col, "scope", "term", "mean_weight")
    candidates = (present.unionByName(zero_rows)
                  .groupBy(label_col, "scope", "term")
                  .agg(F.max("mean_weight").alias("mean_weight")))
    order = Window.partitionBy(label_col, "scope").orderBy(
        F.round("mean_weight", RANK_DIGITS).desc(), F.col("term"))
    return (candidates.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= top_n)
            .select(label_col, "scope", "rank", "term", "mean_weight"))
