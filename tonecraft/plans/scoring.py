"""Scoring and evaluation jobs over the review corpus and the polarity files."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tonecraft import tables
from tonecraft.operators import evaluation as E
from tonecraft.operators import sampling as S
from tonecraft.operators import sentiment as C
from tonecraft.operators import terms
from tonecraft.operators.lookup import broadcast_if_small
from tonecraft.plans import common
from tonecraft.plans.vectorizing import _TOKENS_CTE
from tonecraft.session import checkpoint_root, new_work_path
from tonecraft.sources import polarity as P
from tonecraft.sources.models_io import load_term_model, save_term_model


def _term_scores(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "term_scores")


def score_valence(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, score): valence score of every distinct review."""
    docs = common.reviews(spark, folder).select("review_id", "text")
    return C.valence_scores(docs, _term_scores(spark, folder))


def score_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, score): polarity score of every distinct review."""
    docs = common.reviews(spark, folder).select("review_id", "text")
    return C.polarity_scores(docs, _term_scores(spark, folder))


def model_scores(docs: DataFrame, lexicon: DataFrame, stop: list[str], term_scores: DataFrame,
                 id_col: str = "review_id") -> DataFrame:
    """(id, p, score) of the lexicon prior model over TF-IDF weights fitted on ``docs``.

    The documents are tokenized once: their lexicon-term counts are written
    to the shared folder and both the fit and the weighting read them.
    """
    checkpoint_root(docs.sparkSession)
    counts = terms.vocabulary_term_counts(docs, lexicon, stop, id_col).checkpoint(eager=True)
    model = terms.fit_tfidf_from_counts(counts, lexicon, docs.count())
    weights = terms.transform_tfidf_from_counts(counts, model, id_col)
    return C.apply_linear_model(weights, C.lexicon_prior_model(term_scores), docs, id_col=id_col)


def apply_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, p, score) of a linear model over each review's TF-IDF weights."""
    docs = common.review_texts(spark, folder).select("review_id", "text")
    return model_scores(docs, common.lexicon(spark, folder),
                        common.vectorizer_stop_words(spark, folder), _term_scores(spark, folder))


def ensemble_scores(docs: DataFrame, lexicon: DataFrame, stop: list[str], term_scores: DataFrame,
                    id_col: str = "review_id", models: DataFrame | None = None) -> DataFrame:
    """Model, polarity, valence and ensemble score of every document with text.

    ``models`` holds the documents' model scores, as from ``saved_model_scores``;
    without it the lexicon prior model gives them.
    """
    models = model_scores(docs, lexicon, stop, term_scores, id_col) if models is None else models
    lex_scores = C.lexicon_scores(docs, term_scores, id_col)
    return C.score_ensemble(models, lex_scores, id_col)


def score_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble score, label and confidence of every distinct review with text."""
    docs = common.review_texts(spark, folder).select("review_id", "text")
    return ensemble_scores(docs, common.lexicon(spark, folder),
                           common.vectorizer_stop_words(spark, folder), _term_scores(spark, folder))


def _scored_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed polarity lines with y and their valence score s."""
    lines, _ = P.parse_polarity_lines(tables.load(spark, folder, "polarity_lines"))
    docs = lines.select("line_id", F.col("score").alias("y"), "text")
    s = C.valence_scores(docs.select("line_id", "text"), _term_scores(spark, folder), "line_id")
    return docs.join(s, "line_id")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return E.confusion_counts(_scored_polarity(spark, folder))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return E.binary_metrics(E.confusion_counts(_scored_polarity(spark, folder)))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return E.confusion_matrix(E.confusion_counts(_scored_polarity(spark, folder)))


def accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored_polarity(spark, folder)
    predicted = scored.withColumn(
        "predicted", F.when(F.col("score") > 0, F.lit(1)).otherwise(F.lit(-1)))
    return E.accuracy_report(predicted)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return E.class_counts(common.reviews(spark, folder))


def evaluate_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the polarity files, score every line with the ensemble, report metrics.

    Rejected lines are quarantined and counted; per-line scores are kept as
    a table beside the quarantine.
    """
    from tonecraft.plans.ingest import ingest_lines
    checkpoint_root(spark)
    lines = ingest_lines(tables.load(spark, folder, "polarity_lines"),
                         new_work_path(spark, "parsed-lines")).checkpoint(eager=True)
    docs = lines.select("line_id", "text")
    scored = ensemble_scores(docs, common.lexicon(spark, folder),
                             common.vectorizer_stop_words(spark, folder),
                             _term_scores(spark, folder), "line_id")
    per_line = new_work_path(spark, "line-scores")
    scored.join(lines.select("line_id", F.col("score").alias("y")), "line_id") \
        .write.mode("overwrite").parquet(per_line)
    return E.binary_metrics(E.confusion_counts(spark.read.parquet(per_line)))


def sparse_tfidf_features(weights: DataFrame, model: DataFrame, id_col: str) -> DataFrame:
    """(id, features) with features in the stored form of an MLlib sparse vector.

    The struct (type 0, size, indices, values) is what a ``VectorUDT`` column
    holds, so a table written from it reads back as sparse vectors (see
    ``read_features``).  Each document carries only its non-zero terms, so
    the features grow with the text, not with the vocabulary.
    """
    size = model.count()
    entries = F.array_sort(F.collect_list(F.struct("term_idx", "weight")))
    per_doc = (weights.join(broadcast_if_small(model.select("term", "term_idx")), "term")
               .groupBy(id_col).agg(entries.alias("_e")))
    return per_doc.select(id_col, _sparse_struct(
        size, F.transform("_e", lambda e: e["term_idx"]),
        F.transform("_e", lambda e: e["weight"])).alias("features"))


def _sparse_struct(size: int, indices: Column, values: Column) -> Column:
    return F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"),
                    indices.cast("array<int>").alias("indices"),
                    values.cast("array<double>").alias("values"))


def read_features(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a features table back, its ``features`` struct typed as vectors."""
    fields = [StructField(f.name, VectorUDT() if f.name == "features" else f.dataType, f.nullable)
              for f in schema.fields]
    return spark.read.schema(StructType(fields)).parquet(path)


def with_features(docs: DataFrame, model: DataFrame, stop: list[str], path: str, id_col: str,
                  counts: DataFrame | None = None) -> DataFrame:
    """All columns of ``docs`` but the text, and its features, written to ``path`` once.

    ``counts`` holds the counts of the model's terms in the documents, if they are known already.

    The table cuts the lineage: an optimizer's passes and the scoring read it
    instead of weighting the texts again.
    """
    counts = terms.vocabulary_term_counts(docs, model, stop, id_col) if counts is None else counts
    feats = sparse_tfidf_features(terms.transform_tfidf_from_counts(counts, model, id_col), model, id_col)
    empty = _sparse_struct(model.count(), F.array(), F.array())
    found = docs.drop("text").join(feats, id_col, "left").withColumn("features", F.coalesce("features", empty))
    found.write.mode("overwrite").parquet(path)
    return read_features(docs.sparkSession, path, found.schema)


def save_sentiment_model(spark: SparkSession, folder: str, ratio: float = 0.75) -> tuple[str, DataFrame]:
    """Train logistic regression on the first part of the polarity corpus.

    The term model is fitted on the train texts only.  Returns the folder that
    holds both saved models, and the features of all lines with their part.
    """
    checkpoint_root(spark)
    lines, _ = P.parse_polarity_lines(tables.load(spark, folder, "polarity_lines"))
    split = S.split_by_position(lines.select("line_id", "file_name", "line_no", "score", "text"),
                                ["file_name", "line_no", "line_id"], ratio)
    stop = common.vectorizer_stop_words(spark, folder)
    root = new_work_path(spark, "sentiment-model")
    lexicon, in_train = common.lexicon(spark, folder), F.col("part") == "train"
    counts = terms.vocabulary_term_counts(split, lexicon, stop, "line_id", keep=("part",)).checkpoint(eager=True)
    save_term_model(terms.fit_tfidf_from_counts(counts.filter(in_train), lexicon, split.filter(in_train).count()), f"{root}/terms")
    labelled = with_features(
        split.select("line_id", "part", "score", (F.col("score") == 1).cast("double").alias("label"), "text"),
        load_term_model(spark, f"{root}/terms"), stop, f"{root}/features", "line_id", counts)
    fitted = LogisticRegression(maxIter=100, regParam=0.01).fit(labelled.filter(in_train))
    fitted.write().overwrite().save(f"{root}/classifier")
    return root, labelled


def classified(features: DataFrame, root: str) -> DataFrame:
    """Add p, the probability of a positive text, under the classifier saved in ``root``."""
    scored = LogisticRegressionModel.load(f"{root}/classifier").transform(features)
    return scored.withColumn("p", vector_to_array("probability")[1])


def train_sentiment_model(spark: SparkSession, folder: str, ratio: float = 0.75) -> DataFrame:
    """(line_id, p, score) of the held-out polarity lines; prints their accuracy."""
    root, labelled = save_sentiment_model(spark, folder, ratio)
    out = classified(labelled.filter(F.col("part") == "test"), root).select(
        "line_id", "p", "score", C.model_confidence(F.col("p")).alias("pred_score"))
    acc = out.agg(F.avg((F.signum("pred_score") == F.col("score")).cast("double"))).first()[0]
    print(f"test accuracy: {acc}")
    return out.select("line_id", "p", F.col("pred_score").alias("score"))


def saved_model_scores(docs: DataFrame, root: str, stop: list[str], id_col: str = "review_id") -> DataFrame:
    """(id, p, score) of every document under the models saved in ``root``.

    The result can stand in for ``model_scores`` as the ensemble's model part.
    """
    spark = docs.sparkSession
    features = with_features(docs.select(id_col, "text"), load_term_model(spark, f"{root}/terms"), stop,
                              new_work_path(spark, "model-features"), id_col)
    return classified(features, root).select(id_col, "p", C.model_confidence(F.col("p")).alias("score"))


def score_model_batch(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Score every distinct review with text by a saved classifier, trained first if none is given."""
    root = root or save_sentiment_model(spark, folder)[0]
    docs = common.review_texts(spark, folder).select("review_id", "text")
    return saved_model_scores(docs, root, common.vectorizer_stop_words(spark, folder))


# Reference SQL (DuckDB): rows and non-null texts per score of the distinct reviews.
CLASS_COUNTS_SQL = """
SELECT score, count(*) AS n_rows, count(text) AS n_texts
FROM (SELECT DISTINCT * FROM review_rows)
GROUP BY score
"""


# Reference SQL (DuckDB): mean polarity of each review's opinion words, each
# scaled by an intensifier just before it and flipped by half for a negator
# before it or before that intensifier, clamped to -1..1; 0 without any.
# Opinion words without a polarity do not count, and an intensifier without
# an intensity is no intensifier.
SCORE_POLARITY_SQL = "WITH " + _TOKENS_CTE + r""", words AS (
  SELECT review_id, lower(token) AS word, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS k
  FROM tokens WHERE regexp_matches(token, '^[\pL\pN_]')
), tagged AS (
  SELECT w.review_id, w.k, t.role, t.polarity, t.intensity
  FROM words w LEFT JOIN term_scores t ON t.term = w.word
), context AS (
  SELECT *, lag(role) OVER (PARTITION BY review_id ORDER BY k) AS role1,
         lag(intensity) OVER (PARTITION BY review_id ORDER BY k) AS intensity1,
         lag(role, 2) OVER (PARTITION BY review_id ORDER BY k) AS role2
  FROM tagged
), valued AS (
  SELECT review_id,
         greatest(-1.0, least(1.0, polarity
           * CASE WHEN modified THEN intensity1 ELSE 1.0 END
           * CASE WHEN role1 = 'negator' OR (modified AND role2 = 'negator') THEN -0.5
                  ELSE 1.0 END)) AS v
  FROM (SELECT *, coalesce(role1 IN ('booster', 'dampener') AND intensity1 IS NOT NULL, false)
                  AS modified FROM context)
  WHERE role = 'opinion' AND polarity IS NOT NULL
)
SELECT r.review_id, coalesce(avg(v), 0.0) AS score
FROM (SELECT DISTINCT review_id FROM review_rows) r LEFT JOIN valued v USING (review_id)
GROUP BY r.review_id
"""


def _valence_cte(docs_sql: str) -> str:
    """CTEs ending in ``valence(id, score)`` over ``docs_sql`` giving (id, text).

    Opinion-word valences: +-0.733 for an all-capitals word in a mixed-case
    text; +-0.293 x (1, 0.95, 0.9) for a booster or dampener one to three
    words back; x -0.74 for a negator within three words back; x 0.5 before
    and x 1.5 after the first ``but``.  The sum gains 0.292 per ``!`` (at most
    four) away from zero and is squashed by x / sqrt(x^2 + 15).  The sum is
    rounded to 10 places so that a sum that cancels is exactly zero.
    """
    return r"""docs AS (""" + docs_sql + r"""
), tokenized AS (
  SELECT id, regexp_extract_all(text, '[\pL\pN_]+(?:[''\-][\pL\pN_]+)*|[^\t\n\x0B\f\r\p{Zs}]') AS toks,
         regexp_matches(text, '\p{Lu}') AND regexp_matches(text, '\p{Ll}') AS mixed
  FROM docs WHERE text IS NOT NULL
), marks AS (
  SELECT id, least(len(list_filter(toks, lambda t: t = '!')), 4) AS n_excl, mixed FROM tokenized
), words AS (
  SELECT id, k, token, lower(token) AS word FROM (
    SELECT id, token, row_number() OVER (PARTITION BY id ORDER BY i) AS k FROM (
      SELECT id, generate_subscripts(toks, 1) AS i, unnest(toks) AS token FROM tokenized)
    WHERE regexp_matches(token, '^[\pL\pN_]'))
), tagged AS (
  SELECT w.*, t.role, t.valence FROM words w LEFT JOIN term_scores t ON t.term = w.word
), context AS (
  SELECT *, lag(role, 1) OVER w AS r1, lag(role, 2) OVER w AS r2, lag(role, 3) OVER w AS r3,
         min(CASE WHEN word = 'but' THEN k END) OVER (PARTITION BY id) AS but_k
  FROM tagged WINDOW w AS (PARTITION BY id ORDER BY k)
), capped AS (
  SELECT c.*, CASE WHEN m.mixed AND token = upper(token) AND token <> lower(token)
                   THEN valence + CASE WHEN valence > 0 THEN 0.733 ELSE -0.733 END
                   ELSE valence END AS v0
  FROM context c JOIN marks m USING (id)
  WHERE role = 'opinion' AND valence IS NOT NULL
), boosted AS (
  SELECT *, v0 + CASE WHEN v0 < 0 THEN -1.0 ELSE 1.0 END * (
           CASE r1 WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0.0 END
         + CASE r2 WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0.0 END * 0.95
         + CASE r3 WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0.0 END * 0.9) AS v1
  FROM capped
), adjusted AS (
  SELECT id, v1 * CASE WHEN 'negator' IN (r1, r2, r3) THEN -0.74 ELSE 1.0 END
                * CASE WHEN but_k IS NULL OR k = but_k THEN 1.0 WHEN k < but_k THEN 0.5 ELSE 1.5 END AS v
  FROM boosted
), sums AS (
  SELECT d.id, round(coalesce(sum(a.v), 0.0), 10) AS x, coalesce(any_value(m.n_excl), 0) AS n_excl
  FROM (SELECT DISTINCT id FROM docs) d
  LEFT JOIN adjusted a ON a.id = d.id LEFT JOIN marks m ON m.id = d.id
  GROUP BY d.id
), valence AS (
  SELECT id, x2 / sqrt(x2 * x2 + 15.0) AS score FROM (
    SELECT id, CASE WHEN x > 0 THEN x + 0.292 * n_excl WHEN x < 0 THEN x - 0.292 * n_excl
                    ELSE x END AS x2 FROM sums)
)
"""


SCORE_VALENCE_SQL = "WITH " + _valence_cte(
    "SELECT DISTINCT review_id AS id, text FROM review_rows") + """
SELECT id AS review_id, score FROM valence
"""

# Parsed polarity lines with their label y and valence score s.
_SCORED_LINES_CTE = "WITH parsed AS (" + P.PARSED_POLARITY_LINES_SQL + "), " + _valence_cte(
    "SELECT line_id AS id, text FROM parsed") + """, scored AS (
  SELECT p.line_id, p.score AS y, v.score AS s FROM parsed p JOIN valence v ON v.id = p.line_id
), counts AS (
  SELECT count(*) AS num_samples,
         count(*) FILTER (WHERE y = 1 AND s > 0) AS tp, count(*) FILTER (WHERE y = -1 AND s > 0) AS fp,
         count(*) FILTER (WHERE y = -1 AND s < 0) AS tn, count(*) FILTER (WHERE y = 1 AND s < 0) AS fn
  FROM scored
)
"""

CONFUSION_COUNTS_SQL = _SCORED_LINES_CTE + "SELECT num_samples, tp, fp, tn, fn FROM counts"

BINARY_METRICS_SQL = _SCORED_LINES_CTE + """
SELECT num_samples,
       CASE WHEN c = 0 THEN 0.0 ELSE (tp + tn) / c END AS accuracy,
       CASE WHEN c = 0 THEN 0.0 ELSE (fp + fn) / c END AS error,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS tpr,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS tpr_legacy,
       CASE WHEN tn + fn = 0 THEN 0.0 ELSE fp / (tn + fn) END AS fpr_legacy
FROM (SELECT *, tp + fp + tn + fn AS c FROM counts)
"""

CONFUSION_MATRIX_SQL = _SCORED_LINES_CTE + """
SELECT predicted, actual, n, CASE WHEN c = 0 THEN 0.0 ELSE n / c END AS share
FROM (
  SELECT 'pos' AS predicted, 'pos' AS actual, tp AS n, tp + fp + tn + fn AS c FROM counts
  UNION ALL SELECT 'pos', 'neg', fp, tp + fp + tn + fn FROM counts
  UNION ALL SELECT 'neg', 'pos', fn, tp + fp + tn + fn FROM counts
  UNION ALL SELECT 'neg', 'neg', tn, tp + fp + tn + fn FROM counts
)
"""

ACCURACY_REPORT_SQL = _SCORED_LINES_CTE + """
SELECT count(*) AS n, coalesce(avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END), 0.0) AS accuracy,
       coalesce(list_sort(list_distinct(list(pred))), []) AS classes
FROM (SELECT y, CAST(CASE WHEN s > 0 THEN 1 ELSE -1 END AS INTEGER) AS pred FROM scored)
"""
