"""Jobs over the review corpus: lexicon, stop lists, term models, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.operators import lexicon as lex
from tonecraft.operators import terms
from tonecraft.operators.tagging import with_tags
from tonecraft.operators.tokenize import split_words_table, tokenize_reviews
from tonecraft.plans import common


def build_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Opinion lexicon (term, is_pos, is_neg) from the raw word lists."""
    return common.lexicon(spark, folder)


def build_stop_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaner and vectorizer stop lists as (list, term)."""
    return lex.build_stop_lists(tables.load(spark, folder, "stop_terms"))


def extract_terms(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, term, tf) unigram and bigram counts of every review."""
    return terms.extract_terms(common.review_texts(spark, folder),
                               common.vectorizer_stop_words(spark, folder))


def fit_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """The TF-IDF term model: df and smoothed idf of each lexicon term."""
    return common.tfidf_model(spark, folder)


def transform_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, term, weight) with the model fitted on the same reviews."""
    counts = common.lexicon_counts(spark, folder, keep=())
    return terms.transform_tfidf_from_counts(counts, common.tfidf_model(spark, folder, counts))


def fit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count vocabulary of terms in 10% to 40% of the reviews."""
    return terms.fit_counts(common.review_texts(spark, folder),
                            common.vectorizer_stop_words(spark, folder))


def transform_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw counts of the count-vocabulary terms per review."""
    docs = common.review_texts(spark, folder)
    stop = common.vectorizer_stop_words(spark, folder)
    return terms.transform_counts(docs, terms.fit_counts(docs, stop), stop)


def list_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The count model's terms, their word counts and the vocabulary size."""
    docs = common.review_texts(spark, folder)
    stop = common.vectorizer_stop_words(spark, folder)
    return terms.list_vocabulary(terms.fit_counts(docs, stop))


def _star_means(spark: SparkSession, folder: str):
    counts = common.lexicon_counts(spark, folder)
    vocabulary = common.lexicon(spark, folder)
    model = common.tfidf_model(spark, folder, counts)
    weights = terms.transform_tfidf_from_counts(counts, model, keep=("score",))
    docs = common.review_texts(spark, folder).select("review_id", "score")
    return docs, vocabulary, model, terms.class_term_means(weights, docs)


def class_term_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean TF-IDF weight of each lexicon term per star rating."""
    return _star_means(spark, folder)[3]


def top_adjectives(spark: SparkSession, folder: str, top_n: int = 5) -> DataFrame:
    """Top adjective unigrams, bigrams and terms per star by mean weight."""
    docs, vocabulary, _, means = _star_means(spark, folder)
    labels = docs.filter(F.col("score").isNotNull()).select("score")
    return terms.top_adjectives(means, vocabulary, tables.load(spark, folder, "word_tags"),
                                labels, top_n)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, pos, token) over the distinct reviews."""
    return tokenize_reviews(common.reviews(spark, folder))


def split_words(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, pos, word) pieces between single spaces."""
    return split_words_table(common.reviews(spark, folder))


def tag_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, pos, token, tag) for every review token."""
    toks = tokenize_reviews(common.reviews(spark, folder))
    return with_tags(toks, tables.load(spark, folder, "word_tags")).select(
        "review_id", "pos", "token", "tag")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# lexicon, stop-list, tokenizing and term-model jobs return.

BUILD_LEXICON_SQL = r"""
WITH stripped AS (
  SELECT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS term FROM lexicon_lines
)
SELECT term,
       bool_or(list_name = 'positive-words.txt') AS is_pos,
       bool_or(list_name = 'negative-words.txt') AS is_neg
FROM stripped
WHERE term <> '' AND NOT starts_with(term, ';')
GROUP BY term
"""

BUILD_STOP_LISTS_SQL = """
WITH base AS (
  SELECT 'cleaner' AS list, term FROM stop_terms WHERE list_name IN ('english', 'cleaner_extra')
  UNION ALL
  SELECT 'vectorizer' AS list, term FROM stop_terms WHERE list_name IN ('english', 'vectorizer_extra')
)
SELECT list, term FROM base
UNION
SELECT list, replace(term, '''', '') FROM base WHERE contains(term, '''')
"""

SPLIT_WORDS_SQL = """
WITH pieces AS (
  SELECT review_id, string_split(text, ' ') AS words
  FROM (SELECT DISTINCT review_id, text FROM review_rows) WHERE text IS NOT NULL
)
SELECT review_id, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos, unnest(words) AS word
FROM pieces
"""

# A word (letters, digits, underscores, with inner ' or -), or one code point
# that is not whitespace.
_TOKENS_CTE = r"""
tokenized AS (
  SELECT review_id,
         regexp_extract_all(text, '[\pL\pN_]+(?:[''\-][\pL\pN_]+)*|[^\t\n\x0B\f\r\p{Zs}]') AS toks
  FROM (SELECT DISTINCT review_id, text FROM review_rows) WHERE text IS NOT NULL
), tokens AS (
  SELECT review_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
  FROM tokenized
)
"""

TOKENIZE_REVIEWS_SQL = "WITH " + _TOKENS_CTE + "SELECT review_id, pos, token FROM tokens"

TAG_TOKENS_SQL = "WITH " + _TOKENS_CTE + r"""
SELECT t.review_id, t.pos, t.token,
       coalesce(exact.tag, lowered.tag,
                CASE WHEN NOT regexp_matches(t.token, '^[\pL\pN_]') THEN '.'
                     WHEN ends_with(lower(t.token), 'ly') THEN 'RB'
                     WHEN ends_with(lower(t.token), 'ing') THEN 'VBG'
                     WHEN ends_with(lower(t.token), 'ed') THEN 'VBD'
                     ELSE 'NN' END) AS tag
FROM tokens t
LEFT JOIN word_tags exact ON exact.word = t.token
LEFT JOIN word_tags lowered ON lowered.word = lower(t.token)
"""

# Documents with text, the vectorizer stop list, and each document's
# unigram and bigram terms (bigrams join neighbours after stop words go).
_TERMS_CTE = r"""
docs AS (
  SELECT DISTINCT review_id, text FROM review_rows WHERE text IS NOT NULL
), stop AS (
  SELECT term FROM stop_terms WHERE list_name IN ('english', 'vectorizer_extra')
  UNION
  SELECT replace(term, '''', '') FROM stop_terms
  WHERE list_name IN ('english', 'vectorizer_extra') AND contains(term, '''')
), runs AS (
  SELECT review_id, generate_subscripts(r, 1) AS i, unnest(r) AS run
  FROM (SELECT review_id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS r FROM docs)
), kept AS (
  SELECT review_id, run, row_number() OVER (PARTITION BY review_id ORDER BY i) AS k
  FROM runs WHERE run NOT IN (SELECT term FROM stop)
), doc_terms AS (
  SELECT review_id, run AS term FROM kept
  UNION ALL
  SELECT a.review_id, a.run || ' ' || b.run
  FROM kept a JOIN kept b ON a.review_id = b.review_id AND b.k = a.k + 1
), term_counts AS (
  SELECT review_id, term, count(*) AS tf FROM doc_terms GROUP BY review_id, term
), n_docs AS (
  SELECT count(*) AS n FROM docs
), count_model AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_idx, df
  FROM (SELECT term, count(*) AS df FROM term_counts GROUP BY term), n_docs
  WHERE df >= 0.1 * n AND df <= 0.4 * n
)
"""

EXTRACT_TERMS_SQL = "WITH " + _TERMS_CTE + "SELECT review_id, term, tf FROM term_counts"

FIT_COUNTS_SQL = "WITH " + _TERMS_CTE + "SELECT term, term_idx, df FROM count_model"

LIST_VOCABULARY_SQL = "WITH " + _TERMS_CTE + """
SELECT term, term_idx,
       CAST(length(term) - length(replace(term, ' ', '')) + 1 AS INTEGER) AS n_words,
       count(*) OVER () AS vocab_size
FROM count_model
"""

TRANSFORM_COUNTS_SQL = "WITH " + _TERMS_CTE + """
SELECT c.review_id, c.term, c.tf AS count
FROM term_counts c JOIN count_model m ON c.term = m.term
"""

_TFIDF_CTE = _TERMS_CTE + r""", lexicon AS (
""" + BUILD_LEXICON_SQL + r"""
), tfidf_model AS (
  SELECT l.term, CAST(row_number() OVER (ORDER BY l.term) - 1 AS INTEGER) AS term_idx,
         coalesce(d.df, 0) AS df, ln((1 + n) / (1 + coalesce(d.df, 0))) + 1 AS idf
  FROM lexicon l
  LEFT JOIN (SELECT term, count(*) AS df FROM term_counts GROUP BY term) d ON d.term = l.term,
  n_docs
), raw AS (
  SELECT c.review_id, c.term, (1 + ln(c.tf)) * m.idf AS raw
  FROM term_counts c JOIN tfidf_model m ON c.term = m.term
)
"""

FIT_TFIDF_SQL = "WITH " + _TFIDF_CTE + "SELECT term, term_idx, df, idf FROM tfidf_model"

TRANSFORM_TFIDF_SQL = "WITH " + _TFIDF_CTE + """
SELECT review_id, term, weight FROM (
  SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM raw
) WHERE weight > 0
"""

# Mean weight of each lexicon term per star: weights summed over the star's
# reviews, divided by all of that star's reviews with text.
_STAR_MEANS_CTE = _TFIDF_CTE + """, weights AS (
  SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
  FROM raw
), scored AS (
  SELECT DISTINCT review_id, score FROM review_rows WHERE text IS NOT NULL AND score IS NOT NULL
), sizes AS (
  SELECT score, count(*) AS n FROM scored GROUP BY score
), star_means AS (
  SELECT s.score, w.term, sum(w.weight) / any_value(z.n) AS mean_weight
  FROM weights w JOIN scored s USING (review_id) JOIN sizes z USING (score)
  GROUP BY s.score, w.term
)
"""

CLASS_TERM_MEANS_SQL = "WITH " + _STAR_MEANS_CTE + "SELECT score, term, mean_weight FROM star_means"

# Top five adjective lexicon terms per star and scope (one-word, two-word,
# all), absent terms weighing 0, ties to the smaller term.
TOP_ADJECTIVES_SQL = "WITH " + _STAR_MEANS_CTE + """, adjectives AS (
  SELECT l.term, length(l.term) - length(replace(l.term, ' ', '')) + 1 AS n_words
  FROM lexicon l
  LEFT JOIN word_tags exact ON exact.word = l.term
  LEFT JOIN word_tags lowered ON lowered.word = lower(l.term)
  WHERE coalesce(exact.tag, lowered.tag) = 'JJ'
), scoped AS (
  SELECT term, 'all' AS scope FROM adjectives
  UNION ALL SELECT term, 'uni' FROM adjectives WHERE n_words = 1
  UNION ALL SELECT term, 'bi' FROM adjectives WHERE n_words = 2
), candidates AS (
  SELECT s.score, c.scope, c.term, coalesce(m.mean_weight, 0.0) AS mean_weight
  FROM sizes s CROSS JOIN scoped c
  LEFT JOIN star_means m ON m.score = s.score AND m.term = c.term
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY score, scope
                               ORDER BY round(mean_weight, 9) DESC, term) AS rank
  FROM candidates
)
SELECT score, scope, CAST(rank AS INTEGER) AS rank, term, mean_weight FROM ranked WHERE rank <= 5
"""
