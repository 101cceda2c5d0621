"""The review analysis and rewriting jobs over submitted texts.

``analyze_submissions`` is the whole analysis: admitted text, ensemble
score, opinion features, substitute triples and slider buckets, written as
one table keyed by submit_id.  The term model is fitted once on the review
corpus and saved; word vectors, tags and the dictionary are tables read
once.  The jobs after it (buckets, swaps, rewrites, replays) read that
table and are projections and joins over it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.functions.text import confidence
from tonecraft.operators import rewrite as R
from tonecraft.operators import sentiment as C
from tonecraft.operators import terms
from tonecraft.operators import vectors as V
from tonecraft.operators.sampling import dense_positions
from tonecraft.operators.spelling import correct_words
from tonecraft.operators.tokenize import tokenize_reviews
from tonecraft.plans import common
from tonecraft.plans.text_jobs import admitted_submissions
from tonecraft.session import checkpoint_root, new_work_path
from tonecraft.sources.models_io import load_term_model, save_term_model

ID = "submit_id"
# Change of a score from which it counts as moved.
LEAST_GAIN = 1e-9


@dataclass
class Models:
    """Word tables and the corpus term model, loaded once per job."""
    stop: list[str]
    term_model: DataFrame
    term_scores: DataFrame
    word_tags: DataFrame
    vectors: DataFrame
    dictionary: DataFrame


def load_models(spark: SparkSession, folder: str) -> Models:
    """Fit the TF-IDF model on the review corpus once, save it and load it."""
    stop = common.vectorizer_stop_words(spark, folder)
    path = new_work_path(spark, "term-model")
    save_term_model(common.tfidf_model(spark, folder), path)
    return Models(stop, load_term_model(spark, path),
                  tables.load(spark, folder, "term_scores"),
                  tables.load(spark, folder, "word_tags"),
                  tables.load(spark, folder, "word_vectors"),
                  tables.load(spark, folder, "spell_words"))


def admitted(spark: SparkSession, folder: str) -> DataFrame:
    docs, _ = admitted_submissions(tables.load(spark, folder, "submissions"))
    return docs.select(ID, "text")


def _weights(docs: DataFrame, m: Models) -> DataFrame:
    return terms.transform_tfidf(docs, m.term_model, m.stop, ID)


def ranked_terms(docs: DataFrame, m: Models) -> DataFrame:
    return R.rank_terms(_weights(docs, m), ID)


def features(docs: DataFrame, m: Models) -> DataFrame:
    return R.select_features(tokenize_reviews(docs, ID), ranked_terms(docs, m), m.word_tags, ID)


def candidates(feats: DataFrame, m: Models) -> DataFrame:
    """Substitute candidates of every distinct lower-cased feature with a vector."""
    queries = feats.select(F.lower("feature").alias("word")).distinct()
    # Neighbours and candidates are small (ten per feature word and side)
    # and read several times, so each is materialized once.
    checkpoint_root(feats.sparkSession)
    neighbors = V.analogy_top_k(queries, m.vectors).checkpoint(eager=True)
    fixes = correct_words(neighbors.select(F.col("neighbor").alias("token")), m.dictionary)
    return R.substitute_candidates(neighbors, m.word_tags, fixes).checkpoint(eager=True)


def scores(docs: DataFrame, m: Models) -> DataFrame:
    """Ensemble scores with the model part over corpus TF-IDF weights."""
    model = C.apply_linear_model(_weights(docs, m), C.lexicon_prior_model(m.term_scores), docs,
                                 id_col=ID)
    return C.score_ensemble(model, C.lexicon_scores(docs, m.term_scores, ID), ID)


def analyze(docs: DataFrame, m: Models) -> DataFrame:
    """One analysis row per admitted submission."""
    feats = features(docs, m)
    triples = R.assign_substitutes(feats, candidates(feats, m), ID)
    scored = scores(docs, m)
    joined = (docs.join(scored.select(ID, "label", "score", "confidence"), ID, "left")
              .join(triples, ID, "left"))
    n = F.coalesce(F.size("triples"), F.lit(0))
    ok = F.col("triples").isNotNull() & (F.size("triples") > 0)
    empty = F.array().cast(R.TRIPLE_TYPE)
    return joined.select(
        ID, "text", "label", "score", "confidence",
        F.coalesce("triples", empty).alias("triples"),
        F.when(ok, R.bucket_edges(F.col("confidence"), n)).alias("edges"),
        F.when(ok, R.home_bucket(F.col("confidence"), n)).alias("home"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_features")).alias("status"))


def analyze_submissions(spark: SparkSession, folder: str, m: Models | None = None) -> DataFrame:
    """Analyze every admitted submission; write and return the analysis table."""
    m = m or load_models(spark, folder)
    path = new_work_path(spark, "analyses")
    analyze(admitted(spark, folder), m).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rank_review_terms(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_terms(admitted(spark, folder), load_models(spark, folder))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return features(admitted(spark, folder), load_models(spark, folder))


def substitute_candidates(spark: SparkSession, folder: str) -> DataFrame:
    m = load_models(spark, folder)
    return candidates(features(admitted(spark, folder), m), m)


def assign_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    """(submit_id, feature_idx, neg, feature, pos) per feature."""
    analyses = analyze_submissions(spark, folder)
    return analyses.select(ID, F.posexplode("triples").alias("feature_idx", "_t")).select(
        ID, F.col("feature_idx").cast("int").alias("feature_idx"), F.col("_t.neg").alias("neg"),
        F.col("_t.base").alias("feature"), F.col("_t.pos").alias("pos"))


def bucket_edges(spark: SparkSession, folder: str) -> DataFrame:
    return analyze_submissions(spark, folder).filter(F.col("status") == "ok").select(
        ID, "edges", "home")


def _moves(spark: SparkSession, folder: str) -> DataFrame:
    moves = tables.distinct_moves(tables.load(spark, folder, "slider_moves"))
    return moves.filter(F.col("target").isNotNull())


def located_moves(moves: DataFrame, analyses: DataFrame) -> DataFrame:
    """(move_id, submit_id, ts, home, bucket) for the moves of analyzed submissions."""
    ok = analyses.filter(F.col("status") == "ok").select(ID, "edges", "home")
    bucket = R.locate_bucket(F.col("edges"), F.col("target").cast("double"))
    return moves.join(ok, ID).select("move_id", ID, "ts", "home", bucket.alias("bucket"))


def locate_bucket(spark: SparkSession, folder: str) -> DataFrame:
    located = located_moves(_moves(spark, folder), analyze_submissions(spark, folder))
    return located.select("move_id", ID, "bucket")


def plan_swaps(spark: SparkSession, folder: str) -> DataFrame:
    return R.plan_swaps(analyze_submissions(spark, folder), ID)


def rewritten(located: DataFrame, analyses: DataFrame) -> DataFrame:
    """Add each move's rewritten text; texts are joined here and not before, as they are large."""
    texts = analyses.filter(F.col("status") == "ok").select(ID, "triples", "text")
    swaps = R.bucket_swaps(F.col("triples"), F.col("home"), F.col("bucket"))
    return located.join(texts, ID).withColumn("text", R.rewrite_text(F.col("text"), swaps)).drop("triples")


def rewrite_reviews(spark: SparkSession, folder: str) -> DataFrame:
    analyses = analyze_submissions(spark, folder)
    located = located_moves(_moves(spark, folder), analyses)
    return rewritten(located, analyses).select("move_id", ID, "bucket", "text")


def evaluate_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """How far rewriting moves the score, by the number of buckets from the home bucket.

    Every analyzed submission is rewritten for each of its buckets and scored again
    with the same models.  Returns (steps, n, mean_before, mean_after,
    share_toward); the scores of all rewritten texts are kept as a table.
    """
    m = load_models(spark, folder)
    analyses = analyze_submissions(spark, folder, m).filter(F.col("status") == "ok")
    buckets = F.explode(F.sequence(F.lit(0), F.size("edges") - 1))
    texts = rewritten(analyses.select(ID, "home", F.col("score").alias("before"), buckets.alias("bucket")), analyses)
    path = new_work_path(spark, "rewritten-texts")
    texts.select(F.concat_ws(":", ID, "bucket").alias(ID), (F.col("bucket") - F.col("home")).alias("steps"),
                 "before", "text").write.parquet(path)
    docs = spark.read.parquet(path)
    saved = new_work_path(spark, "rewritten-scores")
    docs.drop("text").join(scores(docs.select(ID, "text"), m).select(ID, F.col("score").alias("after")), ID).write.parquet(saved)
    gain = (F.col("after") - F.col("before")) * F.signum("steps")
    return spark.read.parquet(saved).groupBy("steps").agg(
        F.count("*").alias("n"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
        F.avg(F.when(F.col("steps") != 0, (gain > LEAST_GAIN).cast("double"))).alias("share_toward"))


def with_previous_bucket(located: DataFrame, start: str = "home") -> DataFrame:
    """Add ``moved``: bucket change from the previous move of the submission.

    The first move of a submission counts from the bucket in column ``start``.

    Moves are numbered in (submit_id, ts, move_id) order with exact
    positions, which range-partition the rows, so a submission edited far
    more than others is spread over many tasks.  The previous move is then
    the row at position - 1, found by an equi-join on that unique number.
    """
    pos = dense_positions(located, [ID, "ts", "move_id"], out_col="_seq")
    prev = pos.select((F.col("_seq") + 1).alias("_seq"), F.col(ID).alias("_prev_id"),
                      F.col("bucket").alias("_prev_bucket"))
    joined = pos.join(prev, "_seq", "left")
    same = F.col("_prev_id") == F.col(ID)
    before = F.when(same, F.col("_prev_bucket")).otherwise(F.col(start))
    return joined.withColumn("moved", (F.col("bucket") - before).cast("int")).drop(
        "_seq", "_prev_id", "_prev_bucket")


def replay_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    analyses = analyze_submissions(spark, folder)
    located = located_moves(_moves(spark, folder), analyses)
    return rewritten(with_previous_bucket(located), analyses).select(
        "move_id", ID, "ts", "bucket", "moved", "text")


def interactive_session_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every editing session as the tool showed it, step by step.

    Each admitted submission of a session appears with its analysis (label,
    score and the text at its home bucket), followed by its slider moves in
    time order with their bucket and rewritten text.  Steps are numbered per
    session in time order (a submission before its own moves).
    """
    analyses = analyze_submissions(spark, folder)
    subs = tables.distinct_submissions(tables.load(spark, folder, "submissions").select(
        ID, "session_id", F.col("ts").alias("submit_ts")))
    submitted = analyses.join(subs, ID).select(
        "session_id", ID, F.lit(None).cast("long").alias("move_id"), F.col("submit_ts").alias("ts"), "submit_ts",
        F.lit("submit").alias("kind"), F.lit(0).alias("_kind"), "home", F.col("home").alias("bucket"), F.lit(None).cast("int").alias("moved"))
    located = with_previous_bucket(located_moves(_moves(spark, folder), analyses))
    moved = located.join(subs, ID).select(
        "session_id", ID, "move_id", "ts", "submit_ts", F.lit("move").alias("kind"), F.lit(1).alias("_kind"), "home", "bucket", "moved")
    # A move stamped slightly before its submission still follows it.
    events = submitted.unionByName(moved).withColumn("_order_ts", F.greatest("ts", "submit_ts"))
    # Steps are numbered before texts are joined, as sorting would move every text several times.
    steps = dense_positions(events, ["_order_ts", ID, "_kind", "ts", "move_id"], ["session_id"], out_col="step")
    texts = analyses.select(ID, "triples", "label", "score", "text", "status")
    swaps = R.bucket_swaps(F.col("triples"), F.col("home"), F.col("bucket"))
    shown = F.when(F.col("kind") == "submit", F.col("text")).otherwise(R.rewrite_text(F.col("text"), swaps))
    return steps.join(texts, ID).withColumn("text", shown).select(
        "session_id", "step", "kind", ID, "move_id", "ts", "bucket", "moved", "label", "score", "text", "status")
