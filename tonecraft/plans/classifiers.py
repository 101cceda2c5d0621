"""Classifiers side by side on held-out polarity lines, and one that predicts stars."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.operators import sampling as S
from tonecraft.operators import sentiment as C
from tonecraft.operators import terms
from tonecraft.plans import common, scoring
from tonecraft.session import checkpoint_root, new_work_path
from tonecraft.sources import polarity as P
from tonecraft.sources.models_io import load_term_model, save_term_model

CLASSIFIERS = {"model": "model", "polarity": "polarity", "valence": "valence", "ensemble": "score"}


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """(classifier, n, accuracy, classes) on the polarity lines that training did not see.

    The trained classifier, both word-score methods and the ensemble of the three
    score the same lines.  All scores are kept as a table.
    """
    root, labelled = scoring.save_sentiment_model(spark, folder)
    model = scoring.classified(labelled.filter(F.col("part") == "test"), root).select(
        "line_id", F.col("score").alias("y"), C.model_confidence(F.col("p")).alias("score"))
    lines, _ = P.parse_polarity_lines(tables.load(spark, folder, "polarity_lines"))
    docs = lines.select("line_id", "text").join(model.select("line_id"), "line_id", "left_semi")
    words = C.lexicon_scores(docs, tables.load(spark, folder, "term_scores"), "line_id")
    path = new_work_path(spark, "held-out-scores")
    C.score_ensemble(model, words, "line_id").join(model.select("line_id", "y"), "line_id").write.parquet(path)
    scored = spark.read.parquet(path)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("classifier"), F.col(column).alias("s"))
                               for name, column in CLASSIFIERS.items()]))
    predicted = scored.select("y", each.alias("c")).select(
        "y", "c.classifier", F.when(F.col("c.s") > 0, 1).otherwise(-1).alias("predicted"))
    found = predicted.groupBy("classifier").agg(
        F.count("*").alias("n"), F.avg((F.col("predicted") == F.col("y")).cast("double")).alias("accuracy"),
        F.sort_array(F.collect_set("predicted")).alias("classes"))
    names = spark.createDataFrame([(name,) for name in CLASSIFIERS], "classifier string")
    return names.join(found, "classifier", "left").select(
        "classifier", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
        F.coalesce("classes", F.array().cast("array<int>")).alias("classes"))


def train_star_classifier(spark: SparkSession, folder: str, ratio: float = 0.75) -> DataFrame:
    """(review_id, score, predicted) of the held-out reviews.

    The stars of the training part are resampled to equal numbers.  Term model and
    classifier learn from that part only and are saved together.
    """
    checkpoint_root(spark)
    docs = common.review_texts(spark, folder).filter(F.col("score").isin(*S.STARS))
    order = ["chunk_file", "row_no", "review_id"]
    parts = S.split_by_position(docs.select("review_id", "score", *order[:2]), order, ratio).select(
        "review_id", "part").checkpoint(eager=True)
    split = docs.select("review_id", "score", "text").join(parts, "review_id")
    stop, root = common.vectorizer_stop_words(spark, folder), new_work_path(spark, "star-classifier")
    lexicon, in_train = common.lexicon(spark, folder), F.col("part") == "train"
    counts = terms.vocabulary_term_counts(split, lexicon, stop, keep=("part",)).checkpoint(eager=True)
    save_term_model(terms.fit_tfidf_from_counts(counts.filter(in_train), lexicon, parts.filter(in_train).count()), f"{root}/terms")
    features = scoring.with_features(split, load_term_model(spark, f"{root}/terms"), stop, f"{root}/features", "review_id", counts)

    labelled = features.filter(F.col("part") == "train").select("review_id", "score")
    before = {r.score: r["count"] for r in labelled.groupBy("score").count().orderBy("score").collect()}
    size = max(1, sum(before.values()) // max(1, len(before)))
    drawn = S.resample_classes(labelled, "review_id", "score", size).select("review_id", "score").checkpoint(eager=True)
    after = {r.score: r["count"] for r in drawn.groupBy("score").count().orderBy("score").collect()}
    print(f"class counts before: {before}, after: {after}")
    balanced = drawn.join(features.select("review_id", "features"), "review_id").withColumn(
        "label", (F.col("score") - 1).cast("double"))
    fitted = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01).fit(balanced)
    fitted.write().save(f"{root}/classifier")
    out = fitted.transform(features.filter(F.col("part") == "test")).select(
        "review_id", "score", (F.col("prediction") + 1).cast("int").alias("predicted"))
    report = out.agg(F.avg((F.col("score") == F.col("predicted")).cast("double")), F.sort_array(F.collect_set("predicted"))).first()
    print(f"test accuracy: {report[0]}, predicted classes: {report[1]}")
    return out
