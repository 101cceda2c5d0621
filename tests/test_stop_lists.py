"""Stop lists of any length give the same result.  The words are made up."""

import random

from pyspark.sql import functions as F

from tonecraft.functions import text as T
from tonecraft.functions import tokens as K


def test_long_lists_equal_short_ones(spark, monkeypatch):
    rng = random.Random(12)
    words = ["as", "well", "don't", "the", "plot", "é", "of", "good", "Of", "well,"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n"]) for _ in range(rng.randrange(1, 12))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", " "])], "i int, text string")
    stops = ["as", "as well", "the", "of", "don't", "well of"]

    def result():
        return docs.select("i", T.remove_stop_phrases(F.col("text"), stops).alias("phrases"),
                           K.vectorizer_runs(F.col("text"), stops).alias("runs")).collect()

    short = result()
    monkeypatch.setattr(T, "LONG_LIST", 2)
    monkeypatch.setattr(K, "LONG_LIST", 2)
    assert result() == short


def test_a_list_of_thousands_of_words(spark):
    stops = [f"w{i}" for i in range(5_000)] + ["two words"]
    row = spark.createDataFrame([("keep w5 two words w4999 x",)], "text string").select(
        T.remove_stop_phrases(F.col("text"), stops).alias("text"), K.vectorizer_runs(F.col("text"), stops).alias("runs")).first()
    assert row.text == "keep x" and row.runs == ["keep", "two", "words"]
