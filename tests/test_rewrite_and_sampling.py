import os
import tempfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tonecraft.operators import rewrite as R
from tonecraft.operators import sampling as S
from tonecraft.sources import csv_files as C


def test_bucket_edges_examples(spark):
    df = spark.createDataFrame([(0.6, 2), (0.05, 2), (0.97, 1)], "s double, n int")
    rows = df.select(R.bucket_edges(F.col("s"), F.col("n")).alias("e"),
                     R.home_bucket(F.col("s"), F.col("n")).alias("h")).collect()
    assert [round(x, 6) for x in rows[0].e] == [0.265, 0.53, 0.67, 0.835, 1.0] and rows[0].h == 2
    assert [round(x, 6) for x in rows[1].e] == [0.12, 0.56, 1.0] and rows[1].h == 0
    assert [round(x, 6) for x in rows[2].e] == [0.9, 1.04, 1.0] and rows[2].h == 1


def test_locate_bucket_edges_go_low(spark):
    df = spark.createDataFrame([(0.53,), (0.531,), (-3.0,), (2.0,)], "t double")
    edges = F.array(*[F.lit(x) for x in (0.265, 0.53, 0.67, 0.835, 1.0)])
    got = [r[0] for r in df.select(R.locate_bucket(edges, F.col("t"))).collect()]
    assert got == [1, 2, 0, 4]


def triples_df(spark):
    rows = [(1, [("awful", "good", "great"), ("dull", "Fine", "Superb")], 1)]
    return spark.createDataFrame(
        rows, "submit_id long, triples array<struct<neg:string,base:string,pos:string>>, home int")


def test_swaps_and_rewrite(spark):
    df = triples_df(spark).withColumn("text", F.lit("good goodness, Fine! good"))
    out = {}
    for b in range(4):
        swaps = R.bucket_swaps(F.col("triples"), F.col("home"), F.lit(b))
        out[b] = df.select(R.rewrite_text(F.col("text"), swaps)).first()[0]
    assert out[1] == "good goodness, Fine! good"
    assert out[2] == "great goodness, Fine! great"
    assert out[3] == "great goodness, Superb! great"
    assert out[0] == "good goodness, dull! good"


def test_plan_swaps_matches_bucket_swaps(spark):
    df = triples_df(spark).withColumn("edges", F.array(*[F.lit(x) for x in (0.2, 0.4, 0.6, 0.8, 1.0)]))
    plan = {(r.bucket, r.feature_idx, r.to_word) for r in R.plan_swaps(df, "submit_id").collect()}
    direct = set()
    for b in range(5):
        swaps = df.select(R.bucket_swaps(F.col("triples"), F.col("home"), F.lit(b)).alias("s")).first().s
        direct |= {(b, s.feature_idx, s.to_word) for s in swaps}
    assert plan == direct
    for b in range(4):
        a = {(f, t) for bb, f, t in plan if bb == b}
        c = {(f, t) for bb, f, t in plan if bb == b + 1}
        assert len(a ^ c) <= 2


def test_assign_substitutes_greedy(spark):
    feats = spark.createDataFrame([(1, 0, "Good", "JJ"), (1, 1, "nice", "JJ"), (2, 0, "dull", "JJ")],
                                  "submit_id long, feature_idx int, feature string, tag string")
    cands = spark.createDataFrame([
        ("good", "neg", 1, "nice", "nice"), ("good", "neg", 2, "bda", "bad"),
        ("good", "pos", 1, "grate", "great"),
        ("nice", "neg", 1, "bad", "bad"), ("nice", "neg", 3, "poor", "poor"),
        ("nice", "pos", 2, "great", "great")],
        "feature string, direction string, rank int, raw string, corrected string")
    got = {r.submit_id: [tuple(t) for t in r.triples] for r in
           R.assign_substitutes(feats, cands, "submit_id").collect()}
    assert got[1] == [("Bad", "Good", "Great"), ("poor", "nice", "nice")]
    assert got[2] == [("dull", "dull", "dull")]


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=60), st.integers(min_value=0, max_value=1000))
def test_positions_are_a_permutation(spark, n, seed):
    df = spark.range(n).withColumn("g", F.col("id") % 3)
    pos = [r.seq for r in S.shuffle_rows(df, "id", seed).collect()]
    assert sorted(pos) == list(range(n))
    split = S.split_by_position(df, ["id"], 0.75).collect()
    train = sorted(r.id for r in split if r.part == "train")
    assert train == list(range(int(n * 0.75)))


def test_resample_exact_sizes(spark):
    df = spark.createDataFrame([(i, 1 + i % 3 if i < 25 else 3, f"t{i}") for i in range(40)],
                               "review_id long, score int, text string")
    out = S.resample_classes(df, "review_id", "score", 9).collect()
    by = {}
    for r in out:
        by.setdefault(r.score, []).append(r)
    assert {k: len(v) for k, v in by.items()} == {1: 9, 2: 9, 3: 9}
    assert all(sorted(r.draw for r in v) == list(range(9)) for v in by.values())
    exact = S.resample_classes(df.filter("score = 1"), "review_id", "score", 9).collect()
    assert sorted(r.review_id for r in exact) == sorted(r.review_id for r in df.filter("score = 1").collect())


def test_top_per_group_and_minority(spark):
    df = spark.createDataFrame([(i, 1 + i % 5 if i < 30 else 5, "x") for i in range(50)],
                               "review_id long, score int, text string")
    sample = S.sample_per_class(df, "review_id", "score", 4).groupBy("score").count().collect()
    assert {r.score: r["count"] for r in sample} == {s: 4 for s in range(1, 6)}
    trimmed = S.trim_to_minority(df, "review_id", "score").groupBy("score").count().collect()
    assert {r["count"] for r in trimmed} == {6}


def test_csv_round_trip_keeps_odd_texts(spark):
    rows = [(1, None), (2, ""), (None, " lead and trail "), (3, 'q"uote'), (4, "back\\slash"),
            (5, "line\nbreak\r\nx"), (6, "tab\tx,comma"), (7, '\\"'), (8, "end\\"), (0, "   ")]
    df = spark.createDataFrame(rows, "score int, text string")
    for escape in ('"', "\\"):
        out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "o")
        C.write_review_chunks(df, out, step_size=3, escape=escape)
        back = C.read_reviews(spark, out, escape=escape).collect()
        assert sorted(((r.score, r.text) for r in back), key=str) == sorted(rows, key=str)
        for name in os.listdir(out):
            if name.endswith(".csv"):
                assert len(spark.read.option("header", "true").option("multiLine", "true")
                           .option("escape", escape).csv(os.path.join(out, name)).collect()) <= 3
        parts = os.path.join(tempfile.mkdtemp(prefix="csv-"), "p")
        C.write_by_score(df, parts, escape=escape)
        back = C.read_by_score(spark, parts, escape=escape).collect()
        assert sorted(((r.score, r.text) for r in back), key=str) == sorted(rows, key=str)
        assert [r.text for r in C.read_by_score(spark, parts, 3, escape).collect()] == ['q"uote']


def test_the_swaps_of_a_text_are_found_once(spark):
    # Each reading of the swaps draws new random words, so only swaps that are found once agree with each other.
    df = spark.createDataFrame([("good good good good",)], "text string")
    drawn = F.array(F.struct(F.lit("good").alias("from_word"), F.uuid().alias("to_word")))
    assert len(set(df.select(R.rewrite_text(F.col("text"), drawn)).first()[0].split(" "))) == 1
