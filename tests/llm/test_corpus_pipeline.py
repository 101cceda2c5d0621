"""The corpus pipeline on made-up documents, each with one reason to stay or go."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    rng = random.Random(9)
    letters = {"aa": "abcdefg", "bb": "mnopqrs"}

    def text(lang, n):
        return " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randrange(2, 8))) for _ in range(n))

    docs = {i: (text(lang, rng.randrange(60, 120)), lang) for i in range(60) for lang in ["aa" if i % 3 else "bb"]}
    question = text("aa", 14)
    docs[100] = (docs[4][0].upper(), "aa")                        # a copy of 4 but for capitals
    docs[101] = (docs[6][0] + " end", "bb")                       # nearly 6
    docs[102] = (text("aa", 30) + " " + question + " x", "aa")    # quotes the benchmark
    docs[103], docs[104] = ("", "aa"), (None, None)               # no language
    rows = [(i, t, lang, "s" if i % 2 else None, None if t is None else len(t)) for i, (t, lang) in docs.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, now, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        after = spark.read.parquet(f"{tmp_path}/{name}")
        gone.append({r.doc_id for r in now.collect()} - {r.doc_id for r in after.collect()})
        if i < len(corpus_pipeline.STAGES) - 1:
            assert after.dtypes == now.dtypes
        now = after
    assert gone == [{103, 104}, {4}, {101}, {102}, set()]
    assert {r.doc_id: r.decoded for r in now.collect()} == {
        i: t for i, (t, _) in docs.items() if i not in (4, 101, 102, 103, 104)}


def test_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
