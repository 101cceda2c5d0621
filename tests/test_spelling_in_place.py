"""Spelling correction of whole texts: where they stand, and by a join if there are too many corrections."""

from tonecraft.operators import cleaning


def test_texts_are_corrected_without_a_shuffle_and_as_by_a_join(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a", "Gooood  filn, good!"), (2, "b", None), (3, "c", ""), (4, "d", " \t"), (5, "e", "FILM xyzxyz été filn")],
                                 "review_id long, other string, text string")
    dictionary = spark.createDataFrame([("good", 9), ("film", 7)], "word string, freq long")
    in_place = cleaning.correct_text(docs, dictionary)
    assert "Exchange" not in in_place._jdf.queryExecution().executedPlan().toString()
    rows = {tuple(r) for r in in_place.collect()}
    assert rows == {(1, "a", "good film , good !"), (2, "b", None), (3, "c", ""), (4, "d", ""), (5, "e", "film xyzxyz été film")}
    monkeypatch.setattr(cleaning, "SENT_BYTES", -1)
    assert {tuple(r) for r in cleaning.correct_text(docs, dictionary).collect()} == rows
