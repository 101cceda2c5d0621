"""Costly expressions stand in a plan once, not once for each place that uses them."""

from tonecraft.operators import rewrite, sentiment, terms
from tonecraft.operators.tokenize import tokenize_reviews
from tonecraft.sources import polarity


def plan(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_terms_and_tokens_of_a_text_are_found_once(spark):
    docs = spark.createDataFrame([(1, "a fine film"), (2, ""), (3, None), (4, "the")], "review_id long, text string")
    vocabulary = spark.createDataFrame([("fine",), ("fine film",)], "term string")
    stop = ["the", "and", "for", "with", "this", "that", "was", "are", "not"]
    counts = terms.vocabulary_term_counts(docs, vocabulary, stop)
    assert sorted(tuple(r) for r in counts.collect()) == [(1, "fine", 1), (1, "fine film", 1)]
    for rows in (counts, terms.extract_terms(docs, stop), terms.extract_terms(docs, stop[:2]), tokenize_reviews(docs)):
        assert plan(rows).count("regexp_extract_all(") == 1


def test_substitutes_compare_each_candidate_once(spark):
    features = spark.createDataFrame([(1, 0, "Good", "JJ"), (1, 1, "slow", "JJ")], "id long, feature_idx int, feature string, tag string")
    candidates = spark.createDataFrame(
        [("good", "neg", 1, "slow", "slow"), ("good", "neg", 2, "bad", "bad"), ("good", "pos", 1, "great", "great"), ("slow", "pos", 1, "great", "great")],
        "feature string, direction string, rank int, raw string, corrected string")
    triples = rewrite.assign_substitutes(features, candidates, "id")
    assert [tuple(t) for t in triples.first().triples] == [("Bad", "Good", "Great"), ("slow", "slow", "slow")]
    assert plan(triples).count("array_contains(") == 4


def test_polarity_lines_are_parsed_without_patterns(spark):
    lines = ['"ab",pos', '"a ""b"", c",negative\r', '"a",pos', '"",",neg', '",pos', '"ab"pos', 'ab",pos', '"a\nb",pos', '"ab",Pos', ""]
    rows = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    accepted, rejected = polarity.parse_polarity_lines(rows)
    assert sorted((r.line_id, r.score, r.text) for r in accepted.collect()) == [(0, 1, "ab"), (1, -1, 'a "b", c'), (3, -1, '",'), (7, 1, "a\nb")]
    assert {r.line_id: r.reason for r in rejected.collect()} == {
        2: "bad_label_or_short_text", 4: "bad_label_or_short_text", 5: "no_label", 6: "unquoted", 8: "bad_label_or_short_text", 9: "empty"}
    assert not any(name in plan(accepted).lower() for name in ("regexp", "rlike"))


def test_terms_are_counted_within_their_text(spark):
    docs = spark.createDataFrame([(1, "fine film fine film"), (2, ""), (3, "plot")], "review_id long, text string")
    counts = terms.extract_terms(docs, [])
    assert sorted(tuple(r) for r in counts.collect()) == [
        (1, "film", 2), (1, "film fine", 1), (1, "fine", 2), (1, "fine film", 2), (3, "plot", 1)]
    assert "Aggregate" not in plan(counts)


def test_only_words_that_change_a_score_are_sorted(spark):
    docs = spark.createDataFrame([(1, "the film was not at all good but the plot was bad"), (2, "the film"), (3, "")], "review_id long, text string")
    scores = spark.createDataFrame([("good", "opinion", 2.0, 0.5, None), ("bad", "opinion", -2.0, -0.5, None), ("not", "negator", None, None, None)],
                                   "term string, role string, valence double, polarity double, intensity double")
    rows = sentiment._word_rows(docs, scores, "review_id")
    assert sorted((r.review_id, r.token) for r in rows.collect() if r.token) == [(1, "bad"), (1, "but"), (1, "good"), (1, "not"), (1, "the"), (2, "the")]
    found = {r.review_id: (round(r.valence, 6), r.polarity) for r in sentiment.lexicon_scores(docs, scores).collect()}
    # "not" stands three words before "good": it turns the valence, but not the polarity.
    x = 2.0 * -0.74 * 0.5 - 2.0 * 1.5
    assert found == {1: (round(x / (x * x + 15) ** 0.5, 6), 0.0), 2: (0.0, 0.0), 3: (0.0, 0.0)}


def test_vocabulary_terms_are_found_within_their_text(spark, monkeypatch):
    texts = ["Fine film, fine film fine", "a fine  plot; film", "", None, "film not fine", "well-made film x fine"]
    docs = spark.createDataFrame([*enumerate(texts)], "review_id long, text string")
    words = ["fine", "film fine", "fine plot", "film plot", "well-made", "fine film fine", "not", "fine ", None]
    vocabulary = spark.createDataFrame([(w,) for w in words], "term string")
    want = [(0, "film fine", 2), (0, "fine", 3), (1, "fine", 1), (1, "fine plot", 1), (4, "film fine", 1), (4, "fine", 1), (5, "film fine", 1), (5, "fine", 1)]
    frequencies = {"fine": 4, "film fine": 3, "fine plot": 1}
    for most, joins in ((terms.INLINE_TERMS, 0), (2, 1)):
        monkeypatch.setattr(terms, "INLINE_TERMS", most)
        counts = terms.vocabulary_term_counts(docs, vocabulary, ["not"])
        assert sorted(tuple(r) for r in counts.collect()) == want
        assert plan(counts).count("Join LeftSemi") == joins
        model = terms.fit_tfidf(docs, vocabulary.na.drop(), ["not"])
        assert {r.term: r.df for r in model.filter("df > 0").collect()} == frequencies
