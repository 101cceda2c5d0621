import pytest
from pyspark.sql import functions as F

from tonecraft.functions import text as T
from tonecraft.functions.tokens import tokens
from tonecraft.operators.cleaning import CleanerFlags, clean_text
from tonecraft.operators.lexicon import build_lexicon, build_stop_lists


def apply(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    return [r[0] for r in df.select(rule(F.col("text"))).collect()]


def test_strip_html(spark):
    out = apply(spark, T.strip_html, ["Great<br />film &amp; cast", "A &AMP; b", "x < y\n>z",
                                      "&#39;q&#x27;", None])
    assert out == ["Greatfilm  cast", "A &AMP; b", "x < y\n>z", "q", None]


def test_keep_alphanumeric(spark):
    assert apply(spark, T.keep_alphanumeric, ["A<b>c</b>", "été 5\t!", ""]) == ["Abcb", "t 5\t", ""]


def test_lower_ascii(spark):
    assert apply(spark, T.lower_ascii, ["ÉTÉ Good", None]) == ["ÉtÉ good", None]


def test_blank_punctuation(spark):
    assert apply(spark, T.blank_punctuation, ["don't", "a“b”—c", "x_y"]) == ["don t", "a“b”—c", "x y"]


def test_strip_numbers(spark):
    assert apply(spark, T.strip_numbers, ["rated 3.5 of 10.", "8/10", "٣ x"]) == \
        ["rated  of ", "/", "٣ x"]


def test_encode_polarity(spark):
    labels = ["neg", "pos", "positive", "POS", " neg", "unsup", "", None]
    assert apply(spark, T.encode_polarity, labels) == [-1, 1, 0, 0, 0, 0, 0, 0]


def test_repair_encoding(spark):
    raw = bytes([0x92, 0x85, 0xE9, 0x81, 0x41, 0x0A, 0x9D])
    df = spark.createDataFrame([(bytearray(raw),)], "b binary")
    assert df.select(T.repair_encoding(F.col("b"))).first()[0] == "’…éA\n"


def test_printable_ascii(spark):
    out = apply(spark, T.printable_ascii, ["a\tb\x1bé c ", "x" * 450])
    assert out == ["ab c ", "x" * 400]


def test_match_case_and_label(spark):
    df = spark.createDataFrame([("great", "Good"), ("great", "good"), ("great", "1st")], "w string, o string")
    assert [r[0] for r in df.select(T.match_case(F.col("w"), F.col("o"))).collect()] == \
        ["Great", "great", "Great"]
    s = spark.createDataFrame([(0.4,), (0.0,), (-0.2,)], "s double")
    rows = s.select(T.label_sentiment(F.col("s")), T.confidence(F.col("s"))).collect()
    assert [r[0] for r in rows] == ["POSITIVE", "NEGATIVE", "NEGATIVE"]
    assert [round(r[1], 6) for r in rows] == [0.7, 0.5, 0.4]


def test_tokens_keep_words_and_marks(spark):
    text = "I don't like well-made films!! x y"
    out = apply(spark, tokens, [text])[0]
    assert out == ["I", "don't", "like", "well-made", "films", "!", "!", "x", "y"]
    assert "".join(out) == "".join(text.split())


def stop_terms(spark):
    rows = [("the", "english"), ("were", "english"), ("of", "english"), ("is", "english"),
            ("not", "english"), ("don't", "english"), ("special effects", "cleaner_extra"),
            ("dvd", "cleaner_extra"), ("really", "vectorizer_extra")]
    return spark.createDataFrame(rows, "term string, list_name string")


def test_stop_lists(spark):
    lists = {(r.list, r.term) for r in build_stop_lists(stop_terms(spark)).collect()}
    assert ("cleaner", "dont") in lists and ("vectorizer", "dont") in lists
    assert ("cleaner", "special effects") in lists and ("vectorizer", "special effects") not in lists
    assert ("vectorizer", "really") in lists and ("cleaner", "really") not in lists


def test_remove_stop_phrases(spark):
    terms = [r.term for r in build_stop_lists(stop_terms(spark)).filter("list = 'cleaner'").collect()]
    out = apply(spark, lambda c: T.remove_stop_phrases(c, terms),
                ["the special effects were great", "The end of the, story", "the the", None])
    assert out == ["great", "The end the, story", "", None]


def test_clean_text_without_spelling(spark):
    terms = [r.term for r in build_stop_lists(stop_terms(spark)).filter("list = 'cleaner'").collect()]
    docs = spark.createDataFrame([(1, "The DVD is not good, 10/10!"), (2, None), (3, "The the")],
                                 "review_id long, text string")
    out = clean_text(docs, terms, flags=CleanerFlags(spell=False)).orderBy("review_id").collect()
    assert [r.text for r in out] == ["good", None, ""]


def test_build_lexicon(spark):
    rows = [(1, "positive-words.txt", 1, "; comment"), (2, "positive-words.txt", 2, " good \r"),
            (3, "positive-words.txt", 3, "Funny"), (4, "negative-words.txt", 1, "funny"),
            (5, "negative-words.txt", 2, ""), (6, "negative-words.txt", 3, "good"),
            (7, "negative-words.txt", 4, "good")]
    lines = spark.createDataFrame(rows, "line_id long, list_name string, line_no int, line string")
    got = {(r.term, r.is_pos, r.is_neg) for r in build_lexicon(lines).collect()}
    assert got == {("good", True, True), ("Funny", True, False), ("funny", False, True)}


@pytest.mark.parametrize("text,expected", [("a  b", ["a", "", "b"]), ("", [""]), (" x ", ["", "x", ""])])
def test_split_words(spark, text, expected):
    from tonecraft.functions.tokens import split_words
    assert apply(spark, split_words, [text])[0] == expected


def test_polarity_lines_split_at_the_last_quote_comma(spark):
    from tonecraft.sources.polarity import parse_polarity_lines
    from tonecraft.functions.text import polarity_label
    # Made-up lines: a later '",' with a bad label rejects the line even though
    # an earlier '",' is followed by pos; doubled quotes collapse; CR goes once.
    lines = [
        (1, '"good",pos then",unsup'),
        (2, '"ok ""fine""",negative\r'),
        (3, '"a",pos'),
        (4, 'text,label'),
        (5, '"two",pos\r\r'),
    ]
    df = spark.createDataFrame([(i, "f.csv", i, l) for i, l in lines],
                               "line_id long, file_name string, line_no long, line string")
    accepted, rejected = parse_polarity_lines(df)
    got = {r.line_id: (r.score, r.text) for r in accepted.collect()}
    assert got == {2: (-1, 'ok "fine"'), 5: (1, "two")}
    assert sorted(r.line_id for r in rejected.collect()) == [1, 3, 4]
    labels = {r.line_id: r.label for r in df.select("line_id", polarity_label(df.line).alias("label")).collect()}
    assert labels[5] == "pos\r" and labels[2] == "negative"
