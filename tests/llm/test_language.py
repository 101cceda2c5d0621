"""Language identification on made-up words of three made-up languages."""

import random

from tonecraft.llm import language

LETTERS = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}


def rows():
    rng, out = random.Random(6), []
    for i in range(400):
        code = rng.choice(list(LETTERS))
        text = " ".join("".join(rng.choice(LETTERS[code]) for _ in range(4)) for _ in range(rng.randrange(3, 60)))
        claimed = code if rng.random() < 0.8 else rng.choice([None, "aa", "EN-us?"])
        out.append((i, text, claimed, "org", f"{code}.host" if i % 2 else None, code))
    return out


def test_texts_win_over_wrong_claims(spark):
    data = rows()
    extra = [(1000, None, "aa", "org", "aa.host", None), (1001, " !? ", None, None, None, None), (1000, "", "aa", None, None, None)]
    table = spark.createDataFrame([r[:5] for r in data + extra], "doc_id long, text string, declared string, suffix string, host string")
    found = {r.doc_id: r for r in language.identify_languages(table).collect()}
    assert all(found[r[0]].language == r[5] and found[r[0]].accepted for r in data)
    assert not found[1000].accepted and found[1001].language is None
    docs = table.select("doc_id", "text")
    kept = language.drop_rejected(docs, table)
    assert kept.schema == docs.schema and kept.count() == len(data)


def test_host_and_claim_decide_where_the_text_says_little(spark):
    data = [(i, "abca dbce" if i % 2 else "fghi jfgh", "aa" if i % 2 else "bb", "org", "a.org" if i % 2 else "b.org") for i in range(200)]
    table = spark.createDataFrame([*data, (900, "9", "aa", "org", "a.org"), (901, "9", None, "org", "b.org")],
                                  "doc_id long, text string, declared string, suffix string, host string")
    found = {r.doc_id: r.language for r in language.identify_languages(table).collect()}
    assert (found[900], found[901]) == ("aa", "bb")


def test_every_declared_language_is_found(spark):
    # Made-up words of 80 made-up languages; the last ones are declared least often.
    rng, data = random.Random(8), []
    codes = [f"q{a}{b}" for a in "abcdefgh" for b in "abcdefghij"]
    for i, code in enumerate(codes):
        words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(8)]
        data += [(len(data) + j, " ".join(rng.choices(words, k=60)), code if j else None, None, None, code) for j in range(4 if i < 70 else 3)]
    table = spark.createDataFrame([r[:5] for r in data], "doc_id long, text string, declared string, suffix string, host string")
    found = {r.doc_id: (r.language, r.accepted) for r in language.identify_languages(table).collect()}
    assert all(found[r[0]] == (r[5], True) for r in data)


def test_long_and_short_codes_are_one_language(spark):
    table = spark.createDataFrame([("eng",), ("en-GB",), ("ger",), ("deu",), ("fil-PH",), ("english",)], "code string")
    assert [r[0] for r in table.select(language._declared(table.code)).collect()] == ["en", "en", "de", "de", "fil", ""]


def test_without_claims_or_rows(spark):
    table = spark.createDataFrame([(1, "abc", None, None, None)], "doc_id long, text string, declared string, suffix string, host string")
    assert [r.accepted for r in language.identify_languages(table).collect()] == [False]
    assert language.identify_languages(table.limit(0)).count() == 0


def test_pages(spark):
    pages = spark.createDataFrame([(1, "https://me@m.Example.ORG:80/x?y", '<!DOCTYPE html><html lang="en-GB"><script>var a</script><p>Hi</p>')],
                                  "page_id long, url string, html string")
    row = language.page_evidence(pages).collect()[0]
    assert (row.text.split(), row.declared, row.suffix, row.host) == (["Hi"], "en-GB", "org", "m.example.org")
