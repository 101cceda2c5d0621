"""Personal-data spans against plain regular expressions.  All addresses, names and numbers are made up."""

import random
import re

from tonecraft.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                     "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if valid:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


def sample_texts():
    rng = random.Random(5)
    parts = ["ann@mail.example.com", "a.b@c", "@", ".", "..", "1.2.3.4", "256.1.1.1", "0010.0.0.255.7", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (555) 010-2345", "+44", " ", " ", "é🙂", "x_y%z", "-", "\n", "12345678901234567890", "+", "(", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(600)]
    return [*texts, None, "", "1" * 30_000, "a.b" * 20_000, "a@b" + ".c" * 20_000, "1 " * 20_000, "+1" + " (" * 20_000,
            "1.2.3.4 " * 300]


def test_direct_identifiers_equal_plain_patterns(spark):
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", personal_data.direct_identifiers(
        personal_data.F.coalesce("text", personal_data.F.lit(""))).alias("spans")).collect()
    for row in found:
        assert [(s.start, s.rank, s.end, s.kind) for s in row.spans] == plain_spans(texts[row.doc_id]), texts[row.doc_id]


def test_terms_that_reveal_an_address_are_marked(spark):
    rows = [(i, f"Report number {'abcdefgh'[i]}{i} by Zarkov the baker, write to zed@mail.example.com today") for i in range(4)]
    rows += [(10 + i, f"The baker wrote a report today, number {i}") for i in range(20)] + [(50, None), (50, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: {s.value.lower() for s in r.spans if s.kind == "term"}
             for r in personal_data.find_personal_data(docs).collect()}
    assert "zarkov" in spans[0]
    assert not {"baker", "report", "today", "number"} & spans[0]
    assert not any(spans[i] for i in spans if i >= 10)
    texts = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "zed@" not in texts[1] and "Zarkov" not in texts[1] and "[EMAIL]" in texts[1] and "the baker" in texts[1]
    assert texts[12] == rows[6][1]


def test_terms_are_marked_far_from_the_address_and_in_texts_without_it(spark):
    # Made-up people and addresses.
    filler = "and the day went on as before " * 10
    rows = [(i, f"{'abcdefgh'[i] * 5} Zarkov, zed@mail.example.com, {filler}") for i in range(6)]
    rows += [(10, f"Write to zed@mail.example.com. {filler} That was ZARKOV, said Zarkova."), (11, "Nobody saw Zarkov or zarkov@mail.example.org.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert texts[10].endswith("That was [TERM], said Zarkova.")
    assert texts[11] == "Nobody saw [TERM] or [EMAIL]."


def test_short_names_beside_an_address_seen_once_are_marked(spark):
    # Made-up people and addresses.
    rows = [(1, "Ask Kim, k7@mail.example.com, for the key. Later Kim left."), (2, "The key is here: ask for it. He left later.")]
    rows += [(10 + i, f"Ask for the key later, {i}: x{i}@mail.example.com") for i in range(40)]
    texts = {r.doc_id: r.text for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[1] == "Ask [TERM], [EMAIL], for the key. Later [TERM] left."


def test_an_address_on_every_page_marks_no_common_words(spark):
    # A made-up footer.
    rows = [(i, f"All of the news. Write to the desk: desk@mail.example.com {i}") for i in range(300)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("size(spans) <> 1").count() == 0


def test_overlapping_spans_are_replaced_once(spark):
    docs = spark.createDataFrame([(1, "call +30569309025904 now")], "doc_id long, text string")
    assert [s.kind for s in personal_data.find_personal_data(docs).collect()[0].spans] == ["phone", "card"]
    assert personal_data.sanitise(docs).collect()[0].text == "call [PHONE] now"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, spans string")
    assert personal_data.find_personal_data(docs).count() == 0


def test_long_tables_of_numbers_and_addresses(spark):
    texts = {1: "17, 23.5, 1042; " * 60_000, 2: "".join(f"u{i}@mail.example.com, " for i in range(5_000)),
             3: "4111 1111 1111 1111\t" * 5_000, 4: "12 " * 200_000}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.direct for r in personal_data.find_personal_data(docs).collect()}
    assert {i: len(spans) for i, spans in found.items()} == {1: 0, 2: 5_000, 3: 5_000, 4: 0}
    assert all(texts[2][s.start:s.end] == s.value for s in found[2])
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean == {1: texts[1], 2: "[EMAIL], " * 5_000, 3: "[CARD]\t" * 5_000, 4: texts[4]}


def test_running_totals(spark):
    from tonecraft.llm.arrays import part, pieces, running
    F = personal_data.F
    rows = [(list(range(n)),) for n in (0, 1, 2, 3, 10, 99, 1000)]
    for values, total in spark.createDataFrame(rows, "v array<int>").select("v", running(F.col("v"), lambda a, b: a + b)).collect():
        assert total == [sum(values[:i]) for i in range(len(values))]
    text = "é🙂x" * 5_000
    cuts = [(0, 0), (0, 3), (4095, 4097), (4096, 4096), (8191, 15_000), (14_990, 15_000), (100, 9_000)]
    table = spark.createDataFrame([(text, a, b) for a, b in cuts], "t string, a int, b int")
    got = table.select(part(pieces(F.col("t")), F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [text[a:b] for a, b in cuts]
