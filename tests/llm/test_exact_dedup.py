"""Exact duplicates against their reference SQL, and an index kept across batches.  Small texts are made up."""

import os

import duckdb
import pytest

from tonecraft.llm import exact_dedup

DOCS = "doc_id long, text string, text_sha256 string"


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_result_equals_the_reference_sql(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    got = [tuple(r) for r in exact_dedup.exact_duplicates(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_a_second_batch_is_held_against_the_first(spark):
    index = exact_dedup.new_index(spark)
    first = spark.createDataFrame([(1, "Some text", "x"), (2, "some TEXT", "x"), (3, "other", "x")], DOCS)
    second = spark.createDataFrame([(9, "SOME text", "x"), (10, "new", "x"), (11, "NEW", "x"), (12, "É", "x"), (13, "é", "x")], DOCS)
    assert {r.doc_id for r in exact_dedup.deduplicate(first, index).collect() if r.kept} == {2, 3}
    rows = {r.doc_id: r for r in exact_dedup.deduplicate(second, index).collect()}
    assert {i for i, r in rows.items() if r.kept} == {11, 12, 13}
    assert rows[9].keep_id is None and rows[10].keep_id == 11 and rows[10].group_size == 2
    assert not any(r.kept for r in exact_dedup.deduplicate(first.union(second), index).collect())


def test_a_later_session_finds_the_index_in_its_folder(spark, tmp_path):
    path = f"{tmp_path}/it's an index"
    first = spark.createDataFrame([(1, "one", "x"), (2, "two", "x")], DOCS)
    second = spark.createDataFrame([(3, "TWO", "x"), (4, "three", "x")], DOCS)
    assert len(exact_dedup.keep_distinct(first, exact_dedup.DigestIndex(spark, path, buckets=3)).collect()) == 2
    later = spark.newSession()  # has temporary views of its own; the table is in neither catalog by now
    assert not [t for t in later.catalog.listTables() if t.name.startswith("text_digests")]
    index = exact_dedup.DigestIndex(later, path)
    assert index.buckets == 3
    assert [r.doc_id for r in exact_dedup.deduplicate(second, index).collect() if r.kept] == [4]
    assert spark.read.parquet(f"{path}/digests").count() == 3
    assert not any(r.kept for r in exact_dedup.deduplicate(first.union(second), exact_dedup.DigestIndex(spark, path)).collect())


def test_only_the_buckets_are_shuffled_to_meet_the_index(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=8)
    exact_dedup.deduplicate(spark.createDataFrame([(i, str(i), "x") for i in range(50)], DOCS), index)
    index.open("bigint")
    digests = spark.createDataFrame([("a", 1)], "digest string, doc_id long")
    plan = index.unseen(digests.repartition(8, "digest"))._jdf.queryExecution().executedPlan().toString()
    index.close()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_one_row_stays_of_rows_that_repeat(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "b", "y"), (None, "c", None), (None, "c", None),
                                  (5, None, None), (6, "", None), (7, "long " * 50_000, "z")], DOCS)
    kept = exact_dedup.keep_distinct(docs, exact_dedup.new_index(spark))
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0, (r.text or "")[:4]) for r in kept.collect()) == [
        (0, "c"), (1, "a"), (1, "b"), (6, ""), (7, "long")]
    assert exact_dedup.keep_distinct(docs.limit(0), exact_dedup.new_index(spark)).count() == 0
