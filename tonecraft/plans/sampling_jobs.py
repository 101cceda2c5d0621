"""Sampling and splitting jobs over the review corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft import tables
from tonecraft.operators import sampling as S
from tonecraft.operators.evaluation import class_counts
from tonecraft.plans import common
from tonecraft.session import new_work_path
from tonecraft.sources import polarity as P

# Input order of the review chunks: file, then row within it.
INPUT_ORDER = ["chunk_file", "row_no", "review_id"]


def shuffle_reviews(spark: SparkSession, folder: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """(review_id, seq, score, text): a seeded permutation over all files."""
    docs = common.reviews(spark, folder).select("review_id", "score", "text")
    return S.shuffle_rows(docs, "review_id", seed).select("review_id", "seq", "score", "text")


# Columns of each projection of the reviews: labels, texts or whole rows.
PROJECTIONS = {
    "scores": ("review_id", "score"),
    "texts": ("review_id", "text"),
    "rows": ("review_id", "score", "text"),
}


def project_reviews(spark: SparkSession, folder: str, what: str = "rows") -> DataFrame:
    """Labels, texts or whole rows of the distinct reviews."""
    return common.reviews(spark, folder).select(*PROJECTIONS[what])


def limit_reviews(spark: SparkSession, folder: str, n: int | None = 100) -> DataFrame:
    """The first n reviews in input order, counted over the whole input."""
    docs = common.reviews(spark, folder)
    return S.first_rows(docs, INPUT_ORDER, n).select("review_id", "score", "text")


def slice_reviews(spark: SparkSession, folder: str, start: int = 0,
                  end: int | None = None) -> DataFrame:
    """Reviews numbered start <= seq < end in input order."""
    docs = common.reviews(spark, folder)
    pos = S.dense_positions(docs, INPUT_ORDER)
    cond = F.col("seq") >= max(start, 0)
    if end is not None:
        cond = cond & (F.col("seq") < end)
    return pos.filter(cond).select("seq", "review_id", "score", "text")


def _stars(spark: SparkSession, folder: str) -> DataFrame:
    return (common.reviews(spark, folder).filter(F.col("score").isin(*S.STARS))
            .select("review_id", "score", "text"))


def sample_per_star(spark: SparkSession, folder: str, lim: int | None = 100,
                    seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Up to floor(lim / 5) seeded-random reviews of each star 1..5."""
    per = None if lim is None else lim // len(S.STARS)
    return S.sample_per_class(_stars(spark, folder), "review_id", "score", per, seed)


def trim_to_minority(spark: SparkSession, folder: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Every star cut to the size of the smallest star class."""
    return S.trim_to_minority(_stars(spark, folder), "review_id", "score", S.STARS, seed)


def head_per_polarity(spark: SparkSession, folder: str, lim: int | None = 100) -> DataFrame:
    """The first floor(lim / 2) negative and positive parsed polarity lines."""
    lines, _ = P.parse_polarity_lines(tables.load(spark, folder, "polarity_lines"))
    lines = lines.filter(F.col("score").isin(-1, 1))
    if lim is not None:
        lines = S.top_per_group(lines, "score", ["file_name", "line_no", "line_id"], lim // 2)
    return lines.select("line_id", "score", "text")


def resample_classes(spark: SparkSession, folder: str, size: int = 100,
                     seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Exactly ``size`` draws per star present, with replacement."""
    return S.resample_classes(_stars(spark, folder), "review_id", "score", size, seed).select(
        "score", "draw", "review_id", "text")


def split_train_test(spark: SparkSession, folder: str, ratio: float = 0.75) -> DataFrame:
    """(review_id, part): the first floor(n * ratio) reviews train."""
    rows = tables.load(spark, folder, "review_rows").select("review_id", "chunk_file", "row_no")
    docs = tables.distinct_reviews(rows)
    return S.split_by_position(docs, INPUT_ORDER, ratio).select("review_id", "part")


def prepare_training_split(spark: SparkSession, folder: str, size: int = 100,
                           ratio: float = 0.75) -> DataFrame:
    """Resample stars to ``size`` each, then split by (score, draw) position.

    Every class has exactly ``size`` draws, so a row's position is
    class index * size + draw and no sort is needed.  Train and test are
    written as separate tables and read back.
    """
    stars = _stars(spark, folder)
    before = {r.score: r.n_rows for r in class_counts(stars).collect()}
    drawn = S.resample_classes(stars, "review_id", "score", size, S.DEFAULT_SEED)
    present = sorted(before)
    cut = int(len(present) * size * ratio)
    index = F.array_position(F.array(*[F.lit(s) for s in present]), F.col("score")) - 1
    pos = index.cast("long") * size + F.col("draw")
    out = drawn.select("score", "draw", "review_id",
                       F.when(pos < cut, F.lit("train")).otherwise(F.lit("test")).alias("part"))
    root = new_work_path(spark, "training-split")
    for part in ("train", "test"):
        out.filter(F.col("part") == part).write.mode("overwrite").parquet(f"{root}/{part}")
    result = spark.read.parquet(f"{root}/train").unionByName(spark.read.parquet(f"{root}/test"))
    after = {r.score: r.n for r in result.groupBy("score").agg(F.count(F.lit(1)).alias("n")).collect()}
    print(f"class counts before: {dict(sorted(before.items()))}")
    print(f"class counts after: {dict(sorted(after.items()))}")
    return result


# Reference SQL (DuckDB) for the positional jobs with their default
# parameters; input order is chunk_file, then row_no.

PROJECT_REVIEWS_SQL = """
SELECT DISTINCT review_id, score, text FROM review_rows
"""

LIMIT_REVIEWS_SQL = """
SELECT review_id, score, text FROM (SELECT DISTINCT * FROM review_rows)
ORDER BY chunk_file, row_no LIMIT 100
"""

SLICE_REVIEWS_SQL = """
SELECT row_number() OVER (ORDER BY chunk_file, row_no) - 1 AS seq, review_id, score, text
FROM (SELECT DISTINCT * FROM review_rows)
"""

SPLIT_TRAIN_TEST_SQL = """
WITH numbered AS (
  SELECT review_id, row_number() OVER (ORDER BY chunk_file, row_no) - 1 AS i, count(*) OVER () AS n
  FROM (SELECT DISTINCT * FROM review_rows)
)
SELECT review_id, CASE WHEN i < floor(n * 0.75) THEN 'train' ELSE 'test' END AS part
FROM numbered
"""

HEAD_PER_POLARITY_SQL = f"""
WITH parsed AS ({P.PARSED_POLARITY_LINES_SQL}),
ranked AS (
  SELECT line_id, score, text,
         row_number() OVER (PARTITION BY score ORDER BY file_name, line_no, line_id) AS k
  FROM parsed
)
SELECT line_id, score, text FROM ranked WHERE k <= 50
"""
