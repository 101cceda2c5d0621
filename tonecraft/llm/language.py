"""Language identification by Bayesian fusion of several kinds of evidence.

* The text: log-likelihoods under letter-trigram models, one per language,
  counted over all texts that declare a language.
* The language that the source declares (a markup attribute or a column), by
  how often texts of each language carry that declaration.
* The host: the mix of languages among its texts, smoothed towards the mix of
  its address suffix, and that towards the mix of the whole corpus.  A host of
  a few pages says little, a large one much.

All counts are grouped aggregates over the corpus; nothing is trained on a
sample.  Every declared language has a model, a table of fixed size.  Hosts are joined, not broadcast,
and a host with a third of all texts is a skewed join that Spark splits.

A text without letters or digits (null and empty ones too) has no language and
is rejected, as is one whose best language has a probability below ``CERTAIN``.
Without any declared language there is nothing to learn from, and all texts
are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecraft.llm.tables import materialize
from tonecraft.llm.text_blocks import FOLD, blocks
from tonecraft.tables import load

# Size of a trigram model; trigrams share its entries by hash.
TRIGRAMS = 1 << 16
# Languages whose trigrams a task counts, or whose models are sent, at a time.
LANGUAGE_BLOCK = 64
# Three-letter codes of languages that also have a two-letter code.
SHORT_CODES = dict(pair.split(":") for pair in """
    aar:aa abk:ab afr:af aka:ak alb:sq amh:am ara:ar arg:an arm:hy asm:as ava:av ave:ae aym:ay aze:az bak:ba bam:bm
    baq:eu bel:be ben:bn bih:bh bis:bi bod:bo bos:bs bre:br bul:bg bur:my cat:ca ces:cs cha:ch che:ce chi:zh chu:cu
    chv:cv cor:kw cos:co cre:cr cym:cy cze:cs dan:da deu:de div:dv dut:nl dzo:dz ell:el eng:en epo:eo est:et eus:eu
    ewe:ee fao:fo fas:fa fij:fj fin:fi fra:fr fre:fr fry:fy ful:ff geo:ka ger:de gla:gd gle:ga glg:gl glv:gv gre:el
    grn:gn guj:gu hat:ht hau:ha heb:he her:hz hin:hi hmo:ho hrv:hr hun:hu hye:hy ibo:ig ice:is ido:io iii:ii iku:iu
    ile:ie ina:ia ind:id ipk:ik isl:is ita:it jav:jv jpn:ja kal:kl kan:kn kas:ks kat:ka kau:kr kaz:kk khm:km kik:ki
    kin:rw kir:ky kom:kv kon:kg kor:ko kua:kj kur:ku lao:lo lat:la lav:lv lim:li lin:ln lit:lt ltz:lb lub:lu lug:lg
    mac:mk mah:mh mal:ml mao:mi mar:mr may:ms mkd:mk mlg:mg mlt:mt mon:mn mri:mi msa:ms mya:my nau:na nav:nv nbl:nr
    nde:nd ndo:ng nep:ne nld:nl nno:nn nob:nb nor:no nya:ny oci:oc oji:oj ori:or orm:om oss:os pan:pa per:fa pli:pi
    pol:pl por:pt pus:ps que:qu roh:rm ron:ro rum:ro run:rn rus:ru sag:sg san:sa sin:si slk:sk slo:sk slv:sl sme:se
    smo:sm sna:sn snd:sd som:so sot:st spa:es sqi:sq srd:sc srp:sr ssw:ss sun:su swa:sw swe:sv tah:ty tam:ta tat:tt
    tel:te tgk:tg tgl:tl tha:th tib:bo tir:ti ton:to tsn:tn tso:ts tuk:tk tur:tr twi:tw uig:ug ukr:uk urd:ur uzb:uz
    ven:ve vie:vi vol:vo wel:cy wln:wa wol:wo xho:xh yid:yi yor:yo zha:za zho:zh zul:zu
""".split())
# Texts that a host or suffix needs to weigh as much as the level above it.
PRIOR_TEXTS = 20.0
# Neighbouring trigrams share two letters of three, so a text counts for a third.
TEXT_WEIGHT = 1 / 3
CERTAIN = 0.5


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The trigram entry at each byte of a block; TRIGRAMS where there is none."""
    codes = np.full(len(data), TRIGRAMS, np.int64)
    if len(data) > 2:
        folded = FOLD[data].astype(np.uint32)
        joined = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
        codes[:-2] = np.where(folded[1:-1] > 0, (joined * np.uint32(0x9E3779B1)) >> np.uint32(16), TRIGRAMS)
        for back in (1, 2):
            codes[np.maximum(offsets[1:] - back, 0)] = TRIGRAMS
    return codes


def _declared(language: Column) -> Column:
    """The language code of a declaration, the two-letter one if there is any, or an empty string."""
    code = F.regexp_extract(F.lower(F.coalesce(language, F.lit(""))), r"^([a-z]{2,3})(?:[-_].*)?$", 1)
    short = F.create_map(*[F.lit(x) for pair in SHORT_CODES.items() for x in pair])
    return F.when(F.length(code) == 3, F.coalesce(F.try_element_at(short, code), code)).otherwise(code)


def text_models(texts: DataFrame) -> tuple[list[str], list[np.ndarray]]:
    """All declared languages, and their trigram log-probabilities in blocks with a column each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for name, total in totals.items():
                code = np.flatnonzero(total[:TRIGRAMS])
                yield pa.record_batch({"language": pa.array([name] * len(code), pa.string()),
                                       "code": pa.array(code, pa.int32()), "n": pa.array(total[code])})
            totals.clear()

        for batch in batches:
            names = np.array([n or "" for n in batch.column("declared").to_pylist()])
            for start, end, data, offsets in blocks(batch):
                codes = trigrams(data, offsets)
                for name in np.unique(names[start:end]):
                    if name:
                        if name not in totals and len(totals) == LANGUAGE_BLOCK:
                            yield from counted()
                        own = np.repeat(names[start:end] == name, np.diff(offsets))
                        total = totals.setdefault(str(name), np.zeros(TRIGRAMS + 1, np.int64))
                        total += np.bincount(codes[own], minlength=TRIGRAMS + 1)
        yield from counted()

    languages = sorted(r.declared for r in texts.filter("declared <> ''").select("declared").distinct().collect())
    if not languages:
        return [], []
    found = materialize(texts.select("declared", "text").mapInArrow(count, "language string, code int, n long").groupBy(
        "language", "code").agg(F.sum("n").alias("n")), "language-trigrams")
    models = []
    for first in range(0, len(languages), LANGUAGE_BLOCK):
        names = languages[first:first + LANGUAGE_BLOCK]
        part = found.filter(F.col("language").isin(names)).toArrow()
        counts = np.ones((TRIGRAMS, len(names)))
        place = np.searchsorted(names, part["language"].to_pylist()) if len(part) else np.zeros(0, np.int64)
        counts[part["code"].to_numpy(), place] += part["n"].to_numpy()
        models.append(np.log(counts / counts.sum(axis=0)).astype(np.float32))
    return languages, models


def text_evidence(texts: DataFrame, models: list[np.ndarray]) -> DataFrame:
    """All columns of ``texts`` but the text, and the log-likelihood of each language (null without letters)."""
    shared = [texts.sparkSession.sparkContext.broadcast(np.vstack([m, np.zeros((1, m.shape[1]), np.float32)])) for m in models]
    columns = [(block, i) for block, m in enumerate(models) for i in range(m.shape[1])]
    kept = [f for f in texts.schema.fields if f.name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch):
                scores = np.zeros((end - start, len(columns)), np.float64)
                codes = trigrams(data, offsets)
                filled = np.flatnonzero(np.diff(offsets))
                some = np.zeros(end - start, bool)
                if len(filled):
                    some[filled] = np.add.reduceat(FOLD[data] > 0, offsets[filled], dtype=np.int64) > 0
                    for at, (block, i) in enumerate(columns):
                        scores[filled, at] = np.add.reduceat(shared[block].value[codes, i], offsets[filled], dtype=np.float64)
                values = [s.tolist() if known else None for s, known in zip(scores, some, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name).slice(start, end - start) for f in kept), pa.array(values, pa.list_(pa.float64()))],
                    [*(f.name for f in kept), "text_score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return texts.mapInArrow(score, f"{fields}, text_score array<double>")


def identify_languages(texts: DataFrame) -> DataFrame:
    """The most probable language of every text.

    ``texts`` has the columns doc_id, text, declared, suffix and host, each of
    which may be null.  Returns one row per row: doc_id, text_key (a hash of the
    text), language (null if rejected for having no letters), probability and
    accepted.
    """
    texts = texts.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
                         _declared(F.col("declared")).alias("declared"), F.coalesce("suffix", F.lit("")).alias("suffix"),
                         F.coalesce("host", F.lit("")).alias("host"))
    languages, models = text_models(texts)
    if not languages:
        return texts.select("doc_id", "text_key", F.lit(None).cast("string").alias("language"),
                            F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    evidence = materialize(text_evidence(texts, models), "language-evidence")

    best = F.array_position("text_score", F.array_max("text_score"))
    votes = evidence.filter("text_score IS NOT NULL").withColumn("vote", best)
    counts = lambda: [F.count(F.when(F.col("vote") == i + 1, 1)).cast("double").alias(f"n{i}") for i in range(len(languages))]
    numbers = [f"n{i}" for i in range(len(languages))]
    hosts = materialize(votes.groupBy("suffix", "host").agg(*counts(), F.count("*").alias("total")), "host-languages")
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(n).alias(n) for n in [*numbers, "total"]])
    corpus = [x or 0.0 for x in suffixes.agg(*[F.sum(n) for n in numbers]).first()]
    overall = [(n + 1) / (sum(corpus) + len(languages)) for n in corpus]

    def smoothed(own: list[Column], above: list[Column]) -> list[Column]:
        return [(n + PRIOR_TEXTS * p) / (F.col("total") + PRIOR_TEXTS) for n, p in zip(own, above, strict=True)]

    mixes = suffixes.select("suffix", *[p.alias(f"s{i}") for i, p in enumerate(
        smoothed([F.col(n) for n in numbers], [F.lit(p) for p in overall]))])
    priors = materialize(hosts.join(mixes, "suffix").select("suffix", "host", F.array(*[F.log(p) for p in smoothed(
        [F.col(n) for n in numbers], [F.col(f"s{i}") for i in range(len(languages))])]).alias("prior")), "host-priors")

    # One row per language code, and one for texts that declare none.
    said = votes.groupBy("declared").agg(*counts()).collect()
    claims = texts.sparkSession.createDataFrame(
        [(row.declared, [float(np.log((row[n] + 1) / (corpus[i] + len(said)))) for i, n in enumerate(numbers)]) for row in said],
        "declared string, claim array<double>")

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    joint = add(add(F.transform("text_score", lambda x: x * TEXT_WEIGHT), F.col("claim")), F.col("prior"))
    found = evidence.join(priors, ["suffix", "host"], "left").join(F.broadcast(claims), "declared", "left").withColumn("joint", joint).withColumn("top", F.array_max("joint"))
    share = 1 / F.aggregate("joint", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    names = F.array(*map(F.lit, languages))
    return found.select(
        "doc_id", "text_key", F.get(names, F.array_position("joint", F.col("top")).cast("int") - 1).alias("language"),
        F.coalesce(share, F.lit(0.0)).alias("probability"), F.coalesce(share >= CERTAIN, F.lit(False)).alias("accepted"))


def drop_rejected(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is certain; ``texts`` holds their evidence.

    Rows equal in doc_id and text are judged together: one rejected row drops all.
    """
    rejected = identify_languages(texts).filter("NOT accepted").select(
        F.col("doc_id").alias("rejected_doc_id"), F.col("text_key").alias("rejected_key"))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(F.col("rejected_doc_id"))
                     & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("rejected_key")), "left_anti")


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents with their declared language; their source stands for the host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
                       F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages with the language of their markup, their host and its suffix."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " "), "<[^>]*+>", " ")
    return pages.select(F.col("page_id").alias("doc_id"), text.alias("text"),
                        F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([A-Za-z_-]+)", 1).alias("declared"),
                        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"), host.alias("host"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, its probability, and whether it is certain enough to keep."""
    return identify_languages(document_evidence(load(spark, folder, "documents"))).drop("text_key")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, from its text, markup and address."""
    found = identify_languages(page_evidence(load(spark, folder, "pages")))
    return found.drop("text_key").withColumnRenamed("doc_id", "page_id")
