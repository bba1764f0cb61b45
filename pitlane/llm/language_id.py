"""Language identification of web pages by Bayesian evidence fusion.

A page's text gives a likelihood for every language from byte trigram counts. Three more witnesses are
weighed against it: the language its markup declares, the suffix of its address, and what the
other pages of its host turned out to be. Host priors are smoothed towards those of the domain, the
suffix and the whole crawl, so a host with few pages borrows from its surroundings. All
statistics are grouped aggregations over every page; only the text model is fit on a sample.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import keep, read_corpus

#: About so many labelled documents, shared out evenly among the languages, fit the text model.
TRAINING_DOCUMENTS = 4_000
#: With many languages, each still gets about so many, or all it has.
LEAST_DOCUMENTS = 200
BUCKETS = 1 << 16
#: Trigrams of a text depend on each other; together they count as at most so many independent ones.
INDEPENDENT_TRIGRAMS = 60
#: Pages' worth of the wider prior that a host, domain or suffix starts with.
BORROWED_PAGES = 5.0

#: Elements whose content is not read, and comments, with what ends them; any other tag ends with its bracket.
_OPENING = re.compile(r"(?i)<(?:(script|style|nav)\b|!--|)")
_CLOSING = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "nav")} | {"!--": re.compile("-->"), "": re.compile(">")}
_HTML_TAG = re.compile(r"(?i)<html\b[^>]*")
_LANG = re.compile(r"""(?i)\blang\s*=\s*["']?([a-z]{2,3})""")
_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def visible_text(page: str | None) -> str:
    """The text of a page without markup, scripts, styles and navigation.

    A tag or comment that never ends is text. Each kind of end is looked for from where it was last
    found, so a broken page is read as fast as any other.
    """
    page, out, read, at = page or "", [], 0, 0
    ends: dict[str, tuple[int, int]] = {}

    def end(kind: str, start: int) -> int:
        """Where the next end of this kind after ``start`` is over; 0 if there is none."""
        if kind not in ends or 0 <= ends[kind][0] < start:
            m = _CLOSING[kind].search(page, start)
            ends[kind] = m.span() if m else (-1, 0)
        return ends[kind][1]

    while m := _OPENING.search(page, at):
        kind = (m[1] or m[0][1:]).lower()
        stop = end(kind, m.end()) or end("", m.start() + 1)
        if stop:
            out += [page[read:m.start()], " "]
            read = stop
        at = stop or m.start() + 1
    return html.unescape("".join([*out, page[read:]]))


def declared_language(page: str) -> str:
    """The language that the page's markup names, or an empty text."""
    found = (_LANG.search(tag[0]) for tag in _HTML_TAG.finditer(page))
    return next((m[1].lower() for m in found if m), "")


def _trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of a text in lower case, white space and digits evened out."""
    data = np.frombuffer(re.sub(r"[\W\d_]+", " ", text.lower()).encode(), dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64)
    mixed = (data[:-2] * np.uint32(65_599) + data[1:-1]) * np.uint32(65_599) + data[2:]
    return ((mixed * np.uint32(2_654_435_769)) >> np.uint32(16)).astype(np.int64)


def fit_text_model(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Every labelled language and the log probability of each trigram bucket in it, from a bounded sample per language."""
    labelled = docs.select(key, text, lang).filter(F.col(lang).isNotNull())
    totals = {row[0]: row[1] for row in labelled.groupBy(lang).count().collect()}
    langs = sorted(totals) or ["und"]
    most = max(TRAINING_DOCUMENTS // len(langs), LEAST_DOCUMENTS)
    # A document's place between 0 and 1 is a hash of it, so the same ones are drawn every time.
    place = F.pmod(F.xxhash64(key, text), F.lit(1 << 30)) / (1 << 30)
    shares = F.create_map(*[F.lit(x) for name in langs for x in (name, most / max(totals.get(name, 0), 1))])
    sample = labelled.filter(place < F.element_at(shares, F.col(lang))).select(text, lang).collect()
    counts = np.full((BUCKETS, len(langs)), 0.5)
    for row in sample:
        counts[:, langs.index(row[lang])] += np.bincount(_trigrams(row[text] or ""), minlength=BUCKETS)
    return langs, np.log(counts / counts.sum(axis=0))


def _witnesses(pages: DataFrame, model: np.ndarray, key: str, url: str, content: str) -> DataFrame:
    """Per page the log likelihoods of its text, its declared language and the levels of its address."""
    source = pages.select(F.col(key).alias("key"), F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _HOST, 1)).alias("host"), F.col(content).alias("html"))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likelihoods, declared = [], []
            for page in batch.column("html"):
                page = page.as_py() or ""
                grams = _trigrams(visible_text(page))
                scale = min(1.0, INDEPENDENT_TRIGRAMS / max(len(grams), 1))
                likelihoods.append((shared.value[grams].sum(axis=0) * scale).tolist())
                declared.append(declared_language(page))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("host"), pa.array(likelihoods, pa.list_(pa.float64())), pa.array(declared)],
                                             names=["key", "host", "likelihood", "declared"])

    kind = source.schema["key"].dataType.simpleString()
    read = source.mapInArrow(run, f"key {kind}, host string, likelihood array<double>, declared string")
    labels = F.split("host", r"\.")
    return read.withColumns({"suffix": F.element_at(labels, -1), "domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")})


def _normalised(logs: Column) -> Column:
    """Probabilities from unnormalised logarithms."""
    top = F.array_max(logs)
    powers = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda total, x: total + x))


def identify_languages(pages: DataFrame, langs: list[str], model: np.ndarray, key: str = "page_id", url: str = "url", content: str = "html") -> DataFrame:
    """``key``, ``lang``, its ``probability``, the ``text_lang`` by text alone and the ``declared`` language.

    One row per input row. A page without text is judged by its markup and address alone, and one without
    a readable address (empty host) by the pages like it. Repeated rows get equal results.
    """
    read = _witnesses(pages, model, key, url, content).withColumn("by_text", _normalised(F.col("likelihood")))
    read = keep(read, "page-evidence")
    places = range(len(langs))

    def sums(*by: str) -> DataFrame:
        return read.groupBy(*by).agg(F.array(*[F.sum(F.col("by_text")[k]) for k in places]).alias("sums"))

    def smoothed(own: Column, wider: Column) -> Column:
        """Shares of languages among some pages and ``BORROWED_PAGES`` of the wider prior."""
        total = F.aggregate(own, F.lit(BORROWED_PAGES), lambda t, x: t + x)
        return F.zip_with(own, wider, lambda x, w: (x + BORROWED_PAGES * w) / total)

    even = F.array(*[F.lit(1.0 / len(langs)) for _ in places])
    crawl = sums().select(smoothed(F.coalesce("sums", F.array(*[F.lit(0.0) for _ in places])), even).alias("crawl_prior"), F.lit(1).alias("one"))
    # Every level is a sum over the one below; a page later takes its own share back out of its host's.
    hosts = keep(sums("host", "domain", "suffix"), "host-sums")

    def level(by: str) -> DataFrame:
        return hosts.groupBy(by).agg(F.array(*[F.sum(F.col("sums")[k]) for k in places]).alias(f"{by}_sums"))

    priors = hosts.join(level("domain"), "domain").join(level("suffix"), "suffix").withColumn("one", F.lit(1)).join(crawl, "one") \
        .withColumn("suffix_prior", smoothed(F.col("suffix_sums"), F.col("crawl_prior"))) \
        .select("host", F.col("sums").alias("host_sums"), smoothed(F.col("domain_sums"), F.col("suffix_prior")).alias("domain_prior"))
    declared = sums("declared").withColumnRenamed("sums", "declared_sums")
    joined = read.join(priors, "host").join(declared, "declared")

    others = F.zip_with("host_sums", "by_text", lambda total, own: F.greatest(total - own, F.lit(0.0)))
    prior = smoothed(others, F.col("domain_prior"))
    markup = smoothed(F.zip_with("declared_sums", "by_text", lambda total, own: F.greatest(total - own, F.lit(0.0))), even)
    evidence = F.zip_with(F.zip_with("likelihood", prior, lambda a, p: a + F.log(p)), markup, lambda a, p: a + F.log(p))
    names = F.array(*map(F.lit, langs))

    def best(shares: str) -> Column:
        return F.element_at(names, F.array_position(shares, F.array_max(shares)).cast("int"))

    return joined.withColumn("shares", _normalised(evidence)) \
        .select(F.col("key").alias(key), best("shares").alias("lang"), F.array_max("shares").alias("probability"), best("by_text").alias("text_lang"), "declared")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with a text model learnt from the labelled documents."""
    langs, model = fit_text_model(read_corpus(spark, folder))
    return identify_languages(read_corpus(spark, folder, "pages"), langs, model)
