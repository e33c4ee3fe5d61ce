"""How much the sources of a language differ in their words, and by which words.

Every task folds its documents into stripes: a hash that has, for each term, the
number of documents with it and how often each source says it.  A stripe grows
by a few numbers however often its term occurs, so a common word costs no more
than a rare one.  Full tables of stripes are handed on and merged by term.

Each merged stripe shows one term in all sources at once.  That is all it takes
to tell how much the term adds to the distance of any two sources, so distances
are summed up in the tasks that hold the stripes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstats.llm.common import read_table, save

TERM = re.compile(rb"[a-z\x80-\xff]+")  # of UTF-8 text in lower case
MIN_DOCUMENTS = 10
SCALE_STEPS = 3  # shares are counted in parts of 1000 ** SCALE_STEPS
TOP_TERMS = 10
ENTRIES = 500_000  # numbers in a task's stripes before they are handed on
ROWS = 2_000  # stripes looked at together
STRIPES = "lang string, term string, stripe array<struct<source: string, n: bigint>>"


def _handed_on(stripes: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    for lang, terms in stripes.items():
        rows = list(terms.items())
        for at in range(0, len(rows), 50_000):
            part = rows[at : at + 50_000]
            entries = pa.StructArray.from_arrays(
                [pa.array([s for _, stripe in part for s in stripe], pa.string()),
                 pa.array([n for _, stripe in part for n in stripe.values()], pa.int64())], names=["source", "n"])
            ends = np.cumsum([0] + [len(stripe) for _, stripe in part]).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(part), pa.string()), pa.array([t for t, _ in part], pa.binary()).cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends), entries)], names=["lang", "term", "stripe"])


def fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of all terms in ``lang, source, text``.

    A stripe has its number of documents under the source None.  The stripe of
    the term None lists all sources of the language, also those without terms.
    """
    stripes: dict[str, dict] = {}
    entries = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            terms = stripes.setdefault(lang, {None: {}})
            terms[None][source] = 0
            for term, n in Counter(TERM.findall(text.as_py().lower())).items():
                stripe = terms.get(term)
                if stripe is None:
                    stripe = terms[term] = {None: 0}
                stripe[None] += 1
                if source in stripe:
                    stripe[source] += n
                else:
                    stripe[source] = n
                    entries += 1
            if entries > ENTRIES:
                yield from _handed_on(stripes)
                stripes, entries = {}, 0
    yield from _handed_on(stripes)


def merged_stripes(docs: DataFrame) -> DataFrame:
    """``lang, term, documents, counts``: every term with how often each source says it, merged by term."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_source = F.col("source").isNotNull()
    return (
        texts.mapInArrow(fold_documents, STRIPES).repartition("lang", "term")
        .select("lang", "term", F.inline_outer("stripe"))
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
        .groupBy("lang", "term").agg(
            F.sum(F.when(~of_source, F.col("n"))).alias("documents"),
            F.collect_list(F.when(of_source, F.struct("source", "n"))).alias("counts"))
    )


def shares(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + the share ``(count + 2) / (total + 2 * n_terms)`` in whole billionths.

    The division goes three digits at a time, so that nothing exceeds 64 bits
    as long as a language has under 10 ** 15 words.
    """
    rest, whole = counts + 2, totals + 2 * n_terms
    found = np.zeros_like(rest)
    for _ in range(SCALE_STEPS):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest = rest % whole
    return found + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Language:
    """The sources of one language, with how many words each has in all, and their distances so far."""

    def __init__(self, sources: list[str], totals: list[int], n_terms: int):
        self.sources, self.n_terms = sources, n_terms
        self.place = {s: i for i, s in enumerate(sources)}
        self.totals = np.array([*totals, sum(totals)], np.int64)  # the language's own comes last
        self.apart = np.zeros((len(sources), len(sources)), np.int64)

    def add(self, terms: list[str], stripes: list[list[dict]]) -> Iterator[tuple[str, str, int]]:
        """Add the terms to the distances; yield ``source, term, value`` of those that a source says more than others."""
        counts = np.zeros((len(terms), len(self.totals)), np.int64)
        for row, stripe in zip(counts, stripes):
            for entry in stripe:
                row[self.place[entry["source"]]] = entry["n"]
        counts[:, -1] = counts.sum(1)
        p = shares(counts, self.totals, self.n_terms)
        for i, source in enumerate(self.sources):
            apart = _distance(p, p[:, [i]])
            self.apart[i] += apart[:, :-1].sum(0)
            for row in np.flatnonzero((counts[:, i] > 0) & (p[:, i] > p[:, -1])):
                yield source, terms[row], int(apart[row, -1])


def divergences(stripes: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, part, item, value``: parts of the distances of sources (``pair``), and telling terms (``term``).

    ``groups`` has ``lang, source, total, n_terms``.  It goes to every task; the
    result has a row for each pair of its rows, so it is the far smaller one.
    """
    by_lang: dict[str, tuple] = {}
    for row in groups.orderBy("lang", "source").collect():
        sources, totals, _ = by_lang.setdefault(row["lang"], ([], [], row["n_terms"]))
        sources.append(row["source"])
        totals.append(row["total"])
    shared = stripes.sparkSession.sparkContext.broadcast(by_lang)
    names = ["lang", "source", "part", "item", "value"]

    def diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = {lang: Language(*known) for lang, known in shared.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                table = pa.Table.from_batches([batch.slice(at, ROWS)])
                for lang in table["lang"].unique().to_pylist():
                    part = table.filter(pa.compute.equal(table["lang"], lang))
                    found = [(lang, source, "term", term, value) for source, term, value in
                             languages[lang].add(part["term"].to_pylist(), part["counts"].to_pylist())]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)
        found = [(lang, a, "pair", b, int(known.apart[i, j])) for lang, known in languages.items()
                 for i, a in enumerate(known.sources) for j, b in enumerate(known.sources) if known.apart[i, j]]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)

    return stripes.select("lang", "term", "counts").mapInArrow(
        diverge, "lang string, source string, part string, item string, value bigint")


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Terms are runs of letters, ASCII ones in lower case; those in fewer than
    ``min_documents`` documents of the language are left out.  With ``p`` and
    ``q`` the shares of a term, in whole billionths, it counts
    ``(p - q) ** 2 / (p + q)``, rounded down.  Part ``pair`` has the sum over
    all terms for each other source of the language, part ``term`` the
    ``top_terms`` that a source says more than its language does.  ``rank``
    counts from 1 by falling value, then by item.

    Null languages, sources and texts count as empty strings.  Sources without
    terms are compared like others; a source alone in its language has no rows
    of part ``pair``, and an empty table gives none at all.
    """
    stripes = save(merged_stripes(docs).where((F.col("documents") >= min_documents) | F.col("term").isNull()), "audit-stripes")
    said = stripes.select("lang", "term", F.inline("counts"))
    n_terms = stripes.groupBy("lang").agg(F.count("term").alias("n_terms"))
    groups = save(said.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(n_terms, "lang"), "audit-groups")
    found = save(divergences(stripes.where("term is not null"), groups), "audit-divergences")
    # Sources without a common term are in no distance so far; each pair starts from 0.
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).alias("value"))
    pairs = pairs.union(found.where("part = 'pair'")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    terms = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).union(terms)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return audit_sources(read_table(spark, folder, "documents"))
