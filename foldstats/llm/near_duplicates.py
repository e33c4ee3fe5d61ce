"""Near-duplicate documents by weighted MinHash.

Two texts are near-duplicates when the runs of five words they have in common,
counted as often as they occur, make up at least 0.8 of all their runs.  Short
signatures find them: every run of words is a region at which darts fly in an
order given by its hash, each dart bearing the number of one of the signature's
places, and a place keeps the dart that comes first in the whole text.  A text
needs only its earliest darts, about as many for a long text as for a short one.
Two texts agree in a place as often as they are alike.

Signatures are cut into bands, and texts that agree in a whole band are compared.
In a small bucket every text meets every other, in a large one each text meets a
few leaders: the one that shares most bands with other texts, and the lowest by
two fixed orders.  The comparison itself is exact.

That settles a large bucket if its texts now are all in one class.  The texts of
the others, say of a template with much filled in, are searched again by their
rarest runs: two near-duplicates share one of the rarest fifth, or else too few
runs are left to share.  Only texts of different classes are compared then.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstats.llm.common import read_table, save
from foldstats.llm.words import Splitter, Words, mix, with_text_columns
from foldstats.operators.components import connected_components

RUN = 5
SIMILAR = 0.8
BANDS, BAND = 24, 5
PLACES = BANDS * BAND
ALL_PAIRS_UP_TO = 8  # texts in a bucket
ROUNDING = 1e-6  # by which a computed number of runs may be off


def word_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's runs of five words and the text each is from, in order of the texts.

    The second occurrence of a run counts as another run, and so on.  A text of
    fewer words is a single run; one without words has none.
    """
    hashes, at = words.windows(RUN)
    text = words.text[at]
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < RUN))
    whole = np.zeros(len(short), np.uint64)
    for k in range(RUN - 1):
        more = n[short] > k
        whole[more] = mix(whole[more] + words.hashes[words.first[short[more]] + k] + np.uint64(k))
    hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    occurrence = np.arange(len(hashes)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(hashes) else np.zeros(0, int)
    return mix(hashes + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), text


def dart_signatures(runs: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """When the first dart for each place arrives at each text (rows); infinite for texts without runs.

    Darts reach a run at random times, ``PLACES`` per unit of time on average.
    Texts are watched for a time that should be long enough for all their places,
    and those that still lack a dart for twice as long again.
    """
    first = np.full((n_texts, PLACES), np.inf)
    size = np.bincount(text, minlength=n_texts)
    until = (np.log(PLACES) + 2) / np.maximum(size, 1)
    open_ = size > 0
    while open_.any():
        chosen = open_[text]
        run, of, time = runs[chosen], text[chosen], np.zeros(chosen.sum())
        dart = 0
        while len(run):
            dart += 1
            thrown = mix(run + np.uint64(dart * 0xD1B54A32D192ED03 % 2**64))
            time = time - np.log(((thrown >> np.uint64(11)).astype(float) + 1) / 2.0**53) / PLACES
            there = time < until[of]
            run, of, time, thrown = run[there], of[there], time[there], thrown[there]
            place = (mix(thrown) % np.uint64(PLACES)).astype(np.int64)
            np.minimum.at(first.reshape(-1), of * PLACES + place, time)
        open_ &= np.isinf(first).any(axis=1)
        until[open_] *= 2
    return first


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of each signature, different bands never sharing one on purpose."""
    darts = signatures.view(np.uint64).reshape(-1, BANDS, BAND)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(darts), 1))
    for k in range(BAND):
        keys = mix(keys + darts[:, :, k])
    return keys


def _sign(texts: pa.Array, split: Splitter) -> list:
    runs, text = word_runs(split(texts))
    keys = band_keys(dart_signatures(runs, text, len(texts))).view(np.int64)
    size = np.bincount(text, minlength=len(texts))
    starts = np.concatenate([[0], np.cumsum(np.where(size > 0, BANDS, 0))]).astype("i4")
    return [size, pa.ListArray.from_arrays(pa.array(starts), pa.array(keys[size > 0].ravel()))]


def shared_buckets(signed: DataFrame) -> DataFrame:
    """``band, t, n``: the texts ``t`` in every bucket of ``n > 1`` texts, from ``id, size, bands``."""
    rows = signed.select(F.explode("bands").alias("band"), F.struct("id", "size").alias("t"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return save(rows.join(sizes, "band"), "near-buckets")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of texts to compare, from the buckets they share.

    Pairs whose sizes alone rule out enough likeness are left out.
    """
    small = (
        shared.where(F.col("n") <= ALL_PAIRS_UP_TO).groupBy("band").agg(F.sort_array(F.collect_list("t")).alias("all"))
        .select("all", F.posexplode("all").alias("at", "x"))
        .select("x", F.explode(F.slice("all", F.col("at") + 2, ALL_PAIRS_UP_TO)).alias("y"))
    )
    large = shared.where(F.col("n") > ALL_PAIRS_UP_TO)
    weight = large.groupBy("t").agg(F.sum("n").alias("weight"))
    leaders = large.join(weight, "t").groupBy("band").agg(
        F.max_by("t", F.struct("weight", "t")).alias("most"), F.min("t").alias("lowest"),
        F.min_by("t", F.struct(F.xxhash64("t.id"), "t")).alias("other"))
    led = large.join(leaders, "band").select(F.explode(F.array_distinct(F.array("most", "lowest", "other"))).alias("x"), F.col("t").alias("y"))
    either = small.union(led).where(
        (F.col("x.id") != F.col("y.id"))
        & (F.least("x.size", "y.size") >= SIMILAR * F.greatest("x.size", "y.size")))
    return either.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def unsettled_texts(shared: DataFrame, components: DataFrame) -> DataFrame:
    """``id, component`` of the texts in large buckets that hold more than one component."""
    large = shared.where(F.col("n") > ALL_PAIRS_UP_TO).select("band", "t.id").join(components, "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    several = large.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return large.join(several, "band", "left_semi").select("id", "component").distinct()


def _runs(texts: pa.Array, split: Splitter) -> list:
    runs, text = word_runs(split(texts))
    starts = np.searchsorted(text, np.arange(len(texts) + 1)).astype("i4")
    return [pa.ListArray.from_arrays(pa.array(starts), pa.array(runs.view(np.int64)))]


def pairs_by_rare_runs(texts: DataFrame) -> DataFrame:
    """Pairs ``a < b`` from ``id, component, text`` that may be near-duplicates in different components; none is missed.

    The runs of all texts are put in one order, rare ones first.  From the first
    run that two near-duplicates share, each must have enough runs left
    (``left``) for all they have in common.  For the smaller text this is more
    than for any text, so it is looked up by fewer runs.
    """
    texts = texts.dropDuplicates(["id", "text"]).withColumn("mark", F.xxhash64("text"))
    runs = with_text_columns(texts, lambda: partial(_runs, split=Splitter()), "runs array<long>", drop=["text"])
    held = save(runs.select(F.struct("id", "mark", "component", F.size("runs").alias("size")).alias("t"), F.explode("runs").alias("run")), "near-runs")
    common = held.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    ordered = held.join(common, "run").groupBy("t").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("runs"))
    rare = save(
        ordered.select("t.*", F.size("runs").alias("shared"), F.posexplode("runs").alias("at", "r"))
        .select("id", "component", "size", F.col("r.run").alias("run"), (F.col("shared") - F.col("at")).alias("left"))
        .where(F.col("left") >= SIMILAR * F.col("size") - ROUNDING), "near-rare")
    # Most texts of a run may be in one component; they are never joined with each other.
    main = rare.groupBy("run", "component").agg(F.count("*").alias("n")).groupBy("run").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components")).where("components > 1")
    rare = save(rare.join(main.select("run", "main"), "run"), "near-open")
    both = SIMILAR / (1 + SIMILAR)  # of two texts' runs together, what near-duplicates have in common
    smaller = rare.where(F.col("left") >= 2 * both * F.col("size") - ROUNDING)
    apart = F.col("component") != F.col("main")

    def meet(x: DataFrame, y: DataFrame) -> DataFrame:
        return x.alias("x").join(y.alias("y"), (F.col("x.run") == F.col("y.run")) & (F.col("x.component") != F.col("y.component"))
                                 & (F.col("x.size") <= F.col("y.size"))
                                 & (F.least("x.left", "y.left") >= both * (F.col("x.size") + F.col("y.size")) - ROUNDING)
                                 ).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))

    return meet(smaller.where(apart), rare).union(meet(smaller.where(~apart), rare.where(apart))).distinct()


def with_similarity(pairs: DataFrame) -> DataFrame:
    """``a, b, similarity`` of pairs with the texts ``text`` and ``other``."""
    def compare(batches):
        split = Splitter()
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                n = rows.num_rows
                (x, of_x), (y, of_y) = word_runs(split(rows.column("text"))), word_runs(split(rows.column("other")))
                keys = np.concatenate([x ^ mix(of_x.astype(np.uint64)), y ^ mix(of_y.astype(np.uint64))])
                order = np.argsort(keys, kind="stable")
                twice = np.flatnonzero(keys[order][1:] == keys[order][:-1])
                common = np.bincount(np.concatenate([of_x, of_y])[order[twice]], minlength=n)
                total = np.bincount(of_x, minlength=n) + np.bincount(of_y, minlength=n) - common
                yield pa.RecordBatch.from_arrays(
                    [rows.column("a"), rows.column("b"), pa.array(common / np.maximum(total, 1))], names=["a", "b", "similarity"])

    return pairs.mapInArrow(compare, "a long, b long, similarity double")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs``: the smallest id among the texts it is like.

    Classes hold texts that are near-duplicates directly or through others.
    Equal texts count once in the search and always share a class; null texts
    and those without words are equal to each other.  A row without an id gets
    its text's class and never names one.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.md5(F.when(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.col("text")).otherwise("").cast("binary")).alias("key"))
    signed = with_text_columns(keyed, lambda: partial(_sign, split=Splitter()), "size long, bands array<long>", drop=["text"])
    signed = save(signed, "near-signatures")
    texts = save(signed.groupBy("key").agg(F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands")),
                 "near-texts")
    texts_of = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    def alike(pairs: DataFrame) -> DataFrame:
        # Both joins ask for the same columns, so texts are dealt out by id only once.
        compared = with_similarity(
            pairs.join(texts_of.alias("x"), F.col("a") == F.col("x.id")).join(texts_of.alias("y"), F.col("b") == F.col("y.id"))
            .select("a", "b", "x.text", F.col("y.text").alias("other")))
        return compared.where(F.col("similarity") >= SIMILAR).select("a", "b")

    shared = shared_buckets(texts.where("id is not null"))
    components = save(connected_components(alike(save(candidate_pairs(shared), "near-pairs"))), "near-components")
    unsettled = save(unsettled_texts(shared, components), "near-unsettled")
    if not unsettled.isEmpty():
        more = save(alike(save(pairs_by_rare_runs(texts_of.join(unsettled, "id")), "near-more-pairs")), "near-more")
        if not more.isEmpty():
            components = connected_components(components.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    classes = texts.select("key", "id").join(components, "id", "left").select("key", F.coalesce("component", "id").alias("class_id"))
    return signed.select("doc_id", "key").join(classes, "key").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id."""
    dropped = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its near-duplicates (its own id if it has none)."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
