"""Words that stand together more often than chance would put them.

Tasks count phrases in a trie of word ids.  Its top is made of nodes, one for
each first word; below them lie plain hash tables from the rest of a phrase to its
count.  A table that grows large bursts into a node with a table for each next
word, so that the trie is deep only where the language is.  A full trie is handed
on whole: its subtrees are dealt into parts by their first word, and one row has the
sorted run of a part.  The runs of all tasks are merged part by part.

A phrase is at most as frequent as any part of it.  So words are counted first,
then pairs of frequent words, then triples of frequent pairs, then longer phrases
of frequent triples, of which few are left to hand on.  What is
frequent goes to the tasks as a bit table of fixed size.  If two phrases share a
bit, one may be counted in vain, but none is missed.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstats.llm.common import read_table, save
from foldstats.llm.words import Splitter, Words, in_blocks, mix

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
NO_LANGUAGE = "und"
FILTER_BITS = 27  # the bit table has 2 ** 27 bits, 16 MB
BURST = 2_000  # phrases in a table
ENTRIES = 300_000  # phrases in a task's tries before they are handed on
ID = 4  # bytes of a word id
BLOCK_BYTES = 1 << 21  # of text looked at together
PART_BYTES = 1 << 22  # of text for each part of the phrases, so that tasks with little text hand on few rows

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))  # end a piece of text
_ENDS = _BREAKS | np.isin(np.arange(256), list(b" \t"))  # end a word
SPLIT = 16  # parts over which the next word spreads the subtree of a common first word
RUNS = "lang string, part int, phrases string, counts array<bigint>"


class Node(dict):
    """The phrases with one beginning: from each next word to a node or a table of the phrases' rests; ``ends`` counts the beginning itself."""

    ends = 0


class PhraseTrie:
    """Counts phrases, given as the bytes of their words' ids."""

    def __init__(self):
        self.root, self.size = Node(), 0

    def add(self, phrase: bytes, n: int) -> None:
        node, at = self.root, ID
        while True:
            word, rest = phrase[at - ID : at], phrase[at:]
            below = node.get(word)
            if below is None:
                below = node[word] = {}
            if type(below) is dict:
                break
            if not rest:
                below.ends += n
                return
            node, at = below, at + ID
        if rest in below:
            below[rest] += n
            return
        below[rest] = n
        self.size += 1
        if len(below) > BURST and len(rest) > ID:
            node[word] = burst = Node()
            for rest, n in below.items():
                if rest:
                    burst.setdefault(rest[:ID], {})[rest[ID:]] = n
                else:
                    burst.ends = n

    def phrases(self, node: Node | None = None, before: bytes = b"") -> Iterator[tuple[bytes, int]]:
        """All phrases with their counts, one subtree after the other."""
        for word, below in (self.root if node is None else node).items():
            if type(below) is dict:
                yield from ((before + word + rest, n) for rest, n in below.items())
            else:
                if below.ends:
                    yield before + word, below.ends
                yield from self.phrases(below, before + word)


class Counts:
    """A task's tries, one for each language, and the ids of the words in them."""

    def __init__(self, parts: int):
        self.parts = parts
        self.ids: dict[bytes, int] = {}
        self.tries: dict[str, PhraseTrie] = {}

    def ids_of(self, words: Words) -> np.ndarray:
        """The id of every word.  Equal words are found by Arrow, which sees words and the gaps between them as one list."""
        bounds = np.stack([words.starts, words.ends], 1).ravel()
        strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(words.data)])
        found = strings.dictionary_encode()
        at = found.indices.to_numpy()[::2]
        known = np.unique(at)
        ids = np.zeros(len(found.dictionary), "u4")
        ids[known] = [self.ids.setdefault(w, len(self.ids)) for w in found.dictionary.take(pa.array(known)).to_pylist()]
        return ids[at]

    @property
    def full(self) -> bool:
        return sum(t.size for t in self.tries.values()) > ENTRIES

    def handed_on(self) -> Iterator[pa.RecordBatch]:
        words = pa.array(list(self.ids), pa.binary()).cast(pa.string())
        hashes = np.array([zlib.crc32(w) for w in self.ids], np.int64)
        for lang, trie in self.tries.items():
            by_length: dict[int, list] = defaultdict(list)
            for found in trie.phrases():
                by_length[len(found[0])].append(found)
            for found in by_length.values():
                yield from self._runs(lang, found, words, hashes).to_batches(max_chunksize=10_000)

    def _runs(self, lang: str, found: list[tuple[bytes, int]], words: pa.Array, hashes: np.ndarray) -> pa.Table:
        """Phrases of one length as sorted runs, one row for each part.  Equal counts stand together, which packs well."""
        phrases, n = zip(*found)
        ids = np.frombuffer(b"".join(phrases), "u4").reshape(len(n), -1)
        part = hashes[ids[:, 0]] + (hashes[ids[:, 1]] % SPLIT if ids.shape[1] > 1 else 0)
        said = pc.binary_join_element_wise(*(words.take(pa.array(column)) for column in ids.T), " ")
        table = pa.table({"part": pa.array((part % self.parts).astype("i4")), "n": pa.array(n, pa.int64()), "phrase": said})
        table = table.sort_by([("part", "ascending"), ("n", "ascending"), ("phrase", "ascending")]).combine_chunks()
        starts = np.flatnonzero(np.diff(table["part"].to_numpy(), prepend=-1))
        bounds = pa.array(np.append(starts, len(n)).astype("i4"))
        phrases, counts = (pa.ListArray.from_arrays(bounds, table[c].combine_chunks()) for c in ("phrase", "n"))
        return pa.table({"lang": pa.array([lang] * len(starts)), "part": table["part"].take(pa.array(starts)),
                         "phrases": pc.binary_join(phrases, "\n"), "counts": counts})


def _slots(hashes: np.ndarray, lang: np.ndarray) -> np.ndarray:
    return mix(hashes ^ lang) >> np.uint64(64 - FILTER_BITS)


def _lang_hash(langs: pa.Array) -> np.ndarray:
    return mix(np.array([zlib.crc32(lang.encode()) for lang in langs.to_pylist()], np.uint64))


def bit_table(frequent: DataFrame, n_words: int) -> np.ndarray:
    """A table of bits in which those of the phrases (``lang, phrase``, each of ``n_words``) are set."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter(_ENDS)
        for batch in batches:
            hashes, _ = split(batch.column("phrase")).windows(n_words)
            slots = _slots(hashes, _lang_hash(batch.column("lang")))
            mask = (np.uint64(1) << (slots & np.uint64(63))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).astype(np.int64)), pa.array(mask)], names=["at", "bits"])

    parts = frequent.select("lang", "phrase").mapInArrow(bits, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)  # no more rows than this can come
    table[parts["at"].to_numpy()] = parts["bits"].to_numpy()
    return table


def parts_for(texts: DataFrame) -> int:
    """Into how many parts the phrases of ``texts`` are dealt: as many as their size fills, up to several for each task that merges them."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, min(math.ceil(size / PART_BYTES), 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def count_phrases(texts: DataFrame, shortest: int, longest: int, parts: int, frequent: DataFrame | None = None) -> DataFrame:
    """``lang, phrase, n`` of all phrases of ``shortest`` to ``longest`` words in ``lang, text``, merged in ``parts`` parts.

    With ``frequent``, the frequent phrases of one word less than ``shortest``,
    only phrases made of these are counted; a few others may be as well.
    """
    part = shortest - 1
    spark = texts.sparkSession
    known = None if frequent is None else spark.sparkContext.broadcast(bit_table(frequent, part))

    def may_be(words: Words, lang: np.ndarray) -> np.ndarray:
        """Whether the part that begins at each word is frequent."""
        if known is None:
            return np.ones(len(words.hashes), bool)
        found = np.zeros(len(words.hashes), bool)
        hashes, at = words.windows(part)
        slots = _slots(hashes, lang[at])
        found[at] = known.value[slots >> np.uint64(6)].view(np.uint64) >> (slots & np.uint64(63)) & np.uint64(1) == 1
        return found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = Splitter(_ENDS), Counts(parts)
        for batch in batches:
            for block in in_blocks(batch.column("text"), BLOCK_BYTES):
                rows = batch.slice(block.start, block.stop - block.start)
                words = split(pc.ascii_lower(rows.column("text")))
                if not len(words.hashes):
                    continue
                ids, text = counts.ids_of(words), words.text
                langs = rows.column("lang").dictionary_encode()
                lang = langs.indices.to_numpy()[text]
                found = may_be(words, _lang_hash(langs.dictionary)[lang])
                breaks = np.cumsum(_BREAKS[words.data])[words.starts]
                for n in range(shortest, longest + 1):
                    at = np.arange(len(ids) - n + 1)
                    at = at[(text[at] == text[at + n - 1]) & (breaks[at] == breaks[at + n - 1])]
                    for k in range(n - part + 1 if known else 0):
                        at = at[found[at + k]]
                    phrases = np.stack([ids[at + k] for k in range(n)], 1).view(f"V{ID * n}").ravel()
                    for code, name in enumerate(langs.dictionary.to_pylist()):
                        trie = counts.tries.setdefault(name, PhraseTrie())
                        for phrase, times in Counter(phrases[lang[at] == code].tolist()).items():
                            trie.add(phrase, times)
                if counts.full:
                    yield from counts.handed_on()
                    counts = Counts(parts)
        yield from counts.handed_on()

    runs = texts.mapInArrow(count, RUNS).repartition("lang", "part")
    phrases = F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("n"))
    merged = runs.select("lang", "part", F.inline_outer(phrases)).toDF("lang", "part", "phrase", "n")
    return merged.groupBy("lang", "part", "phrase").agg(F.sum("n").alias("n")).drop("part")


def frequent_phrases(texts: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of all frequent phrases, and ``lang, total``: how many words each language has."""
    parts = parts_for(texts)
    words = save(count_phrases(texts, 1, 1, parts), "phrases-words")
    totals = save(words.groupBy("lang").agg(F.sum("n").alias("total")), "phrases-totals")
    found = [words.where(F.col("n") >= min_count)]
    for shortest, upto in ((2, 2), (3, 3), (4, longest)):
        if shortest <= upto <= longest:
            found.append(save(count_phrases(texts, shortest, upto, parts, found[-1]).where(F.col("n") >= min_count), "phrases-frequent"))
    return reduce(DataFrame.union, found), totals


def _words(n: Column) -> Column:
    """The first ``n`` words of a phrase, or the last ones for a negative ``n``."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n)


def _decimal(count: str) -> Column:
    return F.col(count).cast("decimal(16,0)")


def find_collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Texts are split at ``. , ; : ! ?`` and line ends; A to Z count as lower case.
    Phrases have 2 to ``longest`` words and occur ``a >= min_count`` times,
    overlaps included.  Cut in two, a phrase's parts occur ``l`` and ``r`` times,
    and it scores ``1000 * a * n / (l * r)``, rounded down, with ``n`` the words of
    the language.  The cut with the lowest score counts, the first of several.
    Phrases that occur only as part of one longer phrase are left out.

    A null language is ``und``, null texts count as empty, repeated rows count
    each time.  Languages without such phrases have no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent, totals = frequent_phrases(texts, longest, min_count)
    frequent = frequent.withColumn("size", F.size(F.split("phrase", " ")))
    phrases = frequent.where("size > 1").withColumnRenamed("n", "a")
    shorter = phrases.select("lang", "a", F.explode(F.array(_words(F.col("size") - 1), _words(1 - F.col("size")))).alias("phrase")).distinct()
    whole = phrases.join(shorter, ["lang", "phrase", "a"], "left_anti")
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _words(F.col("k")).alias("left"), _words(F.col("k") - F.col("size")).alias("right"))
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Products have up to 38 digits; the quotient is at most 10 times the words of a language.
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * _decimal("a") * _decimal("total"), _decimal("l") * _decimal("r"))
    lowest = (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
        .groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return find_collocations(read_table(spark, folder, "documents"))
