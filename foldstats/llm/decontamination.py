"""Finding benchmark items in training documents.

A copied test item may have been edited: words replaced, dropped or put in.  An
alignment tells how much of the item is really there.  It is local
(Smith-Waterman): it finds the best-matching stretch of a document whatever
stands around it.

Only some documents need aligning with an item.  An edit costs a copy one point
and parts one pair of neighbouring words, so a copy of ``s`` points still holds
``s - 1`` of the item's pairs.  However the copy was edited, one of them is among
any ``n - s + 1`` pairs of an item of ``n`` words.  The pairs that are rarest in
the corpus are taken (seeds), as common ones lead to many documents for nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstats.llm.common import put_back, read_table, set_aside
from foldstats.llm.words import NOT_ALPHANUMERIC, Splitter, Words, with_text_columns

SEED_WORDS = 2
COPIED = 0.5  # of the score of a full copy
LEAST_WORDS = 4  # a lower score is too little to tell
ITEMS_AT_ONCE = 50_000
LEAKS = "leaks array<struct<item_id: bigint, score: double, first_word: int, last_word: int>>"


def _split(texts: pa.Array, split: Splitter) -> Words:
    return split(pc.utf8_lower(texts))


def _best_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Score of the best local alignment and where it ends in ``passage``: 1 a match, -1 a change or gap."""
    at = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + at) - at  # gaps in the item, however long
        k = int(row.argmax())
        if row[k] > best:
            best, end = int(row[k]), k
    return best, end


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Share of a full copy's score that the best stretch of ``passage`` reaches, and its first and last word."""
    score, end = _best_end(item, passage)
    back = _best_end(item[::-1], passage[:end][::-1])[1]
    return score / len(item), end - back, end - 1


def least_score(n_words: int) -> int:
    """The score from which on a stretch counts as a copy of an item of ``n_words``."""
    return max(LEAST_WORDS, math.ceil(COPIED * n_words))


def may_reach(item: np.ndarray, passage: np.ndarray, score: int) -> bool:
    """Whether some stretch of ``passage`` has so many more words of the item than others; no alignment scores higher."""
    sums = np.concatenate([[0], np.cumsum(np.where(np.isin(passage, item), 1, -1))])
    return bool((sums - np.minimum.accumulate(sums)).max() >= score)


def _runs_in(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted hashes ``known`` occur among the texts' runs, and at which word."""
    if not len(known):
        return np.zeros(0, int), np.zeros(0, int)
    hashes, at = words.windows(SEED_WORDS)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    found = known[place] == hashes
    return place[found], at[found]


def run_frequencies(docs: DataFrame, runs: np.ndarray) -> np.ndarray:
    """How many documents hold each of the sorted hashes ``runs``."""
    def occurring(texts: pa.Array, split: Splitter) -> list:
        words = _split(texts, split)
        place, at = _runs_in(words, runs)
        pairs = np.unique(np.stack([words.text[at], place]), axis=1)
        starts = np.searchsorted(pairs[0], np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(pa.array(starts.astype("i4")), pa.array(pairs[1].astype("i4")))]

    found = with_text_columns(docs.select("text"), lambda: partial(occurring, split=Splitter(NOT_ALPHANUMERIC)), "runs array<int>", drop=["text"])
    counts = np.zeros(len(runs), np.int64)
    for row in found.select(F.explode("runs").alias("run")).groupBy("run").count().collect():  # one row a run of the items
        counts[row["run"]] = row["count"]
    return counts


def rare_seeds(frequency: np.ndarray) -> np.ndarray:
    """The indexes of an item's rarest runs, given the ``frequency`` of each: so many that every copy holds one."""
    n_words = len(frequency) + SEED_WORDS - 1
    return np.argsort(frequency, kind="stable")[: max(0, n_words - least_score(n_words) + 1)]


class Items:
    """Test items as word hashes, and their seeds by hash."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        words = _split(texts, Splitter(NOT_ALPHANUMERIC))
        self.ids, self.words = ids, [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.runs, at = words.windows(SEED_WORDS)
        self.item = words.text[at]
        self.place = at - words.first[self.item]

    def keep_rare(self, frequency: np.ndarray) -> None:
        """Keep the seeds only, in the order of their hashes; ``frequency`` is that of every run."""
        bounds = np.searchsorted(self.item, np.arange(len(self.ids) + 1))
        kept = np.concatenate([np.zeros(0, int)] + [a + rare_seeds(frequency[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])
        kept = kept[np.argsort(self.runs[kept], kind="stable")]
        self.runs, self.item, self.place = self.runs[kept], self.item[kept], self.place[kept]
        self.seeds, self.starts = np.unique(self.runs, return_index=True)
        self.starts = np.append(self.starts, len(self.runs))

    def leaks(self, words: np.ndarray, seeds: np.ndarray, at: np.ndarray) -> Iterator[dict]:
        """Items copied in a document of ``words``, given its ``seeds`` and where they are."""
        n = self.starts[seeds + 1] - self.starts[seeds]
        of = np.repeat(self.starts[seeds] - np.cumsum(n) + n, n) + np.arange(n.sum())
        begin = np.repeat(at, n) - self.place[of]  # where the item would begin
        order = np.lexsort((begin, self.item[of]))
        item, begin = self.item[of][order], begin[order]
        for part in np.split(np.arange(len(item)), np.flatnonzero(np.diff(item)) + 1):
            text = self.words[item[part[0]]]
            least, best = least_score(len(text)), (0.0, 0, 0)
            for near in np.split(begin[part], np.flatnonzero(np.diff(begin[part]) > len(text)) + 1):
                low = max(0, near[0] - len(text) // 2)
                passage = words[low : near[-1] + len(text) + len(text) // 2]
                if may_reach(text, passage, least):
                    score, first, last = align(text, passage)
                    best = max(best, (score, int(low + first), int(low + last)))
            if best[0] >= least / len(text):
                yield {"item_id": int(self.ids[item[part[0]]]), "score": best[0], "first_word": best[1], "last_word": best[2]}


def with_leaks(docs: DataFrame, items: pa.Table) -> DataFrame:
    """``docs`` with ``leaks``: the items (``item_id``, ``text``) found in each text, how completely, and where.

    Words are compared in lower case and without punctuation.  Items of fewer
    than four words are too short to tell and never found.
    """
    items = items.filter(pc.and_(pc.is_valid(items["item_id"]), pc.is_valid(items["text"])))
    known = Items(items["item_id"].to_numpy(), pa.concat_arrays([pa.array([], pa.string()), *items["text"].cast(pa.string()).chunks]))
    runs, inverse = np.unique(known.runs, return_inverse=True)
    known.keep_rare(run_frequencies(docs, runs)[inverse])

    def find(texts: pa.Array, split: Splitter) -> list:
        words = _split(texts, split)
        seeds, at = _runs_in(words, known.seeds)
        text = words.text[at]
        found: list[list] = [[] for _ in range(len(texts))]
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(text)) + 1) if len(at) else ():
            i = text[part[0]]
            a, b = words.first[i], words.first[i + 1]
            found[i] = list(known.leaks(words.hashes[a:b], seeds[part], at[part] - a))
        return [pa.array(found, pa.list_(pa.struct(
            [("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())])))]

    return with_text_columns(docs, lambda: partial(find, split=Splitter(NOT_ALPHANUMERIC)), LEAKS)


def item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The items in blocks of about ``ITEMS_AT_ONCE``, each small enough to be sent to every task."""
    blocks = 1 + items.count() // ITEMS_AT_ONCE
    for k in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).select(F.col("item_id").cast("long"), "text").toArrow()


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a copy of an item."""
    clean = set_aside(docs, "leaks")
    for block in item_blocks(items):
        clean = with_leaks(clean, block).where(F.size("leaks") == 0).drop("leaks")
    return put_back(clean, docs)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item copied in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = [with_leaks(docs, block).select("doc_id", F.inline("leaks")) for block in item_blocks(read_table(spark, folder, "benchmark"))]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
