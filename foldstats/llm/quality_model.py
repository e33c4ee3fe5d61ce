"""A quality classifier trained without hand-made labels.

Several simple labellers look at a text and call it good or bad, or abstain.
They overlap and disagree.  Expectation-maximisation estimates how often each
of them says what about good and about bad texts, from their agreement alone,
and turns a text's votes into a probability.  These probabilities then train a
linear model over hashed words and word shapes, which also judges texts on which
most labellers abstain.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstats.llm import linear
from foldstats.llm.common import put_back, read_table, set_aside
from foldstats.llm.words import BLANKS, Splitter, Words, mix, with_text_columns

BAD, GOOD, ABSTAIN = 0, 1, 2
LABELLERS = 7
FEATURE_BITS = 15
TRAINING_ROWS = 10_000
SEED = 5
REJECT_BELOW = 0.2
STRETCH = 500  # words


def _bytes(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


SYMBOLS = _bytes("#*$%&|<>{}=_~^\\")
CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _bytes("0123456789")
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)]) & ~BLANKS


def _vote(value: np.ndarray, good_below: float, bad_above: float) -> np.ndarray:
    """A labeller that likes small values."""
    return np.select([value <= good_below, value >= bad_above], [GOOD, BAD], ABSTAIN)


def different_words(words: Words) -> np.ndarray:
    """How many different words each text has in every ``STRETCH`` of its words, added up.

    The share of different words falls with the length of what is looked at, so
    texts of all lengths are looked at in stretches of the same length.
    """
    place = np.arange(len(words.text)) - words.first[words.text]
    stretch = np.cumsum(place % STRETCH == 0)
    _, first = np.unique(words.hashes ^ mix(stretch.astype(np.uint64)), return_index=True)
    return np.bincount(words.text[first], minlength=len(words.first) - 1)


def cast_votes(words: Words) -> np.ndarray:
    """One of BAD, GOOD and ABSTAIN by each labeller (columns) for each text (rows); they object to texts without words."""
    n = np.diff(words.first)
    size = np.maximum(n, 1)
    letters = np.maximum(words.count_bytes(~BLANKS), 1)
    text = words.text
    again = np.zeros(len(text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    votes = np.stack([
        _vote(words.count_bytes(SYMBOLS) / size, 0.02, 0.2),
        _vote(words.count_bytes(MARKS) / size, 0.35, 0.8),
        _vote(words.count_bytes(CAPITALS) / letters, 0.1, 0.35),
        _vote(words.count_bytes(DIGITS) / letters, 0.1, 0.3),
        _vote(np.abs(letters / size - 6), 3.0, 6.0),  # word length
        _vote(np.bincount(text[again], minlength=len(n)) / size, 0.05, 0.3),  # words said again at once
        _vote(1 - different_words(words) / size, 0.5, 0.7),
    ], axis=1)
    return np.where(n[:, None] > 0, votes, BAD)


def estimate_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a good text for each vote pattern, and what labellers say of each class.

    ``votes`` has a row per pattern, ``counts`` says how many texts voted so.
    Returns the posteriors and an array of (labeller, class, vote) frequencies.
    To begin with, a text is good unless a labeller objects; all frequencies get
    a small prior.
    """
    said = np.eye(3)[votes]  # pattern, labeller, vote
    good = np.where(said[:, :, BAD].any(1), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([1 - good, good], 1) * counts[:, None]
        frequency = np.einsum("pc,plv->lcv", weight, said) + 1
        frequency /= frequency.sum(2, keepdims=True)
        prior = (weight.sum(0) + 1) / (weight.sum() + 2)
        log = np.log(prior) + np.einsum("plv,lcv->pc", said, np.log(frequency))
        new = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good, frequency


def features(words: Words) -> linear.Rows:
    """Hashed words of each text, and the hashed shapes that they have.

    A word's shape is which kinds of characters it has, whether it follows an
    equal word, and how long it is, up to 15 bytes.
    """
    text = words.text
    shape = np.minimum(words.ends - words.starts, 15).astype(np.uint64)
    for k, kind in enumerate((SYMBOLS, MARKS, CAPITALS, DIGITS)):
        upto = np.concatenate([[0], np.cumsum(kind[words.data], dtype=np.int32)])
        shape += np.minimum(upto[words.ends] - upto[words.starts], 3).astype(np.uint64) << np.uint64(4 + 2 * k)
    shape[1:] += ((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])).astype(np.uint64) << np.uint64(12)
    terms = np.stack([words.hashes, mix(shape)], 1).ravel()
    return linear.Rows.of_terms(terms, np.repeat(text, 2), len(words.first) - 1, FEATURE_BITS)


def score_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``quality``, the probability that a text is good.

    The labellers' frequencies come from all texts, the linear model from about
    ``training_rows`` of them.  Texts without words, null ones included, have
    quality 0.  A column ``quality`` of ``docs`` is replaced, all others stay.
    """
    places = 3 ** np.arange(LABELLERS)

    def vote(texts: pa.Array, split: Splitter) -> list:
        return [(cast_votes(split(texts)) @ places).astype("i4")]

    def describe(texts: pa.Array, split: Splitter) -> list:
        words = split(texts)
        return [(cast_votes(words) @ places).astype("i4"), features(words).column()]

    def score(texts: pa.Array, split: Splitter) -> list:
        words = split(texts)
        return [np.where(np.diff(words.first) > 0, model.probability(features(words)), 0.0)]

    def with_splitter(function):
        return lambda: partial(function, split=Splitter())

    voted = with_text_columns(docs.select("text"), with_splitter(vote), "votes int", drop=["text"])
    patterns = np.array(voted.groupBy("votes").count().collect(), np.int64).reshape(-1, 2)  # 3 ** 7 rows at most
    posteriors = np.zeros(3**LABELLERS)
    posteriors[patterns[:, 0]] = estimate_posteriors(patterns[:, :1] // places % 3, patterns[:, 1])[0]

    sample = linear.bounded_sample(docs.select("doc_id", "text"), training_rows, SEED)
    sample = with_text_columns(sample, with_splitter(describe), "votes int, features array<int>", drop=["doc_id", "text"]).toArrow()
    model = linear.fit(linear.Rows.of(sample["features"]), posteriors[sample["votes"].to_numpy()], FEATURE_BITS)
    return with_text_columns(docs, with_splitter(score), "quality double")


def keep_good(docs: DataFrame, at_least: float = REJECT_BELOW) -> DataFrame:
    """``docs`` without the texts that are clearly bad: of quality under ``at_least``."""
    return put_back(score_quality(set_aside(docs, "quality")).where(F.col("quality") >= at_least), docs)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document and whether it is kept; only clearly bad texts are not."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs).select("doc_id", "quality", (F.col("quality") >= REJECT_BELOW).alias("kept"))
