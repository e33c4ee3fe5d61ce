"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the
probabilities of the categories before it.  In training these are made out of
fold: a labelled document's probability comes from a model that has not seen the
document, so that later models learn to trust earlier ones as far as they can
be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstats.llm import linear
from foldstats.llm.common import read_table
from foldstats.llm.words import NOT_LETTERS, Splitter, with_text_columns

FEATURE_BITS = 18
PREFIXES = (5, 7)  # bytes
FOLDS = 3
TRAINING_ROWS = 20_000
SEED = 6


def _features(split: Splitter, texts: pa.Array) -> linear.Rows:
    """The different words of each text and their beginnings, which inflected and compound words share."""
    words = split(pc.utf8_lower(texts))
    terms = np.stack([words.hashes, *[words.prefixes(n) for n in PREFIXES]], 1).ravel()
    return linear.Rows.of_terms(terms, np.repeat(words.text, 1 + len(PREFIXES)), len(texts), FEATURE_BITS)


def fit_chain(rows: linear.Rows, labels: Sequence[np.ndarray], folds: int = FOLDS) -> list[linear.Model]:
    """One model per category from its 0/1 labels, in order.

    Every model but the first also gets the probabilities of the categories
    before it, which come from models fitted to the other folds.
    """
    fold = np.random.default_rng(SEED).permutation(len(rows)) % folds
    models = []
    for label in labels:
        models.append(linear.fit(rows, label, FEATURE_BITS))
        before = np.zeros(len(rows))
        for f in range(folds) if len(models) < len(labels) else ():
            others, held_out = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            model = linear.fit(rows.take(others), label[others], FEATURE_BITS)
            before[held_out] = model.probability(rows.take(held_out))
        rows = linear.Rows(rows.terms, rows.starts, np.column_stack([rows.extra, before]))
    return models


def run_chain(rows: linear.Rows, models: Sequence[linear.Model]) -> list[np.ndarray]:
    """Each category's probability, later ones given the earlier."""
    found: list[np.ndarray] = []
    for model in models:
        found.append(model.probability(linear.Rows(rows.terms, rows.starts, np.column_stack([rows.extra, *found]))))
    return found


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``p_<category>`` for every category; a null text counts as empty.

    ``labels`` has ``doc_id`` and a 0/1 column per category; rows with a null
    label don't count.  About ``training_rows`` of the labelled documents train
    the chain.  Without labels every probability is one half.
    """
    labelled = labels.select("doc_id", *categories).dropna().join(docs.select("doc_id", "text"), "doc_id")
    sample = with_text_columns(
        linear.bounded_sample(labelled, training_rows, SEED),
        lambda: lambda texts, split=Splitter(NOT_LETTERS): [_features(split, texts).column()],
        "features array<int>", drop=["text", "doc_id"]).toArrow()
    models = fit_chain(linear.Rows.of(sample["features"]), [sample[c].to_numpy().astype(float) for c in categories])
    return with_text_columns(
        docs, lambda: lambda texts, split=Splitter(NOT_LETTERS): run_chain(_features(split, texts), models),
        ", ".join(f"p_{c} double" for c in categories))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.

    The labels know one kind of toxicity and whether a text is of low quality.
    Junk is judged first, so that the toxicity model can tell odd from hostile.
    """
    labels = read_table(spark, folder, "labels").withColumn("junk", 1 - F.col("quality"))
    scored = score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), labels, ("junk", "toxic"))
    return scored.select("doc_id", "p_junk", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))
