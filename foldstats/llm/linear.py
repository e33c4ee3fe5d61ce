"""Linear models over hashed terms, trained on bounded samples and applied to whole tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstats.llm.common import row_hash
from foldstats.llm.words import mix

BLOCK = 1 << 20  # terms looked at together, so that large samples need little memory besides their own
BATCH, EPOCHS, RATE, SHRINK = 256, 20, 0.3, 1e-4
TELLING = 4.0  # standard deviations by which a term's labels must differ from the others'


def bounded_sample(docs: DataFrame, at_most: int, seed: int) -> DataFrame:
    """About ``at_most`` rows of ``docs``, chosen by a hash of their id; all if there are no more."""
    share = min(1.0, at_most / max(1, docs.count()))
    return docs.where(F.pmod(row_hash(seed), F.lit(1 << 20)) < int(share * (1 << 20)))


def blocks(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last row (exclusive) of runs of rows with about ``BLOCK`` terms each."""
    cuts = np.unique([0, *np.searchsorted(starts, np.arange(BLOCK, starts[-1], BLOCK)), len(starts) - 1])
    return zip(cuts[:-1], cuts[1:])


@dataclass
class Rows:
    """Sparse rows: ``terms`` one after the other, row ``i`` from ``starts[i]`` to ``starts[i + 1]``; dense ``extra`` columns."""

    terms: np.ndarray
    starts: np.ndarray
    extra: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.extra is None:
            self.extra = np.zeros((len(self), 0))

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> Rows:
        column = pa.concat_arrays(column.chunks) if column.chunks else pa.array([], pa.list_(pa.int32()))
        return cls(column.flatten().to_numpy(), column.offsets.to_numpy().astype("i8"))

    @classmethod
    def of_terms(cls, hashes: np.ndarray, text: np.ndarray, n_texts: int, bits: int) -> Rows:
        """The different terms of each text, given their hashes and texts in order, hashed to ``bits`` bits."""
        at = np.sort(np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True)[1])
        terms = (hashes[at] >> np.uint64(64 - bits)).astype("i4")
        return cls(terms, np.searchsorted(text[at], np.arange(n_texts + 1)))

    def column(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.starts.astype("i4")), pa.array(self.terms))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        terms = np.empty(starts[-1], self.terms.dtype)
        for a, b in blocks(starts):
            at = np.arange(starts[a], starts[b]) + np.repeat(self.starts[rows[a:b]] - starts[a:b], sizes[a:b])
            terms[starts[a] : starts[b]] = self.terms[at]
        return Rows(terms, starts, self.extra[rows])


@dataclass
class Model:
    """A logistic model: a weight per term and extra column, and an intercept."""

    weights: np.ndarray
    extra: np.ndarray
    intercept: float

    def probability(self, rows: Rows) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[rows.terms])])
        margin = sums[rows.starts[1:]] - sums[rows.starts[:-1]] + rows.extra @ self.extra + self.intercept
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def telling_terms(rows: Rows, labels: np.ndarray, bits: int) -> np.ndarray:
    """Which terms occur with one class more often than chance explains; the rest is noise to a model."""
    total, positive = np.zeros(1 << bits), np.zeros(1 << bits)
    for a, b in blocks(rows.starts):
        terms = rows.terms[rows.starts[a] : rows.starts[b]]
        total += np.bincount(terms, minlength=1 << bits)
        positive += np.bincount(terms, np.repeat(labels[a:b], np.diff(rows.starts[a : b + 1])), 1 << bits)
    expected = total * labels.mean()
    surplus = np.abs(positive - expected) - 1
    return surplus >= TELLING * np.sqrt(expected * (1 - labels.mean()) + 0.5)


def fit(rows: Rows, labels: np.ndarray, bits: int) -> Model:
    """A model of ``labels`` (probabilities of class 1), by stochastic gradients over the telling terms.

    Steps shrink with what a term has been moved before, so that rare but
    telling terms learn as fast as common ones; weights are drawn towards zero.
    Without rows the model says one half.
    """
    n = 1 << bits
    w = np.zeros(n + rows.extra.shape[1] + 1)
    if not len(rows):
        return Model(w[:n], w[n:-1], 0.0)
    moved = np.full(len(w), 1e-4)
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    w[-1] = np.log(mean / (1 - mean))
    telling = np.flatnonzero(telling_terms(rows, labels, bits)[rows.terms])
    rows = Rows(rows.terms[telling], np.searchsorted(telling, rows.starts), rows.extra)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        shuffled = order.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            part = shuffled[at : at + BATCH]
            batch = rows.take(part)
            miss = Model(w[:n], w[n:-1], w[-1]).probability(batch) - labels[part]
            terms, inverse = np.unique(batch.terms, return_inverse=True)
            slope = np.bincount(inverse, np.repeat(miss, np.diff(batch.starts)), len(terms)) / len(part)
            touched = np.concatenate([terms, np.arange(n, len(w))])
            slope = np.concatenate([slope, batch.extra.T @ miss / len(part), [miss.mean()]])
            moved[touched] += slope**2
            step = RATE / np.sqrt(moved[touched])
            new = w[touched] - step * slope
            shrunk = np.sign(new) * np.maximum(np.abs(new) - step * SHRINK, 0)
            w[touched] = np.append(shrunk[:-1], new[-1])  # the intercept stays
    return Model(w[:n], w[n:-1], float(w[-1]))
