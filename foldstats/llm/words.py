"""The words of whole batches of texts as numpy arrays.

Splitting and hashing words one at a time costs more than everything that is
done with them afterwards.  Here the UTF-8 bytes of many texts are looked at
together: word ends come from comparing neighbouring bytes, and all words are
hashed at once from running sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 19
# Which bytes end a word: ASCII white space, whatever is not a letter, or whatever
# is neither letter nor digit (bytes above 127 belong to letters).
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts in order: byte ranges in ``data``, hashes, and the text each one is from.

    The words of text ``i`` are those from ``first[i]`` to ``first[i + 1]``, its
    bytes those from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    sums: np.ndarray
    scale: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def prefixes(self, n: int) -> np.ndarray:
        """Hashes of the words' first ``n`` bytes."""
        ends = np.minimum(self.starts + n, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * self.scale + np.uint64(n))

    def count_bytes(self, chosen: np.ndarray) -> np.ndarray:
        """How many bytes of each text are among the ``chosen`` (a table of 256)."""
        upto = np.concatenate([[0], np.cumsum(chosen[self.data], dtype=np.int64)])
        return np.diff(upto[self.offsets])

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and the index of each one's first word."""
        at = np.arange(max(0, len(self.hashes) - n + 1))
        text = self.text
        at = at[text[at] == text[at + n - 1]] if len(at) else at
        total = np.zeros(len(at), np.uint64)
        for k in range(n):
            total = mix(total + self.hashes[at + k] + np.uint64(k))
        return total, at


class Splitter:
    """Finds the words of texts; ``ends`` tells which bytes end a word."""

    def __init__(self, ends: np.ndarray = BLANKS):
        self.ends = ends
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def __call__(self, texts: pa.Array) -> Words:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = ~self.ends[data]
        joined = np.zeros(size + 1, bool)  # whether a byte goes on with the word of the byte before
        joined[1:size] = inside[1:] & inside[:-1]
        joined[offsets] = False
        starts, ends = np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1
        if len(self.powers) < size:
            self.powers = np.cumprod(np.full(max(size, BLOCK_BYTES), _BASE, np.uint64))
            self.inverses = np.cumprod(np.full(max(size, BLOCK_BYTES), _INVERSE, np.uint64))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:size], out=sums[1:])
        scale = self.inverses[starts]
        hashes = mix((sums[ends] - sums[starts]) * scale)
        return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets), sums, scale)


def in_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of texts of about ``size`` bytes; a longer text is a block of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes) // size
    cuts = np.flatnonzero(np.diff(block, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(texts)]):
        yield slice(int(a), int(b))


def with_text_columns(df: DataFrame, make: Callable[[], Callable[[pa.Array], Sequence]], added: str, drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with columns computed from ``text``, without the columns in ``drop``.

    ``make`` is called once per task and returns the function that computes the
    columns of some texts.  ``added`` declares them; columns of these names in
    ``df`` are replaced.
    """
    fields = T.StructType.fromDDL(added)
    kept = [c for c in df.columns if c not in drop and c not in fields.names]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in in_blocks(batch.column("text")):
                rows = batch.slice(part.start, part.stop - part.start)
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in compute(rows.column("text"))]
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + columns, names=[*kept, *fields.names])

    return df.mapInArrow(apply, T.StructType(df.select(*kept).schema.fields + fields.fields))
