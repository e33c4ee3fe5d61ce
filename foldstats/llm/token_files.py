"""Token ids of a corpus in ORC files.

ORC stores whole numbers as runs and packed deltas, so ids take about as many
bits as the vocabulary needs.  A file consists of stripes that tasks can read
apart from each other.  Row indexes in each stripe hold the smallest and largest
document id of every few thousand rows, and Bloom filters tell which ids occur,
so a search for some documents skips most of the data.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstats.llm.common import read_table
from foldstats.llm.tokens import BLOCK_BYTES, remembered_pieces, shared_tokenizer
from foldstats.llm.words import in_blocks
from foldstats.session import new_run_dir

ORC_OPTIONS = {
    "orc.compress": "ZSTD",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
FILE_SCHEMA = "doc_id long, part int, n_tokens int, ids array<int>"


def texts_of(values: list[bytes], said: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each with ``end_id`` after it, and where each text begins, put together from their pieces' ids."""
    pool = np.frombuffer(b"".join([*values, array("i", [end_id]).tobytes()]), "i4")
    lengths = np.fromiter(map(len, values), "i4", len(values)) // 4
    starts = np.cumsum(lengths, dtype="i4") - lengths
    # The end of a text is one more piece, the last one of the pool.
    said = np.insert(said, first[1:], len(values))
    lengths, starts = np.append(lengths, np.int32(1))[said], np.append(starts, np.int32(len(pool) - 1))[said]
    upto = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(starts - upto[:-1].astype("i4"), lengths) + np.arange(upto[-1], dtype="i4")
    return pool[at], upto[first + np.arange(len(first))].astype("i4")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text of ``docs`` and write its ids, with ``end_id`` after them, to ORC files.

    Documents lie in ascending order of ``doc_id`` within and across the files
    (``part`` counts the files), null ids first.  A null text has ``end_id``
    alone.  Texts are put in order before they are encoded, so nothing is
    encoded twice.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(shared_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = remembered_pieces(tokenizer.value, lambda ids: array("i", ids).tobytes())
        for batch in batches:
            for part in in_blocks(batch.column("text"), BLOCK_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                values, said, first = pieces.of(rows.column("text"))
                ids, offsets = texts_of(values, said, first, end_id)
                lengths = np.diff(offsets)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.array(lengths), ids],
                    names=["doc_id", "part", "n_tokens", "ids"])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .select("doc_id", F.spark_partition_id().alias("part"), "text")
    )
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).orc(path)


def with_starts(tokens: DataFrame, files: DataFrame) -> DataFrame:
    """``tokens`` with ``start``: how many ids of ``files`` lie before each document's first.

    The files' totals are added up first (their lengths are all that is read
    for it, and they give one row a file), then the documents of each file.
    """
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    upto = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return tokens.join(before, "part").withColumn("start", F.col("before") + upto - F.col("n_tokens")).drop("before")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, part, n_tokens, ids_crc32`` from the ids as they were read back."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, at = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
            n = np.diff(at).astype("i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(n), pa.array(crc, pa.int64())],
                names=["doc_id", "part", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "part", "ids").mapInArrow(checksum, "doc_id long, part int, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and say where each document's ids lie."""
    path = new_run_dir(spark, "token-files")
    docs = read_table(spark, folder, "documents")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    files = read_token_files(spark, path)
    return with_starts(with_checksums(files), files).select("doc_id", "start", "n_tokens", "ids_crc32")
