"""Token counts per document with a shortcut for whole tokens.

Most words of ordinary prose are single tokens.  Which strings of the
vocabulary encode alone to exactly one token is proved once, before the job, by
encoding each of them.  The tasks count such a piece of text as 1 without
merging anything, and only the other pieces go to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstats.llm.common import read_table
from foldstats.llm.tokens import BLOCK_BYTES, cut, load, remembered_pieces, shared_tokenizer
from foldstats.llm.words import in_blocks


def whole_tokens(tokenizer_text: str, kinds: np.ndarray) -> list[str]:
    """Vocabulary strings that are one piece of text and encode alone to one token."""
    tokenizer, special = load(tokenizer_text)
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    strings = [s for s in dict.fromkeys(strings) if s and s not in special]
    first = cut(pa.array(strings), kinds, np.zeros(len(strings), bool))[1]
    strings = [s for s, n in zip(strings, np.diff(first)) if n == 1]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded) if len(e.ids) == 1]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each whole text as the tokenizer encodes it.

    No special tokens are added; a null text counts as empty, with 0 tokens.  A
    column ``n_tokens`` of ``docs`` is replaced, all others stay.
    """
    tokenizer = shared_tokenizer(tokenizer_path)
    known = dict.fromkeys(whole_tokens(tokenizer["tokenizer"], tokenizer["kinds"]), 1)
    shared = docs.sparkSession.sparkContext.broadcast({**tokenizer, "known": known})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = remembered_pieces(shared.value, len)
        for batch in batches:
            for part in in_blocks(batch.column("text"), BLOCK_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                lengths, said, first = pieces.of(rows.column("text"))
                upto = np.concatenate([[0], np.cumsum(np.array(lengths, np.int64)[said])])
                columns = [rows.column(c) for c in kept] + [pa.array(np.diff(upto[first]))]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_tokens"])

    docs = docs.drop("n_tokens")
    kept = docs.columns
    return docs.mapInArrow(count, docs.withColumn("n_tokens", F.lit(0).cast("long")).schema)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
