"""Byte-level BPE: texts to token ids and back.

Encoding runs tiktoken with a local rank file (lines of base64 bytes and rank) and its
split pattern; no special tokens exist. Long texts are first cut where white space follows
another character: no match of the pattern spans such a place or looks behind it, so the
pieces give the same ids as the whole text while the working memory stays small.

The rank file holds the vocabulary, whose size does not depend on the data; it is read
once and broadcast to the tasks.

Defined results: NULL texts encode as empty ones, and NULL ids decode to no bytes. Rows are
kept one for one, with repeated rows; other columns stay as they are.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from ..workers import on_batches, ship_package

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PIECE_CHARS = 100_000
TEXTS_TOGETHER = 200
SAFE_CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \t\n\r])")


def rank_file(path: str | None = None) -> bytes:
    """The file at ``path``, else the standard one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    parts = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in parts})


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of at least PIECE_CHARS characters, cut at safe places."""
    start = 0
    while len(text) - start > PIECE_CHARS and (
            cut := SAFE_CUT.search(text, start + PIECE_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def token_ids(text: str | None, ranks: bytes) -> np.ndarray:
    encode = encoding(ranks).encode_ordinary
    return np.concatenate([np.array(encode(p), np.int32) for p in pieces(text or "")])


def encode(text: Column, ranks: bytes) -> Column:
    """The token ids of each text: array<int>."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([token_ids(t, shared.value) for t in texts], dtype=object)

    return on_batches(ids, "array<int>", text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The raw bytes that each array of token ids stands for."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            back = encoding(shared.value).decode_bytes
            yield pd.Series([b"" if x is None else back(x.tolist()) for x in rows], dtype=object)

    return on_batches(texts, "binary", ids)


def with_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, ids and the bytes decoded from them, in one pass with few texts in memory."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = encoding(shared.value).decode_bytes
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(start, TEXTS_TOGETHER)
                ids = [token_ids(t.as_py(), shared.value) for t in part.column("text")]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32())),
                    "decoded": pa.array([back(x.tolist()) for x in ids], pa.binary())})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary"
    return docs.select("doc_id", "text").mapInArrow(converted, schema)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document the number of tokens and digests of the ids and the decoded bytes."""
    return with_tokens(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the standard rank file."""
    return token_digests(spark.read.parquet(table_path(root, "documents")), rank_file())
