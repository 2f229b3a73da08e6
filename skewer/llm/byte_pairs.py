"""Byte-level BPE encoding and decoding of whole texts.

A text is encoded as a tree: halves are encoded on their own and neighbours
joined. Only tokens near the joint can differ from those of the whole text, so
the join re-encodes a window around it. The window grows on each side until it
reaches a *settled* place, where the split pattern starts a new match whatever
stands further away; the tokens beyond it are then provably those of the whole
text. Decoding concatenates the parts up the same tree.

Ids travel as binary columns of little-endian unsigned 32-bit integers: compact,
and ready for Spark's own length and digest functions.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")

#: Places inside which no match of PATTERN can lie: a run of letters, digits or
#: other signs ends. Not after an apostrophe before letters (as in 's), nor
#: after white space, which may open the next match.
SETTLED = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})"
                        r"|(?<=[^\s\p{L}\p{N}'])(?=[\s\p{L}\p{N}])|(?<=')(?=[\s\p{N}])")

#: Texts up to this many characters are leaves of the tree.
LEAF_CHARS = 1 << 15

RANKS_FILE = "byte_bpe_50k.tiktoken"


class Codec:
    """Encoder and decoder for one rank file's content."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        table = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table,
                                          special_tokens={})
        self.n_bytes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.n_bytes[rank] = len(token)
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return np.array(self.encoding.encode_ordinary(text), "<u4")
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids, right: str, right_ids) -> np.ndarray:
        reach = 64
        while True:
            tail, head = left[-reach:], right[:reach]
            near = tail + head
            before = [m.start() for m in SETTLED.finditer(near, 1, len(tail))
                      if 0 < m.start() < len(tail)]
            after = SETTLED.search(near, len(tail) + 1)
            after = after.start() if after and after.start() < len(near) else None
            whole_left, whole_right = len(tail) == len(left), len(head) == len(right)
            if (before or whole_left) and (after is not None or whole_right):
                break
            reach *= 4
        start = before[-1] if before else 0
        end = after if after is not None else len(near)
        window = np.array(self.encoding.encode_ordinary(near[start:end]), "<u4")
        keep = len(left_ids) - self._tokens_over(left_ids[::-1], tail[start:])
        skip = self._tokens_over(right_ids, head[:end - len(tail)])
        return np.concatenate((left_ids[:keep], window, right_ids[skip:]))

    def _tokens_over(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` make up exactly the bytes of ``text``."""
        n = len(text.encode())
        sizes = np.cumsum(self.n_bytes[ids[:n]])
        return int(np.searchsorted(sizes, n)) + 1 if n else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=2)
def _codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def read_ranks(tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file's content; the folder defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def round_trip(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Packed ``ids`` of each text without special tokens, and the bytes ``decoded`` from them.

    A null text has no ids. One Python worker does both, so only one holds the ranks.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("ids binary, decoded binary")
    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        ids, decoded = [], []
        for text in texts:
            encoded = codec.encode(text.as_py() or "")
            ids.append(encoded.tobytes())
            decoded.append(codec.decode(encoded))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                                          ["ids", "decoded"])

    return run(text)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                     carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``ids`` of every document row, with ``decoded`` and the columns ``carried``.

    Null and empty texts get zero ids; rows are neither dropped nor merged, so
    repeated rows stay.
    """
    spark = docs.sparkSession
    ranks = read_ranks(tokenizer_dir)
    both = docs.select(*carried, round_trip(spark, F.col("text"), ranks).alias("round_trip"))
    return both.select(*carried, "round_trip.ids", "round_trip.decoded")


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    return encode_documents(docs, tokenizer_dir).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
