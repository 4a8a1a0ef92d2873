"""Packing documents into training sequences of a fixed length, by best-two-fit.

A bin is filled greedily with the longest pieces that fit. If a gap remains, its smallest
piece gives way to two unpacked pieces that fill the widened gap more tightly. Only piece
lengths matter for this, so the table is dealt into groups of a fixed size that are packed
side by side; each group leaves at most a few bins short.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.scratch import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: Strings that the vocabulary reads as one token of its own wherever they stand.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Pieces packed by one task at a time; more gain nothing, fewer leave more bins short.
GROUP_PIECES = 20_000
_CACHED_WORDS = 400_000

# How the vocabulary splits text before merging: contractions, letters, digits, other signs, white space.
_PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Only inside such runs can white space form a token across the places where words are cut.
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")


class WordTokenizer:
    """A byte-level BPE tokenizer that remembers the ids of the words it has seen.

    ``path`` is a file of byte-level ranks. Such a tokenizer never merges across the space
    or line end before a word, so a text's ids are its words' ids in a row. Texts with long
    runs of white space are encoded whole. ``special`` tokens divide a text into parts that
    are encoded by themselves.
    """

    def __init__(self, path: str, special: dict[str, int] = SPECIAL_TOKENS):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("words", pat_str=_PRETOKENS, mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._special = {token: np.array([number], "<u4").tobytes() for token, number in special.items()}
        self._divider = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _encode(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not any(map(text.__contains__, self._special)):
            return self._encode_plain(text)
        return b"".join(self._special.get(part) or self._encode_plain(part) for part in self._divider.split(text) if part)

    def _encode_plain(self, text: str) -> bytes:
        if _LONG_SPACE.search(text):
            return self._encode(text)
        first, *words = text.replace("\n", " \n").split(" ")
        missing = set(words).difference(self._known)
        if missing:
            if len(self._known) + len(missing) > _CACHED_WORDS:
                self._known.clear()
                missing = set(words)
            self._known.update((w, self._encode(w if w.startswith("\n") else f" {w}")) for w in missing)
        return self._encode(first) + b"".join(map(self._known.__getitem__, words))


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's token ids, cut to ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers; each document ends with the
    separator, so a null or empty text is one separator. A document longer than
    ``capacity`` is cut into full pieces after a first, possibly shorter one. Repeated rows
    and null doc_ids stay rows of their own; other columns are ignored.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer).encode
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "") + end
                edges = [0, *range(len(ids) // 4 % capacity or capacity, len(ids) // 4 + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each piece; lengths lie between 1 and ``capacity``."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, length in enumerate(lengths):
        waiting[length].append(i)
    present = sum(1 << length for length, pieces in enumerate(waiting) if pieces)

    def longest(limit: int) -> int:
        return (present & ((2 << limit) - 1)).bit_length() - 1

    def take(length: int) -> int:
        nonlocal present
        piece = waiting[length].pop()
        if not waiting[length]:
            present &= ~(1 << length)
        return piece

    def tightest_two(room: int) -> tuple[int, int]:
        best = (0, 0)
        a = longest(room - 1)
        while 2 * a > sum(best):  # the second is no longer than the first
            b = longest(min(a if len(waiting[a]) > 1 else a - 1, room - a))
            if b > 0 and a + b > sum(best):
                best = (a, b)
                if a + b == room:
                    break
            a = longest(a - 1)
        return best

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while present:
        inside, room = [], capacity
        while room and (length := longest(room)) > 0:
            inside.append(take(length))
            room -= length
        if room and present:
            smallest = lengths[inside[-1]]
            a, b = tightest_two(room + smallest)
            if a + b > smallest:
                back = inside.pop()
                inside += [take(a), take(b)]
                waiting[smallest].append(back)
                present |= 1 << smallest
        at = 0
        for piece in inside:
            bins[piece], offsets[piece] = number, at
            at += lengths[piece]
        number += 1
    return bins, offsets


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) plus sequence_id and offset.

    Offsets follow each other without gaps from 0 in every sequence. ``pieces`` should be
    a stored table of keys and lengths; token ids can be joined afterwards. An empty table
    gives an empty result.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    names = list(pieces.columns)

    def pack(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        group = group[names].sort_values(names, ignore_index=True)  # the same bins if the task runs again
        bins, offsets = best_two_fit(group["length"].tolist(), capacity)
        return group.assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    schema = ", ".join([*(f"`{n}` {t}" for n, t in pieces.dtypes), "sequence_id long", "offset long"])
    dealt = pieces.withColumn("_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("_group").applyInPandas(pack, schema)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every stored document lies in the training sequences."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for all ``documents``.

    ``tokenizer`` is the path of a file of byte-level ranks, by default the one in the
    folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(documents, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(materialize(pieces, "pieces"))
