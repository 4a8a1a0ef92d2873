"""Finding benchmark items inside documents, with a few edits allowed.

An item of n characters may differ in up to n / 25 edits. Cut into one piece more than
that, at least one piece of every such copy is unharmed, so an automaton over all pieces
finds the places worth checking in one pass over a text. Each place is then verified by
Myers' bit-parallel edit distance, which keeps a whole item in one integer. Short items
count only as exact copies between word boundaries.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of an item per allowed edit.
CHARS_PER_EDIT = 25
#: Shorter items must be copied exactly: ordinary text would come within an edit of them by chance.
SHORTEST_EDITED = 40
#: Items are broadcast in blocks of at most so many characters, each with a pass of its own.
BLOCK_CHARS = 20_000_000

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256))

#: Letters of scripts without spaces between words (Thai to Khmer, kana, Han): any place beside one is a boundary.
_UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")

MATCHES = "doc_id long, item_id long, edits int, first_word long"


def plain(text: str | None) -> str:
    """Words of a text in lower case (A-Z only) with one space between; punctuation goes."""
    return b" ".join((text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()).decode("utf-8", "replace")


def closest(item: str, text: str, start: int, end: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of text[start:end], and where that part ends."""
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    places: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        places[letter] |= 1 << i
    up, down, edits = full, 0, len(item)
    best = (edits, start)
    for at in range(start, end):
        equal = places.get(text[at], 0)
        straight = (((equal & up) + up) ^ up) | equal | down
        higher, lower = down | (full & ~(straight | up)), up & straight
        edits += bool(higher & top) - bool(lower & top)
        if edits < best[0]:
            best = (edits, at + 1)
        higher, lower = higher << 1, lower << 1
        vertical = equal | down
        up, down = (lower | ~(vertical | higher)) & full, higher & vertical & full
    return best


def is_boundary(text: str, at: int) -> bool:
    """Whether no word of ``text`` goes on across place ``at``."""
    beside = text[max(0, at - 1):at + 1]
    return at in (0, len(text)) or not beside.isalnum() or bool(_UNSPACED.search(beside))


class ItemSearch:
    """Searches texts for one block of (item_id, plain text) items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items

    @cached_property
    def _pieces(self):
        import ahocorasick

        places = defaultdict(list)
        for number, (_, item) in enumerate(self.items):
            parts = len(item) // CHARS_PER_EDIT + 1 if len(item) >= SHORTEST_EDITED else 1
            edges = [len(item) * k // parts for k in range(parts + 1)]
            for a, b in zip(edges, edges[1:], strict=False):
                places[item[a:b]].append((number, b))
        found = ahocorasick.Automaton()
        for piece, uses in places.items():
            found.add_word(piece, uses)
        found.make_automaton()
        return found

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item_id, edits, first word) of the best place of every item that the text holds."""
        regions: dict[int, list[list[int]]] = defaultdict(list)
        exact: dict[int, int] = {}
        for end, uses in self._pieces.iter(text):
            for number, offset in uses:
                size = len(self.items[number][1])
                if size < SHORTEST_EDITED:
                    if number not in exact and is_boundary(text, end + 1 - size) and is_boundary(text, end + 1):
                        exact[number] = end + 1 - size
                    continue
                spare = size // CHARS_PER_EDIT
                start = end + 1 - offset - spare
                known = regions[number]
                if known and start <= known[-1][1]:  # overlapping places are read once
                    known[-1] = [min(start, known[-1][0]), max(known[-1][1], start + size + 2 * spare)]
                else:
                    known.append([start, start + size + 2 * spare])
        for number, start in exact.items():
            yield self.items[number][0], 0, text.count(" ", 0, start)
        for number, spans in regions.items():
            item_id, item = self.items[number]
            edits, end = min(closest(item, text, max(0, a), min(len(text), b)) for a, b in spans)
            if edits <= len(item) // CHARS_PER_EDIT:
                yield item_id, edits, text.count(" ", 0, max(0, end - len(item) + edits))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        item = plain(row[1])
        if item:
            block.append((row[0], item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, first_word): every benchmark item found in every document.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Case of A-Z, punctuation and spacing do not count as edits. ``first_word`` is
    about where the best copy starts, in words from 0. Null and empty texts match nothing.
    Items of fewer than 40 characters match only whole words, without edits; leave out of
    ``benchmark`` what any text may say. Repeated rows give repeated matches.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def against(block: list[tuple[int, str]]) -> DataFrame:
        search = spark.sparkContext.broadcast(block)

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = ItemSearch(search.value)
            for batch in batches:
                found = [(doc_id, *match) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                         for match in items.matches(plain(text.as_py()))]
                columns = zip(*found, strict=True) if found else [[]] * 4
                kinds = pa.int64(), pa.int64(), pa.int32(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                                 ["doc_id", "item_id", "edits", "first_word"])

        return rows.mapInArrow(find, MATCHES)

    found = spark.createDataFrame([], MATCHES)
    for block in _blocks(benchmark):
        if block:
            found = found.union(against(block))
    return found


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All stored documents' matches with the stored benchmark."""
    return benchmark_matches(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
