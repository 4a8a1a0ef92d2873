"""How far the sources of one language differ in the words they use.

The divergence of two sources adds one term for every word of the language's vocabulary. It
depends only on how often each of the two holds the word, so words are not compared one by
one: each source keeps one bitmap of word ids for every count that occurs in it. Joining two
bitmaps by a logical and and counting its bits tells how many words occur i times in one
source and j times in the other; words that a source lacks are the complement of its bitmaps.

All arithmetic is exact. Ids are dealt in order of frequency, so that the words of one
64-bit piece occur about equally often and a source needs few bitmaps for it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.scratch import materialize

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Sources of one language that are compared within one task, and 64-bit pieces of their bitmaps.
SOURCES_PER_TASK = 256
PIECES_PER_TASK = 32

# Letters, and everything beyond ASCII, as UTF-8 bytes.
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_BREAK = re.compile(rb"[^A-Za-z\x80-\xff]")
_PART_BYTES = 1 << 22
_HELD_TERMS = 500_000
_MOST_PAIRS = 1 << 21


def _parts(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of a few megabytes that end between terms."""
    start = 0
    while len(text) - start > _PART_BYTES and (gap := _BREAK.search(text, start + _PART_BYTES)):
        yield text[start:gap.start()]
        start = gap.end()
    yield text[start:]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts: how often a source holds a term, and in how many documents."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def finished() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in found.items():
            terms = list(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array([times[t] for t in terms], pa.int64()), pa.array([documents[t] for t in terms], pa.int64())],
                ["lang", "source", "term", "n", "documents"])
        found.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True):
            times, documents = found[lang, source]
            held = set()
            for part in _parts(text.as_py() or b""):
                terms = _TERM.findall(part.lower())
                times.update(terms)
                held.update(terms)
            documents.update(held)
        if sum(len(times) for times, _ in found.values()) > _HELD_TERMS:
            yield from finished()
    yield from finished()


def _share(n: str, total: str, vocabulary: str) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in billionths and never zero."""
    return F.expr(f"1 + ({SCALE} * (cast({n} as decimal(20, 0)) + 2)) div ({total} + 2 * {vocabulary})")


def _joint_sums(key: tuple, group: pa.Table) -> pa.Table:
    """Sums of the divergence over the words of one task, for each pair of its sources.

    A row holds the ``bits`` of one source (``number``) in one ``piece`` at one count, whose
    smoothed share is ``p``. Rows without number hold all bits of a piece in use; rows
    without piece hold the share of a count of zero.
    """
    lang, _, first_block, second_block = (k.as_py() for k in key)
    number, piece, bits, p = (group.column(c).combine_chunks() for c in ("number", "piece", "bits", "p"))
    every, zero = number.is_null().to_numpy(zero_copy_only=False), piece.is_null().to_numpy(zero_copy_only=False)
    number, piece, p = (c.fill_null(0).to_numpy() for c in (number, piece, p))
    bits = bits.fill_null(0).to_numpy().view(np.uint64)

    order = np.argsort(piece[every])
    pieces, in_use = piece[every][order], bits[every][order]
    order = np.argsort(number[zero])
    sources, absent = number[zero][order], p[zero][order]

    counted = ~every & ~zero
    source, place = np.searchsorted(sources, number[counted]), np.searchsorted(pieces, piece[counted])
    held = np.zeros((len(sources), len(pieces)), np.uint64)
    np.bitwise_or.at(held, (source, place), bits[counted])
    rest = in_use & ~held
    lacking, lacked = np.nonzero(rest)
    source, place = np.concatenate((source, lacking)), np.concatenate((place, lacked))
    bits, p = np.concatenate((bits[counted], rest[lacking, lacked])), np.concatenate((p[counted], absent[lacking]))

    order = np.lexsort((source, place))
    source, place, bits, p = source[order], place[order], bits[order], p[order]
    edges = np.searchsorted(place, np.arange(len(pieces) + 1))
    block = sources // SOURCES_PER_TASK
    results = []
    for a in np.flatnonzero(block == first_block):
        sums = np.zeros(len(sources))
        mine = np.flatnonzero(source == a)
        partners = edges[place[mine] + 1] - edges[place[mine]]
        for rows in np.split(mine, np.flatnonzero(np.diff(np.cumsum(partners) // _MOST_PAIRS)) + 1):
            many = edges[place[rows] + 1] - edges[place[rows]]
            left = np.repeat(rows, many)
            right = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(edges[place[rows]], many)
            later = source[right] > a
            left, right = left[later], right[later]
            words = np.bitwise_count(bits[left] & bits[right]).astype(np.int64)
            shared = words > 0
            left, right, words = left[shared], right[shared], words[shared]
            # Exact in doubles: a task's words number some thousands, each adding at most 2 * SCALE.
            sums += np.bincount(source[right], words * ((p[left] - p[right]) ** 2 // (p[left] + p[right])), len(sources))
        other = np.flatnonzero((block == second_block) & (np.arange(len(sources)) > a))
        results.append((np.full(len(other), sources[a]), sources[other], sums[other].astype(np.int64)))
    first, second, value = (np.concatenate(c) for c in zip(*results, strict=True)) if results else (np.zeros(0, np.int64),) * 3
    return pa.table({"lang": pa.array([lang] * len(first), pa.string()), "first": first, "second": second, "value": value})


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, first, second, value) for sources whose language has a vocabulary, by their numbers."""
    in_order = (terms.groupBy("lang", "term").agg(F.max("lang_n").alias("lang_n"))
                .repartitionByRange("lang", F.desc("lang_n"), "term").sortWithinPartitions("lang", F.desc("lang_n"), "term"))
    ids = materialize(in_order.select("lang", "term", F.monotonically_increasing_id().alias("id")), "term-ids")
    piece, bit = F.shiftright("id", 6).alias("piece"), F.expr("shiftleft(1L, cast(id & 63 as int))").alias("bit")
    bitmaps = (terms.join(ids, ["lang", "term"]).groupBy("lang", "source", piece, "n").agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits"))
               .join(groups, ["lang", "source"]).select("lang", "number", "piece", "bits", _share("n", "total", "vocabulary").alias("p")))
    in_use = ids.select("lang", piece, bit).groupBy("lang", "piece").agg(F.bit_or("bit").alias("bits"))
    task = F.expr(f"piece div {PIECES_PER_TASK}").alias("task")
    absent = (in_use.select("lang", task).distinct().join(groups, "lang")
              .select("lang", "task", "number", F.lit(None).cast("long").alias("piece"), F.lit(None).cast("long").alias("bits"), _share("0", "total", "vocabulary").alias("p")))

    blocks = groups.groupBy("lang").agg(F.expr(f"max(number) div {SOURCES_PER_TASK}").alias("last_block"))
    rows = absent.unionByName(bitmaps.select("*", task)).join(blocks, "lang").withColumn("block", F.expr(f"number div {SOURCES_PER_TASK}"))
    dealt = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "last_block")).alias("other"))
    dealt = dealt.select("lang", "task", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "number", "piece", "bits", "p")
    each = F.explode(F.sequence(F.lit(0).cast("long"), "last_block"))
    shared = (in_use.select("*", task).join(blocks, "lang").select("*", each.alias("i")).select("*", F.explode(F.sequence("i", "last_block")).alias("j"))
              .select("lang", "task", "i", "j", F.lit(None).cast("long").alias("number"), "piece", "bits", F.lit(None).cast("long").alias("p")))
    sums = dealt.unionByName(shared).groupBy("lang", "task", "i", "j").applyInArrow(_joint_sums, "lang string, first long, second long, value long")
    return sums.groupBy("lang", "first", "second").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame) -> DataFrame:
    """How each source differs from the others of its language, and by which words.

    Takes ``documents`` (text, lang, source) and returns (lang, source, part, item, value,
    rank). Part ``pair`` has a row for every other source of the language: ``value`` is their
    divergence, the sum of (p - q)^2 / (p + q) over the vocabulary in billionths, where p
    and q are the two sources' smoothed shares of a word. Part ``term`` lists the words that
    the source uses more than its language does, with their share of the divergence between
    the two, and ends after rank 10. Ranks start at 1 with the highest value; equal values
    follow the item's UTF-8 order.

    The vocabulary holds the words of at least 10 documents of the language. Only A-Z are
    lower-cased. Null texts, languages and sources are empty strings. Repeated rows count
    as often as they occur. A source without words still has its pairs. Other columns are
    ignored.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    everywhere = Window.partitionBy("lang", "term")
    terms = (counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
             .withColumn("documents", F.sum("documents").over(everywhere)).withColumn("lang_n", F.sum("n").over(everywhere))
             .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))
    terms = materialize(terms, "terms")

    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabularies = terms.groupBy("lang").agg(F.count_distinct("term").alias("vocabulary"), F.sum("n").alias("lang_total"))
    groups = (rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabularies, "lang", "left")
              .na.fill(0, ["total", "vocabulary", "lang_total"])
              .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1))
    groups = materialize(groups, "sources")

    one, other = groups.select("lang", "source", "number"), groups.select("lang", F.col("source").alias("item"), F.col("number").alias("item_number"))
    values = _pair_values(terms, groups.drop("lang_total"))
    both = one.join(other, "lang").where("number <> item_number").select(
        "lang", "source", "item", F.least("number", "item_number").alias("first"), F.greatest("number", "item_number").alias("second"))
    pairs = both.join(values, ["lang", "first", "second"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    shares = (terms.join(groups, ["lang", "source"]).where("n > 0")
              .select("lang", "source", F.col("term").alias("item"), _share("n", "total", "vocabulary").alias("p"), _share("lang_n", "lang_total", "vocabulary").alias("q")))
    telling = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    ranked = telling.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(ranked)


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The divergence of all sources of the stored documents."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
