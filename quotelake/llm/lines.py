"""Removing lines that repeat across documents, exactly or within one edit.

Lines are compared by their words and numbers in lower case; punctuation counts as spaces.
Lines with different numbers, such as rows of a table, are never copies. Two lines
within one edit of each other agree in their first or in their second half, so each line
is indexed under both halves, for its own length and for the next one, and only lines that
meet under a half are compared. A crowded half is divided further: all text outside a slot
must agree, and slots are halved until few lines share one, so lines built from a common
pattern never all meet each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.scratch import broadcast_if_small, materialize

MOST_EDITS = 1
#: Shorter lines (headings, list items, code) may repeat.
LEAST_CHARS = 24
#: Lines that are compared with each other directly when they meet under one slot.
CROWD = 8

_NOT_WORDS = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"


def comparable(text: Column) -> Column:
    """A text whose lines are reduced to what is compared, but for spaces around them."""
    return F.regexp_replace(F.lower(text), _NOT_WORDS, " ")


def _numbers(line: Column) -> Column:
    """The digits of ``line``, in order; an edit may change none of them."""
    return F.regexp_replace(line, "[^0-9]+", " ")


def _outside(line: Column, slot: Column) -> Column:
    """A hash of the frame, the slot, all text of ``line`` outside it and all its numbers.

    A frame is the length of the longer line of a pair. The shorter one lacks a character
    inside the slot, so what follows the slot is counted from the end.
    """
    return F.xxhash64(slot["frame"], slot["lo"], slot["hi"], _numbers(line), F.left(line, slot["lo"]), F.right(line, slot["frame"] - slot["hi"]))


def _halves(frame: Column, lo: Column, hi: Column) -> Column:
    middle = ((lo + hi) / 2).cast("int")
    slot = lambda a, b: F.struct(frame.cast("int").alias("frame"), a.cast("int").alias("lo"), b.cast("int").alias("hi"))
    return F.array(slot(lo, middle), slot(middle, hi))


def _slots(line: Column) -> Column:
    """Both halves of ``line``, for pairs in which it is the longer and the shorter one."""
    size = F.length(line)
    return F.concat(_halves(size, F.lit(0), size), _halves(size + 1, F.lit(0), size + 1))


def _half_hashes(line: Column) -> dict[str, Column]:
    """Hashes under which ``line`` meets lines that share a half with it, for the frames of ``_slots``."""
    hashes = {}
    for name, frame in (("longer", F.length(line)), ("shorter", F.length(line) + 1)):
        middle = (frame / 2).cast("int")
        hashes[f"{name}_front"] = F.xxhash64(F.lit(0), frame, F.left(line, middle))
        hashes[f"{name}_back"] = F.xxhash64(F.lit(1), frame, F.right(line, frame - middle))
    return hashes


def near_lines(lines: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``lines`` (line_id, line) within one edit.

    Not every pair is listed: lines that differ in one single place are linked to the first.
    """
    links = None
    waiting = lines.select("line_id", "line", F.explode(_slots(F.col("line"))).alias("slot"))
    while True:
        keyed = waiting.withColumn("key", _outside(F.col("line"), F.col("slot")))
        crowds = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("line_id").alias("first_id")).where("n > 1")
        held = materialize(keyed.join(crowds, "key"), "slots")
        single, small = F.col("slot.hi") - F.col("slot.lo") <= 1, F.col("n") <= CROWD
        alike = held.where(single).where("line_id <> first_id").select(F.col("first_id").alias("a"), F.col("line_id").alias("b"))
        few = held.where(~single & small).select("key", "line_id", "line")
        close = (few.alias("x").join(few.alias("y"), "key").where("x.line_id < y.line_id")
                 .where(F.levenshtein("x.line", "y.line", MOST_EDITS) >= 0).select(F.col("x.line_id").alias("a"), F.col("y.line_id").alias("b")))
        found = materialize(alike.union(close).distinct(), "links")
        links = found if links is None else links.union(found)
        crowded = held.where(~single & ~small)
        if crowded.isEmpty():
            return links
        waiting = crowded.select("line_id", "line", F.explode(_halves(F.col("slot.frame"), F.col("slot.lo"), F.col("slot.hi"))).alias("slot"))


def _lines_that_meet(firsts: DataFrame, halves: list[str], rows: DataFrame, texts: DataFrame) -> DataFrame:
    """(line_id, line) of the lines that share a half with another; only their text is read."""
    keyed = firsts.select("line_id", "place", F.explode(F.array(*halves)).alias("key"))
    met = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    ids = keyed.join(met, "key", "left_semi").select("line_id", "place").distinct()
    places = materialize(rows.join(ids, ["line_id", "place"], "left_semi").groupBy("line_id")
                         .agg(F.min(F.struct("row_id", "number")).alias("at")).select("line_id", "at.*"), "met")
    lines = texts.select("row_id", F.posexplode_outer(F.split("text", "\n")).alias("number", "line"))
    found = lines.join(broadcast_if_small(places), ["row_id", "number"]).select("line_id", F.btrim(comparable(F.col("line"))).alias("line"))
    return materialize(found.dropDuplicates(["line_id"]), "lines")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, any others) without lines that an earlier place holds.

    Of all lines that are equal or linked by single edits, the one in the smallest doc_id,
    and there the first, stays; the others leave their text. A column ``removed_lines``
    lists their numbers from 0, replacing any column of that name. Lines of fewer than 24
    compared characters always stay. Null and empty texts stay as they are. Rows without
    doc_id come last in order; rows that repeat a doc_id and text lose the same lines.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row_id"), F.col("doc_id").cast("decimal(20,0)").alias("doc"), F.col("text").cast("string").alias("text"))
    # The outer form: for the plain one the optimizer adds a filter that prepares every text once more.
    rows = (texts.select("row_id", F.coalesce("doc", F.lit(str(2**63)).cast("decimal(20,0)")).alias("doc"), F.posexplode_outer(F.split(comparable(F.col("text")), "\n")).alias("number", "line"))
            .select("row_id", "doc", "number", F.explode(F.array(F.btrim("line"))).alias("line")).where(F.length("line") >= LEAST_CHARS))
    halves = _half_hashes(F.col("line"))
    rows = materialize(rows.select("row_id", "number", F.xxhash64("line").alias("line_id"), (F.col("doc") * F.lit(2**31) + F.col("number")).cast("decimal(38,0)").alias("place"),
                                   *[hashed.alias(name) for name, hashed in halves.items()]), "lines")
    firsts = materialize(rows.groupBy("line_id").agg(F.min("place").alias("place"), F.count("*").alias("n"), *[F.min(name).alias(name) for name in halves]), "firsts")
    links = near_lines(_lines_that_meet(firsts, list(halves), rows, texts))
    groups = materialize(connected_components(links), "groups").withColumnRenamed("node", "line_id")
    lowest = groups.join(firsts, "line_id").groupBy("component").agg(F.min("place").alias("kept"))
    repeated = (firsts.join(groups.join(lowest, "component"), "line_id", "left")
                .where("n > 1 or kept is not null").select("line_id", F.coalesce("kept", "place").alias("kept")))
    gone = (rows.select("row_id", "number", "line_id", "place").join(repeated, "line_id").where("place <> kept")
            .groupBy(F.col("row_id").alias("_gone_id")).agg(F.array_sort(F.collect_set("number")).alias("removed_lines")))
    kept = documents.drop("removed_lines").withColumn("_row_id", F.xxhash64("doc_id", "text")).join(gone, F.col("_row_id") == F.col("_gone_id"), "left")
    stay = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines"))
    # The outer transform splits the text once, not once for each line that stays.
    joined = F.transform(F.array(F.split(F.col("text").cast("string"), "\n")), lambda lines: F.array_join(F.transform(stay(lines), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(joined[0])
    return kept.withColumn("text", text).withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>"))).select(
        *[c for c in documents.columns if c != "removed_lines"], "removed_lines")


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All stored documents without their repeated lines."""
    return without_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
