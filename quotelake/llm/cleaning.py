"""Rule-based text quality, decided line by line.

Each line is tested for shouting, symbol noise, navigation and boilerplate. Lines that
fail are removed, and a document that loses too much of its text that way is rejected, as
are very short and very repetitive ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_WORDS = 50
#: Percentage of words inside repeated three-word windows above which a text is rejected.
MOST_REPEATED = 50
#: Share of a text's characters that must survive the line rules.
LEAST_KEPT = 0.5

SPACES = r"[\x20\x09-\x0D]+"
#: Phrases of page furniture; a line of few words that holds one is boilerplate.
BOILERPLATE = ("accept cookies", "all rights reserved", "click here", "cookie policy", "log in", "privacy policy", "read more",
               "share this", "sign up", "skip to content", "subscribe to", "terms of use")
BOILERPLATE_WORDS = 15


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; a text without any has none."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in ``words``.

    Windows are compared by 64-bit hashes. Sorting them brings equal ones together, so the
    cost is that of a sort, whatever repeats.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i")))

    def covered(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(ordered, a)["h"] == F.get(ordered, b)["h"], F.lit(False))
        starts = F.filter(F.transform(ordered, lambda w, k: F.when(same(k, k - 1) | same(k, k + 1), w["i"])), lambda i: i.isNotNull())
        return let(starts, lambda s: F.size(F.array_distinct(F.concat(s, F.transform(s, lambda i: i + 1), F.transform(s, lambda i: i + 2)))))

    return F.when(F.size(words) >= 4, let(F.array_sort(windows), covered)).otherwise(0)


def line_passes(line: Column) -> Column:
    """Whether a line reads like text. Blank lines pass."""
    words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    shouting = (F.regexp_count(line, F.lit(r"[!?]{2,}")) > 0.2 * words) | (F.regexp_count(line, F.lit(r"\p{Lu}")) > 0.5 * F.length(line))
    noise = F.regexp_count(line, F.lit(r"[#*$%&<>~^=_{}\\]+")) > 0.3 * words
    navigation = F.regexp_count(line, F.lit(r"(^|\s)[|>»•/](\s|$)")) > 0.2 * words
    furniture = (words <= BOILERPLATE_WORDS) & F.lower(line).rlike(rf"\b({'|'.join(BOILERPLATE)})\b")
    wordless = ~line.rlike(r"[\p{L}\p{N}]")
    return (words == 0) | ~(shouting | noise | navigation | furniture | wordless)


def cleaned(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) measured and judged by the rules above.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and clean_text, the text without the lines that failed. A null text
    is empty; an empty text has no words and is rejected. Repeated rows are judged alike,
    other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), words_of(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = rows.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter(F.split("text", "\n"), line_passes), "\n").alias("clean_text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.select(*counted.columns, failed.alias("base_failed"),
                          (~failed & (F.length("clean_text") >= LEAST_KEPT * F.length("text"))).alias("kept")).drop("text")


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdicts for all stored documents."""
    return cleaned(spark.read.parquet(f"{tables}/documents.parquet")).drop("clean_text")
