"""Divergence of sources against sums over single words."""

import random
import re
from collections import Counter, defaultdict

from quotelake.llm import divergence
from quotelake.llm.divergence import source_divergence

SCHEMA = "text string, lang string, source string"


def plain_divergence(rows):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
        sources[lang or ""].add(source or "")
    rows = []
    for lang, names in sources.items():
        vocabulary = [w for w, n in documents[lang].items() if n >= 10]

        def shares(held):
            total = sum(held[w] for w in vocabulary) + 2 * len(vocabulary)
            return [1 + 10**9 * (held[w] + 2) // total for w in vocabulary]

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        own = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum(map(apart, own[s], own[o])), o.encode()) for o in names - {s}]
            words = [(-apart(p, q), w.encode()) for w, p, q in zip(vocabulary, own[s], whole) if counts[lang, s][w] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(words)[:10])):
                rows += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(rows)


def made_up(seed, sources):
    """Texts of made-up words whose frequencies differ from source to source."""
    pick = random.Random(seed)
    words = [pick.choice(["ab", "Ab", "é", "字", "x"]) + chr(97 + i % 26) + chr(97 + i // 26) for i in range(300)]
    rows = []
    for i in range(400):
        source = i % sources
        rows.append((" ".join(words[int(pick.random() ** (1 + source % 3) * 300)] for _ in range(pick.randint(0, 60))), pick.choice(["en", "de"]), f"s{source}"))
    return rows


def test_equals_sums_over_words(spark):
    rows = made_up(1, 7) + [(None, None, None), ("", "en", None), ("lonely", "xx", "a"), (None, "xx", "b")]
    assert sorted(map(tuple, source_divergence(spark.createDataFrame(rows, SCHEMA)).collect())) == plain_divergence(rows)


def test_very_long_text_and_repeated_rows(spark):
    rows = [("Long words " * 500_000, "en", "a")] + [("long copies, words", "en", "b")] * 20
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "2 as piece", "3 as total")
    assert sorted(map(tuple, source_divergence(frame).collect())) == plain_divergence(rows)


def test_more_sources_than_one_task_compares(spark):
    rows = [(f"common w{i % 7} w{i % 11}", "en", f"s{i % 300}") for i in range(900)]
    assert sorted(map(tuple, source_divergence(spark.createDataFrame(rows, SCHEMA)).where("rank > 290 or part = 'term'").collect())) == [
        r for r in plain_divergence(rows) if r[5] > 290 or r[2] == "term"]


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
