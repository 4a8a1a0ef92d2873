"""The text operations against brute force, round trips and odd rows, all made up here."""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
from collections import defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import cleaning, decontamination, licenses, lines, near_duplicates, packing, quality, toxicity, urls, warc

VOCABULARY = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "so", "ta") for b in ("dor", "fen", "gal", "hum", "jit", "rak", "vex")]
DOCUMENT = "doc_id long, text string, bucket string, row_id string, size int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    base = [prose(rng, 120) for _ in range(12)]
    texts = [None, "", "   ", "one two", "one two", *base, base[0], base[0].upper(), base[1] + " and a little more of it",
             base[2].replace(base[2].split()[50], "changed", 1), prose(rng, 9000), "Ünïcode ÉÈ\n\n\n\t x  y " * 9, "spam " * 500]
    return spark.createDataFrame([(i, t, "a", "b", 1) for i, t in enumerate(texts)] + [(3, "one two", "a", "b", 1), (None, "no number", None, None, None)], DOCUMENT)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_brute_force(documents):
    sets = {r.doc_id: shingles(r.text) for r in documents.collect() if r.doc_id is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items() if i is not None} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert got[None].kept


def test_word_tokenizer_equals_the_whole_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    words = packing.WordTokenizer(os.path.join(folder, packing.TOKENIZER_FILE))
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["a", " ", "\n", "\t", "'s", "9", "é", "!", " the", "\r", "<|endoftext|>", "中"], k=rng.randrange(9)))
        assert words.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_short_texts_of_crowded_families_keep_their_links(spark):
    """All parts of 7 and 8 words of a text hang together by links of three shared shingles out of four."""
    rng = random.Random(8)
    texts, family = [], []
    for number in range(30):
        words = [f"{rng.choice(VOCABULARY)}{rng.randrange(1000)}" for _ in range(47)]
        parts = [" ".join(words[i:i + n]) for i in range(40) for n in (7, 8)]
        family += [number * len(parts)] * len(parts)
        texts += parts
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(family))


def test_packing_places_every_token_once(documents):
    rows = packing.pack_documents(documents).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in documents.collect()}
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= packing.SEQUENCE_TOKENS
    assert len(bins) <= sum(r.length for r in rows) / packing.SEQUENCE_TOKENS + 2


def test_edit_distance_of_the_closest_part():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=n)) for n in (rng.randrange(1, 9), rng.randrange(15)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.closest(item, text, 0, len(text))[0] == min(row)


def test_benchmark_items_are_found_despite_edits(spark):
    rng = random.Random(3)
    item = prose(rng, 30)
    edited = item.replace(item.split()[10], item.split()[10][:-1], 1).upper()
    docs = spark.createDataFrame([(1, f"{prose(rng, 40)}. {edited}! {prose(rng, 40)}"), (2, prose(rng, 200)), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, items).collect()] == [(1, 7)]


def test_short_items_are_found_as_whole_words():
    items = [(1, "who wrote it"), (2, "what is the capital of old sweden"), (3, "水为什么会结冰"), (4, "été")]
    search = decontamination.ItemSearch(items)
    found = lambda text: sorted(search.matches(decontamination.plain(text)))
    assert found("So: who wrote it? What is the capital of old Sweden?") == [(1, 0, 1), (2, 0, 4)]
    assert found("who wrote italics, what is the capital of old Swedes, étés") == []
    assert found("他问：水为什么会结冰呢？ été") == [(3, 0, 0), (4, 0, 1)]


def test_short_benchmark_items_reach_the_search(spark):
    docs = spark.createDataFrame([(1, "Tell me: who wrote it?")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who wrote it?"), (8, "?"), (9, None)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.benchmark_matches(docs, items).collect()] == [(1, 7, 0, 2)]


def test_repeated_lines_leave_later_documents(spark):
    rng = random.Random(5)
    shared, own = prose(rng, 20), [prose(rng, 20) for _ in range(3)]
    near = shared[:40] + "x" + shared[41:]
    docs = spark.createDataFrame([(1, f"{own[0]}\n{shared}"), (2, f"{shared}!\n{own[1]}\nshort"), (3, f"short\n{near}\n{own[2]}"), (4, None), (5, "")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.without_repeated_lines(docs).collect()}
    assert got == {1: (f"{own[0]}\n{shared}", []), 2: (f"{own[1]}\nshort", [0]), 3: (f"short\n{own[2]}", [1]), 4: (None, []), 5: ("", [])}


def test_the_least_length_leaves_out_outer_punctuation(spark):
    short, long = "a" * 11 + " " + "b" * 11, "a" * 11 + " " + "b" * 12
    docs = spark.createDataFrame([(i, f"* {short}.\n-- {long}!") for i in (1, 2)], "doc_id long, text string")
    got = {r.doc_id: r.removed_lines for r in lines.without_repeated_lines(docs).collect()}
    assert got == {1: [], 2: [1]}


def test_numbers_count_in_lines(spark):
    notice = "Licensed under CC BY-NC 4.0."
    row = "harvest of the northern valley in tons {} and {}"
    docs = [f"{notice}\n{row.format(1200 + i, 7)}\n{row.format(55, 3 * i)}" for i in range(12)]
    got = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in got} == {i: [0] if i else [] for i in range(12)}


def test_crowded_lines_are_all_linked(spark):
    rng = random.Random(6)
    base = prose(rng, 20)
    variants = [base[:60] + c + base[61:] for c in "bcdfghjkmnpqrstvwxyz"]
    docs = spark.createDataFrame(list(enumerate(variants)), "doc_id long, text string")
    assert sum(r.text != "" for r in lines.without_repeated_lines(docs).collect()) == 1


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_round_trip(spark, scratch_dir, compression):
    same = "<p>" + "é" * 80
    pages = [(1, "http://a.example/\r\nx%0A", "tiny"), (2, None, same), (3, "http://b.example/", same), (4, "c", None), (5, "d", "tiny")]
    path = str(scratch_dir / "archives")
    warc.write_archives(warc.crawl_records(spark.createDataFrame(pages, "page_id long, url string, html string")), path, compression)
    assert {p.name.partition(".")[2] for p in Path(path).glob("[!._]*")} == {"warc.gz" if compression == "gzip" else "warc"}
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == 5
    for page_id, url, html in pages:
        row, payload = got[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (row.target_uri, row.payload_bytes, row.payload_digest) == (url, len(payload), "sha256:" + hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", "<urn:page:2>", None) if page_id == 3 else ("response", None, payload))
    heads = warc.read_archives(spark, path, "record_id string, record_type string").where("record_type = 'revisit'")
    assert [r.record_id for r in heads.collect()] == ["<urn:page:3>"]


def test_licenses(spark):
    texts = ["Released under the MIT License. Again: MIT-license", "GNU General Public License, version 3", "CC BY-NC 4.0", None, "nothing here"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.license_labels(rows).orderBy("doc_id").collect()]
    assert got == [(8, 2, 3, 6, "mit", "mit"), (6, 1, 0, 0, "gpl", "gpl,gpl-3.0"), (5, 1, 0, 0, "cc-by", "cc-by,cc-by-nc-4.0"),
                   (0, 0, None, None, "", ""), (2, 0, None, None, "", "")]
    assert len(licenses.signatures()) > 200


def expansions(expression: str) -> list[str]:
    """Every text that an expression of groups, alternatives, ``?`` and letter classes matches."""
    at = 0

    def alternatives() -> list[str]:
        nonlocal at
        done, now = [], [""]
        while at < len(expression) and expression[at] != ")":
            sign, at = expression[at], at + 1
            if sign == "|":
                done, now = done + now, [""]
                continue
            part = [sign]
            if sign == "(":
                part, at = alternatives(), at + 1
            elif sign == "[":
                end = expression.index("]", at)
                part, at = list(expression[at:end]), end + 1
            if expression[at:at + 1] == "?":
                part, at = ["", *part], at + 1
            now = [a + b for a in now for b in part]
        return done + now

    return alternatives()


def test_every_license_statement_holds_a_keyword_and_an_anchor():
    for _, keywords, expression, _, _ in licenses.signatures():
        for text in expansions(expression):
            assert any(k in text for k in keywords), (text, keywords)
            assert any(a in text for a in licenses.ANCHORS), text


def test_licenses_without_the_word_license(spark):
    texts = {"Released under GPL-3.0": "gpl-3.0", "Distributed under the terms of the MIT": "mit", "The Expat License": "mit", "PSF License": "psf-2.0",
             "It is free software; you can redistribute it and/or modify it": "gpl",
             "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licenses.license_labels(rows).orderBy("doc_id").collect()] == list(texts.values())


def test_unwanted_payloads_are_skipped():
    class Counted(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            data = super().read(size)
            self.taken += len(data)
            return data

    rows = [dict.fromkeys(warc.HEADERS) | {"record_id": str(i), "record_type": kind, "payload": b"x" * 5_000} for i, kind in enumerate(("response", "metadata", "response"))]
    stream = Counted(b"".join(warc.record_bytes(row, "2026-01-01T00:00:00Z") for row in rows))
    assert [r["record_id"] for r in warc.records(stream, {"record_type": {"metadata"}}, True)] == ["1"]
    assert stream.taken == 5_000  # one payload of three


def test_reputation_comes_from_what_pages_hold(spark):
    good, bad = "<p>" + "plain words of a page " * 9, "<p>" + "win | now | " * 20
    pages = [(f"http://{host}.example.com/{i}", bad if i < n_bad else good) for host, n_bad in (("casino", 0), ("garden", 40), ("library", 2)) for i in range(40)]
    rows = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    got = {(r.host.partition(".")[0], r.verdict) for r in urls.judged_urls(rows, rules=()).collect()}
    assert got == {("casino", "allow"), ("garden", "block"), ("library", "allow")}


def test_chance_above_equals_the_binomial_sum(spark):
    # For whole a and b, a beta value exceeds x as often as a + b - 1 draws of chance x give fewer than a hits.
    pairs = [(1, 1), (1, 30), (3, 4), (12, 30), (90, 200), (400, 800), (25, 1)]
    rows = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "a double, b double")
    for a, b, chance in rows.select("a", "b", urls.chance_above(0.3, F.col("a"), F.col("b"))).collect():
        n = int(a + b) - 1
        assert chance == pytest.approx(float(sum(math.comb(n, k) * Fraction(3, 10) ** k * Fraction(7, 10) ** (n - k) for k in range(int(a)))), abs=2e-3), (a, b)


def test_url_rules_and_reputation(spark):
    cases = {"https://A.Example.net/en/1?x": "allow", "http://x.net/": "block", "http://example.com/de/1": "block", "http://sub.org/fr/": "allow", None: "allow", "no scheme": "allow"}
    rows = [(i, u, None) for i, u in enumerate(cases)] + [(100 + i, f"http://market.example.com/en/{i}", "win | now | " * 9) for i in range(60)]
    got = {r.page_id: r.verdict for r in urls.judged_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert got[100] == "block"


def test_repeated_words_and_line_rules(spark):
    good = "\n".join(prose(random.Random(i), 40) + "." for i in range(3))
    noise = " ".join(f"{w}%%%" for w in good.split())
    rows = spark.createDataFrame([(1, good), (2, noise), (3, "a b c d a b c"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in cleaning.cleaned(rows).collect()}
    assert (got[1].kept, got[2].kept, got[3].n_repeat_words, got[4].n_words) == (True, False, 6, 0)


def test_phrases_of_page_furniture_are_whole_words(spark):
    cases = {"The catalog in the hall was small and green.": True, "Please log in to continue.": False}
    rows = spark.createDataFrame([(t,) for t in cases], "line string").select("line", cleaning.line_passes(F.col("line"))).collect()
    assert dict(map(tuple, rows)) == cases


@pytest.mark.parametrize("score, label", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_classifiers_on_held_out_rows(spark, score, label):
    rng = random.Random(8)
    rows = [(i, prose(rng, 60) + (" wretched swine" if i % 2 else ""), i % 2) for i in range(400)] + [(400, None, None), (401, "", None)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    got = score(table.select("doc_id", "text"), table.select("doc_id", label)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert len(held) > 40 and sum(r.predicted == r.doc_id % 2 for r in held) >= 0.9 * len(held)


def test_empty_tables(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    warc.write_archives(warc.crawl_records(pages), str(scratch_dir / "none"))
    for result in (near_duplicates.near_duplicates(docs), packing.pack_documents(docs), decontamination.benchmark_matches(docs, items),
                   lines.without_repeated_lines(docs), licenses.license_labels(docs), urls.judged_urls(pages), cleaning.cleaned(docs),
                   toxicity.toxicity_scores(docs, labels), quality.quality_scores(docs, labels), warc.read_archives(spark, str(scratch_dir / "none"))):
        assert result.count() == 0
