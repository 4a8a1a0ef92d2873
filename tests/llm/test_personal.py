"""Identifiers against plain expressions, and others found by their surroundings.

All addresses and numbers here are made up for these tests.
"""

import random
import re

from quotelake.llm.personal import identifiers, personal_data

EXPRESSIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_identifiers(text):
    kinds = list(EXPRESSIONS)
    found = [(m.start(), kinds.index(k), m.end()) for k, e in EXPRESSIONS.items() for m in re.finditer(e, text) if passes(k, m.group())]
    return [(kinds[k], start, end) for start, k, end in sorted(found)]


def test_equals_plain_expressions_on_random_text():
    pick = random.Random(5)
    for signs in ("a@.-_b1", "12.5@ ", "+1 ()-.234", "0123456789 -", "é字4 -+.@a1"):
        for _ in range(5_000):
            text = "".join(pick.choices(signs, k=pick.randint(0, 30)))
            assert identifiers(text) == plain_identifiers(text), text


def spans(row):
    return [tuple(s) for s in row["base"]], [tuple(s) for s in row["found"]]


def test_contexts_reveal_unusual_forms(spark):
    pick = random.Random(6)
    said = ["Call me on", "You can ring", "My phone is"]
    texts = [f"Good day {i}. {said[i % 3]} +49 {pick.randint(100, 999)} {pick.randint(100_000, 999_999)} please" for i in range(60)]
    texts += [f"Good day. {s} 0170 123456 please" for s in said]
    texts += ["The order number is 0170 987654 today", "The order number is 47 11 22 33 today", "Write to me: someone (at) example (dot) org"]
    texts += [f"Write to me: name{i}@example.org" for i in range(30)]
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [spans(r)[0] for r in rows] == [plain_identifiers(t) for t in texts]
    revealed = {r["doc_id"]: [texts[r["doc_id"]][start:end] for _, start, end in spans(r)[1]] for r in rows if r["found"]}
    assert revealed == {60: ["0170 123456"], 61: ["0170 123456"], 62: ["0170 123456"], 65: ["someone (at) example (dot) org"]}


def test_odd_rows(spark):
    long_text = "word " * 100_000 + "a.b@example.org"
    rows = [(1, None), (2, ""), (None, "a@b.cd"), (3, "a@b.cd"), (3, "a@b.cd"), (4, long_text), (5, "1" * 3_000), (6, "(at)" * 20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as base", "'x' as uses", "1 as start", "'x' as kind")
    found = sorted(((r["doc_id"] or 0, r["n_email"], spans(r)[0]) for r in personal_data(documents).collect()))
    assert found == sorted((i or 0, int("@" in (t or "")), plain_identifiers(t or "")) for i, t in rows)
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
