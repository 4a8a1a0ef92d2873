"""Personal data in text: well-formed identifiers, and others found by their contexts.

E-mail addresses, IP addresses, card and phone numbers in their usual forms are found by
patterns of characters. They serve as seeds: the words around them ("call me on ...")
become lexical patterns, and other strings of a like shape in the same surroundings are
candidates for identifiers in unusual forms. Patterns and strings form a graph. A pattern
is trusted by the share of its strings that are known identifiers, a string by the trusted
patterns it is found in; both are scored in turns, so that newly trusted strings lend
weight to further patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.hotkeys import join_unique
from quotelake.llm.scratch import broadcast_if_small, materialize

KINDS = ("email", "ip", "card", "phone")
#: Strings of a pattern that must be known identifiers: how many different ones, and their share.
LEAST_SEEDS = 5
LEAST_TRUST = 0.8
ROUNDS = 3

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile("[^0-9]+")

# Shapes of identifiers in unusual forms, by the kinds that they may belong to.
_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ()./-]{0,2}[0-9]){5,18}(?![0-9])")
_UNDOTTED = re.compile(r"[A-Za-z0-9-]+")
_SPELLED_AT = re.compile(r" ?[\[(](?:at|AT)[\])] ?(?=[A-Za-z0-9])")
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]+)*")
_COLONS = re.compile(r":(?:[0-9A-Fa-f]{0,4}:)+[0-9A-Fa-f]{0,4}(?![0-9A-Fa-f:])")
_HEX_END = re.compile(r"[0-9A-Fa-f]{0,4}\Z")
_CONTEXT_CHARS = 60
_WORDS = re.compile(r"\w+")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return _NO_DIGITS.sub("", text)


def _addresses(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start, end and whether the domain holds a dot, for each word@word, from left to right."""
    begin, at = 0, text.find("@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(_LOCAL))
        domain = start < at and (_DOMAIN.match(text, at + 1) or _UNDOTTED.match(text, at + 1))
        begin = at + 1
        if domain:
            dotted = "." in domain.group()
            yield start, domain.end(), dotted
            if dotted:
                begin = domain.end()
        at = text.find("@", begin)


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all well-formed identifiers, sorted by start, then kind."""
    found = [(start, 0, end) for start, end, dotted in _addresses(text) if dotted]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m.group())) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _unusual(text: str) -> Iterator[tuple[tuple[str, ...], int, int]]:
    """Strings that may be identifiers in an unusual form, with the kinds that they may be."""
    if "@" in text:
        yield from ((("email",), start, end) for start, end, dotted in _addresses(text) if not dotted)
    if "(" in text or "[" in text:
        for at in _SPELLED_AT.finditer(text):
            before = text[max(0, at.start() - _CONTEXT_CHARS):at.start()]
            if local := len(before) - len(before.rstrip(_LOCAL)):
                yield ("email",), at.start() - local, _SPELLED_DOMAIN.match(text, at.end()).end()
    if ":" in text:
        for m in _COLONS.finditer(text):
            start = m.start() - len(_HEX_END.search(text[max(0, m.start() - 4):m.start()]).group())
            yield ("ip",), start, m.end()
    for m in _NUMBER.finditer(text):
        yield ("card", "phone") if len(_digits(m.group())) >= 12 else ("phone",), m.start(), m.end()


def _surroundings(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a string: the three or two words before it, or one on each side."""
    left = [w.lower() for w in _WORDS.findall(text[max(0, start - _CONTEXT_CHARS):start])[-3:]]
    right = [w.lower() for w in _WORDS.findall(text[end:end + _CONTEXT_CHARS])[:1]]
    patterns = [" ".join(left[-n:]) + " _" for n in (3, 2) if len(left) >= n]
    return patterns + ([f"{left[-1]} _ {right[0]}"] if left and right else [])


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_USE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("known", pa.bool_()), ("patterns", pa.list_(pa.string()))])
_SCANNED = ("doc_id long, text_a long, text_b long, base array<struct<kind string, start long, end long>>, "
            "uses array<struct<kind string, start long, end long, value string, known boolean, patterns array<string>>>")


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, uses = [], []
        for scalar in batch.column("text"):
            text = scalar.as_py() or ""
            spans = identifiers(text)
            seen = []
            taken = sorted((start, end) for _, start, end in spans)
            place, reach = 0, 0
            others = sorted({(start, end, kinds) for kinds, start, end in _unusual(text)})
            for start, end, kinds in others:
                while place < len(taken) and taken[place][0] < end:
                    reach = max(reach, taken[place][1])
                    place += 1
                if reach <= start:  # apart from all well-formed ones and from earlier candidates
                    seen += [(kind, start, end, False) for kind in kinds]
                    reach = end
            seen += [(*span, True) for span in spans]
            base.append([dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans])
            uses.append([{"kind": kind, "start": start, "end": end, "value": _digits(text[start:end]) if kind in ("card", "phone") else text[start:end].lower(),
                          "known": known, "patterns": _surroundings(text, start, end)} for kind, start, end, known in seen])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_a"), batch.column("text_b"), pa.array(base, pa.list_(_SPAN)), pa.array(uses, pa.list_(_USE))],
                                         ["doc_id", "text_a", "text_b", "base", "uses"])


def trusted_patterns(uses: DataFrame) -> DataFrame:
    """(kind, pattern, trust) of the patterns that mark identifiers, from their ``uses``.

    ``uses`` (kind, pattern, value, known) lists which strings occur in which pattern. A
    pattern's trust is the summed trust of its different strings, divided by one more than
    their number; known identifiers count as 1. A pattern needs ``LEAST_SEEDS`` known ones or
    as much trust in others. A string's trust is the chance that at least one of its trusted
    patterns is right. Both are computed ``ROUNDS`` times.
    """
    edges = materialize(uses.groupBy("kind", "pattern", "value").agg(F.max("known").cast("double").alias("known")), "edges")
    # Patterns without any known string can gain trust only through strings that others share with them.
    trust = edges.select("kind", "value", F.col("known").alias("trust")).where("trust > 0").distinct()
    patterns = None
    for _ in range(ROUNDS):
        strings = materialize(trust.join(edges.groupBy("kind", "value").agg(F.count("*").alias("places")), ["kind", "value"]), "strings")
        gained = join_unique(edges.select("kind", "pattern", "value"), strings, ["kind", "value"], "places").groupBy("kind", "pattern").agg(F.sum("trust").alias("gained"))
        sizes = edges.groupBy("kind", "pattern").agg(F.count("*").alias("strings"))
        patterns = materialize(gained.where(F.col("gained") >= LEAST_SEEDS).join(sizes, ["kind", "pattern"])
                               .select("kind", "pattern", (F.col("gained") / (F.col("strings") + 1)).alias("trust"), "strings")
                               .where(F.col("trust") >= LEAST_TRUST), "patterns")
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        found = join_unique(edges.where("known = 0").select("kind", "pattern", "value"), patterns, ["kind", "pattern"], "strings")
        known = edges.where("known = 1").select("kind", "value", F.lit(1.0).alias("trust")).distinct()
        trust = known.unionByName(found.groupBy("kind", "value").agg((1 - doubt).alias("trust")).join(known.select("kind", "value"), ["kind", "value"], "left_anti"))
    return patterns.select("kind", "pattern", "trust")


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every row of ``documents`` (doc_id, text).

    Returns doc_id; n_email, n_ip, n_card and n_phone, the well-formed identifiers;
    ``base``, their places; ``found``, the places of others that trusted patterns mark;
    both are arrays of (kind, start, end) in code points, end exclusive, sorted by start and
    then in the order of ``KINDS``. A string that patterns mark as both a card and a phone
    number is listed as the kind of the more trusted one. Null and empty texts hold nothing.
    Repeated rows and rows without doc_id are rows like any other. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit("second"), text).alias("text_b"))
    scanned = materialize(rows.mapInArrow(_scan, _SCANNED), "identifiers")
    places = scanned.where("size(uses) > 0").select("text_a", "text_b", F.explode("uses").alias("use")).select("text_a", "text_b", "use.*")
    placed = places.select("text_a", "text_b", "kind", "start", "end", "value", "known", F.explode("patterns").alias("pattern"))
    patterns = broadcast_if_small(materialize(trusted_patterns(placed.select("kind", "pattern", "value", "known")), "patterns"))

    best = Window.partitionBy("text_a", "text_b", "start", "end").orderBy(F.desc("trust"), F.col("kind") != "card")
    marked = (placed.where("not known").join(patterns, ["kind", "pattern"]).groupBy("text_a", "text_b", "start", "end", "kind").agg(F.max("trust").alias("trust"))
              .withColumn("place", F.row_number().over(best)).where("place = 1"))
    found = materialize(marked.groupBy("text_a", "text_b").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("marked")), "found")
    listed = F.transform(F.coalesce("marked", F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>")),
                         lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    counts = [F.size(F.array_remove(F.transform(F.col("base"), lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return (scanned.select("doc_id", "text_a", "text_b", "base", *counts).join(broadcast_if_small(found), ["text_a", "text_b"], "left")
            .select("doc_id", *[f"n_{kind}" for kind in KINDS], "base", listed.alias("found")))


def document_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all stored documents, its places written as kind:start:end.

    ``base_sha256`` is the SHA-256 of the comma-joined places of well-formed identifiers;
    ``spans`` lists them together with those found by their contexts.
    """
    order = F.array(*map(F.lit, KINDS))
    # Sorted by start, then by the order of the kinds.
    ordered = F.array_sort(F.transform(F.concat("base", "found"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["kind"].alias("kind"), s["end"].alias("end"))))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rows = personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    return rows.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"), written(ordered).alias("spans"))
