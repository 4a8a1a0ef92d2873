"""Software and content licenses named in texts, by ordered signature rules.

A text is reduced to lower-case words with one space between. Hundreds of expressions,
made from the table of licenses below and a few ways of citing one, are tried on it, each
only if the text holds a keyword of the rule, and none at all if the text holds no anchor.
Whatever an expression can match holds a keyword of its rule and an anchor, so both only
save work. Where detections overlap, one inside another gives way unless
its rule has the higher priority.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.cleaning import let

#: Words are runs of digits, a-z and non-ASCII characters.
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases reported at every place, whatever else is found there, and their labels.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))
#: Every match of a phrase or signature holds one of these.
ANCHORS = ("licen", "released under", "distributed under", "available under", "published under", "cc by", "cc0", "creative commons", "mit no attribution",
           "copyleft", "public domain", "all rights reserved", "redistribution and use", "is free software", "permission to use", "permission is hereby",
           "unencumbered", "software is provided as is")
#: No signature matches more words than this.
LONGEST_SIGNATURE = 24

# label | keywords of the title, one for each alternative | identifier in license tags, in words | title in prose, as an expression over words
LICENSES = """
0bsd | zero clause | 0bsd | (bsd )?zero clause (bsd )?license
afl-3.0 | academic | afl 3 0 | academic free license( version| v)? 3( 0)?
agpl-3.0 | affero | agpl 3 0( only| or later)? | gnu affero general public license( version| v)? ?3( 0)?
apache-1.1 | apache | apache 1 1 | apache (software )?license( version| v)? 1 1
apache-2.0 | apache | apache 2 0 | apache (software )?license( version| v)? 2( 0)?
artistic-2.0 | artistic | artistic 2 0 | artistic license( version| v)? 2( 0)?
blueoak-1.0.0 | blue oak | blueoak 1 0 0 | blue oak model license( 1 0 0)?
bsd-2-clause | bsd | bsd 2 clause | (bsd 2 clause|simplified bsd|freebsd) license
bsd-3-clause | bsd | bsd 3 clause | (bsd 3 clause|new bsd|revised bsd|modified bsd) license
bsd-4-clause | bsd | bsd 4 clause | (bsd 4 clause|original bsd) license
bsl-1.0 | boost | bsl 1 0 | boost software license( version| v)?( 1( 0)?)?
busl-1.1 | business source | busl 1 1 | business source license( version| v)?( 1 1)?
cc0-1.0 | cc0 | cc0 1 0 | cc0( 1 0)?( universal)?( public domain dedication)?
cc-by-3.0 | cc by/creative commons | cc by 3 0 | (cc by|creative commons attribution) 3 0( unported| international)?
cc-by-4.0 | cc by/creative commons | cc by 4 0 | (cc by|creative commons attribution) 4 0( international)?
cc-by-nc-4.0 | nc | cc by nc 4 0 | cc by nc 4 0( international)?
cc-by-nc-nd-4.0 | nd | cc by nc nd 4 0 | cc by nc nd 4 0( international)?
cc-by-nc-sa-4.0 | sa | cc by nc sa 4 0 | cc by nc sa 4 0( international)?
cc-by-nd-4.0 | nd | cc by nd 4 0 | cc by nd 4 0( international)?
cc-by-sa-3.0 | sa | cc by sa 3 0 | cc by sa 3 0( unported)?
cc-by-sa-4.0 | sa | cc by sa 4 0 | cc by sa 4 0( international)?
cc-by-nc-4.0 | noncommercial | cc by nc 4 0 | creative commons attribution noncommercial 4 0( international)?
cc-by-sa-4.0 | sharealike | cc by sa 4 0 | creative commons attribution sharealike 4 0( international)?
cddl-1.0 | common development | cddl 1 0 | common development and distribution license( version| v)?( 1( 0)?)?
cecill-2.1 | cecill | cecill 2 1 | cecill( free software)? license( agreement)?( version| v)?( 2 1)?
cpl-1.0 | common public | cpl 1 0 | common public license( version| v)?( 1( 0)?)?
ecl-2.0 | educational | ecl 2 0 | educational community license( version| v)?( 2( 0)?)?
epl-1.0 | eclipse | epl 1 0 | eclipse public license( version| v)? 1( 0)?
epl-2.0 | eclipse | epl 2 0 | eclipse public license( version| v)? 2( 0)?
eupl-1.2 | european union | eupl 1 2 | european union public licen[cs]e( version| v)?( 1 2)?
gfdl-1.3 | free documentation | gfdl 1 3( only| or later)? | gnu free documentation license( version| v)?( 1 [123])?
gpl-1.0 | general public | gpl 1 0( only| or later)? | gnu general public license( version| v) ?1( 0)?
gpl-2.0 | general public | gpl 2 0( only| or later)? | gnu general public license( version| v) ?2( 0)?
gpl-3.0 | general public | gpl 3 0( only| or later)? | gnu general public license( version| v) ?3( 0)?
isc | isc | isc | isc license
lgpl-2.1 | lesser general | lgpl 2 1( only| or later)? | gnu lesser general public license( version| v)? ?2( 1)?
lgpl-3.0 | lesser general | lgpl 3 0( only| or later)? | gnu lesser general public license( version| v)? ?3( 0)?
lppl-1.3c | latex | lppl 1 3c | latex project public license( version| v)?( 1 3c?)?
mit | mit/expat | mit | (mit|expat) (x11 )?license
mit-0 | attribution | mit 0 | mit no attribution( license)?
mpl-1.1 | mozilla | mpl 1 1 | mozilla public license( version| v)? 1 1
mpl-2.0 | mozilla | mpl 2 0 | mozilla public license( version| v)? 2( 0)?
ms-pl | microsoft | ms pl | microsoft public license
ms-rl | microsoft | ms rl | microsoft reciprocal license
mulanpsl-2.0 | mulan | mulanpsl 2 0 | mulan (permissive software|psl) license( version| v)?( 2( 0)?)?
ncsa | illinois | ncsa | university of illinois ncsa open source license
odbl-1.0 | database | odbl 1 0 | open (data commons open )?database license( version| v)?( 1( 0)?)?
ofl-1.1 | font | ofl 1 1 | (sil )?open font license( version| v)?( 1 1)?
osl-3.0 | open software | osl 3 0 | open software license( version| v)?( 3( 0)?)?
php-3.01 | php | php 3 01 | php license( version| v)?( 3 01)?
postgresql | postgresql | postgresql | postgresql licen[cs]e
psf-2.0 | python/psf | psf 2 0 | (python software foundation|psf) license( agreement)?( version| v)?( 2)?
sspl-1.0 | server side | sspl 1 0 | server side public license( version| v)?( 1( 0)?)?
unlicense | unlicense | unlicense | the unlicense
upl-1.0 | universal permissive | upl 1 0 | universal permissive license( version| v)?( 1( 0)?)?
w3c | w3c | w3c | w3c software( and document)?( notice and)? license
wtfpl | what | wtfpl | do what the fuck you want to public license
zlib | zlib | zlib | (zlib|zlib libpng) license
zpl-2.1 | zope | zpl 2 1 | zope public license( version| v)?( 2 1)?
"""

# Sentences that identify a license text itself: label | keyword | expression
SENTENCES = """
apache-2.0 | compliance | you may not use this file except in compliance with the license
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
cc-by | attribution | creative commons attribution( license)?
copyleft | copyleft | copyleft( all wrongs reserved)?
gpl | free software | (this|it) is free software you can redistribute it and or modify it
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software
proprietary | rights reserved | all rights reserved
public-domain | public domain | (released |dedicated )?(in|into|to) the public domain
unlicense | unencumbered | this is free and unencumbered software released into the public domain
zlib | warranty | this software is provided as is without any express or implied warranty
"""

# How a license is cited: expression, whether the identifier's first word is its keyword
# (else the license's own), the rule's priority and how sure the citation is.
_GRANTED = "(licensed|released|distributed|available|published) under (the )?(terms of )?(the )?"
CITATIONS = (("spdx license identifier ({tag})", True, 3, 1.0), (_GRANTED + "({tag})( license)?", True, 2, 0.9),
             (_GRANTED + "({title})", False, 2, 0.9), ("({title})", False, 1, 0.7), ("license ({tag})", True, 1, 0.6))


def signatures() -> list[tuple[str, list[str], str, int, float]]:
    """(label, keywords, expression over words, priority, certainty) of every rule, in order."""
    licenses, sentences = ([line.split(" | ") for line in table.strip().splitlines()] for table in (LICENSES, SENTENCES))
    return [(label, tag.split()[:1] if by_tag else keywords.split("/"), form.format(tag=tag, title=title), priority, sure)
            for label, keywords, tag, title in licenses for form, by_tag, priority, sure in CITATIONS
            ] + [(label, [keyword], text, 2, 0.8) for label, keyword, text in sentences]


def plain_words(text: Column) -> Column:
    """The text's words in lower case (A-Z only), each between single spaces; empty without words."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.btrim(F.regexp_replace(lower, NOT_WORDS, " "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def places(words: Column, expression: Column) -> Column:
    """First and last word number of every match of ``expression`` in spaced ``words``.

    Each match is put between two marks, so that one pass over the words finds them all.
    """
    marked = F.regexp_replace(words, F.concat(F.lit("(?<= )("), expression, F.lit(")(?= )")), F.lit("\x01$1\x02"))

    def numbered(found: Column, is_marked) -> Column:
        return F.filter(F.transform(found, lambda w, i: F.when(is_marked(w), i)), lambda i: i.isNotNull())

    return let(F.split(F.btrim(marked, F.lit(" ")), " "), lambda found: F.zip_with(
        numbered(found, lambda w: w.startswith("\x01")), numbered(found, lambda w: w.endswith("\x02")),
        lambda a, b: F.struct(a.alias("first_word"), b.alias("last_word"))))


def _unsuppressed(found: Column, rules: Column) -> Column:
    """Detections, ordered by place, that no other one overrules.

    One inside another gives way unless its priority is higher; then the outer one does.
    Matches of one rule never overlap and are short, which bounds how far apart in the
    order two detections can be that overlap.
    """
    reach = F.size(rules) * LONGEST_SIGNATURE

    def inside(a: Column, b: Column) -> Column:
        return (a["from"] >= b["from"]) & (a["to"] <= b["to"])

    def overruled(d: Column, by: Column) -> Column:
        higher, same = by["priority"] > d["priority"], by["priority"] == d["priority"]
        larger = (by["to"] - by["from"]) > (d["to"] - d["from"])
        earlier = (by["to"] - by["from"] == d["to"] - d["from"]) & (by["rule"] < d["rule"])
        return (inside(d, by) & (higher | (same & (larger | earlier)))) | (inside(by, d) & higher)

    return F.filter(found, lambda d, i: ~F.exists(
        F.slice(found, F.greatest(F.lit(1), i + 1 - reach), 2 * reach + 1), lambda by: overruled(d, by)))


def license_detections(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, phrases, detections) for every row of ``documents`` (doc_id, text).

    ``phrases`` lists each place of the fixed phrases, ``detections`` what the signature
    rules leave after suppression; both hold label, first and last word (from 0), and
    detections the certainty of their rule. A null or empty text has no words and neither.
    Repeated rows are scanned alike, other columns are ignored.
    """
    rules = F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip((i, *rule), ("rule", "label", "keywords", "text", "priority", "sure"), strict=True)))
                      for i, rule in enumerate(signatures())))
    words = F.col("words")
    rows = documents.select("doc_id", plain_words(F.col("text")).alias("words"))
    rows = rows.select("doc_id", "words", F.greatest(F.lit(0), F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"))
    relevant = F.lit(False)
    for anchor in ANCHORS:
        relevant = relevant | words.contains(anchor)

    def phrase_places(text: str, label: str) -> Column:
        return F.transform(places(words, F.lit(text)), lambda p: F.struct(F.lit(label).alias("label"), p["first_word"].alias("first_word"), p["last_word"].alias("last_word")))

    phrases = F.flatten(F.array(*(phrase_places(*phrase) for phrase in PHRASES)))

    def detect(tried: Column) -> Column:
        found = F.flatten(F.transform(tried, lambda r: F.transform(places(words, r["text"]), lambda p: F.struct(
            p["first_word"].alias("from"), p["last_word"].alias("to"), r["priority"].alias("priority"), r["rule"].alias("rule"), r["label"].alias("label"), r["sure"].alias("sure")))))
        return let(F.array_sort(found), lambda ordered: _unsuppressed(ordered, tried))

    detections = let(F.filter(rules, lambda r: F.exists(r["keywords"], words.contains)), detect)
    return rows.select("doc_id", "n_words", F.when(relevant, phrases).otherwise(F.array()).alias("phrases"), F.when(relevant, F.transform(detections, lambda d: F.struct(
        d["label"].alias("label"), d["from"].alias("first_word"), d["to"].alias("last_word"), d["sure"].alias("sure")))).otherwise(F.array()).alias("detections"))


def license_labels(documents: DataFrame) -> DataFrame:
    """One row per document: its words, the places of the fixed phrases, and all labels found.

    ``score`` is the certainty of the surest detection, 0 without any.
    """
    found = license_detections(documents)
    labels = lambda *of: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(a, lambda d: d["label"]) for a in of)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first_word"])).cast("long").alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["first_word"])).cast("long").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.col("phrases"), F.col("detections")).alias("labels"),
        F.greatest(F.lit(0.0), F.coalesce(F.array_max(F.transform("detections", lambda d: d["sure"])), F.lit(0.0)),
                   F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses named in all stored documents."""
    return license_labels(spark.read.parquet(f"{tables}/documents.parquet"))
