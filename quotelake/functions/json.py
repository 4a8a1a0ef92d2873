"""Strict JSON decoding and null-keeping JSON encoding of whole columns.

Decoding runs inside the JVM; nothing is parsed row by row in Python. Each text is parsed
once, into a VARIANT, from which typed fields are read. A record decodes only when it is
valid UTF-8, a single JSON object, and every present field has its declared type: numbers
for doubles, integers for longs, strings for strings. Absent fields and explicit nulls give
NULL, unknown fields are ignored. Quoted numbers, a bare ``NaN``, truncated text and
non-objects are rejected with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REASON = "reject_reason"
NULL_VALUE, INVALID_UTF8, NO_OBJECT = "null value", "invalid utf-8", "not a json object"
_DECODED = "_decoded"


def with_document(df: DataFrame, text: Column, name: str = "_doc") -> DataFrame:
    """``df`` with column ``name``, the VARIANT of a text that is one JSON value, else NULL.

    Parsers stop at the end of the first value. The text is therefore framed as the first
    element of an array whose second is the text's own hash: a text with anything after its
    value no longer parses to that array. The column is made by a generator, which filters
    and projections are not pushed through, so a text is parsed once however often the
    document is used.
    """
    seal = F.xxhash64(text)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    alone = F.transform(F.array(framed), lambda f: F.when(F.try_variant_get(f, "$[1]", "bigint") == seal, F.try_variant_get(f, "$[0]", "variant")))
    return df.select("*", F.explode_outer(alone).alias(name))


def decode_json(df: DataFrame, text: str, schema: T.StructType, parsed: str = "_parsed") -> DataFrame:
    """Append the fields of ``schema`` decoded from column ``text``, plus ``reject_reason``.

    ``text`` may be BINARY (message bytes) or STRING. ``reject_reason`` is NULL for a
    record that decodes and a short text otherwise; the decoded fields of a rejected
    record are NULL. The caller splits the two outcomes with a filter on the reason.
    """
    raw = F.col(text)
    as_text = raw.cast("string") if isinstance(df.schema[text].dataType, T.BinaryType) else raw
    doc = F.col(parsed)
    read = [is_json_object(doc).alias("object")]
    for f in schema.fields:  # each field is looked up twice, however often its kind is compared below
        read.append(F.schema_of_variant(json_value(doc, f"$.{f.name}")).alias(f"{f.name} kind"))
        read.append(F.try_variant_get(doc, f"$.{f.name}", f.dataType.simpleString()).alias(f.name))
    found = F.col(_DECODED)
    reason = (
        F.when(raw.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(as_text), F.lit(INVALID_UTF8))
        .when(~found["object"], F.lit(NO_OBJECT))
    )
    for f in schema.fields:
        expected, fits = _KINDS[type(f.dataType)]
        kind = found[f"{f.name} kind"]
        reason = reason.when((kind != "VOID") & ~fits(kind), F.lit(f"{f.name} is not {expected}"))
    out = with_document(df, as_text, parsed).select(*df.columns, F.explode_outer(F.array(F.struct(*read))).alias(_DECODED))
    return out.select(*df.columns, reason.alias(REASON), *[F.when(reason.isNull(), found[f.name]).alias(f.name) for f in schema.fields])


def encode_json(fields: list[str]) -> Column:
    """UTF-8 JSON bytes of one object holding ``fields``, with JSON null for NULL values.

    ``to_json`` drops NULL fields by default; ``ignoreNullFields=false`` keeps them.
    Doubles are written in their shortest round-trip form.
    """
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("FLOAT", "DOUBLE")


def _is_integer(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS)


def is_number(kind: Column) -> Column:
    """Whether a VARIANT's kind, as ``schema_of_variant`` names it, is a JSON number."""
    return kind.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | kind.startswith("DECIMAL")


# What a declared field must hold: its name in a reason, and the test of the value's kind.
_KINDS = {
    T.StringType: ("a string", lambda kind: kind == "STRING"),
    T.LongType: ("an integer", _is_integer),
    T.DoubleType: ("a number", is_number),
}


def json_value(doc: Column, path: str) -> Column:
    """The VARIANT found at ``path`` in a parsed document, NULL when absent."""
    return F.try_variant_get(doc, path, "variant")


def json_number(value: Column, integer: bool = False) -> Column:
    """A JSON number held in a VARIANT as DOUBLE (or BIGINT when ``integer``).

    Anything else (strings, including quoted numbers, objects, arrays, JSON null, or a
    fraction where an integer is wanted) gives NULL rather than a cast.
    """
    kind = F.schema_of_variant(value)
    return F.when(_is_integer(kind) if integer else is_number(kind), F.try_variant_get(value, "$", "bigint" if integer else "double"))


def is_json_object(value: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
