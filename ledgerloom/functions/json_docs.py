"""Reading exported JSON documents and payloads as Spark column expressions.

Each payload is parsed once into a ``VARIANT`` column; fields are then read with
``variant_get`` so that an *absent* key (SQL NULL) can be told apart from an explicit
JSON ``null`` (a variant null).  Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import MONEY

_JSON_BLANKS = " \t\r\n"
_END_MARK = "~end~"
# A number with an exponent, found where a value can begin, and the tokens that tell such
# numbers from the same characters inside a string.
_EXPONENT_VALUE = r"[:,\[]\s*-?\d+(?:\.\d+)?[eE][+-]?\d"
_TOKENS = r'(?s)("(?:[^"\\]++|\\.)*+"|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|[^"\d-]+|.)'


def plain_numbers(text: Column) -> Column:
    """JSON text whose numbers with an exponent are written out (``1e2`` as ``100``).

    The JSON parser reads other numbers as exact decimals, but these as floating point.
    Numbers that no ``decimal(38,10)`` holds stay as they are.
    """
    written_out = F.transform(
        F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(1)),
        lambda t: F.when(t.rlike(r"^-?\d.*[eE]"), F.coalesce(t.try_cast("decimal(38,10)").cast("string"), t)).otherwise(t),
    )
    return F.when(text.rlike(_EXPONENT_VALUE), F.array_join(written_out, "")).otherwise(text)


def _listed(text: Column) -> Column:
    """The text parsed as the first element of an array that a marker ends."""
    return F.try_parse_json(F.concat(F.lit("["), plain_numbers(text), F.lit(f',"{_END_MARK}"]')))


def _only_object(text: Column, listed: Column) -> Column:
    is_object_text = F.btrim(text, F.lit(_JSON_BLANKS)).startswith("{")
    alone = F.try_variant_get(listed, "$[1]", "string") == _END_MARK
    return F.when(is_object_text & alone, F.variant_get(listed, "$[0]", "variant"))


def parse_payload(text: Column) -> Column:
    """The payload as a variant, or NULL when it is not a single JSON object.

    ``try_parse_json`` alone stops after the first value and ignores the rest.  So the text
    is parsed as the first element of an array that a marker ends: anything after the
    object moves the marker or hides it.
    """
    return _only_object(text, _listed(text))


def with_payload(df, text_col: str = "doc", out: str = "_v"):
    """Add the parsed payload ``out`` and the boolean ``is_valid`` (a JSON object).

    The payload comes out of a one-element array, so that later filters on its fields read the
    parsed value.  Filters on a plain column move ahead of it and parse each text again.
    """
    parsed = df.withColumn("_listed", _listed(F.col(text_col)))
    payload = F.explode(F.array(_only_object(F.col(text_col), F.col("_listed"))))
    return parsed.select("*", payload.alias(out)).drop("_listed").withColumn("is_valid", F.col(out).isNotNull())


def _sub(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def is_absent(v: Column, path: str) -> Column:
    """True when the path does not exist in the payload."""
    return _sub(v, path).isNull()


def is_json_null(v: Column, path: str) -> Column:
    """True when the path exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(_sub(v, path)), F.lit(False))


def is_object(v: Column, path: str) -> Column:
    """True when the path holds a JSON object."""
    return F.coalesce(F.to_json(_sub(v, path)).startswith("{"), F.lit(False))


def is_array(v: Column, path: str) -> Column:
    return F.coalesce(F.to_json(_sub(v, path)).startswith("["), F.lit(False))


def text_value(v: Column, path: str) -> Column:
    """The value as text; NULL when absent or JSON null (objects give their JSON text)."""
    return F.try_variant_get(v, path, "string")


def text_or_default(v: Column, path: str, default: str = "") -> Column:
    """Text of a top-level field: ``default`` when absent, NULL when JSON null."""
    return F.when(v.isNull(), F.lit(None).cast("string")).when(is_absent(v, path), F.lit(default)).otherwise(
        text_value(v, path)
    )


def object_id(v: Column, path: str) -> Column:
    """An id as written: ``{"$oid": x}`` gives x, a string gives itself, a number its
    plain decimal text; NULL when absent, JSON null, an array or another object."""
    written = F.to_json(_sub(v, path))
    as_text = F.try_variant_get(v, path, "string")
    return (
        F.when(written.startswith("{"), F.try_variant_get(v, path + '["$oid"]', "string"))
        .when(written.startswith("["), F.lit(None).cast("string"))
        .when(written.rlike(r"^-?[0-9]+$"), written)
        .otherwise(as_text)
    )


def money_value(v: Column, path: str) -> Column:
    """An exact ``decimal(19,5)``: numbers and numeric strings; NULL for null or text."""
    return F.try_variant_get(v, path, MONEY.simpleString())


def money_or_zero(v: Column, path: str) -> Column:
    """Exact money, 0 when the key is absent, NULL when JSON null or not numeric."""
    return F.when(v.isNull(), F.lit(None).cast(MONEY)).when(is_absent(v, path), F.lit(0).cast(MONEY)).otherwise(
        money_value(v, path)
    )


def quantity_or_zero(v: Column, path: str) -> Column:
    """Integer quantity truncated toward zero (2.5 gives 2); 0 when absent."""
    exact = F.try_variant_get(v, path, "decimal(38,10)")
    return F.when(v.isNull(), F.lit(None).cast("int")).when(is_absent(v, path), F.lit(0)).otherwise(exact.try_cast("int"))


_OID_WRAPPER = r'\{"\$oid":("(?:[^"\\]|\\.)*")\}'
_DATE_WRAPPER = r'\{"\$date":"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})[^"]*"\}'


def canonical_json(v: Column) -> Column:
    """Canonical JSON text of a parsed document.

    ``to_json`` of a variant writes keys sorted at every depth, compact, with nulls
    and non-ASCII text kept.  Extended-JSON wrappers are then unwrapped: ``{"$oid": x}``
    becomes ``x`` and ``{"$date": d}`` becomes ``d`` as ``yyyy-MM-dd HH:mm:ss``
    (fraction and zone offset dropped, not converted).  The patterns only match
    unescaped quotes, so text inside string values is never rewritten.
    """
    text = F.to_json(v)
    text = F.regexp_replace(text, _OID_WRAPPER, "$1")
    return F.regexp_replace(text, _DATE_WRAPPER, '"$1 $2"')
