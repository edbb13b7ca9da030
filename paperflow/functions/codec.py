"""JSON codec of the paper record: ASCII JSON out, strictly typed decoding in.

Decoding parses each message once into a VARIANT and checks the JSON type of every
record member, so a quoted number, a string where a list belongs or a number that
does not fit 32 bits is caught instead of being silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperflow.functions.text import UNICODE_SPACE
from paperflow.schemas import PAPER_FIELDS

# Writer options: nulls are written, characters above 127 become \\uXXXX escapes.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# JSON types each record member accepts, as reported by schema_of_variant.
_ACCEPTED = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "int": ["BIGINT"],
    "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
}


def encode(columns: list[Column]) -> Column:
    """One ASCII JSON object holding the given (aliased) columns, nulls included."""
    return F.to_json(F.struct(*columns), JSON_WRITE_OPTIONS)


def parse(raw: Column) -> Column:
    """The message text as a VARIANT; null when it is not one valid JSON value.

    The parser stops at the end of the first value and would accept any text after it.  Text
    that is valid both as the only element of an array and as the only member of an object
    is exactly one value.
    """
    element = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), raw, F.lit("}")))
    return F.when(element.isNotNull(), F.try_variant_get(member, "$.v", "variant"))


# Valid JSON text whose first non-blank character opens an object is one JSON object.
OBJECT_START = r"^[ \t\n\r]*\{"


def is_object(variant: Column, raw: Column) -> Column:
    """True when the text parsed and its top-level value is an object."""
    return variant.isNotNull() & F.coalesce(raw.rlike(OBJECT_START), F.lit(False))


def member_kinds(variant: Column) -> list[Column]:
    """The JSON type name of every record member (null when the member is missing)."""
    return [F.schema_of_variant(F.variant_get(variant, f"$.{name}", "variant")).alias(f"_k_{name}")
            for name, _ in PAPER_FIELDS]


def _kind_ok(name: str, dtype, variant: Column) -> Column:
    kind = F.col(f"_k_{name}")
    simple = dtype.simpleString()
    if simple == "int":
        as_long = F.try_variant_get(variant, f"$.{name}", "bigint")
        return kind.isNull() | (kind == "VOID") | ((kind == "BIGINT") & as_long.between(INT_MIN, INT_MAX))
    return kind.isNull() | (kind == "VOID") | kind.isin(_ACCEPTED[simple])


def typed_members(variant: Column) -> tuple[list[Column], Column]:
    """Decoded record fields and a 'some member is mistyped' flag.

    Needs the ``_k_<name>`` columns of :func:`member_kinds` next to ``variant``.
    """
    values, bad = [], F.lit(False)
    for name, dtype in PAPER_FIELDS:
        ok = _kind_ok(name, dtype, variant)
        values.append(F.when(ok, F.try_variant_get(variant, f"$.{name}", dtype.simpleString())).alias(name))
        bad = bad | ~ok
    return values, bad


def repaired_members(variant: Column, message_key: Column) -> tuple[list[Column], Column]:
    """Record fields with known producer faults put right, and a 'some member is still faulty' flag.

    Digits sent as text become the integer, a list of categories sent as one text is split at its
    commas, the label 'Other' in place of a list is an empty list, and a record without a key takes
    ``message_key``.  Needs the same columns as :func:`typed_members`.
    """
    values, bad = [], F.lit(False)
    for name, dtype in PAPER_FIELDS:
        simple = dtype.simpleString()
        sent = F.when(F.col(f"_k_{name}") == "STRING", F.try_variant_get(variant, f"$.{name}", "string"))
        mended = F.lit(None).cast(dtype)
        if simple == "int":
            mended = F.when(sent.rlike(r"^[+-]?[0-9]+\z"), sent.try_cast("int"))
        elif name == "categories":
            parts = F.transform(F.split(sent, ","), lambda p: F.regexp_replace(p, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+\\z", ""))
            mended = F.array_remove(parts, "")
        elif name == "human_readable_categories":
            mended = F.when(sent == "Other", F.array().cast(dtype))
        ok = _kind_ok(name, dtype, variant)
        value = F.coalesce(mended, F.when(ok, F.try_variant_get(variant, f"$.{name}", simple)))
        if name == "key":
            value = F.when(ok, F.coalesce(F.nullif(value, F.lit("")), F.nullif(F.try_validate_utf8(message_key), F.lit(""))))
            bad = bad | value.isNull()
        values.append(value.alias(name))
        bad = bad | ~(ok | mended.isNotNull())
    return values, bad
