"""Strict JSON reading with Spark's VARIANT type.

``from_json`` is lenient: it turns any token into text for a string field,
accepts trailing content after the first value and cannot tell a missing key
from a JSON null.  The change feed needs all of these distinctions, so the
text is parsed once into a VARIANT, which keeps each value's JSON type, and
fields are read from it by path.  Everything stays inside Spark's own
expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# End marker appended after the value, inside a JSON array, to detect trailing
# content: the text holds exactly one JSON value only when the array parses to
# two elements and the second is this marker.  It is written with JSON escapes.
_END_MARK_JSON = "\\u0001\\u0002end-of-value\\u0002\\u0001"
_END_MARK = "\u0001\u0002end-of-value\u0002\u0001"

# JSON's insignificant white space.
JSON_SPACE = " \t\n\r"


def _wrap(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"' + _END_MARK_JSON + '"]')))


def _whole(wrapped: Column) -> Column:
    return (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK)) & \
        F.variant_get(wrapped, "$[2]", "variant").isNull()


def parse_one(text: Column) -> Column:
    """A VARIANT array ``[value, marker]`` when ``text`` is exactly one JSON value.

    Read the value itself at path ``$[0]``.  Returns null for null, empty,
    truncated or otherwise invalid text and for text with anything after its
    first value (such as two envelopes in one record).  The expression refers
    to the parse more than once; use :func:`with_parsed` to parse each row once.
    """
    wrapped = _wrap(text)
    return F.when(_whole(wrapped), wrapped)


def with_parsed(df: DataFrame, text: Column, out: str, only_objects: bool = True) -> DataFrame:
    """Add ``out``: the :func:`parse_one` value of ``text``, computed once per row.

    The text is parsed in a projection and the checked value handed on by a
    one-element ``explode``.  Predicates on fields read from it cannot be
    pushed below a generator, so the optimizer cannot inline the parse into
    each of them: the text is parsed once per row however many fields and
    checks read it.  ``only_objects`` skips the parse for text that cannot be
    an object.
    """
    raw = f"{out}__raw"
    wrapped = _wrap(text)
    if only_objects:
        wrapped = F.when(starts_object(text), wrapped)
    keep = [F.col(c) for c in df.columns]
    staged = df.select(*keep, wrapped.alias(raw))
    w = F.col(raw)
    return staged.select(*keep, F.explode(F.array(F.when(_whole(w), w))).alias(out))


def materialize(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns computed once per row, behind a generator.

    Downstream filters and projections read them as plain columns; the
    optimizer cannot copy their (costly) definitions into each predicate.
    """
    row = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def starts_object(text: Column) -> Column:
    """True when the first non-blank character is ``{`` (cheap object test for valid JSON)."""
    return F.startswith(F.ltrim(text, F.lit(JSON_SPACE)), F.lit("{"))


def blank(text: Column) -> Column:
    """Null, empty or only JSON white space."""
    return text.isNull() | (F.length(F.trim(text, F.lit(JSON_SPACE))) == 0)


def kind(v: Column, path: str) -> Column:
    """JSON type name at ``path``: BIGINT, STRING, VOID (JSON null), OBJECT<..>, ...; null if absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_absent(k: Column) -> Column:
    """Absent or JSON null."""
    return k.isNull() | (k == F.lit("VOID"))


def is_object(k: Column) -> Column:
    """The kind is a JSON object."""
    return F.coalesce(F.startswith(k, F.lit("OBJECT<")), F.lit(False))


def is_string(k: Column) -> Column:
    """The kind is a JSON string."""
    return F.coalesce(k == F.lit("STRING"), F.lit(False))


def is_integer(k: Column) -> Column:
    """A JSON integer within 64 bits (larger integers parse as DECIMAL)."""
    return F.coalesce(k == F.lit("BIGINT"), F.lit(False))


def int32(v: Column, path: str, k: Column) -> Column:
    """The value at ``path`` when it is a JSON integer within signed 32 bits, else null."""
    return F.when(is_integer(k), F.try_variant_get(v, path, "int"))


def int64(v: Column, path: str, k: Column) -> Column:
    """The value at ``path`` when it is a JSON integer within 64 bits, else null."""
    return F.when(is_integer(k), F.try_variant_get(v, path, "bigint"))


def string(v: Column, path: str, k: Column) -> Column:
    """The value at ``path`` when it is a JSON string (exact text), else null."""
    return F.when(is_string(k), F.variant_get(v, path, "string"))


def object_keys(v: Column, path: str) -> Column:
    """Keys of the object at ``path`` (null when it is not an object)."""
    return F.map_keys(F.try_variant_get(v, path, "map<string,variant>"))
