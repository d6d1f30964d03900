"""Typed access to JSON values held as Spark variants.

A record is parsed once into a ``VARIANT``. Fields are then read by path without
parsing the text again. A field that is absent is SQL NULL, a field present
with JSON null is a variant null, and ``schema_of_variant`` tells the JSON type
apart (an integer is ``BIGINT``, a number with a fraction ``DECIMAL``/``DOUBLE``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(v: Column, name: str) -> Column:
    """The variant at top-level key ``name``; SQL NULL when the key is absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    """JSON type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(v)


def is_present_null(v: Column) -> Column:
    """True when the value exists and is JSON null."""
    return v.isNotNull() & F.is_variant_null(v)


def is_integer(v: Column) -> Column:
    """True when the value is a JSON integer."""
    return F.coalesce(json_type(v) == F.lit("BIGINT"), F.lit(False))


def as_long(v: Column) -> Column:
    """The integer value, NULL when absent, null or not an integer."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_int(v: Column) -> Column:
    return F.when(is_integer(v), F.try_variant_get(v, "$", "int"))


def as_string(v: Column) -> Column:
    """The text of a JSON string, NULL for any other type."""
    return F.when(json_type(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def as_boolean_int(v: Column) -> Column:
    """1 for true, 0 for false, NULL otherwise."""
    return F.when(json_type(v) == F.lit("BOOLEAN"), F.variant_get(v, "$", "boolean").cast("int"))


def as_number(v: Column) -> Column:
    """A JSON number, or a string holding a number, as a double."""
    t = json_type(v)
    numeric = t.startswith("DECIMAL") | t.isin("BIGINT", "DOUBLE", "FLOAT", "STRING")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for other types."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def json_text(v: Column, default: str) -> Column:
    """The value as JSON text; ``default`` when the key is absent."""
    return F.coalesce(F.to_json(v), F.lit(default))
