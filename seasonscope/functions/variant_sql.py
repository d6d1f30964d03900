"""The typed variant accessors of ``variant`` as SQL text.

Record-level expressions are large (twenty fields, nine rules, nested arrays).
Writing them as SQL text and parsing each column once keeps plan building
fast; the resulting expressions are the same built-in functions.
"""


def field(v: str, name: str) -> str:
    return f"variant_get({v}, '$.{name}', 'variant')"


def is_integer(v: str) -> str:
    return f"coalesce(schema_of_variant({v}) = 'BIGINT', false)"


def is_object(v: str) -> str:
    return f"coalesce(startswith(schema_of_variant({v}), 'OBJECT'), false)"


def as_long(v: str) -> str:
    return f"CASE WHEN {is_integer(v)} THEN try_variant_get({v}, '$', 'bigint') END"


def as_int(v: str) -> str:
    return f"CASE WHEN {is_integer(v)} THEN try_variant_get({v}, '$', 'int') END"


def as_string(v: str) -> str:
    return f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') END"


def as_boolean_int(v: str) -> str:
    return (f"CASE WHEN schema_of_variant({v}) = 'BOOLEAN' "
            f"THEN CAST(variant_get({v}, '$', 'boolean') AS INT) END")


def as_number(v: str) -> str:
    t = f"schema_of_variant({v})"
    return (f"CASE WHEN startswith({t}, 'DECIMAL') OR {t} IN ('BIGINT', 'DOUBLE', 'FLOAT', 'STRING') "
            f"THEN try_variant_get({v}, '$', 'double') END")


def as_array(v: str) -> str:
    return f"try_variant_get({v}, '$', 'array<variant>')"


def json_text(v: str, default: str) -> str:
    return f"coalesce(to_json({v}), '{default}')"
