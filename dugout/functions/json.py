"""Typed field extraction from parsed JSON (VARIANT) values.

Records are parsed once into Spark's VARIANT type and read field by field with
a JSON path.  Variant casts are lenient (``true`` or ``1.5`` read as a bigint
give 1), so integers go through their text: a JSON integer (either sign) or a
string of decimal digits counts, anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout.functions.numbers import parse_decimal_int, parse_signed_int


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_path(dotted: str) -> str:
    """JSON path for a dotted field name: 'league.id' -> '$.league.id'."""
    return "$." + dotted


def json_text(value: Column | str, dotted: str) -> Column:
    """The field as text: strings exactly, numbers as their decimal text."""
    return F.try_variant_get(_col(value), json_path(dotted), "string")


def json_int(value: Column | str, dotted: str) -> Column:
    """The field as bigint when it is a JSON integer or a string of decimal digits, else null."""
    leaf = F.variant_get(_col(value), json_path(dotted), "variant")
    text = json_text(value, dotted)
    return F.when(F.schema_of_variant(leaf) == "STRING", parse_decimal_int(text)).otherwise(parse_signed_int(text))


def json_bool(value: Column | str, dotted: str) -> Column:
    """The field as boolean when it is a JSON boolean, else null."""
    v = F.variant_get(_col(value), json_path(dotted), "variant")
    return F.when(F.schema_of_variant(v) == "BOOLEAN", v.try_cast("boolean"))


def json_double(value: Column | str, dotted: str) -> Column:
    """The field as double when it is a JSON number, else null."""
    v = F.variant_get(_col(value), json_path(dotted), "variant")
    kind = F.schema_of_variant(v)
    return F.when(
        kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"),
        v.try_cast("double"),
    )


def json_kind(value: Column | str) -> Column:
    """JSON kind of a variant: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    kind = F.schema_of_variant(_col(value))
    return (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.isNotNull(), "number")
    )


def extract(value: Column | str, dotted: str, dtype: str) -> Column:
    """Read one field of a parsed record as the given raw type."""
    if dtype == "bigint":
        return json_int(value, dotted)
    if dtype == "boolean":
        return json_bool(value, dotted)
    if dtype == "double":
        return json_double(value, dotted)
    if dtype == "string":
        return json_text(value, dotted)
    raise ValueError(f"unsupported raw type {dtype!r}")
