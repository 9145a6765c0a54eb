"""Column functions over VARIANT values parsed from landed JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT; SQL NULL when absent or not reachable."""
    return F.try_variant_get(v, path, "variant")


def type_of(v: Column) -> Column:
    """JSON type name of a VARIANT: OBJECT, ARRAY, STRING, VOID (JSON null), a
    numeric type name, BOOLEAN; NULL when the value itself is absent."""
    return F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def is_null_or_absent(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def as_text(v: Column) -> Column:
    """A JSON string's text, any other JSON value's JSON text, NULL for absent
    values and JSON null."""
    return (F.when(is_null_or_absent(v), F.lit(None).cast("string"))
            .when(is_string(v), F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def string_or_null(v: Column) -> Column:
    """A JSON string's text; NULL for every other value."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def number_as_decimal(v: Column, precision: int = 12, scale: int = 2) -> Column:
    """A JSON number as DECIMAL(precision, scale), rounded half away from zero;
    NULL for other values and for numbers that do not fit."""
    t = type_of(v)
    exact = F.try_variant_get(v, "$", "decimal(38,10)")
    as_double = F.try_variant_get(v, "$", "double")
    rounded = F.coalesce(F.round(exact, scale), F.round(as_double, scale).try_cast(f"decimal(38,{scale})"))
    return F.when(t.isin(*_NUMERIC_TYPES), rounded.try_cast(f"decimal({precision},{scale})"))
