"""JSON text helpers on Spark's VARIANT: parse once, read typed fields, classify JSON types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of valid JSON text, null for invalid text."""
    return F.try_parse_json(text)


def is_object(text: Column) -> Column:
    """True when the text is a valid JSON object."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


def field_path(name: Column) -> Column:
    """Path of a top-level field; names with a dot or bracket are quoted."""
    plain = ~name.rlike(r"[.\[]")
    return (F.when(plain, F.concat(F.lit("$."), name))
            .when(~name.contains("'"), F.concat(F.lit("$['"), name, F.lit("']")))
            .otherwise(F.concat(F.lit('$["'), name, F.lit('"]'))))


def field(v: Column, name: str, spark_type: str = "string") -> Column:
    return F.try_variant_get(v, field_path(F.lit(name)), spark_type)


def field_type(v: Column, name: str) -> Column:
    """Spark's name of the JSON value type of a field (BIGINT, DECIMAL(p,s), DOUBLE, STRING, ...)."""
    return F.schema_of_variant(field(v, name, "variant"))


def json_kind(type_name: Column) -> Column:
    """JSON kind of a variant type name: integer, number, string, boolean, null, object, array."""
    return (F.when(type_name.isNull(), F.lit(None))
            .when(type_name == "BIGINT", "integer")
            .when(type_name.rlike(r"^DECIMAL\(\d+,0\)$"), "integer")
            .when(type_name.rlike(r"^(DECIMAL|DOUBLE|FLOAT)"), "number")
            .when(type_name == "STRING", "string")
            .when(type_name == "BOOLEAN", "boolean")
            .when(type_name == "VOID", "null")
            .when(type_name.startswith("OBJECT"), "object")
            .when(type_name.startswith("ARRAY"), "array")
            .otherwise("other"))


def integer_field(v: Column, name: str) -> Column:
    """The field as bigint when it is a JSON integer, else null (no truncation of 1.5 or true)."""
    kind = json_kind(field_type(v, name))
    return F.when(kind == "integer", field(v, name, "bigint"))


def text_field(v: Column, name: str) -> Column:
    """The field as text; numbers in shortest plain decimal form (478.0 -> '478', 1e-7 -> '0.0000001')."""
    kind = json_kind(field_type(v, name))
    as_dec = field(v, name, "decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_dec, "0+$", ""), r"\.$", "")
    return F.when(kind.isin("integer", "number") & as_dec.isNotNull(), trimmed).otherwise(field(v, name, "string"))
