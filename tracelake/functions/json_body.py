"""Strict JSON checks and typed field access over Spark's variant type.

Request bodies are parsed once into a variant.  Spark's JSON-to-variant
parser is strict about the grammar (no single quotes, unquoted keys, NaN or
leading zeros) but stops after the first value, so text such as
``{"a":1} x`` would pass.  Wrapping the text as ``[text]`` and as
``{"k": text}`` closes that gap: trailing text survives the array wrap only
when it starts with ``]`` and the object wrap only when it starts with ``}``
or ``,``; a single value passes both, and the array then has one element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, StructType

# Standard base64: only A-Z, a-z, 0-9, + and /, padded with = to a multiple of 4.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def decode_body(body: Column, is_base64: Column) -> Column:
    """Request body as text: base64-decoded to UTF-8 when flagged.

    Unflagged bodies pass through (NULL becomes empty text).  Flagged bodies
    give NULL when they are NULL, not strict base64, or not valid UTF-8.
    """
    decoded = F.try_validate_utf8(F.unbase64(body).cast("string"))
    return F.when(~is_base64, F.coalesce(body, F.lit(""))).otherwise(
        F.when(body.rlike(BASE64_PATTERN), decoded)
    )


def wrapped_value(text: Column) -> Column:
    """``[text]`` parsed to a variant, NULL when not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_single_json(text: Column, wrapped: Column) -> Column:
    """True when ``text`` is exactly one JSON value, optionally space-padded."""
    one_element = F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1
    closes_as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(text.isNotNull() & wrapped.isNotNull() & one_element & closes_as_member, F.lit(False))


def first_value(wrapped: Column) -> Column:
    """The value inside a parsed ``[text]`` wrapper."""
    return F.try_variant_get(wrapped, "$[0]", "variant")


def json_type(value: Column) -> Column:
    """JSON type of a variant: string, integer, number, boolean, object,
    array or null; NULL when the value is absent."""
    s = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", "string")
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        # Integers are decimals only when too long for BIGINT; DECIMAL(1,0) is a number like 5.0.
        .when(s.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer")
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "number")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "VOID", "null")
        .otherwise("other")
    )


def member(value: Column, key: str) -> Column:
    """The value under a top-level key, NULL when the key is absent.

    A key holding JSON null gives a (non-NULL) variant null, so this tests
    presence, not value.
    """
    return F.try_variant_get(value, f"$.{key}", "variant")


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def string_member(value: Column, key: str) -> Column:
    """A top-level member when it is a JSON string, else NULL."""
    m = member(value, key)
    return F.when(is_string(m), F.try_variant_get(m, "$", "string"))


def typed_columns(
    df: DataFrame, value_col: str, schema: StructType, prefix: str = "_f"
) -> tuple[DataFrame, list[Column], Column]:
    """Strictly typed read of the members of a variant object column.

    Returns ``(df, converted, all_fit)``: ``df`` gains helper columns holding
    each member and its JSON type (extracted once, in their own projection,
    so later expressions stay small), ``converted`` holds one column per
    schema field and ``all_fit`` is true when every member fits its type.

    Absent members and JSON null convert to NULL and fit.  Strings take JSON
    strings; ints take JSON integers within 32 bits; doubles take any JSON
    number; structs take objects, read field by field under the same rules.
    """
    paths: list[tuple[str, DataType]] = []

    def collect(fields: StructType, stem: str) -> None:
        for f in fields.fields:
            name = f"{stem}_{f.name}"
            paths.append((name, f.dataType))
            if isinstance(f.dataType, StructType):
                collect(f.dataType, name)

    collect(schema, prefix)
    # Nested members read from their parent's column, so add level by level.
    df = _add_levels(df, value_col, schema, prefix)
    # The variant's own type name: STRING, BIGINT (any JSON integer within
    # 64 bits), DECIMAL(p,s) or DOUBLE (other numbers), BOOLEAN, OBJECT<...>,
    # ARRAY<...>, or VOID for JSON null.
    df = df.select("*", *[F.schema_of_variant(F.col(n)).alias(f"{n}__t") for n, _ in paths])

    def convert(name: str, data_type: DataType) -> tuple[Column, Column]:
        value, t = F.col(name), F.col(f"{name}__t")
        empty = value.isNull() | (t == "VOID")
        if isinstance(data_type, StringType):
            ok = t == "STRING"
            out = F.try_variant_get(value, "$", "string")
        elif isinstance(data_type, IntegerType):
            out = F.try_variant_get(value, "$", "int")
            ok = (t == "BIGINT") & out.isNotNull()
        elif isinstance(data_type, DoubleType):
            ok = (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")
            out = F.try_variant_get(value, "$", "double")
        elif isinstance(data_type, StructType):
            parts = [convert(f"{name}_{f.name}", f.dataType) for f in data_type.fields]
            ok = t.startswith("OBJECT")
            for _, fits in parts:
                ok = ok & fits
            out = F.struct(*[c.alias(f.name) for (c, _), f in zip(parts, data_type.fields)])
        else:
            raise TypeError(f"unsupported declared type {data_type}")
        fits = F.coalesce(empty | ok, F.lit(False))
        return F.when(~empty & fits, out).cast(data_type), fits

    results = [convert(f"{prefix}_{f.name}", f.dataType) for f in schema.fields]
    all_fit = F.lit(True)
    for _, fits in results:
        all_fit = all_fit & fits
    return df, [c for c, _ in results], all_fit


def _add_levels(df: DataFrame, value_col: str, schema: StructType, prefix: str) -> DataFrame:
    df = df.select(
        "*", *[member(F.col(value_col), f.name).alias(f"{prefix}_{f.name}") for f in schema.fields]
    )
    nested = [f for f in schema.fields if isinstance(f.dataType, StructType)]
    for f in nested:
        df = _add_levels(df, f"{prefix}_{f.name}", f.dataType, f"{prefix}_{f.name}")
    return df
