"""Strict JSON parsing that accepts only complete, standard JSON objects matching a schema.

``from_json`` alone is too permissive in two ways: it ignores trailing content after the first value, and
it coerces numbers and arrays to strings wherever the schema declares a string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, schema_of_variant
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from brisa.schemas import TEXT, build_schema

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"
_NON_STRING_PATTERN = r"^(?:[\\[{]|(?:true|false|[-+.0-9eE]++)$)"


def json_type(value: Column) -> Column:
    """Return a variant's type name, such as ``STRING`` or ``BIGINT``, or ``VOID`` if it is null or missing."""
    return coalesce(schema_of_variant(value), lit("VOID"))


def is_number_type(type_name: Column) -> Column:
    """Check whether a type name from :func:`json_type` represents a JSON number."""
    return type_name.isin("BIGINT", "DOUBLE") | type_name.startswith("DECIMAL")


def _text_fields_to_variant(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return build_schema(
            **{field.name: _text_fields_to_variant(field.dataType) for field in schema}
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_text_fields_to_variant(schema.elementType))
    return VariantType() if schema == TEXT else schema


def _any_text_field_sql(
    expr: str, schema: DataType, predicate: Callable[[str], str]
) -> str:
    """Build SQL that checks whether any string field in ``schema`` satisfies ``predicate``. Null means false."""
    if isinstance(schema, StructType):
        return " OR ".join(
            _any_text_field_sql(f"{expr}.{field.name}", field.dataType, predicate)
            for field in schema
        )
    if isinstance(schema, ArrayType):
        return f"exists({expr}, each -> {_any_text_field_sql('each', schema.elementType, predicate)})"
    return predicate(expr) if schema == TEXT else "false"


def _has_unquoted_text_sql(parsed_expr: str, json_expr: str, schema: DataType) -> str:
    """Build SQL that detects non-string JSON values in string fields. Only regex matches are parsed again."""
    maybe_coerced = _any_text_field_sql(
        parsed_expr, schema, lambda field: f"{field} RLIKE '{_NON_STRING_PATTERN}'"
    )
    reparsed = (
        f"from_json({json_expr}, '{_text_fields_to_variant(schema).simpleString()}')"
    )
    is_coerced = _any_text_field_sql(
        reparsed,
        schema,
        lambda field: f"schema_of_variant({field}) NOT IN ('STRING', 'VOID')",
    )
    return f"(if({maybe_coerced}, {is_coerced}, false) IS TRUE)"


def with_parsed_json(
    df: DataFrame, name: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse the JSON object in ``text`` into column ``name``, or null if it is malformed or violates ``schema``.

    The text is parsed inside an array, between two sentinel objects that contain its hash. Any leading or
    trailing content, even brackets that would close the array, displaces a sentinel and is detected. The result
    is emitted by a single-row generator, which stops the optimizer from repeating the parse in every filter.
    """
    if isinstance(schema, MapType):
        element_type = schema
        value_expr = "get(parsed.found, 1)"
    else:
        fields = ", ".join(
            f"'{field}', get(parsed.found, 1).{field}" for field in schema.names
        )
        element_type = build_schema(schema, _seal=TEXT)
        value_expr = f"named_struct({fields})"
    wrapped_json = """concat('{"found":[{"_seal":"', seal, '"},', _text, ',{"_seal":"', seal, '"}]}')"""
    envelope_schema = build_schema(found=ArrayType(element_type), damage=TEXT)
    sentinels_match = " AND ".join(
        f"try_cast(get(parsed.found, {i})['_seal'] AS STRING) = seal" for i in (0, 2)
    )
    is_well_formed = f"parsed.damage IS NULL AND size(parsed.found) = 3 AND {sentinels_match} AND get(parsed.found, 1) IS NOT NULL"
    has_type_mismatch = _has_unquoted_text_sql("get(parsed.found, 1)", "_text", schema)
    unwrapped = F.expr(
        f"""
        transform(array(hex(xxhash64(_text))), seal ->
            transform(array(from_json({wrapped_json}, '{envelope_schema.simpleString()}', {_STRICT_JSON_OPTIONS})),
                      parsed -> if({is_well_formed} AND NOT {has_type_mismatch}, {value_expr}, NULL))[0])"""
    )
    return (
        df.withColumn("_text", text).withColumn(name, explode(unwrapped)).drop("_text")
    )
