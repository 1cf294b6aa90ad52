"""Typed JSON parsing in which a value of the wrong type becomes null without affecting other values.

``from_json`` handles nearly all records, but it coerces booleans, arrays and objects to strings, and it nulls an
entire array if one element is invalid. The few records that may be affected are reparsed as variants and cast
value by value. Variants do not support duplicate keys, so objects that contain them keep the ``from_json``
result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from aerolake.operators.frames import with_column_no_pushdown

_CORRUPT_RECORD_COLUMN = "_flawed_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The variant types that each declared type accepts. Numbers in string fields are cast to strings.
_NUMERIC_TYPES = "BIGINT|DECIMAL|DOUBLE"
_ACCEPTED_VARIANT_TYPES = {
    "string": f"STRING|{_NUMERIC_TYPES}",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "float": _NUMERIC_TYPES,
    "double": _NUMERIC_TYPES,
    "boolean": "BOOLEAN",
}


def parse_objects(
    df: DataFrame, json_col: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, which is null unless the input is one complete JSON object.

    Keys are case-sensitive and keys not in ``schema`` are ignored. Supports batch and streaming DataFrames.
    """
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    is_corrupt = f"_quick.{_CORRUPT_RECORD_COLUMN} IS NOT NULL"
    fields_sql = ", ".join(f"_quick.`{name}`" for name in schema.names)
    variant_sql = f"try_cast(try_parse_json(_text) AS {_variant_schema_ddl(schema)})"
    reparsed_sql = f"transform(array({variant_sql}), root -> {_cast_variant_leaves_sql('root', schema)})[0]"
    is_object = f"_quick IS NOT NULL AND (NOT {is_corrupt} OR json_object_keys(_text) IS NOT NULL)"
    result_sql = f"""coalesce(if({_needs_reparse_sql("_quick", schema, is_corrupt)}, {reparsed_sql}, NULL),
                          if({is_object}, struct({fields_sql}), NULL))"""
    first_pass = df.withColumn("_text", json_col).withColumn(
        "_quick", from_json("_text", parse_schema, _STRICT_JSON_OPTIONS)
    )
    return with_column_no_pushdown(first_pass, output_col, expr(result_sql)).drop(
        "_text", "_quick"
    )


def extract_json_paths(
    df: DataFrame,
    json_col: str,
    string_paths: Mapping[str, str],
    numeric_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a column for each JSON path, parsing ``json_col`` once. All are null unless it is one complete object.

    ``string_paths`` extract any value as a string; ``numeric_paths`` extract numbers as doubles and are otherwise null.
    """
    root = when(col(json_col).rlike(r"\A\s*\{"), try_parse_json(json_col))
    strings = {
        name: try_variant_get("_root", path, "string")
        for name, path in string_paths.items()
    }
    variants = {
        name: try_variant_get("_root", path, "variant")
        for name, path in (numeric_paths or {}).items()
    }
    numbers = {
        name: when(json_type(name) == "number", col(name).cast("double"))
        for name in variants
    }
    return (
        with_column_no_pushdown(df, "_root", root)
        .withColumns(strings | variants)
        .drop("_root")
        .withColumns(numbers)
    )


def get_typed_field(variant: str, field: StructField) -> Column:
    """Extract ``field`` from a variant object, returning null if it is missing or has the wrong type."""
    field_sql = f"try_variant_get({variant}, '$.{field.name}', 'variant')"
    return expr(_cast_variant_leaves_sql(field_sql, field.dataType)).alias(field.name)


def json_type(variant: str) -> Column:
    """Return the JSON type of a variant value: string, number, boolean, array, object or null."""
    type_map = "map('STRI', 'string', 'BOOL', 'boolean', 'ARRA', 'array', 'OBJE', 'object', 'VOID', 'null')"
    return expr(
        f"coalesce({type_map}[left(coalesce(schema_of_variant({variant}), 'VOID'), 4)], 'number')"
    )


def _needs_reparse_sql(
    value: str, data_type: DataType, is_corrupt: str, depth: int = 0
) -> str:
    """Build a SQL predicate that is true if ``from_json`` may have parsed ``value`` incorrectly."""
    if isinstance(data_type, StructType):
        predicates = (
            _needs_reparse_sql(
                f"{value}.`{field.name}`", field.dataType, is_corrupt, depth
            )
            for field in data_type
        )
        return f"({value} IS NOT NULL AND ({' OR '.join(predicates) or 'false'}))"
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, VariantType
    ):
        element = f"element{depth}"
        element_predicate = _needs_reparse_sql(
            element, data_type.elementType, is_corrupt, depth + 1
        )
        return f"if({value} IS NULL, {is_corrupt}, exists({value}, {element} -> {element_predicate}))"
    if isinstance(data_type, StringType):
        return f"(ascii({value}) IN (ascii('['), ascii('{{')) OR {value} IN ('true', 'false'))"
    return "false"


def _variant_schema_ddl(data_type: DataType) -> str:
    """Return the DDL for ``data_type`` with every leaf type replaced by variant."""
    if isinstance(data_type, ArrayType):
        return f"array<{_variant_schema_ddl(data_type.elementType)} >"
    if isinstance(data_type, StructType):
        fields = (
            f"`{field.name}`: {_variant_schema_ddl(field.dataType)}"
            for field in data_type
        )
        return f"struct< {', '.join(fields)} >"
    return "variant"


def _cast_variant_leaves_sql(value: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that casts each variant leaf of ``value`` to its declared type, or to null on a type mismatch."""
    if isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, ArrayType):
        element = f"element{depth}"
        return f"transform({value}, {element} -> {_cast_variant_leaves_sql(element, data_type.elementType, depth + 1)})"
    if isinstance(data_type, StructType):
        fields = (
            f"{_cast_variant_leaves_sql(f'{value}.`{f.name}`', f.dataType, depth)} AS `{f.name}`"
            for f in data_type
        )
        return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"
    type_name = data_type.simpleString()
    return f"if(schema_of_variant({value}) RLIKE '^({_ACCEPTED_VARIANT_TYPES[type_name]})', try_cast({value} AS {type_name}), NULL)"
