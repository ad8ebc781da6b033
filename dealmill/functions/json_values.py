"""Strict JSON parsing and lossless JSON serialisation, entirely in the JVM.

Members are parsed as VARIANT values, which preserve their JSON type. This distinguishes the number
7 from the string "7" and keeps a type mismatch in one member from invalidating the others.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from dealmill.functions.evaluation import with_pushdown_barrier
from dealmill.functions.numbers import finite, parse_decimal
from dealmill.schemas import to_ddl

LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_SENTINEL_FIELD = "_seal"
# Prefixed to every string to distinguish it from other types once all values are read as text.
_STRING_TAG = "s"
_STRING_BODY_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# Converts the tagged text ``raw`` to VARIANT. Spark renders double overflow as "Infinity".
_RAW_TO_VARIANT_SQL = f"""case left(raw, 1)
    when '{_STRING_TAG}' then cast(substr(raw, 2) as variant)
    when '{{' then parse_json('{{}}')
    when '[' then parse_json('[]')
    when '"' then cast(double(trim(both '"' from raw)) as variant)
    else try_parse_json(raw) end"""


def build_variant_schema(field_names: Iterable[str]) -> str:
    """Build a DDL struct schema of VARIANT fields, each of which accepts any JSON value."""
    return f"struct<{to_ddl(dict.fromkeys(field_names, 'variant'))}>"


def with_json_object(
    df: DataFrame,
    output_col: str,
    text: Column,
    schema: str,
    single_quotes: bool = False,
) -> DataFrame:
    """Add a column with ``text`` parsed as ``schema``, which is a struct or a string map.

    The result is null unless the text is exactly one complete JSON object matching the schema.

    Spark's parser stops after the first value and returns partial results for truncated input. To
    detect both cases, the text is wrapped in an array between two sentinels and must parse as the
    only value between them. Each sentinel holds a hash of the text, so the input cannot forge it.
    """
    data_type = DataType.fromDDL(schema)
    element_type = (
        StructType([*data_type]).add(_SENTINEL_FIELD, "string")
        if isinstance(data_type, StructType)
        else data_type
    )
    envelope_schema = (
        StructType().add("values", ArrayType(element_type)).add("fault", "string")
    )
    options = {
        "allowSingleQuotes": str(single_quotes),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "fault",
    }
    sentinel = expr(f"""concat('{{"{_SENTINEL_FIELD}":"', {_SENTINEL_FIELD}, '"}}')""")
    envelope_json = concat(
        lit('{"values":['), concat_ws(",", sentinel, text, sentinel), lit("]}")
    )
    sentinels_match_sql = " and ".join(
        f"get({output_col}.values, {index}).{_SENTINEL_FIELD} = {_SENTINEL_FIELD}"
        for index in (0, 2)
    )
    is_valid_sql = f"{output_col}.fault is null and size({output_col}.values) = 3 and {sentinels_match_sql}"
    value = expr(f"if({is_valid_sql}, {output_col}.values[1], null)")
    parsed_df = (
        df.withColumn(_SENTINEL_FIELD, when(text.isNotNull(), F.hex(xxhash64(text))))
        .withColumn(
            output_col,
            with_pushdown_barrier(
                from_json(when(sentinel != "", envelope_json), envelope_schema, options)
            ),
        )
        .withColumn(output_col, with_pushdown_barrier(value))
        .drop(_SENTINEL_FIELD)
    )
    return (
        parsed_df
        if element_type is data_type
        else parsed_df.withColumn(
            output_col, col(output_col).dropFields(_SENTINEL_FIELD)
        )
    )


def _build_raw_schema(struct_type: StructType) -> str:
    return f"struct<{to_ddl({_STRING_TAG + name: 'string' for name in struct_type.names})}>"


def _cast_members_sql(members_sql: str, struct_type: StructType) -> str:
    """Build SQL that casts raw members to their types. Scalars share one parsing expression."""
    raw_fields = [f"{members_sql}.`{_STRING_TAG}{name}`" for name in struct_type.names]
    typed_fields = [
        _parse_value_sql(raw_sql, field.dataType, f"plain[{index}]")
        for index, (raw_sql, field) in enumerate(zip(raw_fields, struct_type))
    ]
    variants_sql = (
        f"transform(array({', '.join(raw_fields)}), raw -> {_RAW_TO_VARIANT_SQL})"
    )
    struct_sql = f"transform(array({variants_sql}), plain -> struct({', '.join(typed_fields)}))[0]"
    return f"if({members_sql} is null, null, {struct_sql})"


def _parse_value_sql(raw_sql: str, data_type: DataType, variant_sql: str) -> str:
    """Build SQL that recursively parses a value's tagged text. Type mismatches become null."""
    if isinstance(data_type, StructType):
        members_sql = f"from_json(if(left({raw_sql}, 1) = '{{', {raw_sql}, null), '{_build_raw_schema(data_type)}')"
        return f"transform(array({members_sql}), members -> {_cast_members_sql('members', data_type)})[0]"
    if isinstance(data_type, ArrayType):
        elements_sql = (
            f"from_json(if(left({raw_sql}, 1) = '[', {raw_sql}, null), 'array<string>')"
        )
        return f"transform({elements_sql}, raw -> {_parse_value_sql('raw', data_type.elementType, _RAW_TO_VARIANT_SQL)})"
    return f"try_cast({variant_sql} as {data_type.simpleString()})"


def with_tolerant_json_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse like :func:`with_json_object`, but yield null only if the text is not a JSON object.

    This is slower, but a type mismatch nulls only the affected value. Duplicate keys resolve to the
    last value regardless of session configuration. An object or array found where a scalar is
    expected is parsed as empty.
    """
    struct_type = StructType.fromDDL(schema)
    df = with_json_object(
        df, output_col, _tag_strings(text), _build_raw_schema(struct_type)
    )
    return df.withColumn(
        output_col,
        with_pushdown_barrier(
            expr(_cast_members_sql(output_col, struct_type)).cast(struct_type)
        ),
    )


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_BODY_PATTERN, f'"{_STRING_TAG}$1')


def explode_json_members(df: DataFrame, text: Column) -> DataFrame:
    """Explode each valid JSON object into one ``key`` and VARIANT ``value`` row per member.

    Duplicate keys resolve to the last value. Nested objects and arrays are parsed as empty.
    """
    objects_df = with_json_object(
        df, "object", _tag_strings(text), "map<string, string>"
    )
    members_df = objects_df.selectExpr(
        "map_keys(object) as names", "map_entries(object) as entries"
    )
    is_last_sql = "(entry, at) -> not array_contains(slice(names, at + 2, size(names)), entry.key)"
    deduplicated_sql = f"if(size(array_distinct(names)) = size(names), entries, filter(entries, {is_last_sql}))"
    entries_df = members_df.selectExpr(f"inline({deduplicated_sql}) as (key, raw)")
    return entries_df.selectExpr(
        "substr(key, 2) as key", f"{_RAW_TO_VARIANT_SQL} as value"
    )


def parse_json_with_fallback(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` strictly as ``schema``, using the tolerant parser only for rows that fail."""
    strict_df = with_json_object(df, output_col, text, schema)
    retried_df = with_tolerant_json_object(
        strict_df, "_retried", when(isnull(output_col), text), schema
    )
    return retried_df.withColumn(output_col, coalesce(output_col, "_retried")).drop(
        "_retried"
    )


def _get_if_variant_type(value: Column, type_name: str) -> Column:
    return when(
        schema_of_variant(value) == type_name.upper(),
        try_variant_get(value, "$", type_name),
    )


def json_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _get_if_variant_type(value, "string")


def json_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _get_if_variant_type(value, "boolean")


def json_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer literal that fits in 64 bits, otherwise null."""
    return _get_if_variant_type(value, "bigint")


def whole_value(value: Column) -> Column:
    """Cast a number or numeric string to bigint, or return null if it is not a 64-bit integer."""
    decimal_value = try_variant_get(value, "$", "string").try_cast("decimal(38, 18)")
    return coalesce(
        json_integer(value),
        when(decimal_value % 1 == 0, decimal_value.try_cast("bigint")),
    )


def numeric_value(value: Column) -> Column:
    """Cast a finite number or numeric string to double, or return null for any other value."""
    variant_type = schema_of_variant(value)
    number = when(variant_type != "BOOLEAN", try_variant_get(value, "$", "double"))
    return finite(
        when(variant_type == "STRING", parse_decimal(json_text(value))).otherwise(
            number
        )
    )


def to_json_line(fields: Mapping[str, str]) -> Column:
    """Serialise ``fields`` as one JSON line, writing nulls and non-finite numbers as null."""
    columns = [
        finite(col(name)).alias(name) if type_name == "double" else name
        for name, type_name in fields.items()
    ]
    return to_json(struct(*columns), LOSSLESS_JSON_OPTIONS)
