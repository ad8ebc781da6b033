"""Parse deals from raw text and serialise them as messages.

Producers have used four encodings over time: JSON ('json'), ``OrderedDict`` reprs ('ordered'),
those reprs inside a JSON string ('quoted') and dict reprs ('dict').
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    size,
    transform,
    trim,
    when,
)

from dealmill.functions.evaluation import with_pushdown_barrier
from dealmill.functions.json_values import (
    json_boolean,
    to_json_line,
    json_text,
    numeric_value,
    build_variant_schema,
    whole_value,
    with_json_object,
)
from dealmill.functions.printed_records import (
    flat_record_as_json,
    printed_record_as_json,
)
from dealmill.schemas import DECODED_DEAL_SCHEMA, WIDE_DEAL_SCHEMA, to_ddl

_PARSERS_BY_TYPE = {
    "string": json_text,
    "boolean": json_boolean,
    "bigint": whole_value,
    "double": numeric_value,
}
_JSON_START_PATTERN = r'\A\s*+\{\s*+"'


def _with_typed_fields(records: DataFrame) -> DataFrame:
    """Unpack ``_record`` into typed deal fields. Values that cannot be converted become null.

    Fields of the same type share one parser expression. Repeating it per field would make the
    generated code too large for the JVM to compile.
    """
    typed_arrays, field_exprs = {}, {}
    for dtype, parser in _PARSERS_BY_TYPE.items():
        names = [
            name for name in DECODED_DEAL_SCHEMA if DECODED_DEAL_SCHEMA[name] == dtype
        ]
        typed_arrays[f"_{dtype}"] = transform(
            array(*[f"_record.{name}" for name in names]), parser
        )
        field_exprs |= {
            name: f"_{dtype}[{index}] as {name}" for index, name in enumerate(names)
        }
    unpacked = records.withColumns(typed_arrays).selectExpr(
        "*", *[field_exprs[name] for name in DECODED_DEAL_SCHEMA]
    )
    return unpacked.drop("_record", *typed_arrays)


def _with_flat_record(df: DataFrame, text_column: str) -> DataFrame:
    """Convert flat reprs to JSON in ``_flat``, with the source encoding in ``_flat_encoding``."""
    line = trim(text_column)
    quoted = when(line.startswith('"OrderedDict('), line)
    wrapped_json = concat(lit('{"text":'), quoted, lit("}"))
    df = with_json_object(df, "_quoted", wrapped_json, "map<string, string>")
    unquoted = when(size("_quoted") == 1, col("_quoted")["text"])
    encoding = when(line.startswith('"'), "quoted").when(line.startswith("{"), "dict")
    return (
        df.withColumn("_printed", coalesce(unquoted, line))
        .withColumn(
            "_flat", with_pushdown_barrier(flat_record_as_json(col("_printed")))
        )
        .withColumn("_flat_encoding", encoding.otherwise("ordered"))
    )


def decode_records(df: DataFrame, text_column: str) -> DataFrame:
    """Parse ``text_column`` into deal fields and add the detected ``encoding``.

    No rows are dropped: use :func:`get_valid_deals` and :func:`get_rejected_records` to split the
    result. In a single pass, each line is tried as JSON, then as a flat repr, before falling back
    to the Python parser.
    """
    line = col(text_column)
    schema = build_variant_schema(DECODED_DEAL_SCHEMA)
    parsed = with_json_object(
        df, "_json", when(line.rlike(_JSON_START_PATTERN), line), schema
    )
    parsed = _with_flat_record(
        parsed.withColumn("_rest", when(isnull("_json"), line)), "_rest"
    )
    fallback_text = when(isnull("_flat"), col("_rest"))
    parsed = parsed.withColumn("_odd", printed_record_as_json(fallback_text))
    converted_json = coalesce("_flat", "_odd.json")
    records = with_json_object(
        parsed, "_rewritten", converted_json, schema, single_quotes=True
    ).select(
        *df.columns,
        expr(
            "nvl2(_json, 'json', nvl2(_flat, _flat_encoding, _odd.encoding)) as encoding"
        ),
        coalesce("_json", "_rewritten").alias("_record"),
    )
    return _with_typed_fields(records)


def get_valid_deals(deals: DataFrame) -> DataFrame:
    """Return the deals with a non-null id."""
    return deals.filter(col("id").isNotNull())


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the input rows that are unparseable or have no id, with a rejection ``reason``."""
    reason = when(col("encoding").isNull(), "unreadable").otherwise("no id")
    rejected = decoded.filter(col("id").isNull()).withColumn("reason", reason)
    return rejected.drop("encoding", *DECODED_DEAL_SCHEMA)


def encode_messages(
    deals: DataFrame, fields: Mapping[str, str] = WIDE_DEAL_SCHEMA
) -> DataFrame:
    """Replace ``fields`` with a single-line JSON ``payload`` and the deal id as ``message_key``."""
    message_columns = {
        "message_key": col("id").cast("string"),
        "payload": to_json_line(fields),
    }
    return deals.withColumns(message_columns).drop(*fields)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse deal topic messages into wide deals; the inverse of :func:`encode_messages`."""
    deal_fields = inline(array(from_json("payload", to_ddl(WIDE_DEAL_SCHEMA))))
    return messages.select(
        "message_id", col("produced_at").alias("ingested_at"), deal_fields
    )
