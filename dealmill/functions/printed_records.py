"""Convert records archived as Python 2 ``repr`` strings to JSON.

Nearly all records are flat and match Python's ``repr`` format exactly, so they are converted with
string functions in the JVM. The rest fall back to ``ast.literal_eval``. Both paths only parse the
text and never execute it.
"""

import ast
import json
import math
import re
import sys
import warnings

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    when,
)

# Pickle these helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ORDERED_DICT_PREFIX = "OrderedDict("

_ESCAPE_PATTERN = r"""\\(?:[\\'"nrt]|x\p{XDigit}{2}|u\p{XDigit}{4})"""
_STRING_PATTERN = "|".join(
    rf"{quote}(?:[^{quote}\\\x00-\x1f]++|{_ESCAPE_PATTERN})*+{quote}" for quote in "'\""
)
_UNQUOTED_VALUE_PATTERN = (
    r"-?(?:0|[1-9]\d{0,30})(?:\.\d{1,30})?(?:e[+-]\d\d)?|None|True|False"
)
_KEY = f"u?({_STRING_PATTERN})"
_VALUE = f"(?:u?({_STRING_PATTERN})|({_UNQUOTED_VALUE_PATTERN}))"
# (prefix, member pattern, suffix) for each record format.
_RECORD_FORMATS = (
    ("{", f"{_KEY}: {_VALUE}", "}"),
    (f"{_ORDERED_DICT_PREFIX}[", rf"\({_KEY}, {_VALUE}\)", "])"),
)
# Applied in order. A tab marks the start of each value, since flat records never contain one.
_JSON_REPLACEMENTS = {
    "\\\\": "\\u005c",
    "\\x": "\\u00",
    "\tNone": "null",
    "\tTrue": "true",
    "\tFalse": "false",
}

_STRING_OR_LONG_SUFFIX = re.compile(
    r"""('(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")|(?<=\d)[lL]\b"""
)
_PARSE_ERRORS = (
    ValueError,
    SyntaxError,
    TypeError,
    RecursionError,
    MemoryError,
    OverflowError,
)


def flat_record_as_json(text: Column) -> Column:
    """Convert a flat dict or OrderedDict repr to single-quoted JSON. Return null for other text."""
    candidates = []
    for prefix, member_pattern, suffix in _RECORD_FORMATS:
        body = substr(text, lit(len(prefix) + 1), length(text) - len(prefix + suffix))
        # At the first invalid member, ".+" consumes the rest and leaves a trailing tab.
        members = regexp_replace(
            body, rf"(?s){member_pattern}(, (?!\z)|\z)|.+", "$1:\t$2$3$4"
        )
        candidates.append(
            when(text.startswith(prefix) & text.endswith(suffix), members)
        )
    record = concat(lit("{"), coalesce(*candidates), lit("}"))
    for python_token, json_token in _JSON_REPLACEMENTS.items():
        record = replace(record, lit(python_token), lit(json_token))
    return get(F.filter(array(record), lambda result: ~result.endswith("\t}")), 0)


def _parse_literal(text: str):
    try:
        return ast.literal_eval(text)
    except SyntaxError:
        # Strip the Python 2 long integer suffix, as in 5000000000L.
        return ast.literal_eval(_STRING_OR_LONG_SUFFIX.sub(r"\1", text))


def _parse_ordered_dict(text: str) -> dict:
    if not (text.startswith(_ORDERED_DICT_PREFIX) and text.endswith(")")):
        raise ValueError("not an OrderedDict")
    pairs = _parse_literal(text[len(_ORDERED_DICT_PREFIX) : -1])
    if not isinstance(pairs, list) or not all(
        isinstance(pair, tuple | list) for pair in pairs
    ):
        raise ValueError("not a list of pairs")
    return dict(pairs)


def _record(text: str) -> tuple[str, object]:
    if text.startswith('"'):
        return "quoted", _parse_ordered_dict(json.loads(text).strip())
    if not (text.startswith("{") and text.endswith("}")):
        return "ordered", _parse_ordered_dict(text)
    try:
        # int() raises on NaN and Infinity, which strict JSON does not allow.
        return "json", json.loads(text, parse_constant=int)
    except ValueError:
        return "dict", _parse_literal(text)


def _is_scalar(value: object) -> bool:
    return isinstance(value, str | int) or (
        isinstance(value, float) and math.isfinite(value)
    )


def convert_record_to_json(line: str | None) -> tuple[str | None, str | None]:
    """Return a line's encoding and its scalar fields as JSON, or (None, None) if parsing fails."""
    if line is None:
        return None, None
    try:
        encoding, record = _record(line.strip())
        if not isinstance(record, dict):
            return None, None
        scalars = {name: value for name, value in record.items() if _is_scalar(value)}
        return encoding, json.dumps(scalars, skipkeys=True)
    except _PARSE_ERRORS:
        return None, None


def printed_record_as_json(line: Column) -> Column:
    """Apply :func:`convert_record_to_json` as an Arrow UDF.

    Return a struct with ``encoding`` and ``json`` fields.
    """

    @arrow_udf("encoding string, json string")
    def convert_batch(lines: pa.Array) -> pa.Array:
        with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
            converted = [convert_record_to_json(text) for text in lines.to_pylist()]
        return pa.array(
            converted, pa.struct({"encoding": pa.string(), "json": pa.string()})
        )

    return convert_batch(line)
