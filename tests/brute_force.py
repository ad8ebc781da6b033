"""Brute-force Python reference implementations for job logic that SQL cannot express."""

import ast
import datetime
import json
import math
import re
import string
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq

from dealmill.schemas import CLEAN_DEAL_SCHEMA, DECODED_DEAL_SCHEMA
from tests.support import at, run_reference_sql, collect_records


def table(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return collect_records(pq.read_table(f"{data_dir}/{name}.parquet"))


def fetch_sql_rows(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows as dicts."""
    return collect_records(run_reference_sql(data_dir, name))


def _find_markup_end(html: str, start: int) -> int | None:
    rest = html[start:]
    if rest.startswith("<!--") and "-->" in rest[4:]:
        return start + rest.index("-->", 4) + 3
    for tag in ("script", "style"):
        closing_tag = re.search(rf"</{tag}\s*>", rest[len(tag) + 2 :], re.IGNORECASE)
        if closing_tag and re.match(rf"<{tag}[\s/>]", rest, re.IGNORECASE):
            return start + len(tag) + 2 + closing_tag.end()
    if len(rest) < 2 or rest[1] not in string.ascii_letters + "/!?":
        return None
    quote = None
    for offset, character in enumerate(rest):
        if character == ">" and not quote:
            return start + offset + 1
        if character in "\"'" and quote in (None, character):
            quote = None if quote else character
    return None


def strip_html(html: str | None) -> str:
    """Remove HTML tags, comments, and script and style blocks with a character scan."""
    html, text_chars, pos = html or "", [], 0
    while pos < len(html):
        end = _find_markup_end(html, pos) if html[pos] == "<" else None
        if end is None:
            text_chars.append(html[pos])
        pos = end or pos + 1
    return "".join(text_chars)


def _parse_line(text: str) -> tuple[str, object]:
    try:
        value = json.loads(text)
    except ValueError:
        tree = ast.parse(text, mode="eval").body
        if isinstance(tree, ast.Call) and ast.unparse(tree.func) == "OrderedDict":
            return "ordered", dict(ast.literal_eval(tree.args[0]))
        return "dict", ast.literal_eval(tree)
    return (
        ("quoted", _parse_line(value)[1]) if isinstance(value, str) else ("json", value)
    )


def _coerce_value(value, dtype: str):
    if dtype in ("string", "boolean"):
        return value if type(value) is {"string": str, "boolean": bool}[dtype] else None
    if isinstance(value, str) and re.fullmatch(r"-?\d+(\.\d+)?", value):
        value = json.loads(value)
    if type(value) not in (int, float):
        return None
    if dtype == "double":
        return float(value)
    return int(value) if value == int(value) else None


def decode_rows(rows: Iterable[dict], text_column: str) -> list[dict]:
    """Parse ``text_column`` and add its encoding and deal fields, dropping rows with no deal id."""
    deals = []
    for row in rows:
        try:
            encoding, record = _parse_line((row[text_column] or "").strip())
        except (ValueError, SyntaxError):
            continue
        if isinstance(record, dict):
            fields = {
                name: _coerce_value(record.get(name), dtype)
                for name, dtype in DECODED_DEAL_SCHEMA.items()
            }
            deals.append(row | {"encoding": encoding} | fields)
    return [deal for deal in deals if deal["id"] is not None]


def stripped(deal: dict) -> dict:
    """Return the deal with HTML stripped from ``description`` and ``fine_print``."""
    return deal | {
        name: strip_html(deal[name]) for name in ("description", "fine_print")
    }


def _time(text: str | None, default: str) -> datetime.datetime:
    try:
        timestamp = datetime.datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return at(default)
    return timestamp if len(text) == len("2024-02-16T08:00:00Z") else at(default)


def cleaned(deal: dict) -> dict:
    """Apply the catalogue's cleaning rules and defaults to a deal, preserving extra keys."""
    numeric_fields = {
        name: float(deal[name] or 0)
        for name, dtype in CLEAN_DEAL_SCHEMA.items()
        if dtype == "double"
    }
    return (
        stripped(deal)
        | {
            name: value if math.isfinite(value) else 0.0
            for name, value in numeric_fields.items()
        }
        | {
            "category": deal["category"] or "invalid category",
            "number_sold": deal["number_sold"] or 0,
            "merchant_id": deal["merchant_id"] or 9999999999999,
            "expires_at": _time(deal["expires_at"], "2040-12-31"),
            "created_at": _time(deal["created_at"], "2015-12-31"),
            "updated_at": _time(deal["updated_at"], "2016-01-15"),
        }
    )


def group_rows(rows: Iterable[dict], *key: str) -> list[list[dict]]:
    """Group rows by the ``key`` columns."""
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(values(*key)(row), []).append(row)
    return list(groups.values())


def values(*columns: str) -> Callable[[dict], tuple]:
    """Return a function that extracts the given columns from a row as a tuple."""
    return lambda row: tuple(row[column] for column in columns)
