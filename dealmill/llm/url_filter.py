"""URL filtering by site rules and pattern rules, using an inverted index of their rarest tokens.

A *token* is a run of ASCII letters and digits. Each rule is indexed by one token that every
matching URL must contain: the one that occurs in the fewest input URLs. URLs are joined to the
index on their tokens, and regular expressions are evaluated only for the resulting candidates.

Rules are rows of ``rule``, ``verdict`` (``allow`` or ``block``) and ``kind``:

* A ``site`` rule is a host and a path prefix, like ``example.org/en/``. It matches that host and
  all its subdomains. The longest matching site rule takes precedence; ``block`` wins ties.
* A ``pattern`` rule matches case-insensitively anywhere after ``://``. ``*`` is any text, ``^``
  a separator or the end, a leading ``||`` the start of a host label, and a trailing ``|`` the end.
  Patterns apply only if no site rule matches, and allow patterns override block patterns.
"""

import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from dealmill.llm import frames
from dealmill.operators.groups import join_lookup_table

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

# URLs that rarely serve prose: advertising, tracking, accounts, gambling, adult pages and
# downloads.
LOW_VALUE_PATTERNS = (
    "||ads.",
    "||adserver.",
    "||tracker.",
    "/ads/",
    "/banners/",
    "/login^",
    "/signup^",
    "/cart^",
    "/checkout^",
    "/wp-admin/",
    "/search?*q=",
    "^sessionid=",
    "^replytocom=",
    "||casino.",
    "/casino^",
    "||porn.",
    "/porn^",
    ".xxx^",
    ".apk|",
    ".exe|",
    ".torrent|",
)

_LABEL_START = r"\A(?:[^/?#]*\.)?"
_HOST_END = r"(?![^/?#])"
_SEPARATOR_PATTERN = r"(?:[^\w.%-]|\z)"
# Added to every URL's tokens. Rules with no required token are indexed under it.
_WILDCARD_TOKEN = ""


def build_rule_table(
    spark: SparkSession,
    sites: Iterable[tuple[str, str]] = (),
    patterns: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Build a rule table from (verdict, rule) pairs. Prefer reading large lists from a table."""
    rows = [(*site, SITE) for site in sites] + [
        (*pattern, PATTERN) for pattern in patterns
    ]
    schema = pa.schema(dict.fromkeys(("verdict", "rule", "kind"), pa.string()))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _lowercase_host(address: Column) -> Column:
    host, rest = (
        regexp_extract(address, r"(?s)\A([^/?#]*)(.*)", group) for group in (1, 2)
    )
    return concat(_ascii_lower(host), rest)


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract the tokens delimited by literals on both sides, which a match cannot extend."""
    token_regex = "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
    return array_distinct(
        regexp_extract_all(_ascii_lower(pattern), lit(token_regex), 0)
    )


def compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a ``regex``, its required ``tokens`` and its ``precedence``.

    Rows with a null or empty rule, or an unknown verdict or kind, are dropped.
    """
    rule = col("rule")
    is_site = col("kind") == SITE
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & col("kind").isin(SITE, PATTERN)
        & (rule != "")
    )

    def emit_if(condition: Column, text: str) -> Column:
        return when(condition, text).otherwise("")

    host_only = ~rule.contains("/")
    escaped_site = regexp_replace(_lowercase_host(rule), r"\p{Punct}", r"\\$0")
    site_regex = concat(lit(_LABEL_START), escaped_site, emit_if(host_only, _HOST_END))

    body = regexp_replace(rule, r"\A\|\||\|\z", "")
    body = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = replace(
        regexp_replace(body, r"\*+", ".*"), lit("^"), lit(_SEPARATOR_PATTERN)
    )
    start = emit_if(rule.startswith("||"), _LABEL_START)
    end = emit_if(rule.endswith("|"), r"\z")
    pattern_regex = concat(lit("(?is)"), start, body, end)

    site_as_pattern = concat(lit("||"), rule, emit_if(host_only, "^"))
    priority = when(is_site, 2).when(col("verdict") == ALLOW, 1).otherwise(0)
    return rules.filter(is_valid).select(
        when(is_site, site_regex).otherwise(pattern_regex).alias("regex"),
        _extract_complete_tokens(when(is_site, site_as_pattern).otherwise(rule)).alias(
            "tokens"
        ),
        struct(priority, length(rule), "verdict", "kind", "rule").alias("precedence"),
    )


def index_rules(compiled: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each compiled rule by its required ``token`` that is rarest in ``url_tokens``."""
    rule_tokens = compiled.withColumn("token", explode_outer("tokens")).fillna(
        {"token": _WILDCARD_TOKEN}
    )
    with_counts = frames.salted_join(
        rule_tokens, url_tokens.groupBy("token").count(), ["token"], ["regex"], "left"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return with_counts.groupBy("regex", "precedence").agg(
        F.min(sort_key)["token"].alias("token")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``verdict`` and highest-precedence matching rule.

    A site rule is returned in ``rule`` and a pattern rule in ``pattern``. If no rule matches, the
    verdict is ``default``. The host is the text after the first ``://`` up to ``/``, ``?`` or
    ``#``, with A-Z lowercased, and the path continues up to ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. No rows are dropped, and duplicate URLs are evaluated once.
    """
    address_col = frames.unused_column_prefix(pages)
    after_scheme = regexp_extract(col("url").cast("string"), "(?s)://(.*)", 1)
    with_address = pages.withColumn(
        address_col, _lowercase_host(coalesce(after_scheme, lit("")))
    )
    addresses = frames.stored(
        with_address.select(col(address_col).alias("address")).distinct()
    )

    tokens = regexp_extract_all(_ascii_lower(col("address")), lit("[a-z0-9]+"), 0)
    tokens = array_union(tokens, array(lit(_WILDCARD_TOKEN)))
    url_tokens = addresses.withColumn("token", explode(tokens))
    rule_index = index_rules(compile_rules(rules), url_tokens)
    candidates = join_lookup_table(
        url_tokens, rule_index, ["token"], ["address"], "inner"
    )
    matches = candidates.filter(regexp_like("address", "regex"))
    best_matches = (
        matches.groupBy("address")
        .agg(F.max("precedence"))
        .toDF(address_col, f"{address_col}_winner")
    )

    salt_cols = [column for column in ("page_id", "url") if column in pages.columns]
    joined = frames.salted_join(
        with_address, best_matches, [address_col], salt_cols, "left"
    )
    best_match = col(f"{address_col}_winner")
    return joined.withColumns(
        {
            "host": regexp_extract(address_col, r"\A[^/?#]*", 0),
            "path": regexp_extract(address_col, r"\A[^/?#]*([^?#]*)", 1),
            "rule": when(best_match["kind"] == SITE, best_match["rule"]),
            "verdict": coalesce(best_match["verdict"], lit(default)),
            "pattern": when(best_match["kind"] == PATTERN, best_match["rule"]),
        }
    ).drop(address_col, f"{address_col}_winner")
