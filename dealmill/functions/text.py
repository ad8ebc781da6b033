"""HTML stripping and text formatting for prices, discounts and lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    size,
    when,
    xxhash64,
)

# Matching starts after a '<'. These opening and closing patterns delimit the blocks that are
# removed together with their content.
_BLOCK_DELIMITERS = {
    "!--": "-->",
    r"script(?=[\s/>])": r"</script\s*+>",
    r"style(?=[\s/>])": r"</style\s*+>",
}
# Possessive quantifiers avoid recursion in the JVM regex engine, so tags of any length are safe.
_QUOTED_PATTERN = "\"[^\"]*+\"|'[^']*+'"
_TO_TAG_END_PATTERN = f"""(?:[^>"']++|{_QUOTED_PATTERN})*+>"""
_TO_TAG_START_PATTERN = f"""(?:[^<"']++|{_QUOTED_PATTERN})*+<"""
# A marker stops an opening delimiter from matching. NUL characters in the input are escaped so
# they cannot be mistaken for markers.
_NUL, _ESCAPED_NUL, _MARK = "\0", "\0e", "\0m"
_LONG_TEXT_BYTES = 1024


def _remove_markup(html: Column) -> Column:
    # Markup that is not a valid tag can still open or close a comment, script or style block.
    optional_marker = f"(?:{_MARK})?"
    block_pattern = "|".join(
        f"{opening}.*?" + closing.replace("<", f"<{optional_marker}")
        for opening, closing in _BLOCK_DELIMITERS.items()
    )
    return regexp_replace(
        html,
        f"(?is)<(?:{optional_marker}(?:{block_pattern})|[a-z/!?]{_TO_TAG_END_PATTERN})",
        "",
    )


def _mark_unclosed_tags(html: Column) -> Column:
    """Mark unclosed opening delimiters in six passes, each scanning the text once or twice.

    A comment, script or style block is unclosed if it opens after the last closing delimiter of its
    type. Tags need three scans, starting outside quotes, inside single quotes and inside double
    quotes. At any position exactly one scan is outside quotes, and a tag that opens there shares
    its quote state. The tag is therefore unclosed if it opens after that scan's last unquoted ``>``.
    """

    def insert_markers(text: Column, skip_pattern: str, opening_pattern: str) -> Column:
        pattern = rf"(?is)\G(?:\A{skip_pattern}|(?!\A)){opening_pattern}"
        return regexp_replace(text, pattern, f"$0{_MARK}")

    for opening, closing in _BLOCK_DELIMITERS.items():
        html = insert_markers(html, f"(?:.*?{closing})*+", f".*?<(?={opening}).")
    for quote_prefix in ("", "[^']*+'", '[^"]*+"'):
        html = insert_markers(
            html, f"{quote_prefix}(?:{_TO_TAG_END_PATTERN})*+", _TO_TAG_START_PATTERN
        )
    return html


def strip_html(html: Column) -> Column:
    """Remove HTML tags, comments, scripts and styles.

    Entities and stray ``<`` characters are preserved. Null input returns an empty string.

    Runs in linear time. Each unclosed opening delimiter would trigger a failed scan to the end of
    the text, so in long inputs they are marked first. The result is the same either way.
    """
    escaped = replace(html, lit(_NUL), lit(_ESCAPED_NUL))
    unmarked = replace(_remove_markup(_mark_unclosed_tags(escaped)), lit(_MARK))
    stripped = (
        when(~html.contains("<"), html)
        .when(octet_length(html) < _LONG_TEXT_BYTES, _remove_markup(html))
        .otherwise(replace(unmarked, lit(_ESCAPED_NUL), lit(_NUL)))
    )
    return coalesce(stripped, lit(""))


def price_text(price: Column) -> Column:
    """Format a price in dollars, e.g. ``1234.5`` as ``$1234.50``."""
    return format_string("$%.2f", price)


def discount_text(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. ``0.6`` as ``60.00%``."""
    return format_string("%.2f%%", fraction * 100)


def spoken_list(items: Column) -> Column:
    """Format an array of strings as '', ``A``, ``A, and B`` or ``A, B, and C``."""
    count = size(items)
    all_but_last = array_join(F.slice(items, 1, greatest(count - 1, lit(0))), ", ")
    joined_items = concat(all_but_last, lit(", and "), get(items, count - 1))
    return when(count > 1, joined_items).otherwise(array_join(items, ""))


def pick_phrase(phrases: Sequence[str], *key_cols: Column | str) -> Column:
    """Select one of ``phrases`` deterministically by hashing ``key_cols``."""
    index = pmod(xxhash64(*key_cols), lit(len(phrases))).cast("int")
    return get(lit(list(phrases)), index)
