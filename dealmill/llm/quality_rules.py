"""Rule-based quality filtering: per-document text metrics and per-host boilerplate removal.

Everything here is built-in Spark expressions; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from dealmill.functions.evaluation import with_pushdown_barrier
from dealmill.llm import frames
from dealmill.llm.words import SPACE_CLASS, WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
# Matches any whitespace run except a single plain space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{SPACE_CLASS}](?:[{SPACE_CLASS}]++|(?<!\x20))"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document-level checks, boilerplate detection and minimum remaining text.

    A line is boilerplate if it appears in more than ``max_line_documents`` of a host's documents
    and in more than ``max_line_share`` of them.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.005
    min_remaining_share: float = 0.5


def single_spaced(text: Column) -> Column:
    """Collapse each whitespace run to a single space and trim the result."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = size(words) - 2
    shifted = [
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    ]
    positions = sequence(lit(1), n_trigrams).alias("at")
    return when(n_trigrams > 0, sort_array(arrays_zip(*shifted, positions)))


def _repeated_word_count(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        left, right = trigrams[index], trigrams[index + 1]
        return (
            (left.word3 == right.word3)
            & (left.word2 == right.word2)
            & (left.word1 == right.word1)
        )

    def covered_positions(index: Column) -> Column:
        return array(
            *(
                trigrams[index + row]["at"] + offset
                for row in (0, 1)
                for offset in (0, 1, 2)
            )
        )

    duplicate_indices = F.filter(sequence(lit(0), size(trigrams) - 2), equals_next)
    n_repeated = size(
        array_distinct(flatten(transform(duplicate_indices, covered_positions)))
    )
    return when(size(trigrams) > 1, n_repeated).otherwise(0)


def add_text_metrics(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add per-document metrics computed from ``text``. A null text is treated as empty.

    * ``n_words`` and ``word_chars``: the word count and the total code points in those words.
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    * ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    * ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    * ``base_failed``: whether the document has too few words or too many repeated words.
    """
    text = frames.text_or_empty()
    temp_col = frames.unused_column_prefix(documents)
    words_col, lines_col, trigrams_col = (
        f"{temp_col}_{suffix}" for suffix in ("words", "lines", "triples")
    )
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = (
        documents.withColumn(
            words_col,
            with_pushdown_barrier(regexp_extract_all(text, lit(WORD_PATTERN), 0)),
        )
        .withColumn(
            trigrams_col, with_pushdown_barrier(_sorted_trigrams(col(words_col)))
        )
        .withColumn(lines_col, non_blank_lines)
    )
    metrics = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": _repeated_word_count(col(trigrams_col)),
    }
    metrics_struct = struct(
        *(metric.cast("bigint").alias(field) for field, metric in metrics.items())
    )
    with_metrics = parsed.withColumn(temp_col, with_pushdown_barrier(metrics_struct))
    with_metrics = with_metrics.withColumns(
        {field: col(temp_col)[field] for field in metrics}
    )
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    failed = (col("n_words") < limits.min_words) | is_repetitive
    return with_metrics.withColumn("base_failed", failed).drop(
        temp_col, words_col, lines_col, trigrams_col
    )


def _find_boilerplate(
    documents: DataFrame,
    key: dict[str, Column],
    limits: QualityThresholds,
    materialise: frames.Materialiser,
) -> DataFrame:
    """Return each affected document's boilerplate ``line_numbers`` and their ``share`` of its text."""
    raw_lines = split(
        regexp_replace(lower(frames.text_or_empty()), "[0-9]+", "0"), "\n"
    )
    normalised = documents.select(
        *frames.alias_columns(key),
        with_pushdown_barrier(transform(raw_lines, single_spaced)).alias("lines"),
    )
    total_chars = with_pushdown_barrier(length(concat_ws("", "lines")))
    lines = materialise(
        normalised.withColumn("total", total_chars)
        .select(*key, "total", posexplode("lines").alias("number", "line"))
        .filter("line != ''")
        .withColumns({"line": xxhash64("line"), "size": length("line")})
    )
    n_distinct_texts = count_distinct("variant")
    host_counts = lines.groupBy("host").agg(n_distinct_texts.alias("host_texts"))
    line_counts = lines.groupBy("host", "line").agg(n_distinct_texts.alias("texts"))
    line_counts = materialise(
        line_counts.filter(col("texts") > limits.max_line_documents)
    )
    frequent_lines = frames.salted_join(
        line_counts, host_counts, ["host"], ["line"]
    ).filter(col("texts") > limits.max_line_share * col("host_texts"))
    join_keys = ["host", "line"]
    boilerplate = frames.salted_join(
        lines,
        frequent_lines.select(join_keys),
        join_keys,
        ["doc", "number"],
        "left_semi",
    )
    return (
        boilerplate.distinct()
        .groupBy(*key)
        .agg(
            collect_list("number").alias("line_numbers"),
            (F.sum("size") / F.max("total")).alias("share"),
        )
    )


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add a ``kept`` flag to each document.

    Lines are compared after lowercasing, collapsing whitespace and replacing every number with 0.
    Their document frequency is computed per ``host``. Exact duplicates count once, so copying a
    document does not turn it into boilerplate. A document is ``depleted`` if less than the minimum
    share of its characters remains, and is kept unless it is depleted or ``base_failed``. Also adds
    ``n_removed_lines`` and the columns of :func:`add_text_metrics`, computed on the input text.

    Null hosts form their own group. A null text stays null and fails the minimum word count.
    Duplicate rows get the same result, and no rows are dropped.
    """
    key = {**frames.document_key(), "host": xxhash64(col(host).cast("string"))}
    with frames.interim_tables(documents.sparkSession) as materialise:
        boilerplate = frames.stored(
            _find_boilerplate(documents, key, limits, materialise)
        )
    joined, struct_col = frames.left_join_as_struct(
        add_text_metrics(documents, limits), key, boilerplate
    )

    removed_indices = col(struct_col)["line_numbers"]

    def remove_boilerplate(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    # Pass the lines as a lambda argument so the text is split once rather than once per line.
    cleaned_text = transform(array(split("text", "\n")), remove_boilerplate)[0]
    is_depleted = coalesce(
        1 - col(struct_col)["share"] < limits.min_remaining_share, lit(False)
    )
    return joined.withColumns(
        {
            "text": when(removed_indices.isNull(), col("text")).otherwise(cleaned_text),
            "n_removed_lines": coalesce(array_size(removed_indices), lit(0)).cast(
                "bigint"
            ),
            "depleted": is_depleted,
            "kept": ~col("base_failed") & ~is_depleted,
        }
    ).drop(struct_col)
