"""Test every operator on empty input and on extra columns that collide with its own names."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from dealmill.llm import queries
from dealmill.llm.near_duplicates import group_near_duplicates
from dealmill.llm.piece_codec import encode_pieces
from dealmill.llm.quality_rules import apply_quality_rules
from dealmill.llm.repeated_bytes import remove_repeated_bytes
from dealmill.llm.repeated_words import remove_repeated_words
from dealmill.llm.token_counts import count_tokens
from dealmill.llm.top_k import top_inner_products
from dealmill.llm.url_filter import classify_urls, build_rule_table
from dealmill.session import create_scratch_dir
from tests.support import create_df, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string, url string, vec_id long, embedding array<float>"
CONFLICTING_COLUMNS = (
    """doc variant _working _WORKING_doc digest set node host address token rule verdict
    score kept n_words n_bytes n_tokens ids start length piece rank norm id count
    original""".split()
)

# Broadcast handles cannot be resolved outside a real worker. Their values are loaded separately.
WORKER_UNPICKLE_SCRIPT = """
import pickle, sys, pyspark.core.broadcast
pyspark.core.broadcast._from_id = int
for payload in pickle.load(sys.stdin.buffer):
    pickle.loads(payload)
"""

OPERATORS = {
    "top_k": lambda df: top_inner_products(df, df, 2),
    "token_counts": lambda df: count_tokens(
        df, queries.PIECE_MODEL, create_scratch_dir(df.sparkSession, "cache")
    ),
    "repeated_words": remove_repeated_words,
    "packing": queries.pack_for_training,
    "quality_model": lambda df: queries.score_quality(
        df,
        create_df(
            df.sparkSession,
            "doc_id long, quality int",
            [(1, 1), (2, 1), (3, 0), (4, 0)],
        ),
    ),
    "piece_codec": lambda df: encode_pieces(df, queries.PIECE_MODEL),
    "repeated_bytes": remove_repeated_bytes,
    "quality_rules": apply_quality_rules,
    "near_duplicates": group_near_duplicates,
    "url_filter": lambda df: classify_urls(
        df, build_rule_table(df.sparkSession, queries.SITE_RULES)
    ),
}


@pytest.fixture
def plain(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [
        (n, text[: 900 // n], "a", f"http://{n}.org/", n, [n, 1.0]) for n in range(1, 5)
    ]
    return create_df(spark, SCHEMA, [*rows, (None,) * 6])


@pytest.mark.parametrize("name", OPERATORS)
def test_tasks_unpickle_without_package_installed(plain, name, monkeypatch, tmp_path):
    payloads, original_dumps = [], cloudpickle.dumps

    def spy_dumps(*args):
        payloads.append(original_dumps(*args))
        return payloads[-1]

    monkeypatch.setattr(cloudpickle, "dumps", spy_dumps)
    OPERATORS[name](plain)
    command = [sys.executable, "-E", "-c", WORKER_UNPICKLE_SCRIPT]
    subprocess.run(
        command, input=original_dumps(payloads), cwd=tmp_path, check=True, timeout=120
    )
    assert bool(payloads) == (name not in ("quality_rules", "url_filter"))


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_column_name_collisions(spark, plain, name):
    expected_df = OPERATORS[name](plain)

    empty_df = OPERATORS[name](create_df(spark, SCHEMA, []))
    assert empty_df.dtypes == expected_df.dtypes and collect_sorted_rows(empty_df) == []
    actual_df = OPERATORS[name](
        plain.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )
    assert (
        collect_sorted_rows(actual_df, *expected_df.columns)
        == collect_sorted_rows(expected_df)
        != []
    )
