"""Small test corpora. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  Two\twords \n",
    "naïve İstanbul ΣΟΦΌΣ 東京 🙂 e\u0301 a\u00a0b c\u2003d \x00 \x1f \x85",
    "<s> </s> <unk> <|endoftext|> x<|startoftext|>y it's 12,345.6 \u2581 a\u2581\u2581b <0x41>",
    "a" * 700,
    "ab " * 300,
    "x" + " " * 70 + "y   ",
]


def vocabulary_path(name: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` synthetic words with a skewed frequency distribution."""
    syllables = ["ka", "lo", "mi", "nu", "ré", "so", "ti", "ung", "ver", "zu"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4, 5])))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = words_of(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_duplicate_corpus(seed: int = 0) -> list[tuple[int, str | None]]:
    """Build ``(doc_id, text)`` rows with random ids for deduplication tests.

    Includes edge cases, exact and near duplicates, shared passages and one long document.
    """
    rng = random.Random(seed)
    base = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        base.replace(" ", "\n "),
        f"{long_text} {long_text[:900]}",
    ]
    texts += [replace_random_words(rng, base, n_edits) for n_edits in (1, 2, 5, 20)]
    texts += [
        f"{generate_text(rng, size % 7)} {passage} {generate_text(rng, 9)}"
        for size in range(40)
    ]
    texts += [" ".join(words_of(passage)[:size]) for size in (19, 20, 21)]
    texts += [" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(4)]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
