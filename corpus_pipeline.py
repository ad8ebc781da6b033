"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage
except the last returns the retained documents with their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from dealmill.llm import frames
from dealmill.llm.near_duplicates import group_near_duplicates
from dealmill.llm.quality_rules import apply_quality_rules
from dealmill.llm.queries import pack_for_training, read_corpus_table, score_quality
from dealmill.llm.repeated_words import remove_repeated_words
from dealmill.session import build_session


def _nest_original_row(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns and nest the full row in an ``original`` struct.

    Nesting prevents collisions with the operator's output columns. The struct stores the text
    length instead of a second copy of the text.
    """
    original = struct("*").withField("text", length("text"))
    return docs.select("doc_id", "text", *extra_cols, original.alias("original"))


def _restore_original_row(df: DataFrame) -> DataFrame:
    """Restore the original rows with the operator's ``text``, updating ``n_chars`` if it shrank."""
    original = col("original")
    text_length = length("text")
    original_schema = df.schema["original"].dataType
    columns = {name: original[name] for name in original_schema.names}
    columns["text"] = when(original["text"].isNotNull(), col("text"))
    if "n_chars" in columns:
        updated_n_chars = when(
            text_length < original["text"],
            text_length.cast(original_schema["n_chars"].dataType),
        )
        columns["n_chars"] = updated_n_chars.otherwise(original["n_chars"])
    return df.select(frames.alias_columns(columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by a quality classifier trained on the labels in ``sf_dir``."""
    scored_df = score_quality(
        _nest_original_row(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return _restore_original_row(scored_df.filter("predicted = 1"))


def enforce_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy docs."""
    return _restore_original_row(
        apply_quality_rules(_nest_original_row(docs, "source")).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, also deduplicating repeated rows."""
    grouped_df = group_near_duplicates(
        _nest_original_row(docs),
        shingle_words=5,
        threshold=0.8,
        fold_repeated_rows=True,
    )
    return _restore_original_row(grouped_df.filter("kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every span of 20 or more words that occurs earlier in the corpus."""
    return _restore_original_row(
        remove_repeated_words(_nest_original_row(docs), window=20)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the chunks into 2,048-token sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", enforce_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with frames.interim_tables(spark) as materialise:
        for _, stage in STAGES[:-1]:
            docs = materialise(stage(spark, docs, sf_dir))
        return frames.stored(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
