"""Test the corpus pipeline by running each stage on the previous stage's output."""

import random

from pyspark.sql.functions import lit

import corpus_pipeline
from dealmill.llm.frames import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    words_of,
)
from tests.llm.test_packing import check_packing
from tests.support import create_df, collect_records

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_data_dir(spark, folder, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, "site", text and len(text) or 0) for doc_id, text in texts
    ]
    create_df(spark, SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(0)
    clean = {
        doc_id: generate_text(rng, 150) + "\n" + generate_text(rng, 12)
        for doc_id in range(60)
    }
    # Deliberately corrupt the text to create low-quality documents.
    corrupted = {
        doc_id: generate_text(rng, 150).replace(" ", "### ") for doc_id in range(60, 90)
    }
    bodies = {doc_id: generate_text(rng, 150) for doc_id in range(100, 115)}
    footer = generate_text(rng, 12)
    passage = " ".join(words_of(clean[1])[:60])
    texts = (
        clean
        | corrupted
        | {doc_id: f"{body}\n{footer}" for doc_id, body in bodies.items()}
    )
    texts |= {
        200: clean[0],
        201: replace_random_words(rng, clean[0], 1),
        202: f"{passage} {generate_text(rng, 99)}",
    }
    rows = [
        *texts.items(),
        (2, clean[2]),
        (None, clean[3]),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    labels = [(doc_id, int(doc_id not in corrupted)) for doc_id in texts]
    folder = write_data_dir(spark, tmp_path, rows, labels)

    extra_columns = dict.fromkeys(
        ["score", "kept", "original", "n_words"], lit("extra")
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        extra_columns
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = stored(stage(spark, docs_df, folder))
        records = collect_records(docs_df)
        assert docs_df.dtypes == input_dtypes and {row["kept"] for row in records} == {
            "extra"
        }
        assert all(row["n_chars"] == len(row["text"] or "") for row in records)
        stage_outputs[name] = {row["doc_id"]: row["text"] for row in records}

    assert texts.keys() - stage_outputs["quality_classifier"].keys() == corrupted.keys()
    expected = clean | bodies | {doc_id: texts[doc_id] for doc_id in (200, 201, 202)}
    assert stage_outputs["quality_rules"] == expected | {None: clean[3]}
    assert stage_outputs["near_dedup"] == clean | bodies | {202: texts[202]}
    assert stage_outputs["substring_dedup"] == clean | bodies | {
        202: texts[202][len(passage) + 1 :]
    }
    pieces = collect_records(corpus_pipeline.run(spark, folder))
    check_packing(pieces, list(stage_outputs["substring_dedup"].items()), 2048)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).isEmpty()
