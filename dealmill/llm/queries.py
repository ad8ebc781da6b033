"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

Each query runs over a full table in the data directory and returns compact results: counts and
digests instead of the texts and ids that the underlying operators return.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from dealmill.llm import url_filter
from dealmill.llm.near_duplicates import group_near_duplicates
from dealmill.llm.packing import pack_documents
from dealmill.llm.piece_codec import encode_pieces
from dealmill.llm.quality_model import fit_quality_model
from dealmill.llm.quality_rules import apply_quality_rules, single_spaced
from dealmill.llm.repeated_bytes import remove_repeated_bytes
from dealmill.llm.repeated_words import remove_repeated_words
from dealmill.llm.token_counts import count_tokens
from dealmill.llm.top_k import top_inner_products
from dealmill.session import create_scratch_dir
from dealmill.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 4096
SITE_RULES = (
    (url_filter.ALLOW, "org/"),
    (url_filter.BLOCK, "example.org/es/"),
    (url_filter.BLOCK, "example.org/en/1"),
    (url_filter.ALLOW, "com/fr/"),
    (url_filter.BLOCK, "com/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _is_held_out() -> Column:
    """Return true for the 20% of document ids whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on the training split of the labels and score all documents."""
    return fit_quality_model(documents, labels.filter(~_is_held_out())).score(
        documents, threshold=0.3
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's token ids and checksum."""
    return pack_documents(
        documents, PACKING_VOCABULARY, END_OF_DOCUMENT_ID, capacity=2048
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantised in steps of 1/64."""
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id",
        f"if({is_finite}, transform(embedding, x -> floor(64 * double(x))), null) embedding",
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. Without ``cache_dir``, the cache starts empty."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cache_dir = cache_dir or create_scratch_dir(spark, "token-counts")
    return count_tokens(documents, PIECE_MODEL, cache_dir).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} as over_limit"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences and return counts and a digest of each remaining text."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    digest = sha2(single_spaced(col("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out().alias("held_out")
    return score_quality(*tables).select("doc_id", held_out, "score", "predicted")


def sentencepiece_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), PIECE_MODEL
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) as n_tokens", "round_trip"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return counts and a digest of each remaining text."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_length=100
    )
    n_spans = "bigint(size(removed_spans)) n_spans"
    digest = "sha2(kept_bytes, 256) kept_sha256"
    return deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", n_spans, digest)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter flags, using ``source`` as the host."""
    evaluated = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using three-word shingles and a similarity threshold of 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    grouped = group_near_duplicates(documents, shingle_words=3, threshold=0.85)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``SITE_RULES`` and the low-value URL patterns."""
    patterns = [
        (url_filter.BLOCK, pattern) for pattern in url_filter.LOW_VALUE_PATTERNS
    ]
    rules = url_filter.build_rule_table(spark, SITE_RULES, patterns)
    classified = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")
